"""Date and time arithmetic on ``timestamp_ntz`` columns that hold UTC.

``date_trunc``, ``timestampdiff`` and the ``unix_*`` functions convert through the session time zone
and shift hours that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

# 10000-01-01 00:00 UTC, the exclusive upper bound for source timestamps.
END_OF_TIME_MS = 253_402_300_800_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def to_epoch_ms(dt: datetime) -> int:
    """Convert a datetime to milliseconds since the Unix epoch."""
    return (as_utc(dt) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(sep=' ')}'")


def from_epoch_ms(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second, or null outside 1970 to 9999."""
    timestamp_expr = f"{_EPOCH} + INTERVAL 1 SECOND * ({epoch_ms} div 1000)"
    return F.expr(
        f"IF({epoch_ms} >= 0 AND {epoch_ms} < {END_OF_TIME_MS}, {timestamp_expr}, NULL)"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(19,6)")


def epoch_micros(timestamp_col: str = "timestamp_utc") -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(f"({timestamp_col} - {_EPOCH}) div INTERVAL 1 MICROSECOND")


def filter_whole_hours(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``timestamp_utc`` is exactly on the hour.

    A tumbling window needs only one integer division, whereas ``minute`` needs a calendar conversion.
    """
    floored_df = df.withColumn("_hour", F.window("timestamp_utc", "1 hour")["start"])
    return floored_df.filter("_hour = timestamp_utc").drop("_hour")


def epoch_hours(timestamp_col: str = "timestamp_utc") -> Column:
    """Convert an hour-aligned timestamp to hours since the Unix epoch."""
    return F.expr(f"({timestamp_col} - {_EPOCH}) div INTERVAL 1 HOUR")


def time_bucket(hours: int) -> Column:
    """Return the ``hours``-wide bucket index of ``timestamp_utc`` since the Unix epoch, truncated towards zero."""
    return F.expr(f"(timestamp_utc - {_EPOCH}) div INTERVAL {hours} HOUR")


def from_epoch_hours(hours: str) -> Column:
    """Convert epoch hours to a timestamp. This is the inverse of :func:`epoch_hours`."""
    return F.expr(f"{_EPOCH} + INTERVAL 1 HOUR * ({hours})")


def utc_date(timestamp_col: Column | str = "timestamp_utc") -> Column:
    """Return the UTC date of the timestamp."""
    return _to_column(timestamp_col).cast("date")


def period_start(grain: str, timestamp_col: Column | str = "timestamp_utc") -> Column:
    """Truncate the timestamp to the start of its day, week (Monday), month or year."""
    day = utc_date(timestamp_col)
    return (day if grain == "day" else F.trunc(day, grain)).cast("timestamp_ntz")


def month_start(timestamp_col: Column | str = "timestamp_utc") -> Column:
    """Truncate the timestamp to the start of its month, aliased as ``month_start``."""
    return period_start("month", timestamp_col).alias("month_start")
