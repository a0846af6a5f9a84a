"""Months, the unit in which history is stored, skipped and rewritten. They are numbers such as 202603."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.nearby import prefilter_by_keys

# The month of rows without a timestamp.
NULL_MONTH = 0

# Gives the rows that a table has in the named months, or all its rows for None.
MonthReader = Callable[[Collection[int] | None], DataFrame]

_MONTH_EXPR = (
    f"coalesce(year(timestamp_utc) * 100 + month(timestamp_utc), {NULL_MONTH})"
)


def month_key() -> Column:
    """The month of ``timestamp_utc``."""
    return F.expr(_MONTH_EXPR)


def is_in_months(months: Collection[int | str]) -> Column:
    """Whether ``timestamp_utc`` lies in one of the months."""
    return F.expr(
        f"{_MONTH_EXPR} IN ({', '.join(map(str, months))})" if months else "false"
    )


def in_months(rows: DataFrame, months: Collection[int] | None) -> DataFrame:
    """The rows of some months, from files that aren't kept by month.

    The span of the months is stated as a range too, which Parquet can skip by. With ``rows`` bound,
    this is a :data:`MonthReader`.
    """
    if months is None:
        return rows
    timed = [month for month in months if month != NULL_MONTH]
    spans = ["timestamp_utc IS NULL" if NULL_MONTH in months else "false"]
    if timed:
        first, last = (
            f"make_timestamp_ntz({m // 100}, {m % 100}, 1, 0, 0, 0)"
            for m in (min(timed), max(timed))
        )
        spans.append(
            f"timestamp_utc >= {first} AND timestamp_utc < {last} + INTERVAL 1 MONTH"
        )
    return rows.filter(" OR ".join(spans)).filter(is_in_months(months))


def collect_months(rows: DataFrame) -> list[int]:
    """The months that have rows. This runs a job."""
    return sorted(month for (month,) in rows.select(month_key()).distinct().collect())


def filter_by_keys(
    history: MonthReader, keys: DataFrame, months: Collection[int] | None = None
) -> DataFrame:
    """Exactly the rows of ``history`` that match a row of ``keys``.

    Only the keys' months are read, and only the rows near a key are shuffled.
    """
    stored = history(collect_months(keys) if months is None else months)
    return (
        prefilter_by_keys(stored, keys)
        .join(keys, keys.columns, "left_semi")
        .selectExpr(*stored.columns)
    )
