"""Detect and resolve duplicate keys. Uniqueness is not enforced on write, and silver counts every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import MICROS_PER_HOUR, epoch_micros
from wattshed.functions.skew import salted_join
from wattshed.schemas import RawTable

# Block size for duplicate detection. Each hour in a block uses one bit of an integer bitmask.
_BLOCK_HOURS = 24


def check_key_uniqueness(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row uniqueness summary for ``key_columns``. Keys with a null never count as duplicates."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_columns)
    key_counts_df = df.groupBy(*key_columns).agg(F.count("*").alias("size"))
    summary_df = key_counts_df.selectExpr("size", f"{has_null} AS has_null").selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "coalesce(sum(size) FILTER (WHERE has_null), 0) AS null_key_rows",
        "count_if(size > 1 AND NOT has_null) AS repeated_keys",
        "coalesce(sum(size - 1) FILTER (WHERE NOT has_null), 0) AS surplus_rows",
    )
    return summary_df.withColumn("is_unique", F.col("repeated_keys") == 0)


def find_duplicate_key_candidates(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Return a superset of the duplicate merge keys that includes their neighboring hours.

    Nearly all keys are unique, so grouping by key would shuffle every row. Instead, rows are aggregated
    per series and day; a day contains a duplicate if it has more readings than distinct hours.
    """
    hour_sql = f"(micros div {MICROS_PER_HOUR})"
    blocks_df = (
        raw_df.filter("timestamp_utc IS NOT NULL")
        .withColumn("micros", epoch_micros())
        .groupBy(
            table.series,
            F.expr(f"micros % {MICROS_PER_HOUR}"),
            F.expr(f"{hour_sql} div {_BLOCK_HOURS}"),
        )
        .agg(
            F.expr(
                f"count(*) > bit_count(bit_or(shiftleft(1L, int({hour_sql} & 63)))) AS has_repeat"
            ),
            F.min("timestamp_utc").alias("first_time"),
        )
    )
    hours_df = blocks_df.filter("has_repeat").withColumn(
        "later", F.expr(f"explode(sequence(0, {_BLOCK_HOURS - 1}))")
    )
    return hours_df.selectExpr(
        table.series, "first_time + INTERVAL 1 HOUR * later AS timestamp_utc"
    )


def find_superseded_rows(
    raw_df: DataFrame, table: RawTable, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Return the rows superseded by a newer row with the same merge key.

    Each row is returned in full, with ``kept_record_id`` and whether its measures differ from that row's.
    One aggregation finds the latest row per duplicate key, and the join back is salted for ``hot_keys``.
    """
    valid_df = raw_df.filter("timestamp_utc IS NOT NULL")
    reading_sql = f"struct({', '.join(table.measures)})"
    latest_record = F.expr(
        f"max(struct(ingested_at, record_id, {reading_sql} AS reading)) AS kept"
    )
    latest_df = (
        valid_df.groupBy(*table.merge_key)
        .agg(latest_record, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        salted_join(valid_df, latest_df, table.merge_key, hot_keys, "record_id")
        .filter("record_id != kept.record_id")
        .selectExpr(
            *table.columns,
            "kept.record_id AS kept_record_id",
            f"NOT {reading_sql} <=> kept.reading AS values_differ",
        )
    )
