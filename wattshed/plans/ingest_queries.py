"""Run the loaders against a data directory in a scratch lake. The inputs are never modified."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import month_start
from wattshed.functions.frames import union_with_label
from wattshed.functions.numbers import decimals_to_doubles, sum_readings
from wattshed.operators.distinct import count_distinct_ids, count_distinct_timestamps
from wattshed.operators.staging import GRID_POINTS
from wattshed.plans import ingest
from wattshed.plans.bronze import clone_to_scratch_lake
from wattshed.plans.merge import (
    merge_into,
    merged_grid_rows,
    get_rows_merged_since,
    stored_grid_rows,
)
from wattshed.schemas import (
    GENERATION,
    GRID_TABLE_NAMES,
    RAW_TABLE_NAMES,
    RAW_TABLES,
    REGISTRY_TABLE_NAMES,
    WEATHER,
    WEATHER_MEASURES,
    RawTable,
)
from wattshed.sources.chunks import BACKFILL, BACKFILL_START, HOURLY
from wattshed.sources.landing import land_replies
from wattshed.sources.replies import GRID_PAYLOAD_TABLES, HTTP_OK
from wattshed.sources.tables import read_payload_tables, read_table
from wattshed.storage.lake import Lake


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed hourly runs and return the inserted or updated rows."""
    lake = clone_to_scratch_lake(
        spark, data_dir, *RAW_TABLE_NAMES, *REGISTRY_TABLE_NAMES
    )
    ingest.ingest_hourly(lake, read_payload_tables(spark, data_dir))
    merged_df = union_with_label(
        "table_name",
        {name: get_rows_merged_since(lake.table(name)) for name in RAW_TABLE_NAMES},
    )
    return decimals_to_doubles(merged_df).select(
        "table_name",
        "filter_id",
        "location_name",
        "timestamp_utc",
        "value_mwh",
        *WEATHER_MEASURES,
        "ingested_at",
        "is_new",
    )


def hourly_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the hourly load after its generation merge, then restart it.

    Returns a summary of every stored series, which shows that no row was lost or duplicated.
    """
    lake = clone_to_scratch_lake(
        spark, data_dir, *RAW_TABLE_NAMES, *REGISTRY_TABLE_NAMES
    )
    replies = read_payload_tables(spark, data_dir)
    for batch in ingest.stage_load(lake, replies, [HOURLY]):
        merge_into(
            lake, GENERATION, GRID_POINTS, batch.rows[GRID_POINTS], batch.delivery
        )

    ingest.ingest_hourly(lake, replies)
    return union_with_label(
        "table_name",
        {table.name: _summarize_series(lake, table) for table in RAW_TABLES},
    )


def history_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_START
) -> DataFrame:
    """Load all landed backfill runs and return the inserted or updated rows."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES, "filter_ref")
    ingest.backfill_history(
        lake, read_payload_tables(spark, data_dir, *GRID_PAYLOAD_TABLES), cutoff
    )
    return decimals_to_doubles(merged_grid_rows(lake).drop("record_id", "resolution"))


def backfill_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_START
) -> DataFrame:
    """Simulate failure recovery: interrupt a backfill after the first of two batches, then restart it.

    Returns a monthly summary of every stored filter, identical to that of an uninterrupted backfill.
    """
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES, "filter_ref")
    replies = read_payload_tables(spark, data_dir, *GRID_PAYLOAD_TABLES)
    for batch in ingest.stage_load(lake, replies, [BACKFILL], cutoff, batches=2)[:1]:
        ingest.merge_batch(lake, batch)

    ingest.backfill_history(lake, replies, cutoff, batches=2)
    timestamped_df = (
        stored_grid_rows(lake)
        .filter("timestamp_utc IS NOT NULL")
        .select("*", month_start())
    )
    group_columns = ["category", "filter_id", "month_start"]
    return _summarize_rows(
        timestamped_df, group_columns, sum_readings()
    ).withColumnRenamed("value_sum", "total_mwh")


def landed_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series replies to a landing folder as text files, load it, and summarize each chunk."""
    lake = Lake.scratch(spark)
    landing_dir = f"{lake.root}/landing/series"
    replies_df = read_table(spark, data_dir, "series_payloads")
    land_replies(
        replies_df.filter(F.col("http_status") == HTTP_OK).distinct(), landing_dir
    )
    ingest.load_landing_folder(lake, landing_dir)

    chunk_key = ["filter_id", "region", "chunk_ms"]
    reply_counts_df = (
        lake.read("landed_replies")
        .groupBy(*chunk_key)
        .agg(
            F.expr("count_if(reason IS NULL) AS good_replies"),
            F.count("reason").alias("bad_replies"),
        )
    )
    totals_df = (
        lake.read("landed_points")
        .groupBy(*chunk_key)
        .agg(
            F.count("*").alias("point_count"),
            sum_readings().alias("total_mwh"),
            F.min("timestamp_utc").alias("first_timestamp"),
            F.max("timestamp_utc").alias("last_timestamp"),
        )
    )
    return decimals_to_doubles(
        reply_counts_df.join(totals_df, chunk_key, "left").fillna({"point_count": 0})
    )


def _summarize_series(lake: Lake, table: RawTable) -> DataFrame:
    df = lake.read(table.name)
    total = F.sum("wind_speed_10m") if table is WEATHER else sum_readings()
    id_counts_df = count_distinct_ids(df, [table.series], "distinct_ids", "record_id")
    return (
        _summarize_rows(df, [table.series], total)
        .join(id_counts_df, table.series)
        .selectExpr(
            f"CAST({table.series} AS STRING) AS series_key",
            "row_count",
            "distinct_ids",
            "distinct_timestamps",
            "value_sum",
            "last_ingested_at",
        )
    )


def _summarize_rows(
    rows: DataFrame, group_columns: list[str], total: Column
) -> DataFrame:
    aggregations = {
        "row_count": (F.count("*"), F.sum),
        "value_sum": (total, F.sum),
        "last_ingested_at": (F.max("ingested_at"), F.max),
    }
    return count_distinct_timestamps(
        rows, group_columns, "distinct_timestamps", aggregations
    ).selectExpr(
        *group_columns,
        "row_count",
        "distinct_timestamps",
        "CAST(value_sum AS DOUBLE) AS value_sum",
        "last_ingested_at",
    )
