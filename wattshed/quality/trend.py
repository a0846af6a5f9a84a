"""Track the row and null counts of the raw tables across loads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import timestamp_literal
from wattshed.functions.frames import union_with_label, union_all
from wattshed.functions.months import MonthReader, filter_by_keys
from wattshed.operators.staging import StagingTable
from wattshed.quality.metrics import MONITORED_COLUMNS
from wattshed.schemas import RawTable


def compute_metrics_by_run(
    readers: Mapping[RawTable, MonthReader],
    staged_dfs: Mapping[StagingTable, DataFrame],
    measured_at: datetime,
) -> DataFrame:
    """Compute the six metrics for the stored tables (measurement 0) and after each staged run.

    The tables are counted once and no merge is performed. Each run contributes only its deltas:
    the rows it inserts, and the nulls it writes or fills.
    """
    counts_by_table = {}
    for stage, staged_df in staged_dfs.items():
        for table in stage.tables:
            null_condition = f"{MONITORED_COLUMNS[table]} IS NULL"
            baseline_df = readers[table](None).selectExpr(
                "count(*) AS rows", f"count_if({null_condition}) AS nulls"
            )
            incoming_df = stage.accepted(staged_df).filter(
                stage.target() == table.target
            )
            counts_by_table[table.name] = union_all(
                [
                    baseline_df,
                    _compute_run_deltas(
                        readers[table], incoming_df, table, null_condition
                    ),
                ]
            )
    runs_df = union_all(
        staged_df.select("run_at") for staged_df in staged_dfs.values()
    ).distinct()
    table_runs_df = runs_df.withColumn(
        "table_name", F.explode(F.lit(list(counts_by_table)))
    )

    grouped_by_run = union_all(
        [union_with_label("table_name", counts_by_table), table_runs_df]
    ).groupBy("table_name", "run_at")
    run_window = Window.partitionBy("table_name").orderBy(F.asc_nulls_first("run_at"))
    totals_df = grouped_by_run.agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls")
    ).select(
        (F.row_number().over(run_window) - 1).alias("measurement_no"),
        F.coalesce("run_at", timestamp_literal(measured_at)).alias("measured_at"),
        "table_name",
        F.sum("rows").over(run_window).alias("row_count"),
        F.sum("nulls").over(run_window).alias("null_count"),
    )
    monitored_column_map = F.create_map(
        *(
            F.lit(name)
            for table, column in MONITORED_COLUMNS.items()
            for name in (table.name, column)
        )
    )
    id_cols = ["measurement_no", "measured_at", "table_name"]
    return totals_df.unpivot(
        id_cols, ["row_count", "null_count"], "metric", "metric_value"
    ).select(
        *id_cols,
        "metric",
        F.when(
            F.col("metric") == "null_count", monitored_column_map[F.col("table_name")]
        ).alias("column_name"),
        "metric_value",
    )


def with_metric_changes(history_df: DataFrame, order: str = "measured_at") -> DataFrame:
    """Add each metric's ``value_change`` since the previous measurement, and a ``signal``.

    The signal is ``stalled`` if a row count is unchanged, ``more_nulls`` if a null count increased,
    and ``none`` otherwise.
    """
    metric_window = Window.partitionBy("table_name", "metric").orderBy(order)
    change = F.col("metric_value") - F.lag("metric_value").over(metric_window)
    signal = """CASE WHEN metric = 'row_count' AND value_change = 0 THEN 'stalled'
                     WHEN metric = 'null_count' AND value_change > 0 THEN 'more_nulls' ELSE 'none' END"""
    return history_df.withColumn("value_change", change).withColumn(
        "signal", F.expr(signal)
    )


def _compute_run_deltas(
    reader: MonthReader, incoming_df: DataFrame, table: RawTable, null_condition: str
) -> DataFrame:
    """Compute the ``rows`` and ``nulls`` deltas per run and key. An update affects all stored duplicates of its key."""
    merge_key = table.merge_key
    flagged_df = incoming_df.withColumn("is_null", F.expr(null_condition).cast("long"))
    keyed_df = flagged_df.filter("timestamp_utc IS NOT NULL")
    existing_by_key = filter_by_keys(
        reader, keyed_df.select(*merge_key).distinct()
    ).groupBy(*merge_key)
    existing_by_key = existing_by_key.agg(
        F.count("*").alias("copies"),
        F.count_if(F.expr(null_condition)).alias("held_nulls"),
    )

    latest_per_run_df = keyed_df.groupBy(*merge_key, "run_at").agg(
        F.max_by("is_null", "arrival_id").alias("is_null")
    )
    lagged_df = latest_per_run_df.withColumn(
        "was_null",
        F.lag("is_null").over(Window.partitionBy(*merge_key).orderBy("run_at")),
    )
    deltas_df = lagged_df.join(existing_by_key, merge_key, "left").selectExpr(
        "run_at",
        "IF(copies IS NULL AND was_null IS NULL, 1L, 0L) AS rows",
        "coalesce(copies, 1) * is_null - coalesce(coalesce(copies, 1) * was_null, held_nulls, 0) AS nulls",
    )
    return deltas_df.union(
        flagged_df.filter("timestamp_utc IS NULL").selectExpr("run_at", "1L", "is_null")
    )
