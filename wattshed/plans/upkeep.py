"""Lake monitoring and maintenance jobs, and the end-to-end pipeline cycle."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import timestamp_literal
from wattshed.functions.frames import union_with_label
from wattshed.functions.nearby import split_by_prefilter
from wattshed.operators.staging import StagingTable
from wattshed.plans.delivery import append_if_absent
from wattshed.plans.ingest import Responses, ingest_all
from wattshed.plans.merge import HOT_KEYS, MergeCounts, merge_notes
from wattshed.plans.refresh import refresh_layers
from wattshed.quality import trend
from wattshed.quality.keys import find_superseded_rows, find_duplicate_key_candidates
from wattshed.quality.metrics import compute_raw_table_metrics
from wattshed.schemas import RAW_TABLE_NAMES, RAW_TABLES, RawTable
from wattshed.session import cached, run_concurrently
from wattshed.sources.chunks import BACKFILL_START
from wattshed.storage.lake import Lake


def run_cycle(
    lake: Lake,
    responses: Responses,
    measured_at: datetime,
    cutoff: datetime = BACKFILL_START,
) -> list[MergeCounts]:
    """Ingest newly landed responses, record raw table quality metrics, and refresh silver and gold."""
    merge_counts = ingest_all(lake, responses, cutoff)
    run_concurrently(
        lake.spark,
        partial(refresh_layers, lake),
        partial(record_quality, lake, measured_at),
    )
    return merge_counts


def record_quality(lake: Lake, measured_at: datetime) -> DataFrame:
    """Append the six raw table quality metrics to ``quality_history`` and return the stored rows.

    Idempotent: metrics are not recomputed if ``measured_at`` is already in the history.
    """
    history = lake.table("quality_history")
    is_current_measurement = F.col("measured_at") == timestamp_literal(measured_at)
    if not history.exists or history.read().filter(is_current_measurement).isEmpty():
        raw_dfs = {table: lake.read(table.name) for table in RAW_TABLES}
        history.append(compute_raw_table_metrics(raw_dfs, measured_at))
    return history.read().filter(is_current_measurement)


def record_quality_by_run(
    lake: Lake, staged_dfs: Mapping[StagingTable, DataFrame], measured_at: datetime
) -> None:
    """Append the current metrics and the projected metrics after each staged run to ``quality_by_run``."""
    raw_readers = {table: partial(lake.read, table.name) for table in RAW_TABLES}
    append_if_absent(
        lake.table("quality_by_run"),
        trend.compute_metrics_by_run(raw_readers, staged_dfs, measured_at),
    )


def deduplicate_raw(lake: Lake) -> DataFrame:
    """Deduplicate the raw tables, keeping the latest row per merge key, and return the removed rows.

    Duplicates are first archived in full in the lake's removed-rows log, and their IDs are not reused.
    The next refresh fully rebuilds silver and gold.
    """

    def deduplicate_table(table: RawTable) -> DataFrame:
        target = lake.table(table.name)
        archive = lake.removed(table.name)
        notes = merge_notes(target, table)
        with cached(
            find_duplicate_key_candidates(target.read(), table)
        ) as candidate_keys:
            candidates_df, unchanged_df = split_by_prefilter(
                target.read(), candidate_keys
            )
            removed = archive.write(
                find_superseded_rows(candidates_df, table, notes[HOT_KEYS])
            )
            archive.append(removed)
            deduped = target.write(
                candidates_df.join(removed.rows, "record_id", "left_anti"),
                carried=unchanged_df,
            )
        target.replace(deduped, {**notes, HOT_KEYS: []})
        return removed.rows

    removed_dfs = run_concurrently(
        lake.spark, *(partial(deduplicate_table, table) for table in RAW_TABLES)
    )
    return union_with_label(
        "table_name", dict(zip(RAW_TABLE_NAMES, removed_dfs, strict=True))
    )


def compact_logs(lake: Lake) -> None:
    """Compact each log table into a single directory, since every append adds a small one."""
    for table in lake.tables():
        if not table.by_month and len(table.folders) > 1:
            table.replace(table.read(), table.notes)
