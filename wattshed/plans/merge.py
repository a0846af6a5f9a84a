"""Merge staged rows into the stored raw tables.

A merge rewrites the month partitions that have changes, but shuffles only the stored rows that pass
a prefilter on its keys. If every run includes a few corrections for old months, defer them with
:func:`defer_late_rows` and apply them in bulk with :func:`merge_deferred_rows`.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.frames import union_all
from wattshed.functions.months import in_months, is_in_months, month_key, collect_months
from wattshed.functions.nearby import prefilter_by_keys, split_by_prefilter
from wattshed.functions.skew import hot_keys
from wattshed.operators import revisions, upsert
from wattshed.operators.staging import (
    StagingTable,
    union_by_category,
    find_key_conflicts,
)
from wattshed.plans.delivery import NEW_LOAD, AtomicLoad, append_if_absent
from wattshed.schemas import AUDIT_COLUMNS, GRID_TABLES, RawTable
from wattshed.session import cached, run_concurrently, get_shuffle_partitions
from wattshed.storage.lake import Lake
from wattshed.storage.table import CommitMetadata, Table, UncommittedWrite

log = logging.getLogger(__name__)

# Commit metadata keys of a raw table: each month's last ``load_no``, the latest run, the next ID, and the hot keys.
_LOADS = "month_loads"
_LAST_RUN = "last_run_at"
_NEXT_ID = "next_record_id"
HOT_KEYS = "hot_keys"

# Approximate maximum number of keys per task. Larger loads are written directly by the merge tasks.
KEYS_PER_TASK = 250_000


class RepeatedKeyError(ValueError):
    """Raised when a strict merge finds a duplicate merge key within a run."""


@dataclass(frozen=True)
class MergeCounts:
    """Row counts from merging one load into one raw table."""

    table_name: str
    rows_fetched: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0


def store_stage(lake: Lake, stage: StagingTable, rows: DataFrame) -> None:
    """Overwrite the staging table with the accepted rows and append the rest to the rejected-rows table."""
    run_concurrently(
        lake.spark,
        lambda: lake.table(stage.name).replace(stage.accepted(rows), rebalance=False),
        lambda: append_if_absent(lake.refused(stage.name), stage.refused(rows)),
    )


def merge_staged(
    lake: Lake,
    stage: StagingTable,
    rows: DataFrame,
    delivery: AtomicLoad = NEW_LOAD,
    strict: bool = False,
) -> list[MergeCounts]:
    """Upsert the accepted rows into their raw tables and append the rest to the rejected-rows table.

    Each raw table is committed independently, and tables with no incoming rows are left untouched. For
    duplicate keys the last arrival wins, regardless of the order in which loads are merged. With
    ``strict``, a duplicate key within a run raises :class:`RepeatedKeyError` before
    anything is written.
    """
    stage.check_schema(rows)
    if strict and (conflict := find_key_conflicts(stage.accepted(rows), stage).first()):
        raise RepeatedKeyError(
            f"a merge key is repeated within a run: {conflict.asDict()}"
        )

    def write_rejected_rows() -> None:
        rejected_df = stage.refused(rows)
        if rejected_count := rejected_df.count():
            log.warning("%s: %d rows refused", stage.name, rejected_count)
            append_if_absent(lake.refused(stage.name), rejected_df)

    merge_tasks = [
        partial(merge_into, lake, table, stage, rows, delivery)
        for table in stage.tables
    ]
    *counts, _ = run_concurrently(lake.spark, *merge_tasks, write_rejected_rows)
    return counts


def merge_into(
    lake: Lake,
    table: RawTable,
    stage: StagingTable,
    rows: DataFrame,
    delivery: AtomicLoad = NEW_LOAD,
) -> MergeCounts:
    """Atomically merge the accepted rows that target the given raw table."""
    stored = lake.table(table.name)
    if delivery.is_in(stored):
        return MergeCounts(table.name)

    arrivals_df = stage.accepted(rows).filter(stage.target() == table.target)
    null_timestamp_df = upsert.get_null_timestamp_arrivals(
        arrivals_df, table, stage.order
    )
    source_df = upsert.deduplicate_arrivals(arrivals_df, table, stage.order)
    if arrivals_df.count() > KEYS_PER_TASK:
        # Pin the partition count. If caching coalesced the partitions, each join would need another shuffle.
        source_df = source_df.repartition(
            get_shuffle_partitions(source_df.sparkSession), *table.merge_key
        )
    with cached(source_df) as deduplicated_df:
        month_stats_df = (
            union_all([deduplicated_df, null_timestamp_df])
            .groupBy(month_key().alias("month"))
            .agg(
                F.expr("count(*) AS keys"),
                F.expr("sum(arrivals) AS arrivals"),
                F.expr("coalesce(CAST(max(ingested_at) AS STRING), '') AS last_run"),
            )
        )
        month_stats, metadata = run_concurrently(
            lake.spark, month_stats_df.collect, partial(merge_notes, stored, table)
        )
        if not month_stats:
            return MergeCounts(table.name)
        load_no = get_last_load_no(stored) + 1
        first_id = metadata[_NEXT_ID]
        last_run = max(row.last_run for row in month_stats)
        last_merged_run = metadata.get(_LAST_RUN, "")
        # Checking for unchanged months is only worthwhile if the load contains no newer run.
        unchanged_counts = (
            _collect_unchanged_months(stored, table, deduplicated_df)
            if last_run <= last_merged_run
            else {}
        )
        changed_months = [
            row.month for row in month_stats if row.month not in unchanged_counts
        ]
        changes_df = deduplicated_df.filter(~is_in_months(unchanged_counts))
        candidates_df, untouched_df = split_by_prefilter(
            stored.read(changed_months), changes_df.select(*table.merge_key)
        )
        merged_df = upsert.merge_rows(
            candidates_df,
            changes_df,
            table,
            load_no,
            first_id,
            metadata[HOT_KEYS],
            null_timestamp_df,
        )
        num_keys = sum(row.keys for row in month_stats if row.month in changed_months)
        pending_write = _write_merged(
            stored,
            merged_df,
            upsert.with_audit_columns(untouched_df),
            num_keys,
            metadata[HOT_KEYS],
        )

    is_new = F.col("record_id") >= first_id
    upserted_df = pending_write.rows.filter(F.col("load_no") == load_no)
    inserted, updated, last_id = upserted_df.agg(
        F.count_if(is_new), F.count_if(~is_new), F.max("record_id")
    ).first()
    month_loads = metadata.get(_LOADS, {}) | dict.fromkeys(
        map(str, changed_months), load_no
    )
    progress = {
        _LOADS: month_loads,
        _LAST_RUN: max(last_run, last_merged_run),
        _NEXT_ID: last_id + 1 if inserted else first_id,
    }
    stored.replace_months(
        pending_write, changed_months, {**metadata, **progress, **delivery.marks}
    )

    counts = MergeCounts(
        table.name,
        sum(row.arrivals for row in month_stats),
        inserted,
        updated + sum(unchanged_counts.values()),
    )
    log.info("%s", counts)
    return counts


def _write_merged(
    stored: Table,
    merged_df: DataFrame,
    untouched_df: DataFrame,
    num_keys: int,
    hot: Collection[int],
) -> UncommittedWrite:
    """Write the merge result, rebalancing only small or skewed loads. The joins already spread large ones evenly."""
    if hot or num_keys <= KEYS_PER_TASK:
        return stored.write(merged_df, carried=untouched_df)
    num_partitions = max(
        num_keys // KEYS_PER_TASK + 1, stored.spark.sparkContext.defaultParallelism
    )
    return stored.write(
        merged_df.coalesce(num_partitions), rebalance=False, carried=untouched_df
    )


def _collect_unchanged_months(
    stored: Table, table: RawTable, deduplicated_df: DataFrame
) -> dict[int, int]:
    """Return the matched row count for each month that the load would leave unchanged."""
    months = [
        month
        for month in collect_months(deduplicated_df)
        if str(month) in stored.notes.get(_LOADS, {})
    ]
    if not months:
        return {}
    candidates_df = prefilter_by_keys(
        stored.read(months), deduplicated_df.select(*table.merge_key)
    )
    return dict(
        upsert.find_unchanged_months(candidates_df, deduplicated_df, table).collect()
    )


def defer_late_rows(
    lake: Lake, stage: StagingTable, rows: DataFrame, max_age: timedelta | None
) -> DataFrame:
    """Save rows timestamped more than ``max_age`` before their run for a later merge, and return the rest."""
    if max_age is None:
        return rows
    is_late = (F.col("timestamp_utc") < F.col("run_at") - max_age).eqNullSafe(True)
    lake.held(stage.name).append(rows.filter(is_late))
    return rows.filter(~is_late)


def merge_deferred_rows(lake: Lake, stage: StagingTable) -> list[MergeCounts]:
    """Merge the deferred rows month by month. The tables end up as if no rows had been deferred.

    Every deferred row has a merge key, so deferring or merging it again after a failure is safe.
    """
    deferred_table = lake.held(stage.name)
    if not deferred_table.exists:
        return []
    df = deferred_table.read()
    counts = [
        count
        for month in collect_months(df)
        for count in merge_staged(lake, stage, in_months(df, [month]))
    ]
    deferred_table.replace(df.limit(0))
    return counts


def merge_notes(stored: Table, table: RawTable) -> CommitMetadata:
    """Return a raw table's commit metadata, including its next record ID and hot keys.

    Only the first merge has to scan the table for these, because merges keep the ID up to date and
    never insert duplicate keys.
    """
    if _NEXT_ID in stored.notes:
        return stored.notes
    df = stored.read()
    max_id_row, hot = run_concurrently(
        stored.spark,
        df.agg(F.max("record_id")).first,
        partial(hot_keys, df, table.merge_key),
    )
    return {**stored.notes, _NEXT_ID: (max_id_row[0] or 0) + 1, HOT_KEYS: hot}


def get_last_load_no(stored: Table) -> int:
    """Return the ``load_no`` of the table's latest merge, or 0 if there has been none."""
    return max(stored.notes.get(_LOADS, {}).values(), default=0)


def preview_merge(lake: Lake, staged_df: DataFrame) -> None:
    """Overwrite ``merge_preview`` with the hours that merging the staged grid rows would change."""
    lake.table("merge_preview").replace(
        revisions.find_restated_hours(partial(stored_grid_rows, lake), staged_df)
    )


def record_value_history(lake: Lake, staged_df: DataFrame) -> None:
    """Overwrite ``value_history`` with all versions of the staged grid readings, before they are merged."""
    history_df = revisions.value_history(partial(stored_grid_rows, lake), staged_df)
    lake.table("value_history").replace(history_df, rebalance=False)


def stored_grid_rows(lake: Lake, months: Collection[int] | None = None) -> DataFrame:
    """Return the rows of both raw grid tables, labeled with their table's ``category``."""
    return union_by_category(
        {table: lake.read(table.name, months) for table in GRID_TABLES}
    )


def merged_grid_rows(lake: Lake) -> DataFrame:
    """Return :func:`get_rows_merged_since` for both raw grid tables, labeled with their ``category``."""
    return union_by_category(
        {table: get_rows_merged_since(lake.table(table.name)) for table in GRID_TABLES}
    )


def get_rows_merged_since(stored: Table, after_load: int = 0) -> DataFrame:
    """Return the rows upserted after ``after_load``. ``is_new`` is false only for rows seeded at table setup."""
    months = [
        int(month)
        for month, load_no in stored.notes.get(_LOADS, {}).items()
        if load_no > after_load
    ]
    upserted_df = upsert.with_audit_columns(stored.read(months)).filter(
        F.col("load_no") > after_load
    )
    return upserted_df.withColumn("is_new", F.col("first_arrival").isNotNull()).drop(
        *AUDIT_COLUMNS
    )
