"""Upsert logic: update the measures of existing keys and insert rows for new keys.

Arrivals are deduplicated by merge key before being joined to the stored rows, so a key that is hot
on both sides cannot cause a join explosion. Updates use a left join, which can be broadcast or
salted; a full outer join would allow neither.

Each merged row records which arrivals supplied its attributes and its measures. Late or replayed
loads therefore produce the same keyed rows as a single load of all arrivals.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.frames import union_with_label, union_all
from wattshed.functions.months import in_months, month_key, filter_by_keys
from wattshed.functions.skew import salted_join
from wattshed.operators.staging import StagingTable
from wattshed.schemas import ARRIVAL_TYPE, AUDIT_COLUMNS, RawTable

# Number of independent ID sequences, so that no single task has to number all new rows.
ID_LANES = 16_384


def deduplicate_arrivals(
    arrivals_df: DataFrame, table: RawTable, order: Sequence[str]
) -> DataFrame:
    """Return one row per merge key, with attributes from ``first_arrival`` and measures and run from ``last_arrival``.

    The ``arrivals`` column counts the input rows per key. Null timestamps are handled separately by
    :func:`get_null_timestamp_arrivals`, so the result is partitioned by the key alone, as the merge joins require.
    """
    return _aggregate_arrivals(
        arrivals_df.filter("timestamp_utc IS NOT NULL"), table, order, table.merge_key
    )


def get_null_timestamp_arrivals(
    arrivals_df: DataFrame, table: RawTable, order: Sequence[str]
) -> DataFrame:
    """Return the arrivals with a null timestamp, in the output schema of :func:`deduplicate_arrivals`.

    These rows have no complete merge key, so they are not deduplicated.
    """
    return _aggregate_arrivals(
        arrivals_df.filter("timestamp_utc IS NULL"),
        table,
        order,
        [*table.merge_key, *order],
    )


def _aggregate_arrivals(
    arrivals_df: DataFrame, table: RawTable, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    def build_arrival_expr(struct_column: str) -> str:
        run_at, sequence_no, point_index, *_ = (
            *(f"{struct_column}.{name}" for name in order),
            0,
        )
        return f"CAST(struct({run_at}, {sequence_no}, {point_index}) AS {ARRIVAL_TYPE})"

    aggregated_df = arrivals_df.groupBy(*by).agg(
        F.expr("count(*) AS arrivals"),
        F.expr(f"min(struct({', '.join([*order, *table.attributes])})) AS oldest"),
        F.expr(f"max(struct({', '.join([*order, *table.measures])})) AS newest"),
    )
    return aggregated_df.selectExpr(
        *table.merge_key,
        "arrivals",
        *(f"oldest.{name}" for name in table.attributes),
        *(f"newest.{name}" for name in table.measures),
        "newest.run_at AS ingested_at",
        f"{build_arrival_expr('oldest')} AS first_arrival",
        f"{build_arrival_expr('newest')} AS last_arrival",
    )


def merge_rows(
    stored_df: DataFrame,
    deduplicated_df: DataFrame,
    table: RawTable,
    load_no: int,
    first_id: int,
    hot: Sequence[int] = (),
    null_timestamp_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert the output of :func:`deduplicate_arrivals` into ``stored_df`` and return all resulting rows.

    Inserted and updated rows are tagged with ``load_no``. New IDs start at ``first_id`` and depend only
    on the data, so they are deterministic across task retries. ``hot`` identifies the heavily skewed keys
    in ``stored_df``, and ``null_timestamp_df`` is the output of :func:`get_null_timestamp_arrivals`.
    """
    load = deduplicated_df.withColumn("load_no", F.lit(load_no))
    updated_df = _apply_updates(with_audit_columns(stored_df), load, table, hot)
    # Partial aggregation deduplicates hot keys before the shuffle.
    existing_keys_df = stored_df.select(*table.merge_key).distinct().hint("merge")
    inserts_df = load.join(existing_keys_df, table.merge_key, "left_anti")
    if null_timestamp_df is not None:
        inserts_df = inserts_df.unionByName(
            null_timestamp_df.withColumn("load_no", F.lit(load_no))
        )
    return updated_df.unionByName(_assign_record_ids(inserts_df, table, first_id))


def find_unchanged_months(
    stored_df: DataFrame, deduplicated_df: DataFrame, table: RawTable
) -> DataFrame:
    """Return each ``month`` whose deduplicated arrivals all match ``stored_df``, with the count of matched ``rows``.

    Merging those arrivals would only change ``load_no``. A merge updates all duplicates of a key
    identically, so comparing one of them is enough.
    """
    compared_columns = ["last_arrival", "ingested_at", *table.measures]
    existing_df = (
        with_audit_columns(stored_df)
        .filter("load_no IS NOT NULL")
        .groupBy(*table.merge_key)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*compared_columns, "first_arrival")).alias("held"),
        )
    )
    is_equal = " AND ".join(f"{name} <=> held.{name}" for name in compared_columns)
    is_unchanged = f"{is_equal} AND (first_arrival < held.first_arrival) IS NOT TRUE"
    return (
        deduplicated_df.join(existing_df.hint("merge"), table.merge_key, "left")
        .groupBy(month_key().alias("month"))
        .agg(
            F.sum("copies").alias("rows"),
            F.expr(f"bool_and({is_unchanged}) AS is_repeated"),
        )
        .filter("is_repeated")
        .drop("is_repeated")
    )


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add any missing audit columns as nulls. A raw table lacks them until its first merge."""
    missing_columns = [name for name in AUDIT_COLUMNS if name not in df.columns]
    return df.withColumns(
        {name: F.lit(None).cast(AUDIT_COLUMNS[name]) for name in missing_columns}
    )


def _apply_updates(
    stored_df: DataFrame, load: DataFrame, table: RawTable, hot: Sequence[int]
) -> DataFrame:
    """Return all stored rows with the updates from ``load`` applied.

    For rows seeded at table setup, any arrival overwrites the initial measures but never the attributes.
    """
    is_later = "new.last_arrival >= coalesce(last_arrival, new.last_arrival)"
    is_earlier = "new.first_arrival < first_arrival"
    update_conditions = {
        **dict.fromkeys([*table.measures, "ingested_at", "last_arrival"], is_later),
        **dict.fromkeys([*table.attributes, "first_arrival"], is_earlier),
        "load_no": f"{is_later} OR {is_earlier}",
    }
    updates_df = load.select(
        *table.merge_key, F.struct(*update_conditions).alias("new")
    )
    return salted_join(
        stored_df, updates_df, table.merge_key, hot, "record_id", "left"
    ).selectExpr(
        *(
            (
                f"IF({update_conditions[name]}, new.{name}, {name}) AS {name}"
                if name in update_conditions
                else name
            )
            for name in (*table.columns, *AUDIT_COLUMNS)
        )
    )


def _assign_record_ids(
    inserts_df: DataFrame, table: RawTable, first_id: int
) -> DataFrame:
    """Assign a unique ``record_id`` to each new row and select the table and audit columns."""
    unique_key = [*table.merge_key, "first_arrival"]
    bucketed_df = inserts_df.withColumn(
        "lane", F.pmod(F.xxhash64(*unique_key), F.lit(ID_LANES))
    )
    row_index = (
        F.row_number()
        .over(Window.partitionBy("lane").orderBy(*unique_key))
        .cast("long")
        - 1
    )
    record_id = row_index * ID_LANES + F.col("lane") + first_id
    return bucketed_df.withColumn("record_id", record_id).selectExpr(
        *table.columns, *AUDIT_COLUMNS
    )


def count_upserts_by_run(
    df: DataFrame, stage: StagingTable, stored_dfs: Mapping[RawTable, DataFrame]
) -> DataFrame:
    """Return upsert counts per run and target, as if the staged runs in ``df`` were merged sequentially.

    A key that is not yet stored counts as an insert in the first run that contains it. In every other
    run that contains it, a key counts as an update.
    """
    key_columns = ["target", *stage.shape.merge_key]
    flagged_df = df.withColumns(
        {"target": stage.target(), "is_accepted": stage.refusal().isNull()}
    )
    has_valid_key = "is_accepted AND timestamp_utc IS NOT NULL"
    totals_df = (
        flagged_df.groupBy("run_at", *key_columns, "is_accepted")
        .count()
        .groupBy("run_at", "target")
        .agg(
            F.expr("sum(count) AS rows_staged"),
            F.expr("sum(IF(is_accepted, 0, count)) AS rows_refused"),
            F.expr(
                "sum(IF(is_accepted AND timestamp_utc IS NULL, count, 0)) AS untimed_rows"
            ),
            F.expr(f"count_if({has_valid_key}) AS keys"),
            F.expr(f"sum(IF({has_valid_key}, count - 1, 0)) AS rows_superseded"),
        )
    )

    arrivals_df = flagged_df.filter(has_valid_key).select(*key_columns, "run_at")
    stored_df = union_with_label(
        "target", {table.target: stored_dfs[table] for table in stage.tables}
    )
    existing_df = filter_by_keys(
        partial(in_months, stored_df.select(*key_columns)),
        arrivals_df.drop("run_at").distinct(),
    )
    new_key_counts_df = (
        union_all([arrivals_df, existing_df])
        .groupBy(*key_columns)
        .agg(
            F.min("run_at").alias("run_at"),
            F.expr("bool_or(run_at IS NULL) AS is_stored"),
        )
        .filter("NOT is_stored")
        .groupBy("run_at", "target")
        .agg(F.expr("count(*) AS new_keys"))
    )
    return totals_df.join(new_key_counts_df, ["run_at", "target"], "left").selectExpr(
        "run_at",
        "target",
        "rows_staged",
        "rows_refused",
        "keys - coalesce(new_keys, 0) AS keys_updated",
        "untimed_rows + coalesce(new_keys, 0) AS rows_inserted",
        "rows_superseded",
    )
