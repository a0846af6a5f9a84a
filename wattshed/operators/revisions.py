"""Preview how merging staged grid rows would change reading history and the published hours.

``read_stored`` provides the rows of both raw grid tables, tagged with their table's ``category``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.energy import CRITICAL, TOTAL_LOAD, grid_status
from wattshed.functions.frames import union_all
from wattshed.functions.months import MonthReader, collect_months, filter_by_keys
from wattshed.functions.numbers import sum_readings
from wattshed.functions.skew import repartition_unless_skewed, hot_keys
from wattshed.operators.silver import validity_expr
from wattshed.operators.staging import ARRIVAL_ORDER, GRID_STAGE, READING_KEY
from wattshed.schemas import ENERGY_SUM_TYPE, GENERATION, HOUR_KEY, LOAD
from wattshed.session import settled

_IS_GENERATION = f"category = '{GENERATION.target}' AND {validity_expr(GENERATION)}"
_IS_LOAD = f"category = '{LOAD.target}' AND {validity_expr(LOAD)}"
_IS_TOTAL = f"filter_name = '{TOTAL_LOAD}'"


def value_history(read_stored: MonthReader, staged_df: DataFrame) -> DataFrame:
    """Return every version of each staged reading with its validity period (SCD Type 2).

    A key's stored value comes first, then the last value of each run. Both are deduplicated before
    the window, so each window partition has at most one row per run. The aggregation and the window
    share one shuffle of the incoming rows.
    """
    incoming_df = _filter_mergeable(staged_df)
    staged_values = incoming_df.selectExpr(
        *READING_KEY,
        "run_at AS valid_from",
        "value_mwh",
        "true AS is_staged",
        "arrival_id",
    )
    stored_values = (
        filter_by_keys(read_stored, incoming_df.select(*READING_KEY).distinct())
        .groupBy(*READING_KEY)
        .agg(
            F.expr(
                "max(struct(ingested_at AS valid_from, record_id, value_mwh)) AS newest"
            )
        )
        .selectExpr(
            *READING_KEY,
            "newest.valid_from",
            "newest.value_mwh",
            "false AS is_staged",
            "0L AS arrival_id",
        )
    )
    latest_per_run = (
        repartition_unless_skewed(
            stored_values.unionByName(staged_values),
            READING_KEY,
            hot_keys(incoming_df, READING_KEY),
        )
        .groupBy(*READING_KEY, "is_staged", "valid_from")
        .agg(F.expr("max_by(value_mwh, arrival_id) AS value_mwh"))
    )
    version_window = Window.partitionBy(*READING_KEY).orderBy("is_staged", "valid_from")
    is_first = F.lag("is_staged").over(version_window).isNull()
    is_changed = ~F.col("value_mwh").eqNullSafe(F.lag("value_mwh").over(version_window))
    versions = latest_per_run.withColumn("is_version", is_first | is_changed).filter(
        "is_version"
    )
    return versions.select(
        *READING_KEY,
        F.row_number().over(version_window).alias("version_no"),
        "value_mwh",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    )


def find_restated_hours(read_stored: MonthReader, staged_df: DataFrame) -> DataFrame:
    """Return the hours that merging all staged rows would add, remove or restate."""
    change_kind = F.expr("""CASE WHEN old <=> new THEN NULL
                WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                ELSE 'restated' END""")
    diff_df = _diff_hours_by_step(read_stored, staged_df, F.lit(1)).withColumn(
        "change_kind", change_kind
    )
    return diff_df.filter("change_kind IS NOT NULL").selectExpr(
        *HOUR_KEY,
        "change_kind",
        "old.generation AS old_generation_mwh",
        "new.generation AS new_generation_mwh",
        "old.load AS old_load_mwh",
        "new.load AS new_load_mwh",
        "old.status AS old_status",
        "new.status AS new_status",
    )


def critical_alerts(read_stored: MonthReader, staged_df: DataFrame) -> DataFrame:
    """Return one alert per run and hour whose status changes to or from Critical."""
    was_critical = F.col("old.status").eqNullSafe(CRITICAL)
    is_critical = F.col("new.status").eqNullSafe(CRITICAL)
    transitions = _diff_hours_by_step(read_stored, staged_df, F.col("run_at")).filter(
        was_critical != is_critical
    )
    return transitions.select(
        F.col("step").alias("run_at"),
        *HOUR_KEY,
        F.when(is_critical, "raised").otherwise("cleared").alias("alert_kind"),
        F.expr("new.generation - new.load AS delta_mwh"),
    )


def _filter_mergeable(staged_df: DataFrame) -> DataFrame:
    return GRID_STAGE.accepted(staged_df).filter("timestamp_utc IS NOT NULL")


def _diff_hours_by_step(
    read_stored: MonthReader, staged_df: DataFrame, step: Column
) -> DataFrame:
    """Return each hour's ``old`` and ``new`` state for every merge ``step`` that changes it.

    A state is a struct of generation, load and status, or null if the hour doesn't exist. Stored
    readings are summed once per hour as a baseline with a null step, and later steps add deltas.
    A maximum can't be updated from deltas, so each changed total load is represented by the span of
    steps over which it is valid.
    """
    incoming_df = _filter_mergeable(staged_df).withColumn("step", step)
    months = collect_months(incoming_df)
    deltas = settled(
        _compute_revision_deltas(
            filter_by_keys(
                read_stored, incoming_df.select(*READING_KEY).distinct(), months
            ),
            incoming_df,
        )
    )

    baseline_df = filter_by_keys(
        read_stored, deltas.select(*HOUR_KEY).distinct(), months
    )
    generation = baseline_df.filter(_IS_GENERATION).selectExpr(
        *HOUR_KEY, "value_mwh AS energy", "1L AS readings"
    )
    unchanged_loads = baseline_df.filter(f"{_IS_LOAD} AND {_IS_TOTAL}").join(
        deltas, READING_KEY, "left_anti"
    )
    step_totals = (
        union_all(
            [
                generation,
                unchanged_loads.selectExpr(*HOUR_KEY, "value_mwh AS steady_load"),
                deltas,
            ]
        )
        .groupBy(*HOUR_KEY, "step")
        .agg(
            F.sum("energy").alias("energy"),
            F.sum("readings").alias("readings"),
            F.max("steady_load").alias("steady_load"),
            F.flatten(F.collect_set("load_spans")).alias("load_spans"),
        )
    )

    hour_window = Window.partitionBy(*HOUR_KEY)
    step_window = hour_window.orderBy(F.asc_nulls_first("step"))
    running_totals = step_totals.select(
        *HOUR_KEY,
        "step",
        F.when(
            F.sum("readings").over(step_window) > 0, F.sum("energy").over(step_window)
        )
        .cast(ENERGY_SUM_TYPE)
        .alias("generation"),
        F.max("steady_load").over(step_window).alias("steady_load"),
        F.flatten(F.collect_list("load_spans").over(hour_window)).alias("load_spans"),
    )
    span_covers_step = (
        "(span.start IS NULL OR span.start <= step) AND (span.end <= step) IS NOT TRUE"
    )
    changed_load = F.expr(
        f"array_max(filter(load_spans, span -> {span_covers_step}).load)"
    )
    totals_with_load = running_totals.withColumn(
        "load", F.greatest("steady_load", changed_load)
    )
    status = grid_status("generation - load").alias("status")
    state = F.when(
        F.col("generation").isNotNull(), F.struct("generation", "load", status)
    )
    diff_df = totals_with_load.select(*HOUR_KEY, "step", state.alias("new")).withColumn(
        "old", F.lag("new").over(step_window)
    )
    return diff_df.filter("step IS NOT NULL")


def _compute_revision_deltas(
    matched_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute the delta that each revision of a key applies to its hour, excluding no-ops.

    Generation revisions yield deltas for ``energy`` and the count of valid ``readings``; total load
    revisions yield ``load_spans``. An update applies to every stored duplicate of the key, and each
    duplicate keeps its own region and filter name.
    """
    stored_totals = matched_df.groupBy(*READING_KEY, "region").agg(
        F.expr("count(*) AS copies"),
        F.expr(f"count_if({_IS_TOTAL}) > 0 AS has_total"),
        F.expr(f"count_if({_IS_GENERATION}) AS held_readings"),
        sum_readings(_IS_GENERATION).alias("held_energy"),
        F.expr(f"max(IF({_IS_LOAD} AND {_IS_TOTAL}, value_mwh, NULL)) AS held_load"),
    )

    def energy_expr(column: str) -> str:
        return f"CAST(coalesce({column}, 0) * coalesce(copies, 1) AS {ENERGY_SUM_TYPE.simpleString()})"

    def count_expr(column: str) -> str:
        return f"IF({column} IS NULL, 0, coalesce(copies, 1))"

    is_total = f"category = '{LOAD.target}' AND coalesce(has_total, oldest.is_total)"
    revision_span = "named_struct('start', step, 'end', next_step, 'load', load)"
    stored_span = "named_struct('start', NULL, 'end', step, 'load', IF(is_first, held_load, NULL))"
    is_unchanged = "is_first AND next_step IS NULL AND load <=> held_load"
    deltas = (
        _find_revisions(incoming_df)
        .join(stored_totals, READING_KEY, "left")
        .selectExpr(
            *READING_KEY,
            "step",
            "IF(copies IS NULL, oldest.region, region) AS region",
            f"{energy_expr('generation')} - IF(is_first, coalesce(held_energy, 0), {energy_expr('earlier')}) AS energy",
            f"{count_expr('generation')} - IF(is_first, coalesce(held_readings, 0), {count_expr('earlier')}) AS readings",
            f"IF({is_total} AND NOT ({is_unchanged}), array({stored_span}, {revision_span}), NULL) AS load_spans",
        )
    )
    return deltas.filter("energy != 0 OR readings != 0 OR load_spans IS NOT NULL")


def _find_revisions(incoming_df: DataFrame) -> DataFrame:
    """Return the steps at which a key first appears or changes value.

    Valid values are returned in the ``generation`` or ``load`` column.
    """
    step_window = Window.partitionBy(*READING_KEY).orderBy("step")
    projected_df = incoming_df.selectExpr(
        *READING_KEY,
        *ARRIVAL_ORDER,
        "step",
        "region",
        "value_mwh",
        f"{_IS_TOTAL} AS is_total",
    )
    partitioned_df = repartition_unless_skewed(
        projected_df, READING_KEY, hot_keys(incoming_df, READING_KEY)
    )
    latest_per_step = partitioned_df.groupBy(*READING_KEY, "step").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "region", "is_total")).alias("oldest"),
        F.max(F.struct(*ARRIVAL_ORDER, "value_mwh"))["value_mwh"].alias("value_mwh"),
    )
    flagged_df = latest_per_step.withColumns(
        {
            "oldest": F.first("oldest").over(step_window),
            "is_first": F.row_number().over(step_window) == 1,
            "is_repeat": F.col("value_mwh").eqNullSafe(
                F.lag("value_mwh").over(step_window)
            ),
            "generation": F.expr(f"IF({_IS_GENERATION}, value_mwh, NULL)"),
            "load": F.expr(f"IF({_IS_LOAD}, value_mwh, NULL)"),
        }
    )
    lag_lead_cols = {
        "earlier": F.lag("generation").over(step_window),
        "next_step": F.lead("step").over(step_window),
    }
    return flagged_df.filter("is_first OR NOT is_repeat").withColumns(lag_lead_cols)
