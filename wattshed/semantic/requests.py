"""Answer a batch of analyst requests in one job.

Joining requests to hourly rows by region would pair every request with its region's entire history.
Instead, the rows are pre-aggregated into daily and monthly rollup cells, and each request's range is
covered by as few cells as possible: whole months in the middle, days and hours at the boundaries. A
request then needs at most five equi-join lookups, however long its range is. The hourly data is read
once, filtered to the requested region buckets, and kept at hourly grain only for partially covered days.

All joins are sort-merge. Requests compress so well in Parquet that Spark would otherwise estimate
millions of them, and their lookups, as small enough to collect and broadcast.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import period_start
from wattshed.functions.numbers import safe_divide, snap_to_zero
from wattshed.functions.skew import hot_keys, salted_join
from wattshed.semantic.model import AGGREGATES, ENERGY_MODEL, SemanticModel
from wattshed.session import run_concurrently

OK = "ok"

# The columns that determine which hourly rows a request selects.
SELECTION_COLUMNS = ("region", "grid_status", "range_start", "range_end")

# Regions are pruned by hash bucket, which keeps the filter small however many are requested.
_NUM_REGION_BUCKETS = 16_384
_REGION_BUCKET_EXPR = f"pmod(hash(region), {_NUM_REGION_BUCKETS})"

_CELL_JOIN_KEY = ["region", "level", "parent"]
# Each lookup matches about a hundred cells, so a join key with this many lookups is worth salting.
_HOT_LOOKUPS = 10_000

# The partial aggregates a cell can store for a fact, and the function that merges each across cells.
_ROLLUP_FUNCTIONS = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}

# A (statistic, fact) pair that identifies one partial aggregate.
AggregateSpec = tuple[str, str]


@dataclass(frozen=True)
class _RollupLevel:
    """A rollup grain whose cells are keyed by the next coarser period. The coarsest level has no parent."""

    name: str
    parent: str | None


_HOURS = _RollupLevel("hour", "day")
_DAYS = _RollupLevel("day", "month")
_MONTHS = _RollupLevel("month", None)
_NO_PARENT = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def answer_requests(
    requests_df: DataFrame, hours: DataFrame, model: SemanticModel = ENERGY_MODEL
) -> DataFrame:
    """Return the requests with an ``outcome`` and, where that is ``ok``, ``hour_count`` and ``answer``.

    Invalid requests are marked ``unknown_measure`` or ``bad_aggregate`` and don't affect the
    others. Measure and aggregate names are case-insensitive.
    """
    model.validate(hours)
    checked_df = requests_df.withColumns(
        {
            "_measure": F.translate("measure_name", ascii_uppercase, ascii_lowercase),
            "_aggregate": F.translate("agg_name", ascii_uppercase, ascii_lowercase),
            "selection": F.struct(*SELECTION_COLUMNS),
        }
    ).withColumn("outcome", _validation_outcome(model))
    is_ok = F.col("outcome") == OK
    valid_df = checked_df.filter(is_ok)

    # Aggregate only the requested measures and region buckets. Both collected lists are bounded in size.
    lookups_df = _build_cell_lookups(valid_df.select("selection").distinct())
    request_summary_df = valid_df.selectExpr(
        "collect_set(struct(_measure, _aggregate))",
        f"collect_set({_REGION_BUCKET_EXPR})",
    )
    find_hot_keys = partial(hot_keys, lookups_df, _CELL_JOIN_KEY, _HOT_LOOKUPS)
    (measure_agg_pairs, region_buckets), hot_join_keys = run_concurrently(
        requests_df.sparkSession, request_summary_df.first, find_hot_keys
    )
    requested_aggs = sorted(measure_agg_pairs)
    hours = hours.filter(_in_region_buckets(region_buckets))
    agg_specs = sorted(
        {
            spec
            for pair in requested_aggs
            for spec in _get_required_aggregates(model, *pair)
        }
    )
    answer = F.coalesce(
        *(_compute_answer(model, *pair) for pair in requested_aggs),
        F.lit(None).cast("double"),
    )

    # Adding region to the join key forces a separate shuffle of the totals. Without it, Spark could
    # not split the skewed partition when many requests share one selection.
    totals_df = _aggregate_selections(
        lookups_df, hot_join_keys, hours, agg_specs
    ).select("selection.region", "*")
    answers_df = checked_df.join(
        totals_df.hint("merge"), ["region", "selection"], "left"
    ).select(
        *requests_df.columns,
        "outcome",
        F.when(is_ok, F.coalesce("hour_count", F.lit(0))).alias("hour_count"),
        F.when(is_ok, answer).alias("answer"),
    )
    return answers_df.withColumn("answer", snap_to_zero(F.col("answer")))


def _in_region_buckets(buckets: Iterable[int]) -> Column:
    """Check whether ``region`` hashes to one of ``buckets``, using a bitmap to keep the plan size constant."""
    words = [0] * (_NUM_REGION_BUCKETS // 32)
    for bucket in buckets:
        words[bucket // 32] |= 1 << bucket % 32
    bitmap = f"array({', '.join(f'{word}L' for word in words)})"
    return F.expr(
        f"(shiftleft(1L, {_REGION_BUCKET_EXPR} % 32) & {bitmap}[{_REGION_BUCKET_EXPR} div 32]) != 0"
    )


def _validation_outcome(model: SemanticModel) -> Column:
    measure = F.col("_measure")
    aggregate = F.col("_aggregate")
    is_fact = measure.isin(*model.facts)
    is_metric = measure.isin(*model.metrics)
    is_valid = (is_fact & aggregate.isin(*AGGREGATES)) | (
        is_metric & aggregate.isNull()
    )
    return (
        F.when(is_valid, OK)
        .when(is_fact | is_metric, "bad_aggregate")
        .otherwise("unknown_measure")
    )


def _get_required_aggregates(
    model: SemanticModel, measure: str, aggregate: str | None
) -> list[AggregateSpec]:
    if aggregate is None:
        return [("sum", fact) for fact in model.metrics[measure].facts]
    return (
        [("sum", measure), ("count", measure)]
        if aggregate == "avg"
        else [(aggregate, measure)]
    )


def _compute_answer(
    model: SemanticModel, measure: str, aggregate: str | None
) -> Column:
    """Compute the answer from a selection's aggregates; null for requests with another measure or aggregate."""
    agg_cols = [
        F.expr(f"{statistic}_{fact}")
        for statistic, fact in _get_required_aggregates(model, measure, aggregate)
    ]
    matches_request = f"_measure = '{measure}'"
    if aggregate is None:
        value = model.metrics[measure].formula(*agg_cols)
    else:
        value = safe_divide(*agg_cols) if aggregate == "avg" else agg_cols[0]
        matches_request += f" AND _aggregate = '{aggregate}'"
    return F.when(F.expr(matches_request), value.cast("double"))


def _aggregate_selections(
    lookups_df: DataFrame,
    hot: Sequence[int],
    hours: DataFrame,
    agg_specs: Sequence[AggregateSpec],
) -> DataFrame:
    """Compute the hour count and the given aggregates for each non-empty selection. Sums stay exact."""
    partial_agg_sql = ["count(*) AS hour_count"]
    rollup_agg_sql = ["sum(hour_count) AS hour_count"]
    for statistic, fact in agg_specs:
        value = fact if statistic == "sum" else f"CAST({fact} AS DOUBLE)"
        partial_agg_sql.append(f"{statistic}({value}) AS {statistic}_{fact}")
        rollup_agg_sql.append(
            f"{_ROLLUP_FUNCTIONS[statistic]}({statistic}_{fact}) AS {statistic}_{fact}"
        )
    rollup_aggs = [F.expr(sql) for sql in rollup_agg_sql]

    partial_days_df = (
        lookups_df.filter(F.col("level") == _HOURS.name)
        .groupBy("region", period_start("month", "parent").alias("month"))
        .agg(F.expr("bit_or(shiftleft(1L, day(parent))) AS cut_days"))
    )
    hour_key = F.expr(
        "IF(bit_get(cut_days, day(day)) = 1, timestamp_utc, NULL) AS hour"
    )
    # No cell spans two months, so both aggregations reuse this join's partitioning without another shuffle.
    base_cells_df = (
        hours.withColumns({"month": period_start("month"), "day": period_start("day")})
        .join(partial_days_df.hint("merge"), ["region", "month"], "left")
        .groupBy("region", "month", "grid_status", "day", hour_key)
        .agg(*map(F.expr, partial_agg_sql))
    )
    start_by_level = {
        _HOURS: F.col("hour"),
        _DAYS: F.col("day"),
        _MONTHS: F.col("month"),
    }
    cells_df = (
        base_cells_df.select(
            "*", F.inline(F.array(*starmap(_build_cell, start_by_level.items())))
        )
        .filter("start IS NOT NULL")
        .groupBy(
            "region", "month", "grid_status", "level", "parent", "start", "last_instant"
        )
        .agg(*rollup_aggs)
    )

    requested_status = F.col("selection.grid_status")
    return (
        salted_join(
            lookups_df.hint("merge"), cells_df, _CELL_JOIN_KEY, hot, "selection"
        )
        .filter(_range_covers(F.col("start"), F.col("last_instant")))
        .filter(requested_status.isNull() | (requested_status == F.col("grid_status")))
        .groupBy("selection")
        .agg(*rollup_aggs)
    )


def _build_cell(level: _RollupLevel, start: Column) -> Column:
    parent = period_start(level.parent, start) if level.parent else F.expr(_NO_PARENT)
    last_instant = start if level is _HOURS else _last_instant(level.name, start)
    return F.struct(
        F.lit(level.name).alias("level"),
        parent.alias("parent"),
        start.alias("start"),
        last_instant.alias("last_instant"),
    )


def _build_cell_lookups(selections_df: DataFrame) -> DataFrame:
    """Build each selection's lookup keys: one for monthly cells, and one per partially covered day or month."""

    def build_lookup_key(level: _RollupLevel, parent: Column) -> Column:
        return F.struct(F.lit(level.name).alias("level"), parent.alias("parent"))

    lookup_keys = [build_lookup_key(_MONTHS, F.expr(_NO_PARENT))]
    for level in (_HOURS, _DAYS):
        for bound in ("selection.range_start", "selection.range_end"):
            parent = period_start(level.parent, bound)
            is_partial = parent.isNotNull() & ~_range_covers(
                parent, _last_instant(level.parent, parent)
            )
            lookup_keys.append(F.when(is_partial, build_lookup_key(level, parent)))
    distinct_keys = F.array_distinct(F.array_compact(F.array(*lookup_keys)))
    return selections_df.select(
        "selection", "selection.region", F.inline(distinct_keys)
    )


def _last_instant(grain: str, start: Column) -> Column:
    return start + F.expr(f"INTERVAL 1 {grain}") - F.expr("INTERVAL 1 MICROSECOND")


def _range_covers(first: Column, last: Column) -> Column:
    """Check whether the selection's range fully contains the interval from ``first`` to ``last``, inclusive."""
    start = F.col("selection.range_start")
    end = F.col("selection.range_end")
    return (start.isNull() | (start <= first)) & (end.isNull() | (last < end))
