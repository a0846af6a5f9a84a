"""Answer free-text questions through the semantic model, rejecting unsupported ones instead of guessing.

Questions that parse identically are deduplicated. Each expands to one request per period or status in
its breakdown, and all requests run in one job. As in the ``requests`` module, all joins are sort-merge.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import period_start
from wattshed.functions.energy import GRID_STATUSES, wind_mwh
from wattshed.functions.skew import salted_lookup_join
from wattshed.semantic.model import ENERGY_MODEL, GRAINS
from wattshed.semantic.periods import grain_interval
from wattshed.semantic.requests import OK, answer_requests
from wattshed.semantic.wording import HOUR_COUNT, PARSED_COLUMNS, parse_questions
from wattshed.session import settled


def answer_questions(questions_df: DataFrame, hours: DataFrame) -> DataFrame:
    """Answer each ``question`` for its ``region`` as of ``asked_at``, and include the parsed fields.

    ``outcome`` is ``ok``, ``not_understood``, ``unknown_measure``, ``bad_aggregate`` or
    ``unknown_region``. A trend, "per month" or "by status" returns one row per ``period_start`` or
    ``grid_status``. "Which month had the highest ..." returns the top-ranked row, the earliest on a tie.
    """
    is_parsed = F.col("unread_words").isNull()
    parsed_df = settled(
        parse_questions(questions_df).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    parsed_df = parsed_df.withColumn(
        "reading", F.when(is_parsed, F.struct("region", *PARSED_COLUMNS))
    )
    answers_df = _answer_parsed_questions(
        parsed_df.filter(is_parsed).select("reading").distinct(), hours
    )
    return salted_lookup_join(
        parsed_df.hint("merge"), answers_df, ["reading"], spread_by="row_no", how="left"
    ).selectExpr(
        *(f"`{name}`" for name in questions_df.columns),
        "coalesce(part.outcome, 'not_understood') AS outcome",
        "unread_words",
        *(name for name in PARSED_COLUMNS if name != "grid_status"),
        *(
            f"part.{name}"
            for name in ("grid_status", "period_start", HOUR_COUNT, "answer")
        ),
    )


def _derived_facts() -> dict[str, Column]:
    """Return the extra facts available to questions: total wind generation and indicators for counting hours."""
    status_indicators = {
        f"hours_{name.lower()}": (F.col("grid_status") == name).cast("int")
        for name in GRID_STATUSES
    }
    return {"wind_mwh": wind_mwh(), "hours": F.lit(1), **status_indicators}


def _answer_parsed_questions(parsed_df: DataFrame, hours: DataFrame) -> DataFrame:
    """Return one row per result (``part``) of each parsed question (``reading``); rankings keep only the top one."""
    derived_facts = _derived_facts()
    model = replace(ENERGY_MODEL, facts=(*ENERGY_MODEL.facts, *derived_facts))
    # Count a status over all hours instead of filtering by it, to distinguish a zero count from no data.
    is_hour_count = F.col("measure_name") == HOUR_COUNT
    indicator_name = F.concat_ws("_", F.lit("hours"), F.lower("grid_status"))
    request_cols = {
        "part_status": F.col("grid_status"),
        "measure_name": F.when(is_hour_count, indicator_name).otherwise(
            F.col("measure_name")
        ),
        "grid_status": F.when(~is_hour_count, F.col("grid_status")),
    }
    requests_df = settled(
        _expand_to_requests(parsed_df, hours).withColumns(request_cols)
    )
    answers_df = answer_requests(
        requests_df, hours.withColumns(derived_facts), model
    ).withColumn(
        "outcome",
        F.expr(
            f"IF(outcome = '{OK}' AND first_hour IS NULL, 'unknown_region', outcome)"
        ),
    )

    keep_all_results = f"ranking IS NULL AND outcome = '{OK}'"
    is_rankable = f"answer IS NOT NULL AND NOT (reading.measure_name = '{HOUR_COUNT}' AND ranking = 'max' AND answer = 0)"
    period_expr = (
        f"IF({keep_all_results} OR {is_rankable}, period_start, NULL) AS period_start"
    )
    status_expr = (
        f"IF(outcome = '{OK}', part_status, reading.grid_status) AS grid_status"
    )
    result_expr = f"struct(outcome, {status_expr}, {period_expr}, {HOUR_COUNT}, answer)"
    sort_key = "struct(answer IS NULL, IF(ranking = 'max', -answer, answer), period_start, part_status)"
    breakdown_key = F.expr(
        f"IF({keep_all_results}, struct(period_start, part_status), NULL)"
    )
    return answers_df.groupBy("reading", breakdown_key).agg(
        F.expr(f"min_by({result_expr}, {sort_key}) AS part")
    )


def _expand_to_requests(parsed_df: DataFrame, hours: DataFrame) -> DataFrame:
    """Build one request per parsed question or, for breakdowns, per status or period in the region's data range."""
    region_ranges_df = hours.groupBy("region").agg(
        F.min("timestamp_utc").alias("first_hour"),
        F.max("timestamp_utc").alias("last_hour"),
    )
    flattened_df = parsed_df.select("reading", "reading.*").hint("merge")
    joined_df = salted_lookup_join(
        flattened_df, region_ranges_df, ["region"], spread_by="reading", how="left"
    )
    lower_bound = F.greatest("range_start", "first_hour")
    upper_bound = F.least(F.expr("range_end - INTERVAL 1 MICROSECOND"), "last_hour")
    overlaps_data = F.col("first_hour").isNotNull() & (lower_bound <= upper_bound)

    def select_by_grain(build_expr: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("split_by") == grain, build_expr(grain))
                for grain in ("hour", *GRAINS)
            )
        )

    first_period_start = select_by_grain(
        lambda grain: period_start(grain if grain in GRAINS else "day", lower_bound)
    )
    period_starts = select_by_grain(
        lambda grain: F.sequence(first_period_start, upper_bound, grain_interval(grain))
    )
    period_end = select_by_grain(
        lambda grain: F.col("period_start") + grain_interval(grain)
    )
    statuses = F.when(F.col("split_by") == "grid_status", F.lit(list(GRID_STATUSES)))
    exploded_df = joined_df.withColumn(
        "grid_status", F.explode(statuses.otherwise(F.array("grid_status")))
    )
    return exploded_df.withColumn(
        "period_start", F.explode_outer(F.when(overlaps_data, period_starts))
    ).withColumns(
        {
            "range_start": F.greatest("range_start", "period_start"),
            "range_end": F.least("range_end", period_end),
        }
    )
