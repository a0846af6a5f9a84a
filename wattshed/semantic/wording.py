"""Parse free-text questions by matching their phrases to names in the semantic model.

Matching uses only column expressions, so an entire question log is parsed in one job. Unparsed
words are reported rather than ignored: dropping an "except" or an "over" would silently answer a
different question.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.silver import WEATHER_MEANS
from wattshed.semantic import periods, vocabulary
from wattshed.semantic.model import ENERGY_MODEL, GRAINS

HOUR_COUNT = "hour_count"

# Output columns that describe a parsed question.
PARSED_COLUMNS = (
    "measure_name",
    "agg_name",
    "grid_status",
    "range_start",
    "range_end",
    "split_by",
    "ranking",
)

# Phrase types in matching order. Each is extracted at most once per question.
_PHRASE_PATTERNS = {
    "period": [periods.PERIOD_PATTERN],
    "breakdown": vocabulary.BREAKDOWN_PATTERNS.values(),
    "trend": [vocabulary.TREND_PATTERN],
    "measure": [vocabulary.HOUR_COUNT_PATTERN, *vocabulary.MEASURE_PATTERNS.values()],
    "unit": [vocabulary.UNIT_PATTERN],
    "generation": [vocabulary.GENERATION_PATTERN],
    "status": [vocabulary.STATUS_PATTERN],
    "extreme": vocabulary.EXTREME_PATTERNS.values(),
    "mean": [vocabulary.AGGREGATE_PATTERNS["avg"]],
    "total": [vocabulary.AGGREGATE_PATTERNS["sum"]],
    "grain": GRAINS,
    "hourly": [vocabulary.HOURLY_PATTERN],
    "choice": [vocabulary.CHOICE_PATTERN],
}

# Maximum period length in days for each trend grain. Longer periods use a monthly grain.
_TREND_GRAIN_MAX_DAYS = {"hour": 1, "day": 62}


def parse_questions(questions_df: DataFrame) -> DataFrame:
    """Parse each ``question`` into :data:`PARSED_COLUMNS`, with any unparsed text in ``unread_words``.

    Relative periods such as "last week" are resolved against the question's ``asked_at``.
    """
    normalized_text = F.regexp_replace(
        F.lower(F.coalesce("question", F.lit(""))), r"[^\p{L}\p{N}<>=%]+", " "
    )
    df = questions_df.select(
        F.struct("*").alias("asked"), "asked_at", normalized_text.alias("rest")
    )
    for name, patterns in _PHRASE_PATTERNS.items():
        df = _extract_phrase(df, name, patterns)

    breakdown = _resolve_phrase("breakdown", vocabulary.BREAKDOWN_PATTERNS)
    measure = F.coalesce(
        _resolve_phrase(
            "measure",
            {
                HOUR_COUNT: vocabulary.HOUR_COUNT_PATTERN,
                **vocabulary.MEASURE_PATTERNS,
                "wind_mwh": ".*wind",
            },
        ),
        F.when(_has_phrase("generation"), "total_generation_mwh"),
        F.when(
            _has_phrase("status") & F.col("rest").rlike(_with_word_boundaries("hours")),
            HOUR_COUNT,
        ),
        F.when(
            (breakdown == "grid_status")
            & F.concat("breakdown", "rest").rlike("distribution|hours"),
            HOUR_COUNT,
        ),
    )
    is_ranking = (
        _has_phrase("grain")
        & _has_phrase("extreme")
        & ~_has_phrase("breakdown")
        & ~_has_phrase("trend")
    )
    resolved_df = periods.with_period_range(df).withColumns(
        {
            "measure_name": measure,
            "grid_status": F.nullif(
                F.initcap(F.substring_index("status", " ", -1)), F.lit("")
            ),
            "split_by": F.when(is_ranking, F.col("grain")).otherwise(
                F.coalesce(breakdown, _infer_trend_grain())
            ),
            "direction": _resolve_phrase("extreme", vocabulary.EXTREME_PATTERNS),
            "is_ranking": is_ranking,
        }
    )
    return resolved_df.select(
        "asked.*",
        "measure_name",
        _resolve_aggregate().alias("agg_name"),
        "grid_status",
        "range.range_start",
        "range.range_end",
        "split_by",
        F.when(F.col("is_ranking"), F.col("direction")).alias("ranking"),
        _find_unparsed_words().alias("unread_words"),
    )


def _with_word_boundaries(pattern: str) -> str:
    return rf"\b(?:{pattern})\b"


def _has_phrase(column_name: str) -> Column:
    return F.col(column_name) != ""


def _extract_phrase(
    df: DataFrame, column_name: str, patterns: Iterable[str]
) -> DataFrame:
    """Extract the first match of any pattern into ``column_name`` and remove it from ``rest``."""
    pattern = _with_word_boundaries("|".join(patterns))
    remaining_text = F.array_join(F.split("rest", pattern, 2), " ")
    extracted = F.struct(
        F.regexp_extract("rest", pattern, 0).alias(column_name),
        remaining_text.alias("rest"),
    )
    # Use a generator instead of a projection so Catalyst doesn't inline each step into the next.
    return df.select(
        *(c for c in df.columns if c != "rest"), F.inline(F.array(extracted))
    )


def _resolve_phrase(column_name: str, patterns: Mapping[str, str]) -> Column:
    """Return the first name whose pattern fully matches the phrase in ``column_name``."""
    return F.coalesce(
        *(
            F.when(F.col(column_name).rlike(f"^(?:{p})$"), name)
            for name, p in patterns.items()
        )
    )


def _infer_trend_grain() -> Column:
    days = F.expr("datediff(date(range.range_end), date(range.range_start))")
    candidates = (
        F.when(days <= max_days, grain)
        for grain, max_days in _TREND_GRAIN_MAX_DAYS.items()
    )
    return F.when(_has_phrase("trend"), F.coalesce(*candidates, F.lit("month")))


def _is_hourly_extreme() -> Column:
    """Check whether the min or max applies to individual hours. Rankings default to totals or means."""
    implies_hourly = F.col("extreme").rlike(vocabulary.HOURLY_EXTREME_PATTERN) | F.col(
        "measure_name"
    ).isin(*WEATHER_MEANS)
    is_fact = ~F.col("measure_name").isin(HOUR_COUNT, *ENERGY_MODEL.metrics)
    return _has_phrase("extreme") & (
        ~F.col("is_ranking")
        | ~_has_phrase("mean") & (_has_phrase("hourly") | is_fact & implies_hourly)
    )


def _resolve_aggregate() -> Column:
    """Return the requested aggregate, defaulting to ``sum`` for energy and ``avg`` for weather."""
    measure = F.col("measure_name")
    return (
        F.when(_is_hourly_extreme(), F.col("direction"))
        .when(_has_phrase("mean") & (measure != "renewable_share_pct"), "avg")
        .when(measure.isin(*ENERGY_MODEL.metrics), None)
        .when(measure.isin(*WEATHER_MEANS) & ~_has_phrase("total"), "avg")
        .otherwise("sum")
    )


def _find_unparsed_words() -> Column:
    """Return unmatched words, plus matched phrases that conflict with the rest of the question."""
    measure = F.col("measure_name")
    is_hour_count = measure == HOUR_COUNT
    conflicts = {
        "period": F.col("range").isNull(),
        "grain": ~F.col("is_ranking"),
        "choice": ~F.col("is_ranking"),
        "status": F.col("split_by") == "grid_status",
        "trend": F.col("split_by") == "grid_status",
        "measure": is_hour_count & ~F.col("rest").rlike(_with_word_boundaries("hours")),
        "unit": ~measure.endswith("_mwh"),
        "generation": measure.isin(HOUR_COUNT, "total_load_mwh", *WEATHER_MEANS),
        "mean": is_hour_count | _is_hourly_extreme(),
        "extreme": is_hour_count & _is_hourly_extreme(),
        "hourly": ~_has_phrase("mean") & ~_has_phrase("extreme"),
    }
    unmatched = F.regexp_replace(
        "rest", _with_word_boundaries(vocabulary.STOP_WORD_PATTERN), ""
    )
    unparsed = F.concat_ws(
        " ",
        unmatched,
        *(F.when(condition, F.col(name)) for name, condition in conflicts.items()),
    )
    return F.nullif(F.trim(F.regexp_replace(unparsed, " +", " ")), F.lit(""))
