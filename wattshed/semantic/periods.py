"""Parse natural-language period phrases into timestamp ranges.

Phrases must be normalized: lowercase, with all punctuation replaced by single spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import period_start
from wattshed.semantic.model import GRAINS

_MONTH_NAMES = "january february march april may june july august september october november december".split()
_SHORT_NAMES = [name[:3] for name in _MONTH_NAMES]

_MONTH = f"(?:{'|'.join([*_MONTH_NAMES, 'sept', *_SHORT_NAMES])})"
_YEAR = r"(?:19|20)\d\d"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_RELATIVE = rf"yesterday|today|(?:last|this) (?:{'|'.join(GRAINS)})"
# A single day, week, month or year.
_SINGLE_PERIOD = rf"{_YEAR} \d\d \d\d|(?:{_DAY} {_MONTH} |{_MONTH} {_DAY} |{_MONTH} )?{_YEAR}|{_RELATIVE}"

_CLOSED_RANGE = rf"(?:from )?(?:{_SINGLE_PERIOD}) (?:to|until|through) (?:{_SINGLE_PERIOD})|between (?:{_SINGLE_PERIOD}) and (?:{_SINGLE_PERIOD})"
_OPEN_RANGE = rf"since (?:{_SINGLE_PERIOD})|from (?:{_SINGLE_PERIOD}) on(?:wards?)?"
_TRAILING_RANGE = r"(?:over the )?(?:last|past) (\d{1,4}) days"

PERIOD_PATTERN = "|".join([_CLOSED_RANGE, _OPEN_RANGE, _TRAILING_RANGE, _SINGLE_PERIOD])


def grain_interval(grain: str) -> Column:
    return F.expr(f"INTERVAL 1 {grain}")


def with_period_range(df: DataFrame) -> DataFrame:
    """Parse each ``period`` phrase into a ``range`` struct of ``range_start`` and exclusive ``range_end``.

    "A to B" includes both periods in full. Relative phrases are resolved against ``asked_at``, and
    weeks start on Monday. The range is null if the phrase is empty, reversed or has an invalid date.
    """
    period = F.col("period")
    endpoints = F.transform(
        F.regexp_extract_all(period, F.lit(rf"\b(?:{_SINGLE_PERIOD})\b"), 0),
        _parse_period_bounds,
    )
    first_period = F.try_element_at("points", F.lit(1))
    last_period = F.try_element_at("points", F.lit(-1))

    today = period_start("day", "asked_at")
    lookback_days = F.regexp_extract(period, _TRAILING_RANGE, 1).try_cast("int")
    start = F.coalesce(
        today - grain_interval("day") * lookback_days, first_period["start"]
    )
    end = F.when(lookback_days.isNotNull(), today).otherwise(last_period["end"])
    bounds = F.struct(
        start.alias("range_start"),
        F.when(~period.rlike(_OPEN_RANGE), end).alias("range_end"),
    )
    return (
        df.withColumn("points", endpoints)
        .withColumn("range", F.when(start < end, bounds))
        .drop("points")
    )


def _parse_period_bounds(point: Column) -> Column:
    def extract(pattern: str) -> Column:
        return F.regexp_extract(point, pattern, 1)

    def build_bounds(grain: str, start: Column) -> Column:
        return F.struct(
            start.alias("start"), (start + grain_interval(grain)).alias("end")
        )

    def parse_relative_period(grain: str) -> Column:
        offset = point.rlike("^(last|yesterday)").cast("int")
        return F.when(
            point.endswith(grain),
            build_bounds(
                grain, period_start(grain, "asked_at") - grain_interval(grain) * offset
            ),
        )

    month_from_name = F.array_position(F.lit(_SHORT_NAMES), extract(r"\b([a-z]{3})"))
    month = F.when(month_from_name > 0, month_from_name).otherwise(
        extract(r"^\d{4} (\d\d)").try_cast("int")
    )
    day = extract(r"\b(\d\d?)[a-z]*\b(?! \d\d$)").try_cast("int")
    start = F.concat_ws("-", extract(r"(\d{4})"), month, day).try_cast("timestamp_ntz")
    return F.coalesce(
        *map(parse_relative_period, GRAINS),
        F.when(day.isNotNull(), build_bounds("day", start)),
        F.when(month.isNotNull(), build_bounds("month", start)),
        build_bounds("year", start),
    )
