"""Numeric helpers: exact sums of readings, safe division and decimal-to-double casts for output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattshed.schemas import ENERGY_TYPE, ENERGY_SUM_TYPE

EPSILON = 1e-9


def sum_readings(condition: str = "true") -> Column:
    """Return the exact sum of ``value_mwh`` over rows matching ``condition``, or null if there are none.

    Spark sums decimals of this precision as Java objects, which slows a scan with several sums. The
    integer and fractional parts are summed separately instead, as Spark adds both as primitive integers.
    """
    integer_part = "CAST(value_mwh AS BIGINT)"
    fractional_part = f"CAST(value_mwh - CAST({integer_part} AS {ENERGY_TYPE.simpleString()}) AS DECIMAL(8, 4))"
    sum_expr = " + ".join(
        f"sum(IF({condition}, {part}, NULL))"
        for part in (integer_part, fractional_part)
    )
    return F.expr(f"CAST({sum_expr} AS {ENERGY_SUM_TYPE.simpleString()})")


def safe_divide(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return safe_divide(part, whole) * 100


def snap_to_zero(value: Column) -> Column:
    """Set values within ``EPSILON`` of zero to zero, removing floating-point noise caused by summation order."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Call this last, after all sums and comparisons."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS DOUBLE) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
