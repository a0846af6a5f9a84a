"""Compute an exact median without collecting all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bins per factor of e. The full range of a decimal(28,4) needs fewer than 30,000 bins.
_BIN_DENSITY = 256


def compute_exact_summary(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``count``, ``mean``, ``median`` and ``max`` of a non-null numeric column per key.

    A log-scale histogram locates the bins containing the one or two middle ranks. Only the
    distinct values in those bins are then sorted.
    """
    binned_df = df.select(
        *keys,
        F.col(value_col).alias("value"),
        F.expr(f"floor(asinh({value_col}) * {_BIN_DENSITY}) AS bin"),
    )
    key_window = Window.partitionBy(*keys)
    histogram = (
        binned_df.groupBy(*keys, "bin")
        .agg(
            F.count("*").alias("size"),
            F.sum("value").alias("sum"),
            F.max("value").alias("max"),
        )
        .withColumns(
            {
                "count": F.sum("size").over(key_window),
                "sum": F.sum("sum").over(key_window),
                "max": F.max("max").over(key_window),
                "below": F.sum("size").over(key_window.orderBy("bin")) - F.col("size"),
            }
        )
    )
    contains_median = "below < count div 2 + 1 AND below + size >= (count + 1) div 2"
    median_bins = histogram.filter(contains_median).drop("size")

    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    median_values = (
        binned_df.join(median_bins, [*keys, "bin"])
        .groupBy(*median_bins.columns, "value")
        .agg(F.count("*").alias("size"))
        .withColumn("below", F.expr("below - size") + F.sum("size").over(bin_window))
        .filter(contains_median)
    )
    return median_values.groupBy(*keys).agg(
        F.max("count").alias("count"),
        F.expr("CAST(max(sum) AS DOUBLE) / max(count) AS mean"),
        F.avg("value").alias("median"),
        F.max("max").alias("max"),
    )
