"""Salted joins that distribute the rows of a hot key across many tasks.

Spark's own skew join optimization doesn't apply when the other side is already grouped by the join key.
It also detects skew only by compressed size, which is very small for duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.session import get_shuffle_partitions

# Keys ranked below this limit have too few rows to cause stragglers, even in a very wide shuffle.
_MAX_HOT_KEYS = 20_000
_SAMPLED_PER_HOT_KEY = 100
_NUM_SALTS = 1024


def hot_keys(rows: DataFrame, on: Sequence[str], min_rows: int = 100_000) -> list[int]:
    """Return the hashes of keys with roughly ``min_rows`` rows or more, estimated from a sample."""
    sample_df = rows.select(F.xxhash64(*on).alias("key")).sample(
        min(_SAMPLED_PER_HOT_KEY / min_rows, 1.0), seed=0
    )
    frequent_df = (
        sample_df.groupBy("key")
        .count()
        .filter(F.col("count") >= min(_SAMPLED_PER_HOT_KEY, min_rows))
    )
    return [
        row.key
        for row in frequent_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]


def repartition_unless_skewed(
    rows: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Repartition by key so that finer-grained aggregations and windows over the key share one shuffle.

    If there are :func:`hot_keys`, skip the repartition so the aggregations can reduce the data first.
    """
    return rows if hot_hashes else rows.repartition(*on)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_hashes: Sequence[int],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the rows of :func:`hot_keys` by a hash of ``spread_by``.

    Matching rows in ``lookup_df`` are replicated for each salt. Salting affects only partitioning, never
    the result. Other keys incur no overhead, so this suits tables of any size.
    """
    if not hot_hashes:
        return skewed_df.join(lookup_df, list(on), how)
    is_hot = F.expr(f"xxhash64({', '.join(on)}) IN ({', '.join(map(str, hot_hashes))})")
    salt = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS))).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0))
    )
    replicated_df = lookup_df.withColumn("join_salt", exploded_salts)
    return (
        skewed_df.withColumn("join_salt", salt)
        .join(replicated_df, [*on, "join_salt"], how)
        .drop("join_salt")
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, without having to know which keys are hot.

    Rows are salted by a hash of the column ``spread_by``. A lookup row is replicated only for the salts
    that occur with its key: once for a rare key, and once per shuffle partition for a hot one.
    Finding those salts takes two extra shuffles of the keys.
    """
    salt = F.pmod(
        F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted_df = rows.withColumn("join_salt", salt)
    replicated_df = (
        salted_df.select(*on, "join_salt").distinct().join(lookup_df, list(on))
    )
    return salted_df.join(replicated_df, [*on, "join_salt"], how).drop("join_salt")
