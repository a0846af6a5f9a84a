"""Bloom-style prefilter that finds candidate rows for a set of keys without shuffling the history.

A key is a series plus a ``timestamp_utc``. Each key sets one bit, for its series and six-hour bucket,
in a broadcast bitmap of bounded size. One word covers a 16-day range of a series. Ranges can hash to
the same word, so each also stores a hash tag there, and a row passes only if both its bit and its tag
are set. Without tags, false positives would grow with the number of keys times the history size.

False positives are still possible, but false negatives are not. Always follow with an exact match.

Keys without a ``timestamp_utc`` column match their entire series.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import time_bucket

_HOURS_PER_BIT = 6
# Maximum number of bitmap rows (three integers each), regardless of the number of keys.
_WORDS = 2**20
# Hash bit offsets that select the tag bits. Lower bits select the word and its rotation.
_TAG_SHIFTS = (40, 46, 52, 58)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match a key with a non-null timestamp, plus some false positives.

    Rows with the same key are either all kept or all dropped.
    """
    return _probe_bitmap(rows, keys_df, "left_semi")


def split_by_prefilter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the candidates from :func:`prefilter_by_keys` and all remaining rows."""
    return prefilter_by_keys(rows, keys_df), _probe_bitmap(rows, keys_df, "left_anti")


def _probe_bitmap(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    word_index, bit, tag = _bitmap_position(keys_df.columns)
    bitmap_df = keys_df.groupBy(word_index.alias("near_word")).agg(
        F.bit_or(bit).alias("near_bits"), F.bit_or(tag).alias("near_tags")
    )
    is_bit_set = (word_index == F.col("near_word")) & (
        bit.bitwiseAND(F.col("near_bits")) != 0
    )
    is_tag_set = tag.bitwiseAND(F.bitwise_not("near_tags")) == 0
    return rows.join(F.broadcast(bitmap_df), is_bit_set & is_tag_set, how)


def _bitmap_position(key: Sequence[str]) -> tuple[Column, Column, Column]:
    """Return a row's word index, bit mask and tag.

    Words are rotated by the hash. Otherwise, series sharing a word would set the same bits for the same days.
    """
    series_cols = [name for name in key if name != "timestamp_utc"]
    bucket = time_bucket(_HOURS_PER_BIT) if "timestamp_utc" in key else F.lit(0)
    range_hash = F.xxhash64(*series_cols, F.shiftright(bucket, 6))
    tag = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(F.shiftright(range_hash, shift)) for shift in _TAG_SHIFTS),
    )
    return (
        range_hash.bitwiseAND(_WORDS - 1),
        _bit_mask(bucket + F.shiftright(range_hash, 32)),
        tag,
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
