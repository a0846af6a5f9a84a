"""Helpers for spans matched by text scans: arrays of structs with ``kind``, ``start`` and ``end``.

Offsets are zero-based code point positions, and ``end`` is exclusive.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.documents import document_key, sanitized_text, replace_text
from wattshed.llm.words import iter_chunks

MASK = "[REDACTED]"


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def mask_spans(docs: DataFrame, spans_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Mask the spans listed in ``spans_df``, preserving all rows and columns of ``docs``.

    Overlapping spans are replaced by a single mask. Null text becomes empty, and ``n_chars`` is recomputed.
    """
    matches_df = (
        spans_df.filter(F.size("spans") > 0).select("document", "spans").distinct()
    )
    joined_df = docs.select(
        document_key(), sanitized_text(), F.struct("*").alias("row")
    ).join(matches_df, "document", "left")
    masked_text = mask_text(F.col("text"), F.col("spans"), mask)
    return joined_df.select(
        replace_text(docs, F.col("row"), masked_text).alias("row")
    ).select("row.*")


def mask_text(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace a text's spans with ``mask`` in linear time. ``spans`` must be sorted by start offset, or null."""

    def apply_mask(text: str, spans: list[dict] | None) -> str:
        unmasked_parts, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                unmasked_parts.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return mask.join([*unmasked_parts, text[cursor:]])

    @F.arrow_udf("string")
    def mask_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        masked_chunks = []
        for chunk in iter_chunks(texts):
            masked_chunks.append(
                pa.array(
                    map(apply_mask, chunk.to_pylist(), spans[: len(chunk)].to_pylist()),
                    texts.type,
                )
            )
            spans = spans[len(chunk) :]
        return pa.concat_arrays(masked_chunks)

    return mask_udf(text, spans)
