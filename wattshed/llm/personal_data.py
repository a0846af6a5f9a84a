"""Personal data (PII) detection by bootstrapping from identifiers with known formats.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Lexical patterns
such as ``call me on _`` are extracted from the context of each seed and each candidate identifier.
Patterns and instances form a bipartite graph, which Spark scores iteratively:

1. A pattern's confidence is the fraction of its distinct instances attributed to a single kind.
2. Patterns with enough confidence and support propagate a decayed confidence to their other instances.

Those instances provide evidence for more patterns in the next round. Common words are never used as
patterns because they precede too many unrelated tokens. Texts are scanned once. The graph stores only
instance hashes, and edges are deduplicated so that duplicate pages don't count as extra evidence.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from wattshed.functions.skew import salted_lookup_join
from wattshed.llm.documents import document_key, sanitized_text
from wattshed.llm.identifiers import (
    KINDS,
    find_candidates,
    extract_context_patterns,
    find_known_identifiers,
)
from wattshed.llm.spans import sort_spans
from wattshed.llm.words import iter_chunks
from wattshed.session import settled

LEARNED = "learned"

_MENTION_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "instance": pa.binary(),
    "patterns": pa.list_(pa.string()),
}
# Decimal sums are exact, so scores don't depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    Attributes:
        min_support: minimum number of distinct instances of one kind for a pattern to be trusted.
        min_confidence: minimum confidence for a pattern to be trusted. The denominator is smoothed
            by adding one, so a few chance matches aren't enough.
        decay: fraction of a pattern's confidence that its discovered instances inherit. Limits drift.
        rounds: maximum number of iterations, i.e. pattern hops from a seed to a discovered instance.
    """

    min_support: int = 5
    min_confidence: float = 0.7
    decay: float = 0.95
    rounds: int = 3


def find_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Find the spans of all seed identifiers and of every mention of a discovered identifier.

    Seed spans of different kinds may overlap; discovered spans never overlap another span. A null or
    empty text has no spans. Duplicate rows get the same spans and don't affect the scores.

    Returns:
        One row per document with ``doc_id``, ``spans`` in text order, and the join key ``document``.
        Each span has a ``kind`` (a seed kind or :data:`LEARNED`), the seed kind it ``resembles``
        and a ``confidence``.
    """
    scanned_df = settled(
        docs_df.select(
            document_key(), _extract_mentions(sanitized_text()).alias("mentions")
        )
    )
    mentions_df = scanned_df.select("document", F.inline("mentions"))
    edges_df = settled(
        mentions_df.select(
            F.explode("patterns").alias("pattern"), "instance", "kind"
        ).distinct()
    )

    candidates_df = mentions_df.where("kind IS NULL").select(
        "document", "start", "end", "instance"
    )
    discovered_df = salted_lookup_join(
        candidates_df,
        _discover_identifiers(edges_df, config),
        ["instance"],
        spread_by="document",
    )
    learned_span = _span_struct(
        F.lit(LEARNED), F.struct("kind", "start", "end"), F.col("confidence")
    )
    learned_df = discovered_df.groupBy("document").agg(
        F.collect_set(learned_span).alias("learned")
    )

    seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    seed_spans = F.transform(
        seeds, lambda seed: _span_struct(seed["kind"], seed, F.lit(1))
    )
    joined_df = scanned_df.select("document", seed_spans.alias("seeds")).join(
        learned_df, "document", "left"
    )
    spans = F.coalesce(F.concat("seeds", "learned"), "seeds")
    return joined_df.select(
        "document.doc_id",
        sort_spans(spans, (*KINDS, LEARNED)).alias("spans"),
        "document",
    )


def _extract_mentions(text: Column) -> Column:
    """Extract every seed and candidate identifier in a text, along with its context patterns."""
    return_type = pa.list_(pa.struct(_MENTION_FIELDS))

    def scan_text(text: str) -> list[tuple]:
        seeds = find_known_identifiers(text)
        return [
            (
                kind,
                start,
                end,
                xxh3_128_digest(text[start:end].lower().encode()),
                extract_context_patterns(text, start, end),
            )
            for kind, start, end in (*seeds, *find_candidates(text, seeds))
        ]

    @F.arrow_udf(from_arrow_type(return_type))
    def extract_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(scan_text, chunk.to_pylist()), return_type)
                for chunk in iter_chunks(texts)
            ]
        )

    return extract_mentions_udf(text)


def _span_struct(kind: Column, mention: Column, confidence: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        mention["start"].alias("start"),
        mention["end"].alias("end"),
        mention["kind"].alias("resembles"),
        confidence.cast("double").alias("confidence"),
    )


def _discover_identifiers(edges_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for the candidates matched by trusted patterns."""
    seeds_df = edges_df.where("kind IS NOT NULL").withColumn(
        "confidence", F.lit(1).cast(_CONFIDENCE_TYPE)
    )
    candidates_df = edges_df.where("kind IS NULL").drop("kind")
    discovered_df = seeds_df.drop("pattern").limit(0)
    total_confidence = None
    for _ in range(config.rounds):
        scored_df = salted_lookup_join(
            candidates_df, discovered_df, ["instance"], spread_by="pattern", how="left"
        )
        patterns_df = _select_trusted_patterns(seeds_df.unionByName(scored_df), config)
        matched_df = salted_lookup_join(
            candidates_df, patterns_df, ["pattern"], spread_by="instance"
        )
        best_match_df = matched_df.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        decayed_confidence = (F.col("best.confidence") * config.decay).cast(
            _CONFIDENCE_TYPE
        )
        discovered_df = settled(
            best_match_df.select(
                "instance", "best.kind", decayed_confidence.alias("confidence")
            )
        )
        previous_total, (total_confidence,) = (
            total_confidence,
            discovered_df.agg(F.sum("confidence")).first(),
        )
        if total_confidence == previous_total:
            break
    return discovered_df


def _select_trusted_patterns(edges_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each trusted ``pattern`` with its ``kind`` and ``confidence``, given edges with instance confidences."""
    per_kind_df = edges_df.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("belief"), F.count("*").alias("support")
    )
    scored_df = per_kind_df.groupBy("pattern").agg(
        F.max(F.struct("belief", "support", "kind")).alias("best"),
        F.sum("support").alias("instances"),
    )
    confidence = F.col("best.belief").cast("double") / (F.col("instances") + 1)
    is_trusted = (F.col("best.support") >= config.min_support) & (
        confidence >= config.min_confidence
    )
    return scored_df.where(is_trusted).select(
        "pattern", "best.kind", confidence.alias("confidence")
    )
