"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each document gets a hash-based sampling key, which orders its source pseudorandomly. A source's word
budget is a number of full epochs plus a remainder. The remainder is allocated to documents in key
order: distributed prefix sums of their sizes give each one's offset, and the document that exhausts
the budget is truncated.

Only keys and sizes are sorted. Once a source's cutoff is known, documents are selected by comparing
their keys against it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.skew import salted_lookup_join
from wattshed.llm.documents import (
    WORD_PATTERN,
    document_key,
    sanitized_text,
    replace_text,
)
from wattshed.llm.prefix_sums import (
    compute_range_offsets,
    with_hash_ranges,
    with_prefix_sums,
)
from wattshed.session import settled

# Upper bound on the in-memory size of one source's cutoff, excluding the source name.
_CUT_BYTES = 256


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    Attributes:
        weights: ``source`` and ``weight``. Null is treated as a regular source. Sources without a
            positive weight are excluded, and the weights of duplicate sources are summed.
        scale: word count of the mix, as a multiple of the corpus word count.
        max_epochs: maximum number of times a document may be used. Budget that a source can't fill
            within this limit is redistributed to the others by weight, up to their own limits.
        seed: determines the order in which each source's documents are sampled.
    """

    weights: DataFrame
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    sort_cols, one = ["unnamed", "source"], F.lit(1)
    sources = (
        docs.select(_source()).distinct().withColumn("unnamed", F.isnull("source"))
    )
    partitioned = settled(
        sources.repartitionByRange(*sort_cols).withColumn(
            "key_range", F.spark_partition_id()
        )
    )
    ranked = with_prefix_sums(
        partitioned, compute_range_offsets(partitioned, [], one), [], sort_cols, one
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("before") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document. Texts are read once and not shuffled.

    The words sampled from a source sum to its rounded target. The plan depends on the rows and
    the config, but not on partitioning. A text without words has size 0 and contributes nothing.
    Duplicate rows are sampled consecutively.

    Returns:
        One row per document: ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, the words ``taken`` across all epochs, and ``source``.
    """
    return _allocate_words(docs, config).select(
        "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, max_broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`, with one row per use of a document, all with the same id.

    The copy that exhausts a budget is truncated after its last allocated word, and ``n_chars`` is updated.
    Among rows with the same id, text and source, the one whose other columns sort first is sampled first.

    Args:
        max_broadcast_bytes: if the cutoffs of all sources fit within this size, they are broadcast and
            texts aren't shuffled. Otherwise a salted join is used, with the same result.
    """
    cutoffs = settled(_compute_cutoffs(_allocate_words(docs, config)))
    (cutoff_bytes,) = cutoffs.agg(
        F.sum(F.zeroifnull(F.octet_length("origin.source")) + _CUT_BYTES)
    ).first()
    keyed = _with_sampling_key(
        docs.filter(sanitized_text().rlike(WORD_PATTERN)),
        config.seed,
        F.struct("*").alias("row"),
    )

    def join_cutoffs(cutoffs: DataFrame) -> DataFrame:
        if (cutoff_bytes or 0) <= max_broadcast_bytes:
            return keyed.join(F.broadcast(cutoffs), "origin")
        return salted_lookup_join(keyed, cutoffs, ["origin"], spread_by="key")

    # Only duplicate rows at a cutoff need row numbers. If there are none, Spark skips that scan.
    row = F.col("row")
    size = F.col("cut.size")
    is_tied = F.col("cut.repeats") > 1
    at_cutoff = _sort_key().eqNullSafe(F.col("cut.place"))
    tie_window = Window.partitionBy("origin").orderBy(
        row.dropFields("text").cast("string")
    )
    tied = (
        join_cutoffs(cutoffs.filter(is_tied))
        .filter(at_cutoff)
        .withColumn("earlier", F.row_number().over(tie_window) - 1)
    )
    ranked = (
        join_cutoffs(cutoffs)
        .filter(~(at_cutoff & is_tied))
        .withColumn("earlier", F.lit(0))
        .unionByName(tied)
    )

    remaining = F.when(at_cutoff, F.col("cut.words") - F.col("earlier") * size)
    full_copies = F.col("epochs") + F.when(
        (_sort_key() < F.col("cut.place")) | (remaining >= size), 1
    ).otherwise(0)
    null_limits = F.array_repeat(F.lit(None).cast("int"), full_copies.cast("int"))
    limits = F.when(
        remaining.between(1, size - 1),
        F.array_append(null_limits, remaining.cast("int")),
    ).otherwise(null_limits)
    copies = ranked.select("row", F.explode(limits).alias("limit"))

    truncated_row = replace_text(
        docs, row, _truncate_words(row["text"], F.col("limit"))
    )
    return copies.select(
        F.when(F.isnull("limit"), row).otherwise(truncated_row).alias("row")
    ).select("row.*")


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Return the source as a null-safe join key."""
    return F.struct(_source()).alias("origin")


def _sort_key() -> Column:
    """Return the key that orders documents within a source."""
    return F.struct("key", "document")


def _with_sampling_key(docs: DataFrame, seed: int, payload: Column) -> DataFrame:
    return docs.select(document_key(), _source_join_key(), payload).withColumn(
        "key", F.xxhash64(F.lit(seed), "document")
    )


def _allocate_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's full ``epochs``, ``extra`` words from the remainder, and total words ``taken``."""
    word_count = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = settled(
        with_hash_ranges(
            _with_sampling_key(docs, config.seed, word_count.alias("size")), "key"
        )
    )
    size = F.col("size")
    source_size = F.col("source_size")
    offsets = settled(
        compute_range_offsets(doc_sizes, ["origin"], size).withColumnRenamed(
            "group_total", "source_size"
        )
    )
    targets = _compute_targets(
        offsets.select("origin", "source_size").distinct(), config
    )
    ordered = with_prefix_sums(
        doc_sizes,
        offsets.join(targets, "origin"),
        ["origin"],
        ["key", "document"],
        size,
    )

    budget = F.round("target").cast("long")
    epochs = F.call_function("div", budget, F.greatest(source_size, F.lit(1)))
    remaining_budget = budget - epochs * source_size - F.col("before")
    extra = F.least(size, F.greatest(remaining_budget, F.lit(0)))
    return ordered.withColumns(
        {"epochs": epochs, "extra": extra, "taken": epochs * size + extra}
    )


def _compute_cutoffs(allocations: DataFrame) -> DataFrame:
    """Return each source's ``epochs`` and the cutoff (``cut``) where its remainder ends, null if it has none.

    A cutoff holds the last document's sort key (``place``), ``size`` and row count (``repeats``), and
    the total ``words`` those rows contribute to the remainder.
    """
    doc_totals = allocations.groupBy(
        "origin", "key_range", "key", "document", "size", "epochs"
    ).agg(F.count("*").alias("repeats"), F.sum("extra").alias("words"))
    cutoff_candidate = F.when(
        F.col("words") > 0,
        F.struct(_sort_key().alias("place"), "size", "repeats", "words"),
    )
    return doc_totals.groupBy("origin", "epochs").agg(
        F.max(cutoff_candidate).alias("cut")
    )


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, subject to its epoch cap.

    Each pass distributes the budget left by capped sources among the rest. Only aggregates are collected.
    """
    weights = config.weights.filter("weight > 0").groupBy(_source_join_key())
    weights = weights.agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    sources = settled(sources.join(weights, "origin", "left").fillna({"weight": 0.0}))

    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * F.lit(float(config.scale)) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                F.least(weight * words_per_weight, cap.cast("double")).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _truncate_words(text: Column, max_words: Column) -> Column:
    suffix = F.element_at(F.split(text, F.lit(WORD_PATTERN), max_words + 1), -1)
    return F.left(text, F.length(text) - F.length(suffix))
