"""Tokenize documents and split their token ids into pieces that fit the maximum sequence length."""

import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wattshed.llm.documents import doc_id, sanitized_text
from wattshed.llm.words import (
    CHUNK_BYTES,
    Words,
    lengths_to_offsets,
    iter_chunks,
    flatten_to_bytes,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Each Python worker caches the token ids of about half a million words. A lookup scans the whole
# cache, so lookups are done in large batches.
_MAX_CACHE_BYTES = 17 << 20
_LOOKUP_BATCH_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 2048

# The tokenizer uses about 250 bytes of memory per character, so very long words are encoded in
# segments. Candidate split points are at the end of a run of letters or after a digit.
_STRETCH_CHARS = 1 << 15
_CONTEXT_CHARS = 64
_SPLIT_CANDIDATE_PATTERN = re.compile(r"(?<=[^\W_])[\W\d_]")

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer file ``name`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``max_length`` tokens.

    A null or empty text yields one piece containing only ``end_id``. No other special tokens are added.

    Args:
        by_word: encode each distinct word only once per worker, which gives the same ids several times
            faster. Requires a tokenizer that discards whitespace and encodes words independently.

    Returns:
        One row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the
        document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    # Python workers reuse their copy of a broadcast across tasks, so the word cache persists with it.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so stop the tokenizer from starting a thread per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, cache = broadcast_state.value
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_chunks(
                batch["text"], _LOOKUP_BATCH_BYTES if by_word else CHUNK_BYTES
            ):
                encoded = (
                    _encode_by_word(encoder, texts, cache)
                    if by_word
                    else _encode(encoder, texts)
                )
                yield _build_pieces_batch(doc_ids, *encoded, max_length, end_id)
                doc_ids = doc_ids[len(texts) :]
                pa.default_memory_pool().release_unused()

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), _TOKEN_ID_DTYPE
    )
    return ids, lengths_to_offsets([len(encoding) for encoding in encodings])


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: list[pa.RecordBatch]
) -> EncodedBatch:
    """Encode texts using the per-word token ids in ``cache``, adding new words up to its size limit."""
    words = Words.of(texts)
    cached_words = pa.chunked_array(
        [batch["word"] for batch in cache], words.vocabulary.type
    )
    indices = np.array(pc.index_in(words.vocabulary, cached_words).fill_null(-1))
    is_new = indices < 0
    indices[is_new] = len(cached_words) + np.arange(is_new.sum())

    new_words = words.vocabulary.filter(is_new)
    new_entries = pa.record_batch(
        {
            "word": new_words,
            "ids": _to_binary_array(*_encode_words(tokenizer, new_words)),
        }
    )
    ids = pa.concat_arrays([batch["ids"] for batch in (*cache, new_entries)]).take(
        indices
    )
    if (
        len(new_words)
        and sum(batch.nbytes for batch in (*cache, new_entries)) <= _MAX_CACHE_BYTES
    ):
        cache.append(new_entries)
    data, offsets = flatten_to_bytes(ids.take(words.codes))
    return data.view(_TOKEN_ID_DTYPE), offsets[words.bounds] // _TOKEN_ID_DTYPE.itemsize


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> EncodedBatch:
    """Encode a few hundred words per tokenizer call, mapping tokens back to words by start offset."""
    ids, token_counts = [], []
    for chunk in iter_chunks(words, _ENCODE_BATCH_BYTES):
        text = " ".join(chunk.to_numpy(zero_copy_only=False))
        char_offsets = lengths_to_offsets(pc.utf8_length(chunk).to_numpy() + 1)
        token_offsets = np.zeros_like(char_offsets)
        for start, end in pairwise(
            [0, *_find_safe_split_points(tokenizer, text), len(text)]
        ):
            encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
            ids.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
            token_offsets += np.searchsorted(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64),
                char_offsets - start,
            )
        token_counts.append(np.diff(token_offsets))
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))


def _find_safe_split_points(tokenizer: Tokenizer, text: str) -> Iterator[int]:
    """Yield pre-tokenization boundaries that are at least ``_STRETCH_CHARS`` characters apart.

    A candidate is accepted only if inserting a space there leaves the encoding unchanged. Never splits
    before a combining mark, since normalization can reorder those over any distance.
    """
    position = _STRETCH_CHARS
    while match := _SPLIT_CANDIDATE_PATTERN.search(text, position):
        split, position = match.span()
        if unicodedata.category(match[0]).startswith("M"):
            continue
        context = (
            text[max(split - _CONTEXT_CHARS, 0) : split],
            text[split : split + _CONTEXT_CHARS],
        )
        original, spaced = (
            tokenizer.encode(sep.join(context), add_special_tokens=False)
            for sep in ("", " ")
        )
        if (original.ids, original.word_ids) == (spaced.ids, spaced.word_ids):
            yield split
            position = split + _STRETCH_CHARS


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": _to_binary_array(
                terminated_ids, lengths_to_offsets(piece_lengths)
            ).cast(pa.binary()),
        }
    )
