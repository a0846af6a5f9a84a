"""Exact full-text counts used to build quality rules."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.llm.words import (
    Words,
    lengths_to_offsets,
    iter_chunks,
    flatten_to_bytes,
    segment_sums,
)

REPEAT_WINDOW = 8

# The ASCII characters counted by each character-count field.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_punctuation": punctuation,
}

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_doubled_words",
    "n_repeat_words",
)


def text_statistics(text: Column) -> Column:
    """Compute a struct of :data:`COUNT_FIELDS` for a non-null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_doubled_words`` counts words equal to the
    previous word. ``n_repeat_words`` counts words covered by any n-gram of :data:`REPEAT_WINDOW` words
    that occurs at least twice in the text, including its first occurrence.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        chunk_counts = [_compute_counts(chunk) for chunk in iter_chunks(texts)]
        columns = [
            np.concatenate([counts[name] for counts in chunk_counts])
            for name in COUNT_FIELDS
        ]
        return pa.StructArray.from_arrays(columns, COUNT_FIELDS)

    return statistics_udf(text)


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    vocab_bytes, offsets = flatten_to_bytes(words.vocabulary)
    per_word_counts = {"word_chars": pc.utf8_length(words.vocabulary).to_numpy()}
    for name, characters in _COUNTED_CHARACTERS.items():
        is_counted = np.isin(np.arange(256), list(characters.encode()))
        per_word_counts[name] = segment_sums(is_counted[vocab_bytes], offsets)
    counts = {
        name: segment_sums(values[words.codes], words.bounds)
        for name, values in per_word_counts.items()
    }

    # Each key identifies a distinct (text, word) pair.
    word_keys = words.owners * len(words.vocabulary) + words.codes
    line_counts = [_count_lines(text.as_py()) for text in texts.cast(pa.large_binary())]
    counts["n_lines"], counts["n_dup_lines"] = (
        np.array(line_counts, np.int64).reshape(-1, 2).T
    )
    return counts | {
        "n_words": words.counts,
        "n_doubled_words": segment_sums(
            np.diff(word_keys, prepend=-1) == 0, words.bounds
        ),
        "n_repeat_words": segment_sums(_flag_repeated_windows(word_keys), words.bounds),
    }


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _flag_repeated_windows(word_keys: np.ndarray) -> np.ndarray:
    """Flag each word covered by a repeated window, using prefix doubling instead of hashing.

    A window's key combines the codes of its two halves, and it can repeat only if both halves do.
    A window that crosses a text boundary is always unique, because each boundary occurs only once.
    """
    num_words = len(word_keys)
    starts = np.arange(num_words)
    keys = word_keys
    width = 1
    while True:
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        if width == REPEAT_WINDOW:
            break
        step = min(width, REPEAT_WINDOW - width)
        code_by_start = np.full(num_words + step, -1)
        code_by_start[starts] = codes[is_repeated]
        starts = starts[code_by_start[starts + step] >= 0]
        keys = code_by_start[starts] * num_words + code_by_start[starts + step]
        width = width + step

    cum_starts = lengths_to_offsets(
        np.bincount(starts + REPEAT_WINDOW - 1, minlength=num_words + REPEAT_WINDOW - 1)
    )
    return cum_starts[REPEAT_WINDOW:] > cum_starts[:-REPEAT_WINDOW]
