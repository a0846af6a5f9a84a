"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import xxhash

from tests.llm.corpus import lower, split_words

Span = tuple[str, int, int]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def remove_shared_lines(
    docs: Sequence[tuple], min_chars: int, min_docs: int
) -> list[list[str]]:
    """Return the lines remaining in each ``(doc_id, text)`` pair after line-level deduplication."""

    def normalize_line(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    ranked_docs = [
        (-np.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in docs
    ]
    ranks_by_line: dict[str, list] = {}
    for rank, lines in ranked_docs:
        for line_key in set(map(normalize_line, lines)):
            ranks_by_line.setdefault(line_key, []).append(rank)
    owners = {
        k: max(ranks)
        for k, ranks in ranks_by_line.items()
        if len(k) >= min_chars and len(ranks) >= min_docs
    }
    return [
        [line for line in lines if owners.get(normalize_line(line), rank) == rank]
        for rank, lines in ranked_docs
    ]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = split_words(lower(text))
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(
    fingerprints: Sequence[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return all ``(smaller, larger)`` pairs of unsigned fingerprints within the given Hamming distance."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    rows, columns = np.nonzero(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return list(zip(values[rows].tolist(), values[columns].tolist()))


def compute_targets(
    sizes: Mapping, weights: Mapping, scale: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped: dict = {}
    while True:
        uncapped = {
            source: Fraction(weights[source])
            for source in sizes
            if source not in capped
        }
        remaining = Fraction(scale) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (shares | capped).items()
            }
        capped |= newly_capped


def statistics(text: str | None) -> dict[str, int]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def identifiers(text: str | None) -> list[Span]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits: list[int]) -> bool:
        doubled = [2 * n if i % 2 else n for i, n in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    return _scan(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        card=(
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    )


def secrets(text: str | None) -> list[Span]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _scan(
        text,
        assign=(assignment_pattern, lambda m: len(m[2]) >= 6),
        access=(r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        hex=(r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    )


def _scan(text: str | None, **detectors: tuple) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
