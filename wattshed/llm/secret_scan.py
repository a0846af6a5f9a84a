"""Secret detection based on value formats and on the names that values are assigned to.

Three regexes match secrets with a recognizable format. In addition, each text is lexed into
assignments for constant propagation: a value flows forward to every name derived from it, and the
most sensitive of those names is propagated back to each literal. For example, ``a = "x7"``,
``b = "Qp!9z"`` and ``db_password = a + b`` flag both literals. A literal's score is the sensitivity
of that name times the strength of the combined value. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattshed.llm.assignments import lex_assignments
from wattshed.llm.documents import document_key, sanitized_text, replace_text
from wattshed.llm.spans import MASK, sort_spans, mask_text
from wattshed.llm.words import iter_chunks

KINDS = ("assign", "access", "hex")
LITERAL = "literal"
MIN_SCORE = 0.5

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Name sensitivity weights, matched against the name's lowercased, space-joined words. The first match applies.
# The first two patterns exclude names that hold metadata about a secret or a public key.
_SENSITIVITIES = (
    (
        re.compile(
            r" (name|file|path|dir|url|uri|type|id|length|size|count|limit|env|field|label|prompt|hint)$"
        ),
        0.0,
    ),
    (re.compile(r"\bpub(lic)? ?key\b"), 0.0),
    (
        re.compile(
            r"(password|passwd|pwd|passphrase|secret|token|credentials?|authorization)\b"
        ),
        1.0,
    ),
    (
        re.compile(
            r"\b(api|access|private|auth|signing|encryption|master|license) ?key\b"
        ),
        1.0,
    ),
    (re.compile(r"\b(key|pass|auth|salt|signature|cookie|session|dsn)\b"), 0.55),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"none|null|nil|true|false|todo|change_?me|(your|example|dummy|sample)[\w -]*|<.*>|\{\{.*\}\}|%s|(.)\2{2,}+",
    re.IGNORECASE,
)
# Values that mix more character classes are more likely to be secrets than ordinary words.
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[a-z]", r"(?<=.)[A-Z]", r"[0-9]", r"[^\w\s./-]"))
)
_STRONG_SECRET_LENGTH = 16

_MATCH_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_FLOW_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "quoted": pa.bool_(),
    "sensitivity": pa.float64(),
    "length": pa.int32(),
    "classes": pa.int32(),
    "target": pa.string(),
}


def find_secrets(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Find the spans of all regex matches and of literals that score at least ``min_score``.

    Matches of different kinds may overlap. Literals already fully covered by matches are skipped.
    A null or empty text has no spans, and each row is scanned independently.

    Returns:
        One row per document with ``doc_id``, ``spans`` in text order, and the join key ``document``.
        Each span has a ``kind`` (one of :data:`KINDS` or :data:`LITERAL`) and a ``score`` of at most 1.
        For a literal, ``target`` is the name it flows into.
    """
    scanned_df = docs_df.select(document_key(), _scan(sanitized_text()).alias("scan"))
    return scanned_df.select(
        "document.doc_id",
        _build_secret_spans(F.col("scan"), min_score).alias("spans"),
        "document",
    )


def mask_secrets(
    docs_df: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Mask the spans detected by :func:`find_secrets` without a shuffle, preserving all rows and columns.

    A null text becomes an empty string, and ``n_chars`` is updated to match the masked text.
    """
    scanned_df = docs_df.select(
        F.struct("*").alias("row"),
        sanitized_text(),
        _scan(sanitized_text()).alias("scan"),
    )
    masked_text = mask_text(
        F.col("text"), _build_secret_spans(F.col("scan"), min_score), mask
    )
    return scanned_df.select(
        replace_text(docs_df, F.col("row"), masked_text).alias("row")
    ).select("row.*")


def _build_secret_spans(scan: Column, min_score: float) -> Column:
    def build_span(
        kind: Column, finding: Column, score: Column, target: Column
    ) -> Column:
        columns = {
            "kind": kind,
            "start": finding["start"],
            "end": finding["end"],
            "score": score,
            "target": target,
        }
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    matches = F.transform(
        scan["matches"],
        lambda match: build_span(
            match["kind"], match, F.lit(1.0), F.lit(None).cast("string")
        ),
    )
    literals = F.transform(
        scan["flows"],
        lambda flow: build_span(
            F.lit(LITERAL), flow, _score_flow(flow), flow["target"]
        ),
    )
    spans = F.concat(
        matches, F.filter(literals, lambda literal: literal["score"] >= min_score)
    )
    return sort_spans(spans, (*KINDS, LITERAL))


def _score_flow(flow: Column) -> Column:
    """Multiply name sensitivity by value strength, which weights length and character class count equally.

    An unquoted word with a single character class scores 0, as it is prose or a variable, not a constant.
    """
    num_classes = F.least(F.bit_count(flow["classes"]), F.lit(3))
    strength = (flow["length"] / _STRONG_SECRET_LENGTH + num_classes / 3) / 2
    return F.when(
        flow["quoted"] | (num_classes > 1), flow["sensitivity"] * strength
    ).otherwise(0.0)


def _scan(text: Column) -> Column:
    return_type = pa.struct(
        {
            "matches": pa.list_(pa.struct(_MATCH_FIELDS)),
            "flows": pa.list_(pa.struct(_FLOW_FIELDS)),
        }
    )

    def scan_text(text: str) -> tuple[list[tuple], list[tuple]]:
        matches = [("access", *match.span()) for match in _ACCESS.finditer(text)]
        matches += [("hex", *match.span()) for match in _HEX.finditer(text)]
        if "=" in text or ":" in text:
            assign_matches = (
                match
                for match in _ASSIGN.finditer(text)
                if len(match[1]) >= _MIN_ASSIGNED_CHARS
            )
            matches += [("assign", *match.span()) for match in assign_matches]
        covered = bytearray(len(text))
        for _, start, end in matches:
            covered[start:end] = b"\1" * (end - start)
        return matches, [
            flow
            for flow in _trace_literal_flows(text)
            if covered.find(0, flow[0], flow[1]) >= 0
        ]

    @F.arrow_udf(from_arrow_type(return_type))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(scan_text, chunk.to_pylist()), return_type)
                for chunk in iter_chunks(texts)
            ]
        )

    return scan_udf(text)


def _trace_literal_flows(text: str) -> Iterator[tuple]:
    """Yield each literal that reaches a sensitive name, with that name and a summary of its combined value.

    A value is summarized as its length, capped at ``_STRONG_SECRET_LENGTH``, and a bitmask of its character
    classes. This keeps both passes linear in time, however often values are derived from one another.
    """
    assignments = lex_assignments(text)
    constants, summaries, sinks = [], [], []
    for assignment in assignments:
        literals = [
            lit
            for lit in assignment.literals
            if not _PLACEHOLDER.fullmatch(text, lit.start, lit.end)
        ]
        length, class_mask = 0, 0
        for part_length, part_mask in (
            *(_summarize_value(text[lit.start : lit.end]) for lit in literals),
            *(summaries[i] for i in assignment.uses),
        ):
            length, class_mask = (
                min(length + part_length, _STRONG_SECRET_LENGTH),
                class_mask | part_mask,
            )
        constants.append(literals)
        summaries.append((length, class_mask))
        sinks.append(
            max(
                (_score_name_sensitivity(name), length, class_mask, name)
                for name in assignment.names
            )
        )

    for index in reversed(range(len(assignments))):
        for source_index in assignments[index].uses:
            sinks[source_index] = max(sinks[source_index], sinks[index])
        if sinks[index][0] > 0:
            yield from (
                (lit.start, lit.end, lit.quoted, *sinks[index])
                for lit in constants[index]
            )


def _summarize_value(value: str) -> tuple[int, int]:
    return len(value), sum(
        1 << bit
        for bit, pattern in enumerate(_CHARACTER_CLASSES)
        if pattern.search(value)
    )


def _score_name_sensitivity(name: str) -> float:
    normalized_name = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVITIES
            if pattern.search(normalized_name)
        ),
        0.0,
    )
