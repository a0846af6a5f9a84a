"""Detect personal identifiers (PII) in known formats, and candidate tokens that may also be PII."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Match only at the start of a run of digits, to avoid rescanning long runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A token, including internal punctuation. Digit groups separated by single spaces form one token.
_TOKEN = re.compile(
    r"(?:\+|\((?=\d+\)))?\w++(?:(?:[.@%+:/-]|\[at\]|\(at\)|(?<=\d)(?:\) ?| \(?)(?=\d))\w++)*+"
)
_CANDIDATE_HINT = re.compile(r"[0-9@]|\[at\]|\(at\)")
_AT_SIGN = re.compile(r"@|\[at\]|\(at\)")
_CONTEXT_WORD = re.compile(r"\w+|[^\w\s]")
_WORD_WITH_DIGIT = re.compile(r"\w*\d\w*")
_MIN_DIGITS = 6
_CONTEXT_CHARS = 48

Span = tuple[str | None, int, int]


def find_known_identifiers(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each kind's leftmost matches that pass validation, in linear time."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def find_candidates(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield ``(None, start, end)`` for tokens with an at sign or at least six digits that overlap no known span."""
    starts = [start for _, start, _ in known_spans]
    max_ends = [0, *accumulate((end for _, _, end in known_spans), max)]
    line_end = 0
    while hint_match := _CANDIDATE_HINT.search(text, line_end):
        line_start = text.rfind("\n", 0, hint_match.start()) + 1
        line_end = text.find("\n", hint_match.end()) + 1 or len(text)
        for token in _TOKEN.finditer(text, line_start, line_end):
            value = token[0]
            if value.isalpha() or not (
                _AT_SIGN.search(value) or len(_extract_digits(value)) >= _MIN_DIGITS
            ):
                continue
            if max_ends[bisect_left(starts, token.end())] <= token.start():
                yield None, *token.span()


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns, with ``_`` for the span and ``0`` for any number.

    Patterns use the one, two or three preceding tokens, or the two following tokens. Patterns without
    an alphabetic token are dropped.
    """
    before = _tokenize_context(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    )
    after = _tokenize_context(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    patterns = [[*before[-size:], "_"] for size in (1, 2, 3)] + [["_", *after[:2]]]
    return sorted(
        {" ".join(tokens) for tokens in patterns if any(map(str.isalpha, tokens))}
    )


def _tokenize_context(text: str) -> list[str]:
    return _CONTEXT_WORD.findall(_WORD_WITH_DIGIT.sub("0", text.lower()))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping email spans by extending each ``@domain`` match left over its local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    reversed_digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        12 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
