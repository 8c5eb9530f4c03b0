"""Regex patterns that locate PII in text: high-confidence matches and candidates to classify.

Lookbehinds and possessive quantifiers keep every search linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_byte_parts(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


_DIGIT = re.compile("[0-9]")

# Maps each PII kind to its pattern and the validator that a match must pass.
_HIGH_CONFIDENCE_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), has_byte_parts),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_OBFUSCATED_AT = re.compile(r"[\[(](?i:at)[\])]")
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    ),
    "ip": re.compile(r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"),
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})(?![0-9])"
    ),
    "phone": re.compile(
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"
    ),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "address": re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"),
    "name": re.compile(rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,3}}\b"),
}

HIGH_CONFIDENCE_KINDS = tuple(_HIGH_CONFIDENCE_RULES)
KINDS = tuple(_CANDIDATE_PATTERNS)


def find_high_confidence_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, grouped by kind."""
    has_digit = _DIGIT.search(text)
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _HIGH_CONFIDENCE_RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(
    text: str, high_confidence_spans: list[Span]
) -> Iterator[Span]:
    """Yield possible PII spans that do not overlap a high-confidence span."""
    covered = bytearray(len(text))
    for _, start, end in high_confidence_spans:
        covered[start:end] = b"\1" * (end - start)
    has_digit = _DIGIT.search(text)
    may_match = {"email": _OBFUSCATED_AT.search(text), "name": True}
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        if may_match.get(kind, has_digit):
            for match in pattern.finditer(text):
                if covered.find(1, *match.span()) < 0:
                    yield Span(kind, *match.span())
