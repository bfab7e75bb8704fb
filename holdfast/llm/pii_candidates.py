"""Candidate span generation and feature extraction for PII detection.

``find_validated_spans`` returns well-formed values that are always reported. ``candidate_spans`` yields loose,
overlapping matches that also cover obfuscated addresses, national phone numbers and values with no clear delimiter.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# Exclusive upper bound on the integer feature values.
FEATURE_LEVELS = 32

# A text that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = r"(?i)[0-9@]|::|[\[(]at[\])]| dot "

# Strict patterns. Lookbehinds and possessive quantifiers keep matching linear on long runs without changing results.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns for candidate generation.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )"
_MAILBOX_END = regex.compile(r"(?r)[\w.%+-]{1,64}")
_MAIL_HOST = regex.compile(rf"(?i){_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}")
_LOOSE_IP = re.compile(
    rf"[0-9](?<![0-9]{{2}})(?=([0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}})(?![0-9]))"
)
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_NUMBER_RUN = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_DIGITS = re.compile(r"[0-9]+")
_ANY_DOT = re.compile(_DOT, re.IGNORECASE)

# Context words that, shortly before a value, indicate its PII kind or that it is not PII.
CUE_WORDS = (
    ("email", "mail", "contact", "write", "courriel", "correo"),
    ("ip", "host", "server", "address", "client", "adresse"),
    ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
)
NON_PII_CUE_WORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "ref",
    "id",
    "total",
    "date",
    "section",
)

_CUE_CHARACTERS = 24
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER_NEXT = re.compile(r"[ ().-]{0,2}[0-9]")


class Span(NamedTuple):
    """The code point range ``[start, end)``. Spans sort by start and then by kind."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_validated_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and return those that pass validation, sorted."""
    matches = {
        EMAIL: _EMAIL.finditer(text) if "@" in text else (),
        IP: (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        CARD: (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        PHONE: (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, kind_matches in matches.items()
        for match in kind_matches
    )


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield all potential PII spans, including many false positives and overlaps."""
    for host in _MAIL_HOST.finditer(text):
        if mailbox := _MAILBOX_END.match(text, 0, host.start()):
            yield Span(mailbox.start(), EMAIL, host.end())
    yield from (
        Span(match.start(), IP, match.end(1)) for match in _LOOSE_IP.finditer(text)
    )
    if ":" in text:
        yield from (
            Span(match.start(), IP, match.end()) for match in _IPV6.finditer(text)
        )
    for run in _NUMBER_RUN.finditer(text):
        yield from _number_spans(
            text, [group.span() for group in _DIGITS.finditer(text, *run.span())]
        )


def features(text: str, span: Span) -> bytes:
    """Encode a candidate's format and surrounding context, one byte per feature."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CUE_CHARACTERS) : span.start]
    after = text[span.end : span.end + 3]
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    digits = _extract_digits(value)
    normalised = _ANY_DOT.sub(".", value)
    cues = set(_LETTERS.findall(before.lower()))
    suffix = normalised.rpartition(".")[2]
    first_digit = int(digits[:1] or 0)
    shape = (
        len(value),
        len(digits),
        len(group_sizes),
        group_sizes[0],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        first_digit,
    )
    punctuation = (
        *map(value.count, " .-:@+"),
        value.count("(") != value.count(")"),
        normalised != value,
    )
    checks = (
        passes_luhn(digits),
        span.kind == IP and _is_address(normalised),
        len(suffix) * suffix.isalpha(),
    )
    context = (
        _character_class(before[-1:]),
        _character_class(after[:1]),
        bool(_NUMBER_NEXT.match(before[::-1])),
        bool(_NUMBER_NEXT.match(after)),
        not cues.isdisjoint(CUE_WORDS[span.kind]),
        not cues.isdisjoint(NON_PII_CUE_WORDS),
    )
    return bytes(
        min(feature, FEATURE_LEVELS - 1)
        for feature in (span.kind, *shape, *punctuation, *checks, *context)
    )


def _number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield every sequence of adjacent digit groups whose digit count fits a phone or card number."""
    for first_group, (start, _) in enumerate(groups):
        digit_count = 0
        for group_start, end in groups[first_group : first_group + 8]:
            digit_count += end - group_start
            if 7 <= digit_count <= 15:
                yield Span(start - text.endswith(("+", "("), 0, start), PHONE, end)
            if 13 <= digit_count <= 19:
                yield Span(start, CARD, end)


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _character_class(character: str) -> int:
    """Classify an adjacent character from 0 (delimits a value) to 3 (continues it)."""
    if not character.strip():
        return 0
    return 3 if character.isalnum() else 2 if character in "+-(/=$#_" else 1
