"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers.

Each kind yields its leftmost non-overlapping matches, except those that fail validation. All scans run in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors a match to the start of a digit run, so a long run isn't rescanned from every digit.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, grouped by kind. Matches of different kinds may overlap."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan backwards for the local part, as most texts have many words and no ``@``."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15
