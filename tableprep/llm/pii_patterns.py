"""Regex detection of PII with a fixed syntax: email and IPv4 addresses, card and phone numbers.

Each kind uses leftmost non-overlapping matches. A match that fails validation is dropped, and its
substrings are not retried. All searches run in time linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Match emails outwards from the @, because a left-to-right search is quadratic on long words.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points. The end offset is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return valid matches ordered by kind, then start. Spans of different kinds may overlap."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )
    return spans


def is_card(match: str) -> bool:
    """Return whether the text contains 16 to 19 digits that pass the Luhn check."""
    digits = re.sub("[^0-9]", "", match)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return sum(luhn_terms) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE_PATTERN.match(
            text, last_end, domain.start()
        ):
            last_end = domain.end()
            yield Span("email", local_part.start(), last_end)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
