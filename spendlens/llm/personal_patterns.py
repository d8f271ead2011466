"""Detect personal data (PII) with regex patterns and validation checks. Matching runs in linear time on any text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match that fails at the start of a run of local-part characters fails throughout the run, so skip the rest.
_EMAIL_AT_RUN_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Match(NamedTuple):
    """A pattern match from code point ``start`` to ``end``.

    ``valid`` is false if the match has the right length but fails its range check or checksum.
    """

    kind: str
    start: int
    end: int
    valid: bool


def matches(text: str) -> Iterator[Match]:
    """Yield the leftmost non-overlapping matches of each kind. A failed match is not retried with a shorter span."""
    for match in _find_emails(text):
        yield Match("email", *match.span(), True)
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        yield Match(
            "ip",
            *match.span(),
            all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
        )
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19:
            yield Match("card", *match.span(), _passes_luhn(digits))
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Match("phone", *match.span(), True)


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def _find_emails(text: str) -> Iterator[re.Match]:
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign:
        match = _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
            text, position
        )
        if not match:
            return
        yield match
        position = match.end()


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
