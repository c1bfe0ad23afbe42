"""Regex-based detection of PII with a recognizable format. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "name")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the start of a digit run also fails inside it, so the lookbehind skips those positions.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A half-open range of zero-based code point offsets in a text. `base` is true for pattern matches."""

    kind: str
    start: int
    end: int
    base: bool = True

    def order(self) -> tuple[int, int]:
        """Return the sort key: start offset, then the kind's position in `KINDS`."""
        return self.start, KINDS.index(self.kind)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, in sorted order.

    Invalid matches are dropped without retrying their substrings. Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans.extend(
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=Span.order)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NOT_DIGITS.sub("", text)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its local part without overlapping the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return (
        len(match) >= 12
        and 12 <= len(digits := extract_digits(match)) <= 19
        and luhn_remainder(digits) == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
