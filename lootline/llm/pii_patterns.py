"""Detect PII in standard formats in linear time, using regex patterns and checksums."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def in_text_order(span: Span) -> tuple[int, int, int]:
    """Return a key that sorts spans by start, then by kind in ``KINDS`` order, then by end."""
    return span.start, KINDS.index(span.kind), span.end


def luhn_sum(digits: str, doubling_last: bool = False) -> int:
    """Return the Luhn sum of ``digits``, which is a multiple of 10 for a valid card number."""
    weighted_digits = (
        int(digit) << position % 2
        for position, digit in enumerate(reversed(digits), doubling_last)
    )
    return sum(value // 10 + value % 10 for value in weighted_digits)


def is_octet(digits: str) -> bool:
    """Return whether ``digits`` represents a value of at most 255, allowing any number of leading zeros."""
    return digits.lstrip("0").zfill(3) <= "255" and len(digits.lstrip("0")) <= 3


def _find_emails(text: str) -> Iterator[Span]:
    # Search from each @ to avoid the quadratic cost of trying every start position in a long word.
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, in text order.

    IP addresses need four octets of at most 255, cards 12 to 19 digits with a valid Luhn checksum, and phone numbers
    a leading plus and 9 to 15 digits. Invalid matches are dropped without retrying their substrings.
    """
    spans = list(_find_emails(text))
    spans += [
        Span("ip", *ip.span())
        for ip in _IP.finditer(text)
        if all(map(is_octet, ip[0].split(".")))
    ]
    for card in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", card[0])
        if 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0:
            spans.append(Span("card", *card.span()))
    for phone in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", phone[0])) <= 15:
            spans.append(Span("phone", *phone.span()))
    return sorted(spans, key=in_text_order)
