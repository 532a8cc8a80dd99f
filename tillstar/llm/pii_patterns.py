"""Regex-based PII detection and validation for emails, IP addresses, card numbers and international phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
# The lookbehind starts matches only at the first digit of a run, which finds the same addresses in linear time.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", "+ ().-")


class Span(NamedTuple):
    """A labelled text span with end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    Spans are sorted by start offset, with ties in ``PATTERN_KINDS`` order.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning the local part backwards from each @ to avoid quadratic time on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_pos, end = domain.span()
        start = min_start + len(
            text[min_start:at_pos].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        min_start = at_pos + 1
        if start < at_pos < end - 1:
            yield Span("email", start, end)
            min_start = end


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = match.translate(_STRIP_SEPARATORS_TABLE)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(match.translate(_STRIP_SEPARATORS_TABLE)) <= 15
