"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_PATTERN = re.compile(
    r"\w.*?(?:@|[\[(]at[\])]| at (?=.+ dot )).+(?:\.|\bdot\b).*\w", re.I
)
# The lookbehind doesn't affect the matches. It avoids retrying at every digit of a long digit run.
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A PII span covering the half-open code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in `PII_KINDS` order."""
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding any that fail `is_valid`.

    Substrings of an invalid match are not retried. Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            spans += [
                Span(kind, *m.span())
                for m in pattern.finditer(text)
                if is_valid(kind, m[0])
            ]
    return sort_spans(spans)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails in linear time by matching each domain, then scanning back for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def is_valid(kind: str, value: str) -> bool:
    """Check `value` against the format, range, digit count and checksum rules for `kind`."""
    if kind == "email":
        return bool(_EMAIL_PATTERN.fullmatch(value))
    if kind == "ip":
        return _is_ip_address(value)
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 9 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is zero if the trailing check digit is valid."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(re.sub(r"\b0+(?=[0-9])", "", value))
    except ValueError:
        return False
    return True
