"""Linear-time detection of PII in standard formats, using regex patterns and validation checks."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A PII match of one ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, ordered by ``PATTERN_KINDS`` and then by position.

    A match that fails validation is dropped without retrying its substrings. Matches of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_ip(text: str) -> bool:
    """Return whether ``text`` is an IPv4 address: four dot-separated numbers, each at most 255."""
    return bool(_IP_PATTERN.fullmatch(text)) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split(".")
    )


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum used by payment cards."""
    digits = list(map(int, _DIGIT_PATTERN.findall(text)))
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def count_digits(text: str) -> int:
    """Return the number of ASCII digits in ``text``."""
    return len(_DIGIT_PATTERN.findall(text))


def _is_card(text: str) -> bool:
    return 16 <= count_digits(text) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 8 <= count_digits(text) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and extend it leftward; matching the local part first would rescan every long word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, min_start := domain.end())
