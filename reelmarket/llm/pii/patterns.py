"""Regex detection of structured PII: email and IPv4 addresses, card and phone numbers.

Each kind is matched independently, leftmost first and without overlap, and matches that fail
validation are dropped. All four searches run in linear time, even on very long runs of letters or
digits.
"""

import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "name", "address")

# (index into ``KINDS``, start, end), with offsets in code points.
Span = tuple[int, int, int]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_base_spans(text: str) -> list[Span]:
    """Return the spans for ``BASE_KINDS``, sorted by kind and then by start."""
    matchers = ((_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone))
    spans = [(0, start, end) for start, end in _find_emails(text)]
    for kind, (pattern, is_valid) in enumerate(matchers, 1):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(LUHN_DOUBLES[value] for value in values[1::2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Matches the domain first, then scans backward over the local part to avoid regex backtracking.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15
