"""Strict patterns for email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# This order breaks ties between spans with the same start offset. The first four kinds have strict patterns.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "birthdate")
BASE_KINDS = KINDS[:4]

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
_IP_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# The negative lookbehind prevents matches from starting mid-run, which would take quadratic time on long runs.
_EMAIL_AT_RUN_START_PATTERN = rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}"
_IP_AT_RUN_START_PATTERN = rf"(?<![0-9]){_IP_PATTERN}"

# Prefilter: every IP, card or phone match is contained in a single match of this pattern.
_NUMERIC_RUN_PATTERN = r"[+0-9][ ().0-9-]{6,}"


class Span(NamedTuple):
    """A PII span with code point offsets, end exclusive. Base spans (strict matches) have no `probability`."""

    kind: str
    start: int
    end: int
    probability: float | None = None


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind. Matches that fail validation are dropped, not truncated."""
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    numeric_rules = (
        ("ip", _IP_AT_RUN_START_PATTERN, is_ipv4),
        ("card", _CARD_PATTERN, is_card),
        ("phone", _PHONE_PATTERN, is_phone),
    )
    for numeric_run in re.finditer(_NUMERIC_RUN_PATTERN, text):
        for kind, pattern, is_valid in numeric_rules:
            matches = re.compile(pattern).finditer(text, *numeric_run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return re.sub("[^0-9]", "", value)


def is_ipv4(value: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def is_card(value: str) -> bool:
    """Return whether `value` has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
    )


def is_phone(value: str) -> bool:
    """Return whether `value` has 9 to 15 digits."""
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[re.Match]:
    email_regex = re.compile(_EMAIL_PATTERN)
    run_start_regex = re.compile(_EMAIL_AT_RUN_START_PATTERN)
    cursor, last_at_idx = 0, text.rfind("@")
    while cursor < last_at_idx and (
        match := email_regex.match(text, cursor) or run_start_regex.search(text, cursor)
    ):
        yield match
        cursor = match.end()
