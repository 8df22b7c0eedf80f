"""Linear-time regex detection of fixed-format PII."""

import re
import string
from collections.abc import Iterator

from roster_analytics.llm.span_tagger import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation.

    An IP address needs four octets of at most 255, a card number 16 to 19 digits that pass the Luhn
    check, and a phone number a plus sign and 8 to 15 digits.
    """
    rules = {
        "ip": (_IP_PATTERN, _is_ip_address),
        "card": (_CARD_PATTERN, _is_card_number),
        "phone": (_PHONE_PATTERN, _is_phone_number),
    }
    return [
        *_find_email_spans(text),
        *(
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def passes_luhn(number: str) -> bool:
    """Return whether the digits in `number` have a valid Luhn checksum."""
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(_DOUBLED_DIGITS[digit] for digit in digits[1::2])
    ) % 10 == 0


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by matching `@domain` and scanning backward for the local part.

    Trying to match the local part at every character would take quadratic time on long words.
    """
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield "email", start, domain.end()
        min_start = domain.end() if start < at_index else at_index


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdecimal()]


def _is_ip_address(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    return (
        len(number) >= 16
        and 16 <= len(_extract_digits(number)) <= 19
        and passes_luhn(number)
    )


def _is_phone_number(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15
