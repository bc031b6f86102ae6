"""Regex-based detection and rule-based validation of PII in standard formats.

Input texts use one byte per code point, so offsets are in code points. All searches take linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

PII_KINDS = ("email", "ip", "card", "phone")

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LOCAL_PART = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Prefilter: every IP address, card number or phone number falls within a match of this pattern.
_NUMERIC = re.compile(rb"[+0-9][\x20().+0-9-]{6,}")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_GROUP = re.compile(rb"[0-9]+")

_MIN_CARD_DIGITS, _MAX_CARD_DIGITS = 12, 19

# Each digit's contribution to the Luhn checksum in a doubled position.
_LUHN_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


def encode_single_byte(texts: pa.Array) -> list[bytes]:
    """Encode texts as one byte per code point: ASCII unchanged, otherwise the UTF-8 lead byte."""
    return [
        raw.translate(None, _CONTINUATION_BYTES)
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b"+ ().-")


def _is_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = np.frombuffer(_extract_digits(match), np.uint8)[::-1] - ord("0")
    has_valid_length = _MIN_CARD_DIGITS <= len(digits) <= _MAX_CARD_DIGITS
    return (
        has_valid_length
        and (digits[::2].sum() + _LUHN_DOUBLED_DIGITS[digits[1::2]].sum()) % 10 == 0
    )


def holds_card(value: bytes) -> bool:
    """Return whether any consecutive digit groups in ``value`` form a valid card number."""
    groups = _DIGIT_GROUP.findall(value)
    candidates = (
        accumulate(groups[i : i + _MAX_CARD_DIGITS]) for i in range(len(groups))
    )
    return any(map(_is_card, chain.from_iterable(candidates)))


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


_NUMERIC_KINDS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_emails(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Match each domain, then scan back over the local part without crossing the previous match."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: bytes) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid match, sorted by start, then ``PII_KINDS`` order.

    Matches are leftmost and don't overlap within a kind. A match that fails validation is dropped
    without trying a shorter one.
    """
    spans = list(_find_emails(text))
    for region in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_KINDS:
            matches = pattern.finditer(text, *region.span())
            spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
