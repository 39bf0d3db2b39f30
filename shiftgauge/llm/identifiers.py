"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A text span in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalise_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(match: str) -> str | None:
    digits = _extract_digits(match)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        digits if (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0 else None
    )


def _normalise_phone_number(match: str) -> str | None:
    digits = _extract_digits(match)
    return digits if 9 <= len(digits) <= 15 else None


# Maps each kind to a prefix pattern, a suffix pattern, and a normaliser that returns None if invalid.
_IDENTIFIER_RULES: dict[str, tuple[str, str, Callable[[str], str | None]]] = {
    "email": (r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", str.lower),
    "ip": (r"[0-9]+", r"(?:\.[0-9]+){3}", _normalise_ip_address),
    "card": (r"[0-9]", r"(?:[ -]?[0-9])+", _normalise_card_number),
    "phone": (r"\+[0-9]", r"[ ().0-9-]+[0-9]", _normalise_phone_number),
}

IDENTIFIER_KINDS = tuple(_IDENTIFIER_RULES)

# A prefix is consumed even when no suffix follows, so a long word is not rescanned from each of its
# characters. This finds the same matches in linear time.
_SCANNERS = {
    kind: re.compile(f"{prefix}({suffix})?")
    for kind, (prefix, suffix, _) in _IDENTIFIER_RULES.items()
}


def may_contain_identifiers(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that match any identifier pattern; the rest can be skipped."""
    pattern = "|".join(
        prefix + suffix for prefix, suffix, _ in _IDENTIFIER_RULES.values()
    )
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def find_identifiers(text: str) -> dict[Span, str]:
    """Map each identifier's span to its normalised value, ordered by kind and then by start.

    Matches are leftmost and do not overlap within a kind. An invalid match is discarded entirely.
    """
    identifiers = {}
    for kind, (_, _, normalise) in _IDENTIFIER_RULES.items():
        for match in _SCANNERS[kind].finditer(text):
            if match.lastindex and (value := normalise(match[0])):
                identifiers[Span(kind, *match.span())] = value
    return identifiers
