"""Detectors for direct identifiers (PII) in text, which ``sanitisation`` treats as protected entities."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

_NOT_A_DIGIT = re.compile(r"[^0-9]")


@dataclass(frozen=True)
class Detector:
    """Detects one kind of identifier among the leftmost non-overlapping matches of ``pattern``.

    ``entity`` returns the normalized identifier, or None if the match is not a valid one. ``hint`` is an RE2
    prefilter: texts that do not match it are skipped.
    """

    kind: str
    hint: str
    pattern: re.Pattern
    entity: Callable[[re.Match], str | None]


def _normalize_email(match: re.Match) -> str | None:
    return match[0].lower() if match[1] else None


def _normalize_ip_address(match: re.Match) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return (
        ".".join(octets)
        if match[1] and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(match: re.Match) -> str | None:
    digits = _NOT_A_DIGIT.sub("", match[0])
    return digits if 12 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _normalize_phone_number(match: re.Match) -> str | None:
    digits = _NOT_A_DIGIT.sub("", match[0])
    return digits if 9 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# The email and IP patterns also match their first part alone, which the normalizer then rejects. This consumes a long
# run of letters or digits in one pass instead of retrying the match from each of its characters.
DETECTORS = (
    Detector(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _normalize_email,
    ),
    Detector(
        "ip",
        r"[0-9](\.[0-9]+){3}",
        re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
        _normalize_ip_address,
    ),
    Detector(
        "card",
        r"[0-9]([ -]?[0-9]){11}",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _normalize_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _normalize_phone_number,
    ),
)


def make_name_detector(kind: str, names: Iterable[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for a short list of protected names."""
    longest_first = sorted(names, key=len, reverse=True)
    pattern = re.compile(
        rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)", re.IGNORECASE
    )
    return Detector(kind, "", pattern, lambda match: match[0].lower() or None)
