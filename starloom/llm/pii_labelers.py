"""Span extraction and labeling functions for PII detection.

*Base* spans match fixed patterns and are always reported. *Candidates* come from looser patterns.
Labelers vote on both with 1 (PII), -1 (not PII) or 0 (abstain). Offsets are in code points, and
end offsets are exclusive. Every pattern runs in time linear in the length of the text.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "mailbox",
    "telephone",
    "account",
    "ssn",
    "secret",
    "address",
    "name",
)


class Span(NamedTuple):
    """A character range in a text and the kind of PII it may contain."""

    kind: str
    start: int
    end: int


# A match without the optional group only consumes characters where no valid match can start.
_BASE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+)[0-9]"),
}
_CAPITALIZED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_PATTERNS_WITH_DIGITS = {
    "telephone": re.compile(
        r"(?:\+\d{1,3} ?)?(?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])\d{3,4}[ .-]\d{4}\b"
    ),
    "account": re.compile(
        r"\b(?:\d{4}(?:[ -]?\d{4}){3}|[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?)\b"
    ),
    "ssn": re.compile(r"\b\d{3}-\d\d-\d{4}\b"),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[\w-]{20,}", re.ASCII
    ),
    "address": re.compile(rf"\b\d{{1,5}}(?: {_CAPITALIZED_WORD}){{2,3}}\b"),
}
_MAILBOX = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,4}"
)
_NAME = re.compile(rf"{_CAPITALIZED_WORD}(?=( {_CAPITALIZED_WORD})\b)")
_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_LINE_WITH_DIGIT = re.compile("[0-9].*")
_CONTEXT_CHARACTERS = 32

# Gazetteers: common given and family names, street types, top-level domains, and the prefixes of
# payment cards, bank accounts and access keys.
_GIVEN_NAMES = frozenset(
    "alice anna carlos carmen david elizabeth emma hans james jane jean jennifer john jose juan "
    "laura linda lucas maria marie mary michael mohammed olivia paul peter pierre priya robert "
    "sarah sophie thomas wei william".split()
)
_FAMILY_NAMES = frozenset(
    "bernard brown chen davis doe dubois fernandez fischer garcia gonzalez johnson jones khan kim "
    "lee lopez martin martinez meyer miller müller nguyen patel rodriguez schmidt schneider singh "
    "smith taylor wang weber williams wilson".split()
)
_STREET_TYPES = frozenset(
    "avenue ave boulevard court drive lane place road rd street way".split()
)
_TOP_LEVEL_DOMAINS = frozenset("com org net edu gov info io de es fr uk".split())
_ACCOUNT_PREFIXES = (
    "4",
    "34",
    "37",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "DE",
    "ES",
    "FR",
    "GB",
)
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "xoxp-")

# Context keywords that indicate each kind of PII, and those that indicate a non-PII number or name.
_CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login",
    "card": "account amex card carte iban karte konto mastercard payment tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono telephone téléphone",
    "ssn": "security ssn taxpayer",
    "secret": "apikey bearer credential key passwd password secret token",
    "address": "address adresse dirección lives living ship",
    "name": "dear dr frau herr madame miss monsieur mr mrs ms name señor señora signed",
}
_CUES |= {
    "mailbox": _CUES["email"],
    "telephone": _CUES["phone"],
    "account": _CUES["card"],
}
_NON_PII_CUES = frozenset(
    "build checksum commit digest invoice isbn order serial sha version".split()
)


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass format validation."""
    kinds = ["email"] * ("@" in text) + list(BASE_KINDS[1:]) * _has_digit(text)
    return [
        Span(kind, *match.span())
        for kind in kinds
        for match in _BASE_PATTERNS[kind].finditer(text)
        if match[1] and _FORMAT_VALIDATORS[kind](match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans for the labelers to vote on. Most candidates are not PII."""
    for line in _LINE_WITH_DIGIT.finditer(text) if _has_digit(text) else ():
        line_bounds = text.rfind("\n", 0, line.start()) + 1, line.end()
        for kind, pattern in _PATTERNS_WITH_DIGITS.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *line_bounds)
            )
    if "at]" in text or "at)" in text:
        yield from (Span("mailbox", *match.span()) for match in _MAILBOX.finditer(text))
    yield from (
        Span("name", match.start(), match.end(1)) for match in _NAME.finditer(text)
    )


def by_format(text: str, span: Span) -> int:
    """Regex labeler: validate the span against the strict format or checksum for its kind."""
    validator = _FORMAT_VALIDATORS.get(span.kind)
    return (
        0 if validator is None else 1 if validator(text[span.start : span.end]) else -1
    )


def by_boundary(text: str, span: Span) -> int:
    """Regex labeler: vote non-PII if the span is embedded in a longer token or a path."""
    before = text[max(span.start - 1, 0) : span.start]
    after = text[span.end : span.end + 2]
    return (
        -1 if re.match(r"[\w/]", before) or re.match(r"[\w/]|[.-][0-9]", after) else 0
    )


def by_gazetteer(text: str, span: Span) -> int:
    """Gazetteer labeler: vote PII on a known name, street type, prefix or top-level domain."""
    value = text[span.start : span.end]
    if span.kind in ("card", "account", "secret"):
        return int(
            value.startswith(
                _KEY_PREFIXES if span.kind == "secret" else _ACCOUNT_PREFIXES
            )
        )
    words = _LETTERS.findall(value.lower())
    if span.kind == "name":
        return int(words[0] in _GIVEN_NAMES and words[-1] in _FAMILY_NAMES)
    if span.kind == "address":
        return int(not _STREET_TYPES.isdisjoint(words[1:]))
    return int(not _TOP_LEVEL_DOMAINS.isdisjoint(words[-1:]))


def by_cue(text: str, span: Span) -> int:
    """Context labeler: vote PII if the preceding words include a keyword for the span's kind."""
    words = _words_before(text, span)[-1 if span.kind == "name" else -3 :]
    return int(not set(words).isdisjoint(_CUES[span.kind].split()))


def by_harmless_cue(text: str, span: Span) -> int:
    """Context labeler: vote non-PII if the preceding words include a non-PII keyword."""
    return 0 if _NON_PII_CUES.isdisjoint(_words_before(text, span)[-2:]) else -1


LABELERS = (by_format, by_boundary, by_gazetteer, by_cue, by_harmless_cue)


def _words_before(text: str, span: Span) -> list[str]:
    return _LETTERS.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = list(map(int, reversed(_DIGIT.findall(value))))
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15


def _is_account(value: str) -> bool:
    if value[0].isdigit():
        return _is_card(value)
    iban = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


_FORMAT_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": bool,
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
    "mailbox": bool,
    "telephone": _is_phone,
    "account": _is_account,
    "ssn": re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
}
