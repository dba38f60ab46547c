"""Rules for finding PII in a single text: validated seeds, candidates and context patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import xxhash

# Kind assigned to a candidate that no rule validates.
IDENTIFIER = "identifier"
# Kind assigned to a card or phone number that is valid only when split from an adjacent number.
NUMBER = "number"

# Default minimum digit count for a token without "@" to be a candidate.
MIN_DIGITS = 6

_CONTEXT_CHARS = 64

_Span = tuple[str, int, int]


class Mention(NamedTuple):
    """A span in code points, a hash of its value, and the lexical patterns around it.

    A candidate is ``refuted`` if it looks like a card number or IP address but fails validation.
    Its ``shape`` is 'address', 'date', 'number', or 'short' if it has too few digits for 'number'.
    """

    kind: str
    start: int
    end: int
    instance: int
    patterns: list[str]
    refuted: bool
    shape: str


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    return all(octet.lstrip("0").rjust(4, "0") <= "0255" for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and validator for each kind. To keep searches linear on very long runs, words without
# "@" are matched and then rejected, and numeric matches start only at the first digit of a run.
_SEED_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
SEED_KINDS = tuple(_SEED_RULES)

# Alphanumeric runs joined by single separators, and digit groups joined by spaces or parentheses.
_TOKEN = re.compile(
    r"[A-Za-z0-9]++(?:(?:[-._/@+]|(?<=[0-9])\)? \(?(?=[0-9]))[A-Za-z0-9]++)*+"
)
# Common date formats with an optional hour, plus year-month values and year ranges.
_YEAR = r"(?:1[6-9]|2[01])\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"[0-3]?\d"
_DATE = re.compile(
    rf"(?:{_YEAR}[-/.][01]?\d[-/.]{_DAY}|{_YEAR}{_MONTH}[0-3]\d"
    rf"|{_DAY}[-/.](?:{_DAY}|[A-Za-z]{{3}})[-/.](?:{_YEAR}|\d\d))(?:[T ]\d\d?)?"
    rf"|{_YEAR}(?:[-/ ](?:{_YEAR}|\d\d))+"
)
_CARD_OR_IP = re.compile(
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
)
_CONTEXT_WORD = re.compile(r"[^\W\d]+|\d+")
# A run of 13 or more digits is a complete number, not a group, so an adjacent space is a delimiter.
_NUMBER_SEPARATOR = re.compile(r" (?:(?<=[0-9]{13} )|(?=[0-9]{13}))")


def build_prefilter_pattern(floor: int = MIN_DIGITS) -> str:
    """Build a regex that matches every text containing a mention, but not years or prices.

    ``floor`` is the minimum digit count. The regex behaves the same in Python, Java and RE2.
    """
    if floor < 1:
        return "[A-Za-z0-9]"
    candidate_regex = rf"[0-9](?:[-A-Za-z._/+)]*(?: \(?)?[0-9]){{{floor - 1}}}"
    return r"@|\+[0-9]|[0-9](?:\.[0-9]+){3}|" + candidate_regex


def digits_needed(value: str) -> int | None:
    """Return the highest digit threshold at which a value is a candidate, or None if unlimited."""
    if len(_TOKEN.findall(value)) != 1:
        raise ValueError(
            f"a seed must be a single token of ASCII letters and digits: {value!r}"
        )
    return None if "@" in value else len(_extract_digits(value))


def find_mentions(
    text: str, least_digits: int = MIN_DIGITS, floor: int = MIN_DIGITS
) -> list[Mention]:
    """Return the seeds (leftmost non-overlapping matches, by kind), then the remaining mentions.

    Two numbers separated only by a space match as one and fail validation. The remaining text is
    therefore searched again with such numbers split, and then searched for candidates. The digit
    threshold for candidates is the lower of ``least_digits`` and ``floor``.
    """

    def build_mention(kind: str, start: int, end: int) -> Mention:
        value = text[start:end]
        refuted = kind == IDENTIFIER and bool(_CARD_OR_IP.fullmatch(value))
        patterns = _extract_context_patterns(text, start, end)
        shape = _classify_shape(value, least_digits)
        return Mention(kind, start, end, instance_of(value), patterns, refuted, shape)

    seeds = list(_find_valid_spans(text, SEED_KINDS))
    remaining_text = _NUMBER_SEPARATOR.sub("\n", _mask_spans(text, seeds))
    numbers = sorted(
        (NUMBER, start, end)
        for _, start, end in _find_valid_spans(remaining_text, ("card", "phone"))
    )
    candidates = _find_candidate_spans(
        _mask_spans(remaining_text, numbers), min(least_digits, floor)
    )
    return [build_mention(*span) for span in [*seeds, *numbers, *candidates]]


def instance_of(value: str) -> int:
    """Hash an identifier, ignoring case and grouping characters."""
    return xxhash.xxh3_64_intdigest(re.sub(r"[ ()+-]", "", value.lower())) >> 1


def redact_text(text: str, spans: list[dict]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _find_valid_spans(text: str, kinds: Sequence[str]) -> Iterator[_Span]:
    for kind in kinds:
        pattern, is_valid = _SEED_RULES[kind]
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            if is_valid(match[0]):
                yield kind, *match.span()


def _mask_spans(text: str, spans: list[_Span]) -> str:
    """Replace each character in the spans with a newline, which no rule matches."""
    parts, cursor = [], 0
    for start, end in sorted(span[1:] for span in spans):
        parts += [text[cursor:start], "\n" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_candidate_spans(text: str, floor: int) -> Iterator[_Span]:
    """Yield spans of potential identifiers: tokens with an "@" or at least ``floor`` digits."""
    for match in _TOKEN.finditer(text):
        token = match[0]
        if (
            not floor
            or not token.isalpha()
            and ("@" in token or len(_extract_digits(token)) >= floor)
        ):
            yield IDENTIFIER, *match.span()


def _classify_shape(value: str, least_digits: int) -> str:
    if "@" in value:
        return "address"
    if _DATE.fullmatch(value):
        return "date"
    is_long = len(_extract_digits(value)) >= least_digits or _CARD_OR_IP.fullmatch(
        value
    )
    return "number" if is_long else "short"


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from adjacent words on the line, with "_" for the span and "0" for numbers."""

    def tokenize(context: str) -> list[str]:
        return [
            "0" if word.isdigit() else word
            for word in _CONTEXT_WORD.findall(context.lower())
        ]

    left = tokenize(text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2])
    right = tokenize(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    windows = [
        (left[-1:], []),
        (left[-2:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    ]
    return sorted(
        {
            " ".join([*before, "_", *after])
            for before, after in windows
            if before or after
        }
    )
