"""Extract candidate PII spans from text. Every regex runs in linear time."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Base kinds are identified as PII by format alone. So are "adjoining" spans, which match only after a neighbouring
# span is blanked out, such as a card number directly after an IP address. Labelers vote on all other kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
RULE_BASED_KINDS = (*BASE_KINDS, "adjoining")
KINDS = (*RULE_BASED_KINDS, "name", "address", "number", "secret", "spelled_email")

Span = tuple[int, int, str]

# Number of context characters passed to the labelers on each side of a span.
_CONTEXT_CHARS = 40
_SCHEMA = "array<struct<start: long, end: long, kind: string, text: string, before: string, after: string>>"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_WORD_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_UNSEPARATED_CARD = re.compile(r"(?<![\w.])[0-9]{14,19}+(?!\w)")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile(r"[0-9]")
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_NAME = re.compile(
    rf"({_CAPITALISED}) (?!\1\b)(?:[A-Z]\. )?{_CAPITALISED}(?:[ -]{_CAPITALISED})?\b"
)
_ADDRESS = re.compile(rf"[0-9](?<![\w.-][0-9])[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}\b")
_NUMBER = re.compile(r"[0-9(](?<![\w.+-].)[0-9](?:[ .)/-]{0,2}[0-9]){6,18}(?!\w)")
_SECRET = re.compile(
    r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?![\w-])"
)
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}+ ?[ \[(]at[ \])] ?[\w-]{1,63}+(?: ?[ \[(]dot[ \])] ?[a-z]{2,20}+){1,3}"
)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, trying only word starts and the previous match's end to avoid a scan from every letter."""
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_WORD_START.search(text, end):
        end = match.end()
        yield match


def _is_ip(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def _is_card(match: re.Match) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _find_base_spans(text: str, has_digit: bool = True) -> Iterator[Span]:
    if "@" in text:
        yield from ((*match.span(), "email") for match in _find_emails(text))
    if has_digit:
        yield from (
            (*match.span(), "ip") for match in _IP.finditer(text) if _is_ip(match)
        )
        yield from (
            (*match.span(), "card") for match in _CARD.finditer(text) if _is_card(match)
        )
        yield from (
            (*match.span(), "phone")
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match)) <= 15
        )


def _find_ambiguous_spans(text: str, has_digit: bool) -> Iterator[Span]:
    patterns = {"name": _NAME}
    if has_digit:
        patterns |= {"secret": _SECRET, "number": _NUMBER, "address": _ADDRESS}
    if "dot " in text or "dot]" in text or "dot)" in text:
        patterns["spelled_email"] = _OBFUSCATED_EMAIL
    return (
        (*match.span(), kind)
        for kind, pattern in patterns.items()
        for match in pattern.finditer(text)
    )


def _blank_out_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end, _ in sorted(spans):
        parts += [text[cursor:start], "\0" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_candidates(text: str) -> list[tuple[int, int, str, str, str, str]]:
    """Return (start, end, kind, text, before, after) for each candidate, sorted by start and then by `KINDS` order.

    Ambiguous kinds are matched only outside rule-based spans. Cheap prechecks let most texts skip most regex scans.
    """
    has_digit = bool(_DIGIT.search(text))
    spans = list(_find_base_spans(text, has_digit))
    remaining_text = _blank_out_spans(text, spans)
    card_matches = (
        filter(_is_card, _UNSEPARATED_CARD.finditer(remaining_text))
        if has_digit
        else ()
    )
    adjoining_spans = [(*match.span(), "card") for match in card_matches]
    while adjoining_spans or (
        spans and (adjoining_spans := list(_find_base_spans(remaining_text)))
    ):
        spans += [(start, end, "adjoining") for start, end, _ in adjoining_spans]
        remaining_text, adjoining_spans = (
            _blank_out_spans(remaining_text, adjoining_spans),
            [],
        )
    spans += _find_ambiguous_spans(remaining_text, has_digit)
    return [
        (
            start,
            end,
            kind,
            text[start:end],
            text[max(0, start - _CONTEXT_CHARS) : start],
            text[end : end + _CONTEXT_CHARS],
        )
        for start, end, kind in sorted(
            spans, key=lambda span: (span[0], KINDS.index(span[2]))
        )
    ]


def candidates(text: Column) -> Column:
    """Apply `find_candidates` to a column, returning an array of structs. Offsets are in code points, end-exclusive."""

    @F.arrow_udf(_SCHEMA)
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        fields = dict.fromkeys(("start", "end"), pa.int64())
        fields |= dict.fromkeys(("kind", "text", "before", "after"), pa.string())
        return pa.array(
            [find_candidates(text.as_py()) for text in texts],
            pa.list_(pa.struct(fields)),
        )

    return find_candidates_udf(text)
