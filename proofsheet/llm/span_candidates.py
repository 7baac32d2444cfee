"""Find candidate PII spans in text. All scans run in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "name", "address")
STRICT_KINDS = KINDS[:4]

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++"
)
# Prefilter: numeric PII kinds are only searched for within runs that start like a number.
_NUMERIC_RUN_PATTERN = re.compile(r"[+(0-9][ +().0-9-]*")
_STRICT_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_NUMBER_PATTERNS = {
    "phone": re.compile(
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"
    ),
    "ssn": re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
}
_LOOSE_WORD_PATTERNS = {
    "secret": re.compile(r"(?<![\w-])[\w-]{20,}+", re.ASCII),
    "name": re.compile(r"[A-Z](?<!\w.)[a-zà-ÿ]++ (?=((?:[A-Z]\. )?[A-Z][a-zà-ÿ]++))"),
    "address": re.compile(r"[0-9](?<!\w.)[0-9]{0,4}(?: [A-Z][a-z]++){2,4}"),
}
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """The code point range ``[start, end)``. A strict span matches its kind's exact format and passes validation."""

    kind: str
    start: int
    end: int
    is_strict: bool = False


def find_candidate_spans(text: str) -> list[Span]:
    """Return all strict and loose spans, sorted by start and then ``KINDS`` order. Spans may overlap."""
    spans = [*_find_email_spans(text), *_find_number_spans(text), *_words(text)]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), -span.end)
    )


def extract_digits(value: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(value))


def is_valid_number(kind: str, value: str) -> bool:
    """Validate an IP address (octets up to 255), card (12 to 19 digits, Luhn checksum) or phone (9 to 15 digits)."""
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = extract_digits(value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted) % 10 == 0
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match domains first and extend them leftwards, since trying every start position in a long word is quadratic."""
    for pattern in (_DOMAIN_PATTERN, _OBFUSCATED_DOMAIN_PATTERN):
        min_start = 0
        for domain in pattern.finditer(text):
            prefix = text[min_start : domain.start()]
            prefix = prefix if pattern is _DOMAIN_PATTERN else prefix.removesuffix(" ")
            local_part_offset = len(prefix.rstrip(_EMAIL_LOCAL_PART_CHARS))
            if local_part_offset < len(prefix):
                yield Span(
                    "email",
                    min_start + local_part_offset,
                    domain.end(),
                    is_strict=pattern is _DOMAIN_PATTERN,
                )
                min_start = domain.end()
            else:
                min_start = domain.start()


def _find_number_spans(text: str) -> Iterator[Span]:
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern in _STRICT_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text, *numeric_run.span()):
                if kind != "card" or 12 <= len(extract_digits(match[0])) <= 19:
                    yield Span(
                        kind, *match.span(), is_strict=is_valid_number(kind, match[0])
                    )
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *numeric_run.span())
            )


def _words(text: str) -> Iterator[Span]:
    yield from (
        Span("name", match.start(), match.end(1))
        for match in _LOOSE_WORD_PATTERNS["name"].finditer(text)
    )
    if _DIGIT_PATTERN.search(text):
        for kind in ("secret", "address"):
            matches = _LOOSE_WORD_PATTERNS[kind].finditer(text)
            yield from (
                Span(kind, *match.span())
                for match in matches
                if _DIGIT_PATTERN.search(match[0])
            )
