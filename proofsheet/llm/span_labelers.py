"""Noisy labeling functions that vote on whether a candidate span is PII: 1 (positive), -1 (negative) or 0 (abstain)."""

import re
from collections.abc import Callable
from typing import NamedTuple

from proofsheet.llm.span_candidates import Span, extract_digits, is_valid_number
from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

# Typical formats for each PII kind.
_TYPICAL_FORMAT_PATTERNS = {
    "email": r"(?i)[a-z0-9].{0,63}(@|[(\[]at[)\]]).{1,255}[^a-z0-9][a-z]{2,24}",
    "ip": r"[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}",
    "card": r"[0-9]{15,16}|[0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "phone": r"\+[0-9]{1,3}([ .-]?\(?[0-9]{2,4}\)?){3,5}|(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    "secret": r"(?i)[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|([a-z]{2,6}[_-]){1,2}[0-9a-z]{20,}",
    "name": r"\w+ [A-Z]\. \w+",
}
# Common false positives for each kind: image filenames, versions, filler digits, amounts, slugs and repeated words.
_FALSE_POSITIVE_PATTERNS = {
    "email": r"(?i).*\.(png|jpe?g|gif|svg|webp|[0-9]+)",
    "ip": r"[0-9](\.[0-9]{1,2}){3}",
    "card": r"([0-9])(\1|[ -])+|([0-9]{1,3}[ -])+[0-9]{1,3}|((19|20)[0-9]{2}[ -]?)+",
    "phone": r"[0-9]{3}([ .][0-9]{3}){2}|((19|20)[0-9]{2}[ .-]?){3}",
    "secret": r"([a-z0-9]{1,12}[_-]){3,}[a-z0-9]{1,12}|[A-Za-z_-]+[0-9]{1,4}",
    "name": r"(\w+) \1",
    "address": r"[0-9]+ (\w+) \1.*",
}
# Common given and family names in several languages.
_PERSON_WORDS = """
    ahmed alice ana anna bob carlos carmen charles claire daniel david elena elizabeth emily emma fatima hans james jane
    jean jennifer john jose juan julia klaus laura linda luis maria marie mary michael mohammed olga paul peter pierre
    priya richard robert sarah sophie susan thomas wei william yuki
    brown chen davis dubois fernandez fischer garcia gonzalez ivanov johnson jones khan kim kumar lee lopez martin
    martinez miller müller nguyen patel rodriguez rossi schmidt schneider silva singh smith taylor wang williams wilson
"""
# Capitalised words that start sentences, address people, or name places and organisations.
_NON_NAME_WORDS = """
    an and as at by dear dr for from hello hi in it mr mrs ms of on our that the this to we with
    avenue bank city college company general inc institute lake license ltd new north public road south states street
    united university
"""
# Known prefixes, suffixes and keywords for each kind: top-level domains, card issuer prefixes, country calling codes,
# access key prefixes and street types.
_GAZETTEER_PATTERNS = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|eu|uk|us|de|fr|es|it|nl|ch|ca|au|in|jp|cn|br|ru)$",
    "card": r"^(4|5[1-5]|2[2-7]|3[04-8]|6011|62|64[4-9]|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(AKIA|AIza|gh[opsu]_|glpat-|[ps]k[_-]|xox[abp]-)",
    "name": rf"(?i)\b({'|'.join(_PERSON_WORDS.split())})\b",
    "address": r"\b(Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way)\b",
}
# Known non-PII values: unattended mailboxes, reserved addresses, unissued prefixes and placeholders.
_EXEMPT_PATTERNS = {
    "email": r"(?i)^(no-?reply|postmaster|webmaster)\b",
    "ip": r"^(0|127|255)\.",
    "card": r"^[01789]",
    "ssn": r"^(000|666|9)|-00-|0000$",
    "secret": r"(?i)example|placeholder|xxxx",
    "name": rf"(?i)\b({'|'.join(_NON_NAME_WORDS.split())})\b",
}
# Context keywords that typically precede each kind.
_POSITIVE_CONTEXT_WORDS = {
    "email": "contact correo courriel email mail mailto reach write",
    "ip": "address client connected host ip login server",
    "card": "amex card carte credit debit karte mastercard paid payment tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone telephone",
    "ssn": "security social ssn taxpayer",
    "secret": "apikey authorization bearer credential key password secret token",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient prof regards señor señora signed sincerely",
    "address": "address deliver home lives resides ship",
}
# Context keywords that typically precede non-PII numbers and codes.
_NEGATIVE_CONTEXT_WORDS = "build checksum commit doi hash invoice isbn order release section serial sha version".split()


class Mention(NamedTuple):
    """A candidate span's text and its surrounding context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        kind, start, end, _ = span
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        return cls(kind, text[start:end], before, text[end : end + _CONTEXT_CHARS])

    def words_before(self) -> list[str]:
        """Return the preceding context words, lowercased, nearest first and padded with empty strings."""
        return (
            _LETTERS_PATTERN.findall(self.before.lower())[::-1] + [""] * _CONTEXT_WORDS
        )[:_CONTEXT_WORDS]


def by_form(mention: Mention) -> int:
    """Vote on whether the span matches a typical format for its kind or a known false positive."""
    return _lookup_vote(
        mention, re.fullmatch, _TYPICAL_FORMAT_PATTERNS, _FALSE_POSITIVE_PATTERNS
    )


def by_boundary(mention: Mention) -> int:
    """Vote negative if the span is embedded in a longer word or number."""
    is_embedded = re.search(r"(\w|[0-9][.,/-])\Z", mention.before[-2:]) or re.match(
        r"\w|[.,/-][0-9]", mention.after
    )
    return -1 if is_embedded else 0


def by_content(mention: Mention) -> int:
    """Vote on whether a number passes validation for its kind, or whether a secret looks random."""
    if mention.kind in ("ip", "card", "phone"):
        return 1 if is_valid_number(mention.kind, mention.value) else -1
    if mention.kind == "secret":
        return (
            1
            if len(set(mention.value)) > 11
            and 10 * len(extract_digits(mention.value)) >= len(mention.value)
            else -1
        )
    return 0


def by_gazetteer(mention: Mention) -> int:
    """Vote on whether any part of the span matches the gazetteer or a known non-PII value."""
    return _lookup_vote(mention, re.search, _GAZETTEER_PATTERNS, _EXEMPT_PATTERNS)


def by_context(mention: Mention) -> int:
    """Vote according to the nearest context keyword before the span."""
    for word in mention.words_before():
        if word in _POSITIVE_CONTEXT_WORDS[mention.kind].split():
            return 1
        if word in _NEGATIVE_CONTEXT_WORDS:
            return -1
    return 0


LABELERS = (by_form, by_boundary, by_content, by_gazetteer, by_context)


def _lookup_vote(
    mention: Mention,
    match_fn: Callable,
    positive_patterns: dict[str, str],
    negative_patterns: dict[str, str],
) -> int:
    for vote, patterns in ((-1, negative_patterns), (1, positive_patterns)):
        if mention.kind in patterns and match_fn(patterns[mention.kind], mention.value):
            return vote
    return 0
