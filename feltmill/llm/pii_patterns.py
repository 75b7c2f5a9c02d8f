"""PII pattern matching: base spans, which are always accepted, and candidate spans, which need classification.

All scans run in linear time, even on a text that is one long run of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Tie-break order for spans with the same start offset. The first four kinds have a base pattern.
KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "address",
    "secret",
    "name",
)
BASE_KINDS = KINDS[:4]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_CAPITALISED = f"{_CAPITAL}{_SMALL}{{1,20}}"

# Looser candidate patterns. Every match has a digit and fits in this window, so scanning only near digits is safe.
_DIGIT_CONTEXT_CHARS = 100
_DIGITS_NEARBY = re.compile(f"[0-9](?:[^0-9]{{0,{2 * _DIGIT_CONTEXT_CHARS}}}+[0-9])*+")
_NUMERIC_PATTERNS = {
    kind: re.compile(rf"(?<![\w+])(?:{pattern})(?!\w)")
    for kind, pattern in {
        "ip": r"(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4}",
        "card": r"[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        "phone": r"(?:\+1[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}",
        "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
        "birth_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        "address": f"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    }.items()
}

# API key prefixes used by well-known services.
KEY_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghu_",
        "ghs_",
        "ghr_",
        "github_pat_",
        "glpat-",
    ),
    *("sk-", "sk_live_", "rk_live_", "xoxa-", "xoxb-", "xoxp-", "xoxs-"),
)

# Secrets have no maximum length. Match long tokens, including dot- or slash-separated segments, and quoted values.
_LONG_TOKEN = re.compile(
    r"(?<![\w+-])[A-Za-z0-9_-]{20,}+(?:[./+]++[A-Za-z0-9_-]++)*+=?+=?+"
)
_TOKEN_CHAR_TABLE = bytes(
    chr(byte) in string.ascii_letters + string.digits + "_-" for byte in range(256)
)
_QUOTED_VALUE = re.compile(
    r"""[=:](?:(?<==)|(?<=["']:)|(?<=password:)) ?["']([^\s"']{8,}+)["']"""
)

_NAME = re.compile(
    rf"{_CAPITAL}(?<!\w.){_SMALL}{{1,20}}+(?=( {_CAPITALISED}(?:-{_CAPITALISED})?)(?!\w))"
)
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]{1,63}+){1,4}"
)


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find well-formed email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and non-overlapping per kind. If one fails validation, shorter matches are not tried.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if _has_digit(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all spans that loosely match a PII format. Many are false positives."""
    for match in _NAME.finditer(text):
        yield Span("name", match.start(), match.end(1))
    if "(at)" in text or "[at]" in text:
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    yield from _find_secrets(text)
    for region in _DIGITS_NEARBY.finditer(text) if _has_digit(text) else ():
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(
                text,
                max(region.start() - _DIGIT_CONTEXT_CHARS, 0),
                region.end() + _DIGIT_CONTEXT_CHARS,
            )
            yield from (
                Span(kind, *match.span()) for match in matches if _has_digit(match[0])
            )


def extract_digits(value: str) -> str:
    """Remove all non-digit characters from the value."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the @, since matching the local part first would rescan it from each character."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()


def _find_secrets(text: str) -> list[Span]:
    """Find quoted values, plus long tokens that mix letters and digits, have a key prefix or follow ``:`` or ``=``."""
    spans = (
        {match.span(1) for match in _QUOTED_VALUE.finditer(text)}
        if "'" in text or '"' in text
        else set()
    )
    for match in _find_long_tokens(text):
        has_letters_and_digits = (
            _has_digit(match[0]) and match[0].lower() != match[0].upper()
        )
        is_assigned = (
            text[max(match.start() - 3, 0) : match.start()]
            .rstrip("'\" ")
            .endswith((":", "="))
        )
        if has_letters_and_digits or is_assigned or match[0].startswith(KEY_PREFIXES):
            spans.add(match.span())
    return [Span("secret", *span) for span in sorted(spans)]


def _find_long_tokens(text: str) -> Iterator[re.Match]:
    """Yield all ``_LONG_TOKEN`` matches, prefiltering with a much faster byte search for sufficiently long runs."""
    token_mask = text.encode("ascii", "replace").translate(_TOKEN_CHAR_TABLE) + b"\0"
    end = 0
    while (start := token_mask.find(b"\1" * 20, end)) >= 0:
        if match := _LONG_TOKEN.match(text, start):
            yield match
        end = match.end() if match else token_mask.find(b"\0", start)


def _has_digit(text: str) -> bool:
    return any(map(text.__contains__, string.digits))


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15
