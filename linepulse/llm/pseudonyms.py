"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is detected by regex, validated, and mapped to another valid value of the same format by
a keyed permutation. The mapping is deterministic and one-to-one across all documents, and needs no
lookup table or shuffle. Anyone with the key can reverse it.
"""

import re
import string
from collections.abc import Callable, Iterator
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.llm.batches import with_text_results
from linepulse.llm.feistel import Feistel

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Value ranges of one-, two- and three-digit IPv4 octets.
_OCTETS = (range(10), range(10, 100), range(100, 256))

# Boundary lookarounds: a match must not be attached to a word or to another group of digits.
_BEFORE = r"(?<!\w)(?<!\d[-./])"
_AFTER = r"(?!\w)(?![-./]\d)"
_MONTH = f"(?P<name>{'|'.join(_MONTHS)})"
# Every PII format contains one of these tokens, so lines without any can be skipped.
_PII_PREFILTER = re.compile(r"[0-9@=:]|AKIA|ASIA")


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    reverse: bool = False,
    text_column: str = "text",
    spans_column: str = "pseudonyms",
) -> DataFrame:
    """Pseudonymize PII in the text column using ``key``, or restore it if ``reverse`` is set.

    Covers card numbers (Luhn check), IBANs (mod 97), US social security numbers, phone numbers,
    IPv4 addresses, calendar dates from 1900 to 2099, the local part of email addresses, access keys
    and secret assignments. Values that fail validation are left unchanged. Adds or replaces
    ``spans_column`` with each pseudonym's ``kind`` and its ``start`` and ``stop`` offsets in the
    output text, in code points.

    Null text stays null and has no spans. Overlapping matches are resolved by earliest start, then
    longest match. Rows are processed independently, so ids and duplicate rows have no effect, and
    all other columns pass through. Empty input returns no rows.
    """
    cipher = Feistel(key, inverse=reverse)

    def pseudonymize_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*(_pseudonymize_text(text, cipher) for text in texts.to_pylist()))

    spans_field = f"`{spans_column}` array<struct<kind string, start int, stop int>>"
    output_schema = f"`{text_column}` string, {spans_field}"
    return with_text_results(
        docs, text_column, lambda: pseudonymize_batch, output_schema
    )


def _pseudonymize_card(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, keeping the network digit and recomputing the check digit."""
    digits = _digits(match[0])
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _pseudonymize_characters(
        f"card{digits[0]}", digits[1:-1], cipher
    )
    return _restore_separators(match[0], payload + _luhn_digit(payload))


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_iban(match: re.Match, cipher: Feistel) -> str | None:
    iban = match[0].replace(" ", "")
    country, account = iban[:2], iban[4:]
    if len(iban) < 15 or _iban_check_digits(country, account) != iban[2:4]:
        return None
    account = _pseudonymize_characters(f"iban{country}", account, cipher)
    return _restore_separators(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def _pseudonymize_ssn(match: re.Match, cipher: Feistel) -> str | None:
    def is_valid(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_digits(match[0]))
    if not is_valid(number):
        return None
    return _restore_separators(
        match[0], f"{cipher.number('ssn', number, 10**9, is_valid):09d}"
    )


def _pseudonymize_nanp_phone(match: re.Match, cipher: Feistel) -> str:
    """Pseudonymize a NANP number, preserving area code and exchange validity to keep its format."""

    def check_prefixes(number: int) -> tuple[bool, bool]:
        return number // 10**9 >= 2, number // 10**6 % 10 >= 2

    digits = _digits(match[0])
    number = cipher.number("phone", int(digits[-10:]), 10**10, check_prefixes)
    return _restore_separators(match[0], f"{digits[:-10]}{number:010d}")


def _pseudonymize_international_phone(match: re.Match, cipher: Feistel) -> str:
    """Pseudonymize a phone number, keeping the first three digits to preserve the country code."""
    digits = _digits(match[0])
    return _restore_separators(
        match[0],
        digits[:3] + _pseudonymize_characters(f"phone{digits[:3]}", digits[3:], cipher),
    )


def _pseudonymize_ip_address(match: re.Match, cipher: Feistel) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTETS[len(part) - 1] for part in parts]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges, strict=True)):
        return None
    return ".".join(map(str, cipher.choices("ip", octets, ranges)))


def _pseudonymize_date(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a date by its ordinal so that the mapping is shared across date formats."""
    fields = match.groupdict()
    month = (
        _MONTHS.index(fields["name"]) + 1 if "name" in fields else int(fields["month"])
    )
    try:
        ordinal = date(int(fields["year"]), month, int(fields["day"])).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal < _END_DAY:
        return None

    def is_ambiguous_day(day_offset: int) -> bool:
        return date.fromordinal(_FIRST_DAY + day_offset).day <= 12

    # DD/MM/YYYY is only detected when the day is above 12, so the pseudonym's day must be too.
    invariant = is_ambiguous_day if fields.get("slash") else None
    day_offset = cipher.number(
        "date", ordinal - _FIRST_DAY, _END_DAY - _FIRST_DAY, invariant
    )
    new_date = date.fromordinal(_FIRST_DAY + day_offset)
    day = str(new_date.day) if "name" in fields else f"{new_date.day:02d}"
    replacements = {
        "year": new_date.year,
        "month": f"{new_date.month:02d}",
        "name": _MONTHS[new_date.month - 1],
        "day": day,
    }
    text = match[0]
    for field in sorted(
        replacements.keys() & fields.keys(), key=match.start, reverse=True
    ):
        start, stop = (offset - match.start() for offset in match.span(field))
        text = f"{text[:start]}{replacements[field]}{text[stop:]}"
    return text


def _pseudonymize_private_group(match: re.Match, cipher: Feistel) -> str:
    start, stop = (offset - match.start() for offset in match.span("private"))
    return (
        match[0][:start]
        + _pseudonymize_characters("characters", match["private"], cipher)
        + match[0][stop:]
    )


def _pseudonymize_characters(tweak: str, text: str, cipher: Feistel) -> str:
    """Pseudonymize ASCII letters and digits, preserving character class, case and separators."""
    alphabets = [
        next((a for a in _ALPHABETS if character in a), character) for character in text
    ]
    return "".join(cipher.choices(tweak, text, alphabets))


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _restore_separators(template: str, characters: str) -> str:
    """Format ``characters`` with the separators from ``template``."""
    char_iter = iter(characters)
    return "".join(
        next(char_iter) if character.isalnum() else character for character in template
    )


class _PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, Feistel], str | None]
    """Return the replacement, or None if the match fails validation."""


def _compile_formats(
    kind: str, replacer: Callable, *patterns: str, after: str = _AFTER
) -> list[_PiiFormat]:
    compiled = (
        re.compile(f"{_BEFORE}(?:{pattern}){after}", re.ASCII) for pattern in patterns
    )
    return [_PiiFormat(kind, pattern, replacer) for pattern in compiled]


_PII_FORMATS = [
    *_compile_formats(
        "card",
        _pseudonymize_card,
        r"[2-6]\d{12,18}",
        r"[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})",
    ),
    *_compile_formats(
        "iban",
        _pseudonymize_iban,
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    ),
    *_compile_formats("ssn", _pseudonymize_ssn, r"\d{3}-\d\d-\d{4}"),
    *_compile_formats(
        "phone",
        _pseudonymize_nanp_phone,
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        r"(?:1[.-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}",
    ),
    *_compile_formats(
        "phone", _pseudonymize_international_phone, r"\+[2-9](?:[ ().-]{0,2}\d){7,14}"
    ),
    *_compile_formats(
        "ip_address",
        _pseudonymize_ip_address,
        r"\d{1,3}(?:\.\d{1,3}){3}",
        after=r"(?!\w)(?!\.\d)",
    ),
    *_compile_formats(
        "date",
        _pseudonymize_date,
        r"(?P<year>\d{4})([-/])(?P<month>\d\d)\2(?P<day>\d\d)",
        after=rf"(?:{_AFTER}|(?=T\d))",
    ),
    *_compile_formats(
        "date",
        _pseudonymize_date,
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
        r"(?P<day>1[3-9]|[23]\d)(?P<slash>/)(?P<month>\d\d?)/(?P<year>\d{4})",
        r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
        rf"{_MONTH} (?P<day>\d\d?),? (?P<year>\d{{4}})",
        rf"(?P<day>\d\d?) {_MONTH} (?P<year>\d{{4}})",
    ),
    *_compile_formats(
        "email",
        _pseudonymize_private_group,
        r"(?u:(?P<private>[\w.%+-]{1,64})@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
    ),
    *_compile_formats(
        "secret",
        _pseudonymize_private_group,
        r"(?:AKIA|ASIA)(?P<private>[A-Z\d]{16})",
        r"""\w{0,32}(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""
        r"(?=[\w+/-]{0,64}\d)(?P<private>[\w+/-]{8,})",
        after=r"(?!\w)",
    ),
]


def _find_replacements(
    text: str, cipher: Feistel
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, stop, kind, pseudonym) for each valid match, by start, then longest first."""
    line_end = 0
    while prefilter_match := _PII_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        replacements = [
            (*match.span(), kind, replacement)
            for kind, pattern, replacer in _PII_FORMATS
            for match in pattern.finditer(text, line_start, line_end)
            if (replacement := replacer(match, cipher)) is not None
        ]
        yield from sorted(replacements, key=lambda item: (item[0], -item[1]))


def _pseudonymize_text(
    text: str | None, cipher: Feistel
) -> tuple[str | None, list[tuple]]:
    if text is None:
        return None, []
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, replacement in _find_replacements(text, cipher):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
            spans.append((kind, start + shift, start + shift + len(replacement)))
            cursor = stop
            shift = shift + len(replacement) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans
