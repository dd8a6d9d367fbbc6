"""Pseudonymize PII (identifiers, dates and addresses) with keyed, format-preserving values."""

import hashlib
import re
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, size, struct

from tripmart.llm.feistel import FeistelPermutation
from tripmart.llm.frames import with_struct_fields
from tripmart.llm.tasks import map_text_batches

# English month names. Their three-letter abbreviations are also recognized.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_ABBREVIATIONS = [name[:3] for name in MONTHS]
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS + _MONTH_ABBREVIATIONS)})"

# Regex for each kind of PII. Only the first pattern to match at a position is validated.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
    "ipv4": r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)",
    "date": (
        r"\d{4}[-/]\d{2}[-/]\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}"
        rf"|{_MONTH_PATTERN} \d\d?,? \d{{4}}|\d\d?[ -]{_MONTH_PATTERN}[ -]\d{{4}}"
    ),
}
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_COMBINED_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items()
)
_PII_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_COMBINED_PII_PATTERN})(?:(?![A-Za-z0-9])|(?=T\d\d:))",
    re.ASCII,
)
_FIELDS = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"


def pseudonymize(docs: DataFrame, secret: str, day_first: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add the replaced ``spans`` and ``n_replaced``.

    A Feistel network keyed with ``secret`` maps each valid value to a valid value of the same
    format. Equal values therefore get the same pseudonym across documents regardless of
    punctuation, and distinct values never collide. No shuffle or lookup table is needed.

    Card numbers must pass the Luhn check and IBANs the mod-97 check; social security numbers, IPv4
    addresses and dates (1900 to 2099) must be in range. Invalid values are left unchanged. Phone
    numbers keep their country code and email addresses keep their domain. ``01/02/2020`` is parsed
    as January 2 unless ``day_first`` is set. Spans are code point offsets into the original text,
    end exclusive.

    Null and empty texts are unchanged and have no spans. Texts are never truncated, and all rows,
    including duplicates, are processed independently.
    Empty input gives empty output. Other columns are preserved unless an output overwrites them.
    """
    return _rewrite(docs, secret, day_first, step=1)


def restore(docs: DataFrame, secret: str, day_first: bool = False) -> DataFrame:
    """Restore the original values replaced by `pseudonymize`.

    Only date formatting can differ: a single-digit day or month may gain a leading zero, and an
    abbreviated month is restored as its full name if its pseudonym was May.
    """
    return _rewrite(docs, secret, day_first, step=-1)


def _rewrite(docs: DataFrame, secret: str, day_first: bool, step: int) -> DataFrame:
    if not secret:
        raise ValueError("the secret must not be empty")
    rewriter = _PiiRewriter(
        FeistelPermutation(hashlib.sha256(secret.encode()).digest(), step), day_first
    )
    result = map_text_batches(docs.sparkSession, _FIELDS, rewriter.rewrite_all)
    return with_struct_fields(
        docs,
        struct(
            coalesce(result["text"], "text").alias("text"),
            size(result["spans"]).cast("bigint").alias("n_replaced"),
            result["spans"].alias("spans"),
        ),
    )


@dataclass(frozen=True)
class _PiiRewriter:
    """Replaces PII matches with pseudonyms.

    Each key of `PII_PATTERNS` names a method that returns a pseudonym, or None for invalid values.
    """

    cipher: FeistelPermutation
    day_first: bool

    def rewrite_all(self, texts: pa.Array) -> tuple[list, list]:
        """Return rewritten texts and spans. Unchanged texts are null to avoid serializing them."""
        rewritten = [None] * len(texts)
        spans = [()] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            rewritten[row_idx], spans[row_idx] = self.rewrite(texts[row_idx].as_py())
        return rewritten, spans

    def rewrite(self, text: str) -> tuple[str | None, list]:
        spans = []

        def replace_match(match: re.Match) -> str:
            pseudonym = getattr(self, match.lastgroup)(match[0])
            if pseudonym:
                spans.append((match.lastgroup, *match.span()))
            return pseudonym or match[0]

        rewritten = _PII_REGEX.sub(replace_match, text)
        return rewritten if spans else None, spans

    def email(self, value: str) -> str:
        local_part, _, domain = value.partition("@")
        return _replace_alphanumeric(
            value,
            self._permute(
                _normalize_alphanumeric(local_part), f"email/{domain.lower()}"
            ),
        )

    def iban(self, value: str) -> str | None:
        normalized = _normalize_alphanumeric(value)
        country = normalized[:2]
        check_digits = normalized[2:4]
        account = normalized[4:]
        if check_digits != _iban_check_digits(country, account):
            return None
        account = self._permute(account, f"iban/{country}")
        return _replace_alphanumeric(
            value, country + _iban_check_digits(country, account) + account
        )

    def card(self, value: str) -> str | None:
        number = _normalize_alphanumeric(value)
        if number[0] not in "23456" or number[-1] != _luhn_check_digit(number[:-1]):
            return None
        payload = number[0] + self._permute(number[1:-1], f"card/{number[0]}")
        return _replace_alphanumeric(value, payload + _luhn_check_digit(payload))

    def ssn(self, value: str) -> str | None:
        number = _normalize_alphanumeric(value)
        if not _is_valid_ssn(number):
            return None
        number = self._permute(number, "ssn")
        while not _is_valid_ssn(number):
            number = self._permute(number, "ssn")
        return _replace_alphanumeric(value, number)

    def phone(self, value: str) -> str:
        number = _normalize_alphanumeric(value)
        # Country calling codes have up to three digits; those starting with 1 or 7 have only one.
        prefix_len = (1 if number[0] in "17" else 3) if value.startswith("+") else 0
        return _replace_alphanumeric(
            value, number[:prefix_len] + self._permute(number[prefix_len:], "phone")
        )

    def ipv4(self, value: str) -> str | None:
        octets = [int(octet) for octet in value.split(".")]
        if max(octets) > 255 or value != ".".join(map(str, octets)):
            return None
        ranges_by_width = (range(10), range(10, 100), range(100, 256))
        alphabets = [ranges_by_width[len(str(octet)) - 1] for octet in octets]
        return ".".join(map(str, self.cipher.symbols(octets, alphabets, "ipv4")))

    def date(self, value: str) -> str | None:
        parts = re.findall(r"\w+", value)
        if parts[0].isalpha():
            field_order = ("month", "day", "year")
        elif len(parts[0]) == 4:
            field_order = ("year", "month", "day")
        elif parts[1].isalpha() or "." in value or self.day_first:
            field_order = ("day", "month", "year")
        else:
            field_order = ("month", "day", "year")
        raw_fields = dict(zip(field_order, parts, strict=True))
        try:
            date_value = date(
                **{name: _parse_date_part(part) for name, part in raw_fields.items()}
            )
        except ValueError:
            return None
        if not FIRST_DAY <= date_value <= LAST_DAY:
            return None
        ordinal_range = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
        date_value = date.fromordinal(
            *self.cipher.symbols([date_value.toordinal()], [ordinal_range], "date")
        )
        field_values = (getattr(date_value, name) for name in field_order)
        return re.sub(
            r"\w+",
            lambda match: _format_date_part(next(field_values), like=match[0]),
            value,
        )

    def _permute(self, symbols: str, tweak: str) -> str:
        """Apply the cipher to a string, mapping digits to digits and letters to letters."""
        alphabets = [
            digits if symbol in digits else ascii_lowercase for symbol in symbols
        ]
        return "".join(self.cipher.symbols(symbols, alphabets, tweak))


def _normalize_alphanumeric(value: str) -> str:
    """Lowercase a value and remove its non-alphanumeric characters."""
    return "".join(filter(str.isalnum, value.lower()))


def _replace_alphanumeric(value: str, symbols: str) -> str:
    """Replace the first alphanumeric characters with ``symbols``, preserving case and the rest."""
    replacements = iter(symbols)
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        value,
        count=len(symbols),
    )


def _parse_date_part(part: str) -> int:
    return int(part) if part.isdigit() else _MONTH_ABBREVIATIONS.index(part[:3]) + 1


def _format_date_part(number: int, like: str) -> str:
    """Format a day, month or year in the same style as ``like``."""
    if like.isdigit():
        return str(number).zfill(len(like))
    return (MONTHS if like in MONTHS else _MONTH_ABBREVIATIONS)[number - 1]


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _is_valid_ssn(ssn: str) -> bool:
    area = int(ssn[:3])
    group = int(ssn[3:5])
    serial = int(ssn[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
