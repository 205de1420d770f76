"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, :mod:`permuted <barloom.llm.feistel>` among the valid values of its format, and written
back with its original formatting. A pseudonym depends only on the key and the value, so it is consistent across
documents and runs without a lookup table or a shuffle. Anyone who has the key can reverse it.
"""

import datetime
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import ddl_to_arrow_schema, slice_batches
from barloom.llm.corpus import DOC_ID, TEXT, select_texts
from barloom.llm.feistel import FeistelPermutation

MIN_KEY_BYTES = 16
VALIDATED_KINDS = ("email", "iban", "card", "ssn", "ipv4", "date", "phone")

_DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)
_DATE_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Each character of an email's local part stays in its alphabet: digits, ASCII letters or accented Latin-1 letters.
_MAILBOX_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Sequence[str] = VALIDATED_KINDS
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the replaced ``spans`` (``kind``, ``start``, ``end``).

    Supported kinds are the local part of an ``email`` address, an ``iban`` or ``card`` number with a valid
    checksum, an ``ssn``, an ``ipv4`` address, a ``date`` from 1900 to 2099 and a ``phone`` number. ``account`` adds
    16-digit numbers that fail the Luhn check. Pseudonyms preserve the length and validity of the original value,
    and all other text is unchanged. Span offsets are in code points, and ``end`` is exclusive.

    A null text becomes an empty string. Rows are processed independently, regardless of id. Other columns are
    ignored, and empty input gives empty output.
    """
    return _replace_pii(docs, FeistelPermutation(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Sequence[str] = VALIDATED_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and kinds."""
    return _replace_pii(docs, FeistelPermutation(key, backwards=True), kinds)


def _pseudonymize_email(value: str, permutation: FeistelPermutation) -> str:
    local_part, domain = value.split("@")
    lowercased = [char.lower() for char in local_part]
    alphabets = [
        next((alphabet for alphabet in _MAILBOX_ALPHABETS if char in alphabet), [char])
        for char in lowercased
    ]
    substitutions = zip(
        local_part,
        lowercased,
        permutation.of_fields(lowercased, alphabets, f"email@{domain.lower()}"),
        strict=True,
    )
    case_preserved = (
        old if new == lower else new if old == lower else new.upper()
        for old, lower, new in substitutions
    )
    return f"{''.join(case_preserved)}@{domain}"


def _pseudonymize_iban(value: str, permutation: FeistelPermutation) -> str | None:
    def compute_check_digits(account: str) -> str:
        numeric = "".join(
            str(int(char, 36)) for char in f"{account}{value[:2]}00" if char != " "
        )
        return f"{98 - int(numeric) % 97:02}"

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = _replace_digits(
        value[4:],
        _permute_digits(_extract_digits(value[4:]), permutation, f"iban {value[:2]}"),
    )
    return value[:2] + compute_check_digits(account) + account


def _pseudonymize_card(value: str, permutation: FeistelPermutation) -> str | None:
    return (
        None
        if _luhn_remainder(_extract_digits(value))
        else _permute_preserving_luhn(value, permutation)
    )


def _pseudonymize_account(value: str, permutation: FeistelPermutation) -> str | None:
    return (
        _permute_preserving_luhn(value, permutation)
        if _luhn_remainder(_extract_digits(value))
        else None
    )


def _permute_preserving_luhn(value: str, permutation: FeistelPermutation) -> str:
    """Permute the inner digits, keeping the first (the card network) and setting the last to preserve the checksum."""
    digits = _extract_digits(value)
    payload = digits[0] + _permute_digits(
        digits[1:-1], permutation, f"card {digits[0]}"
    )
    return _replace_digits(
        value,
        payload + str((_luhn_remainder(digits) - _luhn_remainder(payload + "0")) % 10),
    )


def _pseudonymize_ssn(value: str, permutation: FeistelPermutation) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(
        field in allowed
        for field, allowed in zip(fields, _SSN_FIELD_RANGES, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.of_fields(fields, _SSN_FIELD_RANGES, "ssn")
    )


def _pseudonymize_ipv4(value: str, permutation: FeistelPermutation) -> str | None:
    octets, octet_ranges = zip(
        *((int(octet), _OCTETS_BY_LENGTH[len(octet)]) for octet in value.split(".")),
        strict=True,
    )
    if not all(
        octet in allowed for octet, allowed in zip(octets, octet_ranges, strict=True)
    ):
        return None
    return ".".join(map(str, permutation.of_fields(octets, octet_ranges, "ipv4")))


def _pseudonymize_date(value: str, permutation: FeistelPermutation) -> str | None:
    date_format = _DATE_FORMATS[value.lstrip(string.digits)[0]]
    try:
        ordinal = datetime.datetime.strptime(value, date_format).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    return datetime.date.fromordinal(
        *permutation.of_fields([ordinal], [_DATE_ORDINALS], "date")
    ).strftime(date_format)


def _pseudonymize_phone(value: str, permutation: FeistelPermutation) -> str | None:
    """Permute the digits after the country code prefix, so a North American number maps the same with or without +1."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = 1 if value.startswith("+1") else 2 if value.startswith("+") else 0
    return _replace_digits(
        value,
        digits[:prefix_length]
        + _permute_digits(digits[prefix_length:], permutation, "phone"),
    )


# Maps each kind to its regex and a function that returns the pseudonym, or None if the value is invalid.
_PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelPermutation], str | None]]] = {
    "email": (
        r"(?u:(?<![\w.%+-])[\w.%+-]{1,64})@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    "account": (r"\d{16}|\d{4}(?:[ -]\d{4}){3}", _pseudonymize_account),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "date": (r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,8}){2,5}",
        _pseudonymize_phone,
    ),
}
# A match must not be part of a longer word or decimal number, but a date may be followed by an ISO 8601 time.
_BOUNDARY_TEMPLATE = r"(?<![A-Za-z0-9])(?<!\d\.)(?:{})(?:(?=T\d)|(?![A-Za-z0-9]|\.\d))"


def _replace_pii(
    docs: DataFrame, permutation: FeistelPermutation, kinds: Sequence[str]
) -> DataFrame:
    if len(permutation.key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    if not kinds or not set(kinds) <= set(_PII_FORMATS):
        raise ValueError(f"kinds must be some of {list(_PII_FORMATS)}")
    formats = {kind: spec for kind, spec in _PII_FORMATS.items() if kind in kinds}
    pii_regex = re.compile(
        _BOUNDARY_TEMPLATE.format("|".join(pattern for pattern, _ in formats.values())),
        re.ASCII,
    )
    ddl = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
    schema = ddl_to_arrow_schema(ddl)

    def rewrite_text(text: str) -> tuple[str, list[tuple[str, int, int]]]:
        spans = []

        def replace_match(match: re.Match) -> str:
            for kind, (pattern, pseudonymize_fn) in formats.items():
                if re.fullmatch(pattern, match[0], re.ASCII) and (
                    pseudonym := pseudonymize_fn(match[0], permutation)
                ):
                    spans.append((kind, *match.span()))
                    return pseudonym
            return match[0]

        return pii_regex.sub(replace_match, text), spans

    def rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT):
            texts = zip(
                batch[TEXT].to_pylist(),
                pc.match_substring_regex(batch[TEXT], "[0-9@]").to_pylist(),
                strict=True,
            )
            results = [
                rewrite_text(text) if may_contain_pii else (text, [])
                for text, may_contain_pii in texts
            ]
            yield pa.record_batch(
                [batch[DOC_ID], *map(list, zip(*results, strict=True))], schema=schema
            )

    return select_texts(docs).mapInArrow(rewrite_batches, ddl)


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _permute_digits(digits: str, permutation: FeistelPermutation, tweak: str) -> str:
    return "".join(permutation.of_fields(digits, [string.digits] * len(digits), tweak))


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    digit_iter = iter(digits)
    return "".join(next(digit_iter) if char.isdigit() else char for char in value)


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )
