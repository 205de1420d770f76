"""Test format-preserving pseudonymization. All PII and keys in this module are synthetic."""

import datetime
import ipaddress
import re

import pytest

from barloom.llm.feistel import FeistelPermutation
from barloom.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    sort_documents,
    make_text,
    with_edge_case_rows,
)

SECRET_KEY = b"a key that is only for tests"
PII_VALUES = [
    ("email", "Zoë.Doe42@mail.example.com"),
    ("email", "zoë.doe42@MAIL.example.com"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "GB82WEST12345698765432"),
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111111"),
    ("card", "3782-822463-10005"),
    ("ssn", "123-45-6789"),
    ("ipv4", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
]


def pseudonymize_values(spark, values, key=SECRET_KEY, **options):
    rows = [(doc_id, f"😀 see {value}. Thanks") for doc_id, value in enumerate(values)]
    return sorted(
        pseudonymize(make_documents_df(spark, rows), key, **options).collect()
    )


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    digits = [int(char) for char in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    rows = pseudonymize_values(spark, [value for _, value in PII_VALUES])
    pseudonyms = [
        row.text.removeprefix("😀 see ").removesuffix(". Thanks") for row in rows
    ]
    for (kind, value), row, pseudonym in zip(PII_VALUES, rows, pseudonyms, strict=True):
        assert [tuple(span) for span in row.spans] == [(kind, 6, 6 + len(value))]
        assert pseudonym != value
        assert [(c.isdigit(), c.isupper(), c.isalnum() or c) for c in pseudonym] == [
            (c.isdigit(), c.isupper(), c.isalnum() or c) for c in value
        ]
    assert pseudonyms[0].lower() == pseudonyms[1].lower()
    assert pseudonyms[2].replace(" ", "") == pseudonyms[3]
    assert (
        int(
            "".join(
                str(int(char, 36)) for char in pseudonyms[3][4:] + pseudonyms[3][:4]
            )
        )
        % 97
        == 1
    )
    assert extract_digits(pseudonyms[4]) == pseudonyms[5]
    assert all(map(passes_luhn, pseudonyms[4:7]))
    assert ipaddress.ip_address(pseudonyms[8])
    assert (
        f"{datetime.date.fromisoformat(pseudonyms[9]):%d.%m.%Y %m/%d/%Y}"
        == f"{pseudonyms[10]} {pseudonyms[11]}"
    )
    assert extract_digits(pseudonyms[12]) == "1" + extract_digits(pseudonyms[13])


def test_different_keys_produce_different_pseudonyms(spark):
    values = [value for _, value in PII_VALUES]
    texts_a, texts_b = (
        {row.text for row in pseudonymize_values(spark, values, key)}
        for key in (SECRET_KEY, SECRET_KEY[::-1])
    )
    assert not texts_a & texts_b


def test_invalid_values_are_unchanged(spark):
    values = [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "1983-02-29",
    ]
    values += [
        "1850-01-01",
        "0.4111111111111111",
        "x4111111111111111",
        "version 2.0",
        "+1 2 3",
        "name@host",
        "١٢٣-٤٥-٦٧٨٩",
    ]
    assert [(row.text, row.spans) for row in pseudonymize_values(spark, values)] == [
        (f"😀 see {value}. Thanks", []) for value in values
    ]
    (account_row,) = pseudonymize_values(spark, values[:1], kinds=["card", "account"])
    assert account_row.spans[0].kind == "account"
    assert values[0] not in account_row.text
    assert not passes_luhn(account_row.text)


def test_pseudonymize_and_restore_round_trip(spark):
    pii_text = " and ".join(value for _, value in PII_VALUES)
    dates_and_ips = " ".join(
        f"{datetime.date(1990, 1, 1) + datetime.timedelta(day)} 10.{day % 256}.0.1"
        for day in range(2_000)
    )
    rows = with_edge_case_rows(
        [
            pii_text,
            dates_and_ips,
            f"{make_text('long', 200_000)} {pii_text}",
            "9" * 100_000,
            "a." * 50_000 + "@",
        ]
    )
    pseudonymized_df = pseudonymize(make_documents_df(spark, rows), SECRET_KEY)
    assert not any(
        value in row.text
        for row in pseudonymized_df.collect()
        for _, value in PII_VALUES
        if value != "1984-02-29"
    )
    assert_rows_equal(
        restore(pseudonymized_df, SECRET_KEY).drop("spans"), sort_documents(rows)
    )


@pytest.mark.parametrize("size", [1, 2, 10, 156, 1_000])
def test_feistel_permutation_is_invertible_for_any_domain_size(size):
    permuted = [
        FeistelPermutation(SECRET_KEY).of_number(value, size, "test")
        for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelPermutation(SECRET_KEY, backwards=True).of_number(value, size, "test")
        for value in permuted
    ] == list(range(size))


def test_handles_empty_input_and_rejects_short_keys(spark):
    assert pseudonymize(make_documents_df(spark, []), SECRET_KEY).count() == 0
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(make_documents_df(spark, []), b"short")
