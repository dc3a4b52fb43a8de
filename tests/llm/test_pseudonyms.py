"""Tests for format-preserving pseudonymization. All identifiers and keys in this file are synthetic."""

import re
from datetime import date

import pytest

from landfall.llm.feistel import FeistelCipher
from landfall.llm.pseudonyms import pseudonymize, replace_identifiers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

KEY = b"made-up key"
CIPHER = FeistelCipher(KEY)
VALID_IDENTIFIERS = {
    "card": ["4111111111111111", "5500 0000 0000 0004", "3782-822463-10005"],
    "bank_account": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "phone": ["+1 (064) 555-0569", "212-555-0123", "+12125550123", "+44 20 7946 0958"],
    "social_security": ["123-45-6789"],
    "ip_address": ["192.0.2.33", "203.0.113.255"],
    "date": ["2016-02-29", "29.02.2016", "02/29/2016"],
    "email": ["Jo.Doe42@mail7.example.com"],
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "2015-02-29",
    "February 30, 2016",
    "4 Marches 2016",
    "1066-10-14",
    "0.4111111111111111",
    "f4111111111111111",
    "version 3, CC BY 4.0",
    "7" * 5000,
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def replaced(text: str, cipher: FeistelCipher = CIPHER) -> str:
    return replace_identifiers(text, cipher)[0]


@pytest.mark.parametrize("size", [2, 10, 101, 1000])
def test_substitution_is_a_reversible_permutation_without_fixed_points(size):
    ciphertexts = [CIPHER.substitute(value, size, "test") for value in range(size)]
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert (
        [CIPHER.substitute(value, size, "test", step=-1) for value in ciphertexts]
        == sorted(ciphertexts)
        == list(range(size))
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in VALID_IDENTIFIERS.items() for value in values],
)
def test_pseudonym_is_a_different_valid_value_with_the_same_format(kind, value):
    text, [(detected_kind, start, pseudonym)] = replace_identifiers(
        f"é ({value}).", CIPHER
    )
    assert (text, detected_kind, start) == (f"é ({pseudonym}).", kind, 3)
    assert pseudonym != value and shape(pseudonym) == shape(value)
    assert [
        pseudonym_kind
        for pseudonym_kind, _, _ in replace_identifiers(pseudonym, CIPHER)[1]
    ] == [kind]
    assert replaced(value, FeistelCipher(b"another made-up key")) != pseudonym


@pytest.mark.parametrize("text", INVALID_IDENTIFIERS, ids=lambda text: text[:24])
def test_invalid_identifiers_are_unchanged(text):
    assert replace_identifiers(text, CIPHER) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert "+1" + replaced("212-555-0123").replace("-", "") == replaced("+12125550123")
    assert f"{date.fromisoformat(replaced('2016-02-29')):%d.%m.%Y}" == replaced(
        "29.02.2016"
    )
    assert replaced("JO@EXAMPLE.COM").lower() == replaced("jo@example.com")


def test_slash_date_pseudonyms_parse_to_the_same_date_as_iso_pseudonyms():
    for day in (
        date(2016, month, day_of_month)
        for month in range(1, 13)
        for day_of_month in range(13, 29)
    ):
        first, second, year = map(int, replaced(f"{day:%d/%m/%Y}").split("/"))
        parsed_date = (
            date(year, first, second) if first <= 12 else date(year, second, first)
        )
        assert parsed_date == date.fromisoformat(replaced(day.isoformat()))


@pytest.mark.parametrize(
    "layout",
    [
        "{0:%B} {0.day}, {0.year}",
        "{0.day} {0:%B %Y}",
        "{0:%d-%b-%Y}",
        "{0.month}/{0.day}/{0.year}",
    ],
)
def test_month_name_and_unpadded_dates_preserve_format_and_match_iso_pseudonyms(layout):
    for day in (
        date(2016, month, day_of_month)
        for month in (3, 6, 9)
        for day_of_month in range(1, 10)
    ):
        assert replaced(layout.format(day)) == layout.format(
            date.fromisoformat(replaced(day.isoformat()))
        )


def test_adjacent_identifiers_are_replaced_independently():
    values = [value for examples in VALID_IDENTIFIERS.values() for value in examples]
    for first in values:
        for second in values:
            assert (
                replaced(f"{first} {second}!!")
                == f"{replaced(first)} {replaced(second)}!!"
            )


def test_pseudonyms_are_consistent_across_documents_and_other_text_is_unchanged(spark):
    texts = [f"{i} calls to +1 (064) 555-0569" for i in range(20)]
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS, (None, texts[0]), (0, texts[0])),
        "pseudonyms",
    )
    rows = pseudonymize(docs, KEY).collect()
    assert [row.text for row in rows] == [
        *map(replaced, texts),
        *EDGE_CASE_TEXTS,
        replaced(texts[0]),
        replaced(texts[0]),
    ]
    assert [row.n_pseudonyms for row in rows] == [1] * 20 + [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert len({pseudonym.value for row in rows for pseudonym in row.pseudonyms}) == 1
    assert_columns_preserved(rows)
    assert pseudonymize(documents(spark, []), KEY).collect() == []
