import re
from datetime import date, datetime

import pytest

from tests.llm.corpus import collect_by_doc_id, make_texts_df
from tripmart.llm.feistel import FeistelPermutation
from tripmart.llm.pseudonyms import pseudonymize, restore

# The secret and all PII in this module are synthetic test data.
SECRET = "test secret"
VALID_PII = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (212) 555-0134"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.17"),
    ("date", "2020-02-29"),
    ("date", "31.12.1999"),
    ("email", "Kim.Doe7@example.org"),
]
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "1.2.3.256",
    "2021-02-29",
]


def layout(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_feistel_permutation_is_invertible_with_no_fixed_points(size):
    permuted = [
        FeistelPermutation(b"key").number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))
    assert [
        FeistelPermutation(b"key", -1).number(output, size, "tweak")
        for output in permuted
    ] == sorted(permuted)


def test_pseudonymize_preserves_format_and_validity(spark):
    texts = [f"é😀 {value}, then" for _, value in VALID_PII]
    pseudonymized_df = pseudonymize(make_texts_df(spark, texts), SECRET)
    actual = collect_by_doc_id(pseudonymized_df, "text", "spans")
    pseudonyms = [text[3:-6] for text, _ in actual]
    for (pii_type, value), (_, spans), pseudonym in zip(
        VALID_PII, actual, pseudonyms, strict=True
    ):
        assert spans == [(pii_type, 3, 3 + len(value))]
        assert pseudonym != value and layout(pseudonym) == layout(value)

    card_digits = [int(digit) for digit in pseudonyms[0].replace(" ", "")]
    assert (
        sum(card_digits[1::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonyms[2].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert 1900 <= date.fromisoformat(pseudonyms[7]).year < 2100
    assert collect_by_doc_id(restore(pseudonymized_df, SECRET), "text") == texts


def test_pseudonymize_leaves_text_without_valid_pii_unchanged(spark):
    texts = [*INVALID_PII, "version 1.2.3.4.5", "ab4111111111111111", "", None]
    actual = collect_by_doc_id(
        pseudonymize(make_texts_df(spark, texts), SECRET), "text", "n_replaced"
    )
    assert actual == [(text, 0) for text in texts]


def test_pseudonyms_match_across_formats_and_differ_across_secrets(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "2001-03-04",
        "03/04/2001",
        "04.03.2001",
    ]
    docs_df = make_texts_df(spark, [*texts, "word " * 100_000 + texts[0]]).repartition(
        3
    )
    card, dashed_card, iso_date, slash_date, dot_date, long_text = collect_by_doc_id(
        pseudonymize(docs_df, SECRET), "text"
    )
    year, month, day = iso_date.split("-")
    assert card == dashed_card.replace("-", "") == long_text[-16:]
    assert (slash_date, dot_date) == (f"{month}/{day}/{year}", f"{day}.{month}.{year}")
    assert collect_by_doc_id(pseudonymize(docs_df, "another"), "text")[0] != card


@pytest.mark.parametrize("form", ["%B %d, %Y", "%b %d %Y", "%d %B %Y", "%d-%b-%Y"])
def test_month_name_and_numeric_dates_map_to_same_date(spark, form):
    dates = [
        date(1980 + month, month, 2 * month) for month in range(1, 13) if month != 5
    ]
    pseudonymized_df = pseudonymize(
        make_texts_df(spark, [f"{day}; {day:{form}}" for day in dates]), SECRET
    )
    for day, text in zip(
        dates, collect_by_doc_id(pseudonymized_df, "text"), strict=True
    ):
        numeric_date, month_name_date = text.split("; ")
        assert (
            datetime.strptime(month_name_date, form).date()
            == date.fromisoformat(numeric_date)
            != day
        )


def test_dates_with_month_names_are_validated_and_restored(spark):
    valid_dates = ["May 14, 1990", "29 February 2000"]
    invalid_dates = ["30 February 2001", "in May 2001"]
    pseudonymized_df = pseudonymize(
        make_texts_df(spark, valid_dates + invalid_dates), SECRET
    )
    assert collect_by_doc_id(pseudonymized_df, "n_replaced") == [1, 1, 0, 0]
    assert (
        collect_by_doc_id(restore(pseudonymized_df, SECRET), "text")
        == valid_dates + invalid_dates
    )
