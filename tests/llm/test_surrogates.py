import ipaddress
import re

import pytest

from snaplake.llm import queries, surrogates
from snaplake.llm.names import GIVEN_NAMES
from snaplake.llm.surrogates import pseudonymize_pii
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

# All names, addresses and numbers in this file are synthetic test data.
PII_TEXTS = {
    "email": "Write to Jo.Roe7@mail.example.org, or jo.roe7@mail.example.org.",
    "phone": "Call +1 (202) 555-0143 or 202.555.0143; abroad +49 30 5550 1234.",
    "card": "Paid with 4111 1111 1111 1111, that is 4111111111111111.",
    "iban": "To DE89 3704 0044 0532 0130 00 please.",
    "addresses": "From 192.0.2.17 and 2001:db8::8a2e:370, id 000-12-3456.",
    "latin": "Mary Quillfeather met Dr. Oakhollow and John Quillfeather. QUILLFEATHER waved, and Mary left.",
    "cyrillic": "Иван Выдумкин и Анна Выдумкина.",
    "again": "Also 202-555-0143 and Mary Oakhollow.",
    "clean": "The Apache License, Version 2.0, of 2004-01-15: 3.14159265358979323 in v1.2.3.4.5 at 12:30:45. Mary.",
}


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rows(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(PII_TEXTS.values()), *make_edge_case_rows()]),
        "surrogates",
    )
    return pseudonymize_pii(docs_df, "made up").collect()


@pytest.fixture(scope="module")
def by_case(rows):
    return {
        case: next(row for row in rows if row.doc_id == doc_id)
        for doc_id, case in enumerate(PII_TEXTS)
    }


@pytest.fixture(scope="module")
def values(by_case):
    return {
        case: [surrogate.value for surrogate in row.surrogates]
        for case, row in by_case.items()
    }


@pytest.mark.parametrize("case", ["email", "phone", "card", "iban", "addresses"])
def test_surrogates_preserve_format(by_case, values, case):
    assert shape(by_case[case].text) == shape(PII_TEXTS[case])
    assert values[case] and not any(value in PII_TEXTS[case] for value in values[case])


def test_surrogates_are_consistent_across_formats_and_documents(values):
    assert values["email"][0].lower() == values["email"][1]
    assert extract_digits(values["card"][0]) == values["card"][1]
    assert (
        extract_digits(values["phone"][0])
        == "1" + extract_digits(values["phone"][1])
        == "1" + extract_digits(values["again"][0])
    )
    (
        mary,
        surname,
        doctor_surname,
        john,
        repeated_surname,
        uppercase_surname,
        repeated_mary,
    ) = values["latin"]
    assert (repeated_surname, uppercase_surname, repeated_mary) == (
        surname,
        surname.upper(),
        mary,
    )
    assert values["again"][1:] == [mary, doctor_surname]
    assert (
        len(
            {
                mary,
                surname,
                doctor_surname,
                john,
                "Mary",
                "Quillfeather",
                "Oakhollow",
                "John",
            }
        )
        == 8
    )


def test_surrogates_are_valid_for_their_pii_type(by_case, values):
    card_digits = [int(digit) for digit in reversed(values["card"][1])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0 and card_digits[-1] == 4
    iban = values["iban"][0].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert [surrogate.kind for surrogate in by_case["addresses"].surrogates] == [
        "ipv4",
        "ipv6",
        "national_id",
    ]
    assert [
        ipaddress.ip_address(value).version for value in values["addresses"][:2]
    ] == [4, 6]
    assert values["phone"][2].startswith("+49") and values["email"][0].endswith(".org")


def test_name_surrogates_preserve_gender_and_script(values):
    assert (
        values["latin"][0] in GIVEN_NAMES["Latin", "female"]
        and values["latin"][3] in GIVEN_NAMES["Latin", "male"]
    )
    male_name, male_surname, female_name, female_surname = values["cyrillic"]
    assert (
        male_name in GIVEN_NAMES["Cyrillic", "male"]
        and female_name in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{5}ин", male_surname)
        and female_surname == male_surname + "а" != "Выдумкина"
    )


def test_clean_rows_edge_cases_and_other_columns_pass_through(rows, by_case):
    assert (by_case["clean"].text, by_case["clean"].surrogates) == (
        PII_TEXTS["clean"],
        [],
    )
    edge_case_texts = [
        row.text for row in rows if row.doc_id not in range(len(PII_TEXTS))
    ]
    assert sorted(edge_case_texts) == sorted(
        text or "" for _, text in make_edge_case_rows()
    )
    assert_passed_through(rows)


def test_surrogates_stay_unique_when_format_is_exhausted_and_depend_on_secret(
    spark, values, monkeypatch
):
    monkeypatch.setattr(surrogates, "TRIES_IN_FORMAT", 1)
    surnames = [consonant + vowel for consonant in "BCDFGHKLMNPR" for vowel in "aeiou"]
    texts = [PII_TEXTS["card"], " ".join(f"Mr. {surname}," for surname in surnames)]
    card_row, surnames_row = (
        pseudonymize_pii(documents(spark, list(enumerate(texts))), "other")
        .orderBy("doc_id")
        .collect()
    )
    assert len(
        {surrogate.value for surrogate in surnames_row.surrogates} - set(surnames)
    ) == len(surnames)
    assert card_row.surrogates[0].value != values["card"][0]


def test_query_replaces_all_sample_pii_and_preserves_other_text(spark, medium_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    before = dict(
        queries.load_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    after = dict(
        queries.surrogate_texts(spark, medium_tables).select("doc_id", "text").collect()
    )
    pairs = set()
    for doc_id, text in before.items():
        assert pii_pattern.split(after[doc_id]) == pii_pattern.split(text)
        pairs.update(
            zip(
                pii_pattern.findall(text.lower()),
                pii_pattern.findall(after[doc_id].lower()),
            )
        )
    originals, replacements = map(set, zip(*pairs))
    assert len(originals) == len(replacements) == len(
        pairs
    ) > 50 and originals.isdisjoint(replacements)
