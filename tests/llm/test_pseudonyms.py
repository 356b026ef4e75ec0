"""All personal data and secrets in this file are synthetic."""

import re
import unicodedata
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from wardlake.llm.feistel import permute
from wardlake.llm.pseudonyms import pseudonymize_documents, pseudonymize_text

KEY = "a key that is made up for the tests"

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "3782-822463-10005",
    "4111111111111112",
]
PHONES = ["+1 (017) 555-7713", "(017) 555-7713", "017.555.7713", "+44 20 7946 0958"]
DATES = {
    "1987-03-25": "%Y-%m-%d",
    "25.03.1987": "%d.%m.%Y",
    "03/25/1987": "%m/%d/%Y",
    "March 25, 1987": "%B %d, %Y",
}
DAYS = [
    str(date(1900, 1, 1) + timedelta(days)) for days in (*range(0, 73_049, 97), 73_048)
]
IBANS = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
OTHER_IDENTIFIERS = [
    "Ann.Lee7@mail.example.com",
    "ann.lee7@MAIL.example.com",
    "éa.3@example.org",
    "203.0.113.45",
    "667-01-0001",
]
MAILBOXES = ["Иван.Петров", "иван.петров", "Σοφία", "אברהםכהן", "فاطمةعلي", "Żółć.éñü"]
INTERNATIONAL_EMAILS = [f"{mailbox}@example.org" for mailbox in MAILBOXES]
TOKEN = "0123456789abcdef0123456789ABCDEF01234567"
NON_PII_TEXTS = [
    "version 4.0. and 1.2.3.4.5, 256.1.1.1, 3.1415926535897932, 1700000000001",
    "2023-02-30, 1899-12-31, 13/13/2020, 000-12-3456, 666-12-3456, GB83 WEST 1234 5698 7654 32",
    f"commit {TOKEN} by @someone",
]
SENTENCE = f'Call {PHONES[0]}!! Pay {CARDS[0]} {CARDS[3]}, on 1987-03-25T10:00 from {OTHER_IDENTIFIERS[3]}. token = "{TOKEN}"'


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    texts = [
        *CARDS,
        *PHONES,
        *DATES,
        *DAYS,
        *IBANS,
        *OTHER_IDENTIFIERS,
        *INTERNATIONAL_EMAILS,
        *NON_PII_TEXTS,
        SENTENCE,
    ]
    return dict(
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", pseudonymize_text("text", KEY))
        .collect()
    )


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    for char_class, placeholder in {
        "[A-Z]": "A",
        "[a-z]": "a",
        r"\d": "0",
        "[à-öø-ț]": "é",
    }.items():
        text = re.sub(char_class, placeholder, text)
    return text


def luhn_remainder(number: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits(number)[::-1])
        )
        % 10
    )


def test_pseudonymization_changes_values_and_preserves_format(new):
    for value in (*CARDS, *PHONES, *IBANS, *OTHER_IDENTIFIERS, SENTENCE):
        assert new[value] != value and shape(new[value]) == shape(value)


def test_pseudonyms_preserve_checksums_and_validity(new):
    assert [luhn_remainder(new[card]) for card in CARDS] == [0, 0, 0, 1]
    for iban in (new[iban].replace(" ", "") for iban in IBANS):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert ip_address(new["203.0.113.45"])
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new["667-01-0001"]
    )
    dates = {date.fromisoformat(new[day]) for day in DAYS}
    assert (
        len(dates) == len(DAYS)
        and 1900 <= min(dates).year < 1905
        and 2095 < max(dates).year <= 2099
    )


def test_pseudonyms_are_consistent_across_formats_and_texts(new):
    assert digits(new[CARDS[0]]) == digits(new[CARDS[1]])
    assert len({digits(new[phone])[-10:] for phone in PHONES[:3]}) == 1 and new[
        PHONES[3]
    ].startswith("+44 ")
    assert (
        len(
            {
                datetime.strptime(new[text], date_format)
                for text, date_format in DATES.items()
            }
        )
        == 1
    )
    assert new[OTHER_IDENTIFIERS[0]].lower() == new[
        OTHER_IDENTIFIERS[1]
    ].lower() and new[OTHER_IDENTIFIERS[0]].endswith("@mail.example.com")

    expected = SENTENCE.removesuffix(f'{TOKEN}"')
    for value in (PHONES[0], CARDS[0], CARDS[3], "1987-03-25", OTHER_IDENTIFIERS[3]):
        expected = expected.replace(value, new[value])
    assert re.fullmatch(
        re.escape(expected) + f'(?!{TOKEN})[0-9a-fA-F]{{40}}"', new[SENTENCE]
    )


def test_international_email_pseudonyms_preserve_script_and_case(new):
    def get_scripts_and_categories(text: str) -> list[tuple[str, str]]:
        return [
            (unicodedata.name(character).split()[0], unicodedata.category(character))
            for character in text
        ]

    for mailbox, address in zip(MAILBOXES, INTERNATIONAL_EMAILS):
        assert get_scripts_and_categories(new[address]) == get_scripts_and_categories(
            address
        )
        assert 2 * sum(
            old_char == new_char for old_char, new_char in zip(mailbox, new[address])
        ) < len(mailbox)
    assert new[INTERNATIONAL_EMAILS[0]].lower() == new[INTERNATIONAL_EMAILS[1]]


def test_values_that_fail_validation_are_unchanged(new):
    assert [new[text] for text in NON_PII_TEXTS] == NON_PII_TEXTS


def test_feistel_network_is_a_keyed_permutation(spark):
    domain = [list(digits) for digits in product(range(3), range(7), range(10))]
    permuted_columns = (
        permute(col("digits"), lit([3, 7, 10]), lit(secret))
        for secret in ("one", "two")
    )
    first, second = zip(
        *spark.createDataFrame(pa.table({"digits": domain}))
        .select(*permuted_columns)
        .collect()
    )
    assert sorted(first) == sorted(second) == domain
    assert (
        sum(a == b for a, b in zip(first, second)) < 8
        and sum(a == b for a, b in zip(first, domain)) < 8
    )


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark, capsys):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(1)
    result = pseudonymize_documents(docs, KEY)
    assert sort_rows(result.collect()) == sort_rows(docs.collect())
    result.explain()
    assert not re.search(f"Python|Exchange|{KEY}", capsys.readouterr().out)


def test_rejects_short_key():
    with pytest.raises(ValueError, match="32 characters"):
        pseudonymize_text("text", "short")
