"""Tests for PII pseudonymization. All numbers, dates, addresses and keys are synthetic or published examples."""

import re
from datetime import date, datetime, timedelta

from signalyard.llm import queries
from signalyard.llm.pii_formats import KINDS
from signalyard.llm.pseudonyms import pseudonymise, depseudonymise
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    uses_python_udf,
    read_documents,
)

KEY = "a key for the tests"
# Each row is a PII type followed by one value in one or more formats.
VALUES = [
    ("card", "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"),
    ("card", "378282246310005", "3782 822463 10005"),
    ("iban", "GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "078-05-1120"),
    ("phone", "(212) 555-0134", "212.555.0134", "+1 (212) 555-0134", "+12125550134"),
    ("phone", "+44 20 7946 0958", "+442079460958"),
    ("ip", "192.0.2.44"),
    ("email", "Jo.Doe+7@mail.example.com", "jo.doe+7@mail.example.com"),
]
DATE_LAYOUTS = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")


def pseudonymize_texts(spark, texts, key=KEY):
    rows_by_id = collect_by_doc_id(
        pseudonymise(make_documents_df(spark, enumerate(texts)), key)
    )
    return {text: rows_by_id[i] for i, text in enumerate(texts)}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_pseudonyms_preserve_format_and_are_consistent_across_variants(spark):
    rows_by_text = pseudonymize_texts(
        spark, [f"At {value}, then." for _, *variants in VALUES for value in variants]
    )
    for kind, *variants in VALUES:
        pseudonyms = []
        for value in variants:
            row = rows_by_text[f"At {value}, then."]
            pseudonyms.append(
                pseudonym := row["text"].removeprefix("At ").removesuffix(", then.")
            )
            assert pseudonym != value and shape(pseudonym) == shape(value)
            assert {name: row[f"n_{name}"] for name in KINDS} == {
                name: name == kind for name in KINDS
            }
        assert (
            len(
                {
                    re.sub(r"\W", "", pseudonym.lower().partition("@")[0])[-10:]
                    for pseudonym in pseudonyms
                }
            )
            == 1
        )
        first = pseudonyms[0]
        assert kind != "card" or passes_luhn(first)
        assert kind != "ip" or max(map(int, first.split("."))) <= 255
        assert (
            kind != "iban"
            or int("".join(str(int(c, 36)) for c in first[4:] + first[:4])) % 97 == 1
        )


def test_date_pseudonyms_are_valid_and_consistent_across_formats(spark):
    dates = [date(1900, 1, 10), date(2000, 2, 29), date(2099, 12, 31)]
    rows_by_text = pseudonymize_texts(
        spark,
        [day.strftime(fmt) for day in dates for fmt in DATE_LAYOUTS]
        + ["2000-02-29T10:00"],
    )
    for day in dates:
        pseudonyms = {
            datetime.strptime(rows_by_text[day.strftime(fmt)]["text"], fmt).date()
            for fmt in DATE_LAYOUTS
        }
        assert len(pseudonyms) == 1 and pseudonyms != {day}
    assert (
        rows_by_text["2000-02-29T10:00"]["text"]
        == rows_by_text["2000-02-29"]["text"] + "T10:00"
    )


def test_pseudonyms_are_unique_and_reversible(spark):
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 37)]
    ssns = [
        f"{area:03d}-{area % 99 + 1:02d}-0001" for area in range(1, 900) if area != 666
    ]
    text = "; ".join(
        dates
        + ssns
        + [value for _, *variants in VALUES for value in variants]
        + ["a@example.org"]
    )
    pseudonymized_text = pseudonymize_texts(spark, [text])[text]["text"]
    assert len(set(pseudonymized_text.split("; "))) == len(text.split("; "))
    assert (
        depseudonymise(make_documents_df(spark, [(1, pseudonymized_text)]), KEY)
        .first()
        .text
        == text
    )


def test_different_keys_produce_different_pseudonyms(spark):
    value = "4111111111111111"
    assert (
        pseudonymize_texts(spark, [value])[value]
        != pseudonymize_texts(spark, [value], "another ${key}'")[value]
    )


def test_ignores_invalid_pii_candidates(spark):
    texts = [
        "4111111111111112",
        "0.4111111111111111",
        "x4111111111111111",
        "2023-02-30",
        "1899-12-31",
        "666-05-1120",
    ]
    texts += [
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "GB83WEST12345698765432",
        "Version 2.0.",
        "0000-00-00",
        "a@b",
    ]
    for text, row in pseudonymize_texts(spark, texts).items():
        assert row["text"] == text and not any(row[f"n_{kind}"] for kind in KINDS)


def test_handles_edge_case_documents_and_empty_input(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result = pseudonymise(docs_df, KEY).select("doc_id", "text", "n_card")
    assert_same_rows(result, docs_df.selectExpr("doc_id", "text", "0L AS n_card"))
    assert pseudonymise(make_documents_df(spark, []), KEY).count() == 0


def test_query_replaces_pii_and_is_reversible(spark, tables):
    result = queries.pseudonymised_texts(spark, tables)
    pseudonymized = collect_by_doc_id(result)
    restored = collect_by_doc_id(depseudonymise(result, queries.DEMO_KEY))
    pii_count = 0
    for doc_id, text in read_documents(tables):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not any(value in pseudonymized[doc_id]["text"] for value in pii_values)
        assert restored[doc_id]["text"] == text and shape(
            pseudonymized[doc_id]["text"]
        ) == shape(text)
        pii_count += len(pii_values)
    assert pii_count > 20 and not uses_python_udf(result)
