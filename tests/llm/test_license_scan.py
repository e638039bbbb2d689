import random
import re
import textwrap

import pytest

from signalyard.llm import queries
from signalyard.llm.license_scan import scan_licenses
from signalyard.llm.license_templates import TEMPLATES, Template
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
    read_documents,
)

FULL_LICENSE_TEXTS = {
    name: " ".join(text.split()) for name, text in TEMPLATES if len(text) > 180
}


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_template_pruning_matches_brute_force(spark):
    rng, documents = random.Random(3), []
    for doc_id in range(600):
        words = re.findall(
            r"[^\W_]+", rng.choice([*TEMPLATES, *TEMPLATES[-11:] * 5]).text
        )
        for _ in range(rng.randint(0, 1 + len(words) // 6)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                doc_id + pos, rng.randint(0, 2)
            ).split()
        documents.append((doc_id, " ".join(words)))
    template_bigram_sets = [(name, bigrams(text)) for name, text in TEMPLATES]
    rows_by_id = collect_by_doc_id(scan_licenses(make_documents_df(spark, documents)))
    for doc_id, doc_bigrams in ((doc_id, bigrams(text)) for doc_id, text in documents):
        neg_dice, _, name = min(
            (
                -2
                * len(doc_bigrams & template_bigrams)
                / (len(doc_bigrams) + len(template_bigrams)),
                -len(doc_bigrams & template_bigrams),
                n,
            )
            for n, template_bigrams in template_bigram_sets
        )
        expected = (
            (name, pytest.approx(-neg_dice)) if -neg_dice >= 0.8 else (None, None)
        )
        assert (rows_by_id[doc_id]["license"], rows_by_id[doc_id]["dice"]) == expected
    assert 100 < sum(row["license"] is None for row in rows_by_id.values()) < 500


def test_detects_full_licenses_in_source_comments(spark):
    def make_source_file(text):
        lines = [f" * {line}" for line in textwrap.wrap(text, 70)]
        lines.insert(2, " *")
        return "\n".join(
            [
                generate_text(1, 300),
                "/*",
                " * Copyright (c) 2020 A Made-Up Name",
                *lines,
                " */",
                generate_text(2, 300),
            ]
        )

    rows_by_id = collect_by_doc_id(
        scan_licenses(
            make_documents_df(
                spark, enumerate(map(make_source_file, FULL_LICENSE_TEXTS.values()))
            )
        )
    )
    for doc_id, name in enumerate(FULL_LICENSE_TEXTS):
        assert [
            (m["license"], m["dice"], m["first_line"])
            for m in rows_by_id[doc_id]["matches"]
        ] == [(name, 1.0, 2)]


def test_detects_wrapped_licenses_in_long_documents_without_blank_lines(spark):
    prefix_lines, suffix_lines = (
        textwrap.wrap(generate_text(seed, 2000), 70) for seed in (1, 2)
    )
    wrapped_licenses = [
        (name, textwrap.wrap(text, width))
        for name, text in FULL_LICENSE_TEXTS.items()
        for width in (45, 70)
    ]
    wrapped_licenses += [
        (name, text.split()) for name, text in FULL_LICENSE_TEXTS.items()
    ]
    texts = (
        "\n".join([*prefix_lines, *lines, *suffix_lines])
        for _, lines in wrapped_licenses
    )
    rows_by_id = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    for doc_id, (name, lines) in enumerate(wrapped_licenses):
        line_range = {
            "first_line": len(prefix_lines),
            "last_line": len(prefix_lines) + len(lines) - 1,
        }
        assert rows_by_id[doc_id]["matches"] == [
            {"license": name, "dice": 1.0, **line_range}
        ]


def test_match_can_start_mid_line_and_span_multiple_paragraphs(spark):
    lines = textwrap.wrap(FULL_LICENSE_TEXTS["MIT"], 70)
    texts = (
        f"{generate_text(1, 300)}. {separator.join(lines)} {generate_text(2, 300)}"
        for separator in (" ", "\r\n", "\n\n")
    )
    rows_by_id = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    for num_newlines in range(3):
        line_range = {"first_line": 0, "last_line": num_newlines * (len(lines) - 1)}
        assert rows_by_id[num_newlines]["matches"] == [
            {"license": "MIT", "dice": 1.0, **line_range}
        ]


def test_match_spans_repeated_lines(spark):
    text = "\n".join(
        ["use it", *["very"] * 20_000, "freely and often", generate_text(1, 50)]
    )
    rows_by_id = collect_by_doc_id(
        scan_licenses(
            make_documents_df(spark, [(1, text)]),
            [Template("a", "Use it very, very freely and often.")],
        )
    )
    assert rows_by_id[1]["matches"] == [
        {"license": "a", "dice": 1.0, "first_line": 0, "last_line": 20_001}
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_best_span_score_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    documents = []
    license_text = FULL_LICENSE_TEXTS["MPL-2.0"]
    for doc_id in range(300):
        # These randomly mutated copies of the license notice are synthetic test data.
        words = re.findall(
            r"[^\W_]+",
            f"{generate_text(doc_id, 30)} {license_text} " * rng.randint(1, 2)
            + generate_text(-doc_id, 9),
        )
        for _ in range(rng.randint(0, 16)):
            target_pos = rng.randrange(len(words))
            source_pos = rng.randrange(len(words))
            words[target_pos : target_pos + rng.randint(0, 3)] = words[
                source_pos : source_pos + rng.randint(0, 4)
            ]
        separators = rng.choices(
            [" ", ". ", "\n", "\n\n"], [rng.randint(1, 30), 1, 1, 1], k=len(words)
        )
        documents.append(
            (
                doc_id,
                "".join(word + separator for word, separator in zip(words, separators)),
            )
        )
    rows_by_id = collect_by_doc_id(
        scan_licenses(
            make_documents_df(spark, documents),
            [Template("a", license_text)],
            threshold,
        )
    )
    template_bigrams = bigrams(license_text)
    for doc_id, text in documents:
        segments = re.split(r"\. |\n+", text)
        span_bigram_sets = (
            bigrams(" ".join(segments[start:end]))
            for end in range(len(segments) + 1)
            for start in range(end)
        )
        best_dice = max(
            2
            * len(span_bigrams & template_bigrams)
            / (len(span_bigrams) + len(template_bigrams))
            for span_bigrams in span_bigram_sets
        )
        assert rows_by_id[doc_id]["dice"] == (
            pytest.approx(best_dice) if best_dice >= threshold else None
        )
    assert 0 < sum(row["license"] is None for row in rows_by_id.values()) < 250


def test_detects_multiple_notices_per_line_and_ignores_mentions(spark):
    text = f"{generate_text(1, 50)}\n{generate_text(2, 50)}. RELEASED under the MIT licence! All rights reserved."
    rows_by_id = collect_by_doc_id(
        scan_licenses(
            make_documents_df(
                spark,
                [(1, text), (2, "We compare the MIT License with the ISC License.")],
            )
        )
    )
    assert rows_by_id[1]["matches"] == [
        {"license": name, "dice": 1.0, "first_line": 1, "last_line": 1}
        for name in ("MIT", "LicenseRef-All-Rights-Reserved")
    ]
    assert rows_by_id[2]["matches"] == []


def test_handles_ties_edge_case_documents_and_empty_input(spark):
    templates = [
        Template("b", "it's all yours"),
        Template("a", "It's all yours."),
        Template("c", "One"),
    ]
    licensed_docs = [
        (None, "it's all yours"),
        (9007, "it's all yours"),
        (1, "it's all yours\n\n" * 2000),
    ]
    result = scan_licenses(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + licensed_docs), templates
    ).select("doc_id", "license")
    expected = [(i, None) for i, _ in EDGE_CASE_DOCUMENTS] + [
        (i, "a") for i, _ in licensed_docs
    ]
    assert_same_rows(result, [{"doc_id": i, "license": name} for i, name in expected])
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_query_detects_declared_licenses_without_false_positives(spark, tables):
    result = queries.license_matches(spark, tables)
    rows_by_id = collect_by_doc_id(result)
    for doc_id, text in read_documents(tables):
        declared_licenses = {
            name for name, notice in TEMPLATES if notice in text.split("\n")
        }
        assert declared_licenses <= {
            match["license"] for match in rows_by_id[doc_id]["matches"]
        }
        assert (
            re.search("(?i)licens|rights", text)
            or rows_by_id[doc_id]["license"] is None
        )
    assert sum(
        row["license"] is not None for row in rows_by_id.values()
    ) > 10 and not uses_python_udf(result)
