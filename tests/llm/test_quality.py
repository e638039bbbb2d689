import re
from collections import Counter

import numpy as np
import pytest

from signalyard.llm import queries
from signalyard.llm.fitting import sample_labelled_docs, sigmoid
from signalyard.llm.quality import assess_quality, fit_quality_model, fit_platt_scaling
from tests.comparing import assert_same_rows, collect_rows, drop_columns
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_table_rows,
    read_documents,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_positions = {
        i + k
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for k in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_query_matches_reference_counts(spark, small_tables):
    rows = collect_rows(queries.quality_verdicts(spark, small_tables))
    expected = [
        reference_counts(*document) for document in read_documents(small_tables)
    ]
    assert_same_rows(drop_columns(rows, "kept", "probability"), expected)
    assert all(
        row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)
        for row in rows
    )


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, large_tables):
    docs_df, labels_df = (
        queries.read(spark, large_tables, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 4 > 0"), max_rows=1500
    )
    predictions = collect_by_doc_id(
        assess_quality(docs_df.filter("doc_id % 4 = 0"), model)
    )
    held_out = [
        row
        for row in read_table_rows(large_tables, "labels")
        if row["doc_id"] in predictions
    ]
    y_prob, y_true = np.array(
        [
            (predictions[row["doc_id"]]["probability"], row["quality"])
            for row in held_out
        ]
    ).T
    assert ((y_prob >= 0.5) == y_true).mean() > 0.96
    assert ((y_prob - y_true) ** 2).mean() < 0.03 and y_prob.mean() == pytest.approx(
        y_true.mean(), abs=0.02
    )


def test_platt_scaling_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    assert fit_platt_scaling(
        scores, rng.random(20_000) < sigmoid(3 * scores - 1)
    ) == pytest.approx((3, -1), abs=0.1)


def test_handles_edge_case_documents_and_rule_boundaries_with_insufficient_labels(
    spark,
):
    def make_distinct_words(count):
        return " ".join(f"u{i}" for i in range(count))

    boundary_texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        "a " * 25 + make_distinct_words(25),
        "a " * 26 + make_distinct_words(25),
        "<a>\n\n<a>\n\n<a> \n",
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(boundary_texts)]
    docs_df = make_documents_df(spark, documents)
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, "quality", [(9001, 0), (9002, None), (None, 0), (9006, 1)]
        ),
    )
    expected_counts = [reference_counts(*document) for document in documents]
    assert [row["base_failed"] for row in expected_counts[-5:]] == [
        True,
        False,
        False,
        True,
        True,
    ]
    expected_rows = [
        row | {"kept": not row["base_failed"], "probability": 0.5}
        for row in expected_counts
    ]
    assert_same_rows(assess_quality(docs_df, model), expected_rows)


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    docs_df = make_documents_df(
        spark, [(i, f"{i % 50:02d} {generate_text(1, 20)}"[:50]) for i in range(100)]
    )
    labels_df = make_labels_df(spark, "quality", [(i, i // 50) for i in range(200)])
    assert Counter(
        row.label
        for row in sample_labelled_docs(
            docs_df, labels_df, "quality", 100, 10**6
        ).collect()
    ) == {1: 50}
    assert (
        5
        <= sample_labelled_docs(docs_df, labels_df, "quality", 10, 10**6).count()
        <= 10
    )
    assert sample_labelled_docs(docs_df, labels_df, "quality", 100, 399).count() == 7


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        assess_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, "quality", []))
        ).collect()
        == []
    )
