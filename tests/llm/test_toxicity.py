import random

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import queries
from signalyard.llm.fitting import SparseRows
from signalyard.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_cumulative_link,
    fit_severity_model,
    grade_toxicity,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_table_rows,
)


def test_cumulative_link_fit_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 3))
    weights = [2.0, 0.0, -1.0]
    thresholds = [-1.0, 0.5, 3.0]
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    rows = SparseRows(
        pa.table({"slots": [[0, 1, 2]] * 8000, "values": features.tolist()}), 3
    )
    fitted_params = np.concatenate(fit_cumulative_link(rows, ranks, penalty=0.3))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.12)


def test_predicts_severity_grades_on_held_out_documents(spark):
    # Placeholder words represent insults of increasing severity.
    insults = {0: "", 1: "blarg", 2: "snerd", 5: "vorpish"}
    grades = random.Random(1).choices(list(insults), [5, 1, 1, 1], k=800)
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 40)} {insults[grade].upper()}!")
            for i, grade in enumerate(grades)
        ],
    )
    model = fit_severity_model(
        docs_df,
        make_labels_df(spark, "severity", list(enumerate(grades))[:600]),
        "severity",
    )
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    for doc_id, row in collect_by_doc_id(
        grade_toxicity(docs_df.filter("doc_id >= 600"), model)
    ).items():
        assert row["grade"] == grades[doc_id] and row["rejected"] == (
            grades[doc_id] > 0
        )
        assert row["expected_severity"] == pytest.approx(grades[doc_id], abs=0.3)
        assert (
            sum(row["probabilities"]) == pytest.approx(1)
            and min(row["probabilities"]) >= 0
        )


def test_binary_labels_yield_severity_tiers_and_detect_held_out_toxic_documents(
    spark, large_tables
):
    docs_df, labels_df = (
        queries.read(spark, large_tables, name) for name in ("documents", "labels")
    )
    model = fit_severity_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    predictions = collect_by_doc_id(
        grade_toxicity(docs_df.filter("doc_id % 4 = 0"), model)
    )
    held_out = [
        row
        for row in read_table_rows(large_tables, "labels")
        if row["doc_id"] in predictions
    ]
    rejected, toxic = np.array(
        [(predictions[row["doc_id"]]["rejected"], row["toxic"]) for row in held_out],
        bool,
    ).T
    assert model.grades == (0, 1, 2, 3)
    assert rejected[toxic].mean() > 0.85 and rejected[~toxic].mean() < 0.01


def test_scores_match_formula_on_edge_case_documents(spark):
    model = SeverityModel((0, 1, 2), (2.0, 5.0), {"blarg": 4.0, "snerd*": 3.0})
    toxic_docs = [
        (1, "Blarg, snerding " + "x " * 198),
        (None, "blarg"),
        (9007, "snerds"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + toxic_docs)
    predictions = collect_by_doc_id(grade_toxicity(docs_df, model))
    for doc_id, score in {1: 3.5, 9001: 0, 9002: 0}.items():
        assert predictions[doc_id]["expected_severity"] == pytest.approx(
            sum(1 / (1 + np.exp(t - score)) for t in (2, 5))
        )
    assert_same_rows(
        drop_toxic(docs_df, model), make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )


@pytest.mark.parametrize(
    "labels", [[], [(9006, 1), (9001, 0), (None, 0)], [(9002, 0), (9004, 0), (9006, 1)]]
)
def test_model_fit_on_uninformative_labels_rejects_no_documents(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = fit_severity_model(docs_df, make_labels_df(spark, "toxic", labels))
    assert [
        row["rejected"] for row in collect_rows(grade_toxicity(docs_df, model))
    ] == [False] * len(EDGE_CASE_DOCUMENTS)
    assert drop_toxic(make_documents_df(spark, []), model).count() == 0
