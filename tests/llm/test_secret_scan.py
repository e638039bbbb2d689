"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import queries
from signalyard.llm.secret_scan import RULES, Rule, scan_secrets, build_trigram_index
from signalyard.llm.trigram_queries import MATCH_ALL, build_trigram_query
from signalyard.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    uses_python_udf,
)

FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "abc",
    ),
    *(
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "ghp_",
        "x" * 18,
        "xoxb-",
        "sk_live_",
        "AIza",
        "://me:pw1@",
        ".",
    ),
    *("eyJ" + "a" * 8, "-----BEGIN MADE UP PRIVATE KEY-----"),
]


def reference_spans(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern.replace("(?i)", "(?ai)"), text or "")
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": kind, "start": start, "end": end} for start, _, kind, end in matches
    ]


def matches_query(query, text):
    operand_results = (
        (
            operand in text.lower()
            if isinstance(operand, str)
            else matches_query(operand, text)
        )
        for operand in query.operands
    )
    return all(operand_results) if query.operator == "AND" else any(operand_results)


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(1)
    documents = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60)))) for i in range(1500)
    ]
    documents += [
        *EDGE_CASE_DOCUMENTS,
        (9100, "😀 token=abcdef " * 5000),
        (9101, f"eyJ{'a' * 8}.eyJ{'b' * 8}.{'c' * 8}"),
    ]
    docs_df = make_documents_df(spark, documents)
    expected = [{"doc_id": i, "spans": reference_spans(text)} for i, text in documents]
    assert {span["kind"] for row in expected for span in row["spans"]} == {
        rule.kind for rule in RULES
    }
    assert_same_rows(scan_secrets(docs_df), expected)
    assert_same_rows(
        scan_secrets(docs_df, index=build_trigram_index(docs_df)), expected
    )


def test_query_counts_and_hashes_base_spans(spark, tmp_path):
    texts = [
        f'😀 token = "{"a" * 24}" ghp_{"x" * 36}',
        f"AKIA{'A' * 15} {'f' * 23} token: token: abcdefg",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    result = queries.secret_spans(spark, str(tmp_path))
    rows_by_id = {
        doc_id: list(row.values())[1:]
        for doc_id, row in collect_by_doc_id(result).items()
    }
    base_spans = "assign:2:35,hex:11:35"
    assert rows_by_id[0] == [
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},github:37:77",
    ]
    assert (
        rows_by_id[1] == rows_by_id[2] == [0, 0, 0, hashlib.sha256(b"").hexdigest(), ""]
    )
    assert not uses_python_udf(result)


def test_builds_trigram_queries_from_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    alternation_query = build_trigram_query(r"(?i)(abcd|x_?yz)\d+end")
    assert matches_query(alternation_query, "X_YZ end") and matches_query(
        alternation_query, "abcd end"
    )
    assert not matches_query(alternation_query, "abcd") and not matches_query(
        alternation_query, "abc x_y end"
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        "ab",
        "abc|d",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cd",
        "[a-c&&b]cde",
        "(?iu)secret",
        r"a\vb",
    ],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "bC", "abc", "[ab]", "[^a]", ".", r"\d", "cab"]),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(
        lambda options: f"({'|'.join(options)})"
    )
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,5}"]),
    ),
    max_leaves=7,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcC1")),
    )


def test_handles_only_unindexed_rules_and_empty_input(spark):
    rules = [Rule("digits", r"\d{3}")]
    assert collect_by_doc_id(
        scan_secrets(make_documents_df(spark, [(1, "a1234")]), rules)
    )[1]["spans"] == reference_spans("a1234", rules)
    assert scan_secrets(make_documents_df(spark, [])).count() == 0
