import random
import re
import string
from itertools import groupby

import duckdb
import pytest

from signalyard.llm import queries
from signalyard.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from signalyard.llm.equivalent_sql import BENCHMARK_CONTAMINATION
from signalyard.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    uses_python_udf,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def reference_overlap(documents, items, window=13):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + window]), set()).add(item_id)
    rows = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in documents):
        hit_positions, item_ids = set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for i in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + ngram_size])):
                    hit_positions.update(range(i, i + ngram_size))
                    item_ids |= matched_ids
        runs = [
            [n for _, n in run]
            for _, run in groupby(
                enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "item_ids": sorted(item_ids - {None}),
                "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words),
            }
        )
    return rows


def test_query_matches_equivalent_sql(spark, tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(tables, name)}'"
            )
        cursor = connection.execute(BENCHMARK_CONTAMINATION)
        expected = [
            dict(zip([column[0] for column in cursor.description], row))
            for row in cursor.fetchall()
        ]
    result = queries.benchmark_contamination(spark, tables)
    assert any(row["contaminated"] for row in expected) and not uses_python_udf(result)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("window, broadcast_rows", [(13, 10**6), (13, 0), (6, 10**6)])
def test_winnowing_finds_all_overlaps_for_any_item_length(
    spark, window, broadcast_rows
):
    rng = random.Random(window)
    # A tiny vocabulary forces repeated k-grams and hash ties.
    items = [
        (n, generate_text(n, n % 25 + 1, rng.choice([3, 40, 5000]))) for n in range(75)
    ]
    documents = []
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        excerpt = words[rng.randint(0, 2) : len(words) - rng.randint(0, 2)]
        prefix, suffix = (
            generate_text(1000 + doc_id + seed_offset, rng.choice([0, 1, 7, 30]), 4)
            for seed_offset in (0, 500)
        )
        documents.append(
            (
                doc_id,
                f"{prefix} {rng.choice([' ', ', ', '-']).join(excerpt).upper()}.\n{suffix}",
            )
        )
    result = compute_benchmark_overlap(
        make_documents_df(spark, documents),
        make_documents_df(spark, items, "item_id"),
        window,
        5,
        broadcast_rows,
    )
    assert_same_rows(result, reference_overlap(documents, items, window))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "one"),
        (3, generate_text(9006, 20)),
        (3, generate_text(9006, 20)),
        (3, generate_text(9011, 500)),
    ]
    items += [
        (4, "äpfel"),
        (5, "İstanbul ΟΔΟΣ"),
        (6, generate_text(9007, 13)),
        (7, generate_text(9009, 14)),
    ]
    result = compute_benchmark_overlap(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        make_documents_df(spark, items, "item_id"),
    )
    assert_same_rows(result, reference_overlap(EDGE_CASE_DOCUMENTS, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(1, 13)
    clean_docs = [
        (2, passage + " x" * 248),
        (3, passage.rpartition(" ")[0]),
        (4, None),
        (4, None),
    ]
    docs_df = make_documents_df(
        spark, [(1, passage + " x" * 247), (None, passage), (3, passage), *clean_docs]
    )
    assert_same_rows(
        drop_contaminated(docs_df, make_documents_df(spark, [(1, passage)], "item_id")),
        make_documents_df(spark, clean_docs),
    )


def test_handles_empty_tables(spark):
    documents = [(1, generate_text(1, 20))]
    result = compute_benchmark_overlap(
        make_documents_df(spark, documents), make_documents_df(spark, [], "item_id")
    )
    assert_same_rows(result, reference_overlap(documents, []))
    assert (
        compute_benchmark_overlap(
            make_documents_df(spark, []), make_documents_df(spark, documents, "item_id")
        ).count()
        == 0
    )
