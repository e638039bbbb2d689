import random
import re
from fractions import Fraction

import pytest

from signalyard.llm import line_dedup, queries
from signalyard.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from signalyard.session import default_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
    read_documents,
)


def assert_matches_brute_force(result, documents, threshold="0.8"):
    """Check the result by comparing each line with every earlier line. Document IDs must be unique."""
    min_jaccard = Fraction(threshold)
    rows_by_id = collect_by_doc_id(result)
    seen_lines = {}
    assert len(rows_by_id) == len(documents)
    for doc_id, text in sorted(documents):
        retained_lines = []
        removed_lines = {
            entry["line_no"]: entry for entry in rows_by_id[doc_id]["removed"]
        }
        for line_no, line in enumerate(text.split("\n")):
            tokens = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            overlaps = (
                (line_key, len(tokens & other_tokens), len(other_tokens))
                for line_key, other_tokens in seen_lines.items()
            )
            matches = {
                line_key: overlap / (len(tokens) + other_size - overlap)
                for line_key, overlap, other_size in overlaps
                if overlap * min_jaccard.denominator
                >= min_jaccard.numerator * (len(tokens) + other_size - overlap)
            }
            assert bool(matches) == (line_no in removed_lines), (doc_id, line)
            if matches:
                entry = removed_lines[line_no]
                assert entry["jaccard"] == pytest.approx(
                    matches[entry["match_doc_id"], entry["match_line_no"]]
                )
            else:
                retained_lines.append(line)
            if tokens:
                seen_lines[doc_id, line_no] = tokens
        assert rows_by_id[doc_id]["text"] == "\n".join(retained_lines)
    return rows_by_id


def test_query_matches_brute_force(spark, small_tables):
    result = queries.deduplicated_lines(spark, small_tables)
    assert not uses_python_udf(result)
    assert_matches_brute_force(result, read_documents(small_tables))


@pytest.mark.parametrize(
    "threshold, slots, broadcast_rows",
    [("0.8", 1024, 10**6), ("0.7", 2, 0), ("1", 64, 10**6)],
)
def test_matches_brute_force_near_jaccard_threshold(
    spark, monkeypatch, threshold, slots, broadcast_rows
):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", broadcast_rows)
    rng, lines = random.Random(threshold), []
    for _ in range(150):
        words = rng.sample(range(rng.choice([45, 3000])), rng.randint(1, 40))
        for _ in range(8):
            max_edits = len(words) // 4 + 1
            sampled_words = rng.sample(words, len(words) - rng.randint(0, max_edits))
            lines.append(
                " ".join(
                    map(
                        str,
                        sampled_words
                        + rng.sample(range(9000), rng.randint(0, max_edits)),
                    )
                )
            )
    rng.shuffle(lines)
    documents = [(i, "\n".join(lines[i::100])) for i in range(100)]
    result = deduplicate_lines(
        make_documents_df(spark, documents), float(threshold), slots
    )
    rows_by_id = assert_matches_brute_force(result, documents, threshold)
    assert float(threshold) in {
        entry["jaccard"] for row in rows_by_id.values() for entry in row["removed"]
    }


def test_large_clusters_of_similar_lines_produce_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = line_dedup._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    near_duplicates = [(i, f"{generate_text(1, 40)} copy{i}") for i in range(3000)]
    passage = " ".join(f"p{n}" for n in range(70))
    rng = random.Random(1)
    near_misses = [
        (i, f"{passage} {' '.join(map(str, rng.sample(range(400), 15)))}")
        for i in range(3000, 3500)
    ]
    result = deduplicate_lines(
        make_documents_df(spark, near_duplicates + near_misses), rarity_slots=4096
    )
    assert [
        row.doc_id for row in result.filter("doc_id < 3000 AND n_removed = 0").collect()
    ] == [0]
    assert_matches_brute_force(result.filter("doc_id >= 3000"), near_misses)
    assert sum(candidate_counts) < 2 * 3500


def test_line_prefixes_are_shuffled_once(spark, monkeypatch, capsys):
    plans = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    documents = [(i, f"{generate_text(i % 40, 40)} copy{i}") for i in range(60)]
    assert_matches_brute_force(
        deduplicate_lines(make_documents_df(spark, documents), rarity_slots=64),
        documents,
    )
    assert (
        sum(
            plan.count("Exchange hashpartitioning(pair")
            for plan in plans
            if "posexplode(rarest" in plan
        )
        == 1
    )


def test_document_key_is_materialized_once_per_document(spark, monkeypatch):
    doc_key_counts = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        doc_key_counts.append(
            materialized_df.count() if "doc" in materialized_df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    documents = [
        (i, "\n \n".join(f"{generate_text(n, 30)} copy{i % 3}" for n in range(20)))
        for i in range(5)
    ]
    rows_by_id = assert_matches_brute_force(
        deduplicate_lines(make_documents_df(spark, documents), rarity_slots=64),
        documents,
    )
    assert [
        (rows_by_id[i]["n_lines"], rows_by_id[i]["n_removed"]) for i in range(5)
    ] == [(20, 0)] + [(20, 20)] * 4
    assert sum(doc_key_counts) == len(documents)
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_text_shuffle_is_reused_for_both_sides_of_candidate_pairs(
    spark, monkeypatch, capsys
):
    plans, original_verify = [], line_dedup._verified

    def verify_spy(*args):
        matches_df = original_verify(*args)
        matches_df.collect()
        matches_df.explain()
        plans.append(capsys.readouterr().out)
        return matches_df

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    documents = [(i, f"{generate_text(i % 10, 40)} copy{i}") for i in range(30)]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(
            deduplicate_lines(make_documents_df(spark, documents), rarity_slots=64),
            documents,
        )
    assert re.search(r"ReusedExchange \[[^]]*line#", plans[0])


def test_keeps_first_near_duplicate_for_any_cluster_size_across_partitions(spark):
    lines = [
        f"{generate_text(cluster_size, 50)} copy{n}"
        for cluster_size in (2, 6, 7, 16, 17, 30, 400)
        for n in range(cluster_size)
    ]
    random.Random(1).shuffle(lines)
    documents = [(50 - i, "\n".join(lines[i::100])) for i in range(100)]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_by_id = assert_matches_brute_force(
            deduplicate_lines(make_documents_df(spark, documents), rarity_slots=1024),
            documents,
        )
    assert sum(row["n_lines"] - row["n_removed"] for row in rows_by_id.values()) == 7


def test_handles_edge_case_documents(spark):
    duplicate_line = generate_text(9006, 60)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (9500, f"\n{duplicate_line}\r\n\nnew\nnew"),
            (9501, f"{duplicate_line}\n "),
            (None, "One"),
        ],
    )
    retained_docs = [*EDGE_CASE_DOCUMENTS, (9500, "\n\nnew")]
    result = collect_rows(
        deduplicate_lines(docs_df, rarity_slots=64).select("doc_id", "text")
    )
    assert_same_rows(
        result,
        [
            {"doc_id": i, "text": text}
            for i, text in [*retained_docs, (9501, " "), (None, "")]
        ],
    )
    assert_same_rows(
        drop_repeated_lines(docs_df, rarity_slots=64),
        make_documents_df(spark, retained_docs),
    )


def test_splits_tokens_on_ascii_whitespace_only(spark):
    separators = [
        " ",
        "\t",
        "\v",
        "\f",
        "\r",
        "  ",
        " \t ",
        "\u00a0",
        "\u2003",
        "\x1f",
        "\x00",
    ]
    documents = [
        (i, f"{separator}{separator.join('abcd')}{separator}\n{separator}\n{separator}")
        for i, separator in enumerate(separators, 1)
    ]
    documents.append((0, "a b c d"))
    rows_by_id = assert_matches_brute_force(
        deduplicate_lines(make_documents_df(spark, documents), rarity_slots=100),
        documents,
    )
    assert [
        [entry["line_no"] for entry in rows_by_id[i]["removed"]] for i in range(1, 12)
    ] == [[0]] * 7 + [[2]] * 4


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, []), rarity_slots=64).count() == 0


def test_rejects_threshold_too_low_for_candidate_filters(spark):
    with pytest.raises(ValueError):
        deduplicate_lines(make_documents_df(spark, []), threshold=0.6)
