import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from signalyard.llm import queries
from signalyard.llm.packing import assemble_sequences, minimum_slack_plan, pack_pieces
from signalyard.llm.tokenization import tokenize_pieces
from tests.comparing import assert_same_rows, collect_rows, drop_columns
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, read_documents


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_chunks(documents, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in documents:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            token_bytes = struct.pack(f"<{len(chunk)}I", *chunk)
            yield {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk),
                "token_ids": token_bytes,
            }


def validate_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            prev_row["length"] for prev_row in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, tables):
    rows = collect_rows(queries.packed_pieces(spark, tables))
    chunks = reference_chunks(read_documents(tables), get_tokenizer_path(), 2048)
    expected = [
        chunk | {"ids_crc32": zlib.crc32(chunk["token_ids"])} for chunk in chunks
    ]
    assert_same_rows(
        drop_columns(rows, "sequence_id", "offset"), drop_columns(expected, "token_ids")
    )
    assert (
        len(validate_contiguous_sequences(rows, 2048))
        <= 1.005 * sum(row["length"] for row in rows) / 2048 + 1
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_word):
    chunks_df = tokenize_pieces(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        get_tokenizer_path(name),
        100,
        by_word=by_word,
    )
    packed_df = pack_pieces(chunks_df, 100)
    rows = collect_rows(packed_df)
    sequences_by_id = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    expected = list(
        reference_chunks(EDGE_CASE_DOCUMENTS, get_tokenizer_path(name), 100)
    )
    assert_same_rows(drop_columns(rows, "sequence_id", "offset"), expected)
    for sequence_id, chunks in validate_contiguous_sequences(rows, 100).items():
        assert sequences_by_id[sequence_id]["token_ids"] == b"".join(
            chunk["token_ids"] for chunk in chunks
        )
        assert sequences_by_id[sequence_id]["doc_ids"] == [
            chunk["doc_id"] for chunk in chunks
        ]


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(1)
    alphabet = [
        *"abZ  \n..,,'s1!-éÉßİΣςǅKÅ漢가\u1100\u1161\u0301\u00a0\x1c\x85ﬁ²😀\U00011f04",
        "<|endoftext|>",
        "'ll",
    ]
    documents = [(i, "".join(rng.choices(alphabet, k=300))) for i in range(300)]
    chunks_df = tokenize_pieces(
        make_documents_df(spark, documents), get_tokenizer_path(), by_word=True
    )
    assert_same_rows(
        chunks_df, list(reference_chunks(documents, get_tokenizer_path(), 2048))
    )


def test_per_word_tokenization_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError):
        tokenize_pieces(
            make_documents_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            by_word=True,
        )


@pytest.mark.parametrize("seed", range(20))
def test_plan_greedily_minimizes_slack_per_sequence(seed):
    rng = random.Random(seed)
    remaining = Counter(
        {length: rng.randint(1, 5) for length in rng.sample(range(3, 41), 5)}
    )
    for combination, num_sequences in list(minimum_slack_plan(remaining, 40)):
        for _ in range(num_sequences):
            totals = map(
                sum,
                product(
                    *(
                        range(0, length * count + 1, length)
                        for length, count in remaining.items()
                    )
                ),
            )
            assert sum(
                length * num_chunks for length, num_chunks in combination.items()
            ) == max(t for t in totals if t <= 40)
            remaining.subtract(combination)
    assert not any(remaining.values())


def test_plan_size_stays_bounded_for_large_corpus():
    rng = random.Random(1)
    length_counts = {
        length: rng.randint(10**9, 10**10) // length for length in range(1, 257)
    }
    assert len(list(minimum_slack_plan(length_counts, 256))) < 4 * 256


def test_handles_length_skew_conflicting_columns_and_repartitioning(spark):
    length_expr = "IF(id % 3 = 0, 7, id % 50 + 1) AS length"
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "'x' AS rank", "'x' AS offset"
    )
    rows = collect_rows(pack_pieces(chunks_df, 50))
    validate_contiguous_sequences(rows, 50)
    assert len(rows) == 3000 and {row["rank"] for row in rows} == {"x"}
    assert_same_rows(pack_pieces(chunks_df.repartition(5), 50), rows)
    with pytest.raises(ValueError):
        pack_pieces(chunks_df, 49)


def test_handles_empty_input(spark):
    assert queries.packing_manifest(make_documents_df(spark, [])).collect() == []
