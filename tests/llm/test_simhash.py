import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from signalyard.llm import queries
from signalyard.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_documents,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_close_pairs(nodes, max_distance):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if hamming_distance(a, b) <= max_distance
    ]


def reference_groups(documents):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    nodes = {value for _, value in fingerprints}
    components = reference_components(nodes, brute_force_close_pairs(nodes, 3))
    return [
        {
            "doc_id": doc_id,
            "fingerprint": value,
            "component_id": min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        }
        for doc_id, value in fingerprints
    ]


def test_simhash_groups_match_brute_force_reference(spark, small_tables):
    expected = reference_groups(read_documents(small_tables))
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(
        queries.simhash_groups(spark, small_tables),
        [row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected],
    )


def test_deduplication_handles_edge_cases_and_keeps_one_document_per_group(spark):
    original = generate_text(1, 3000)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (3, original.upper()),
        (2, original + " end"),
        (None, original),
        (4, "a b c d"),
    ]
    docs_df = make_documents_df(spark, documents)
    expected = reference_groups(documents)
    assert_same_rows(
        find_near_duplicate_groups(docs_df),
        [r | {"fingerprint": to_signed_int64(r["fingerprint"])} for r in expected],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [{"doc_id": i} for i in [9007, *{r["component_id"] for r in expected}]],
    )


@pytest.mark.parametrize("most", [1, 2, 3, 4])
def test_pairs_within_max_distance_share_a_key_that_passes_chain_filters(most):
    ring = SegmentRing(most)
    keys, chains = ring.keys(), ring.chains()
    for bits in combinations([*range(0, 63, 4), 63], most):
        diff_mask = to_signed_int64(sum(1 << bit for bit in bits))
        starts = [start for start, mask in keys if not diff_mask & mask]
        assert any(
            all(
                hamming_distance(diff_mask & int(masks[start]), 0) <= limit
                for masks, limit in chains
            )
            for start in starts
        )


@pytest.mark.parametrize("most, bucket_size", [(3, 2048), (3, 24), (5, 2048)])
def test_spanning_edges_preserve_dense_components_with_and_without_bucket_splits(
    spark, most, bucket_size
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(900)
    )
    nodes = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )
    edges = [
        tuple(row.values())
        for row in collect_rows(
            find_spanning_edges(fingerprints_df, SegmentRing(most), bucket_size)
        )
    ]
    close_pairs = brute_force_close_pairs(nodes, most)
    assert reference_components(nodes, edges) == reference_components(
        nodes, close_pairs
    )
    assert len(set(edges)) < len(close_pairs) / 2


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
