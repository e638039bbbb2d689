"""Near-duplicate detection using SimHash fingerprints and a pigeonring similarity join (Qin and Xiao, 2018).

The 64 bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints are within ``max_distance``,
there is a start segment from which every chain of consecutive segments stays within its proportional share of that
distance. Chains of length one and two define the bucket key: the first segment must match exactly, as must one half
of the second. Longer chains prune the candidate pairs in each bucket, and the remaining pairs are verified against
the full Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.llm.batches import apply_text_udf
from signalyard.llm.frames import wrap_with_doc_key, run_and_materialize
from signalyard.operators.graphs import connected_components
from signalyard.operators.ordered import top_n_per_key
from signalyard.storage.scratch import materialize, materialize_with_metrics

_SEED = 42
_BUCKET_KEY = ["start", "mask", "bits"]
_SHINGLES_PER_BATCH = 65_536
_BUCKETS_PER_BATCH = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``. Fingerprints that
    differ in at most ``max_distance`` bits are connected, and ``component_id`` is the smallest document ID in the
    component. Buckets with more than ``bucket_size`` distinct fingerprints are split on additional bits without losing
    any matches.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0 and is
    matched like any other. Duplicate rows get the same result. Null IDs are ignored when choosing ``component_id``, so
    it is null only if every ID in the component is null.
    """
    grouped_df = _with_representatives(docs, shingle_words, max_distance, bucket_size)
    return grouped_df.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) from each ``find_near_duplicate_groups`` component."""
    representatives = _with_representatives(
        docs, shingle_words, max_distance, bucket_size
    ).filter("doc = leader")
    retained_df = (
        wrap_with_doc_key(docs).drop("text").join(representatives, "doc", "left_semi")
    )
    return top_n_per_key(retained_df, ["doc"], "doc", 1, "copy").select("row.*")


def fingerprint_of(text: str, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII whitespace, and only
    A-Z is lowercased.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


@dataclass(frozen=True)
class SegmentRing:
    """Pigeonring segments, bucket keys and chains for a distance. Masks are signed 64-bit, like fingerprints."""

    max_distance: int

    @property
    def segments(self) -> list[int]:
        return _split_mask(-1, self.max_distance + 1)

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs used for bucketing.

        Fingerprints within ``max_distance`` match under at least one mask whose start passes every chain filter.
        """
        segments = self.segments
        return [
            (start, segment | half)
            for start, segment in enumerate(segments)
            for half in _split_mask(segments[(start + 1) % len(segments)], 2)
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return the per-start masks and the distance threshold for each chain length from 2 to ``max_distance``."""
        segments = self.segments
        count = len(segments)
        masks = np.array(
            [
                list(accumulate(segments[i:] + segments[:i], int.__or__))
                for i in range(count)
            ],
            np.int64,
        )
        return [
            (masks[:, length - 1], length * self.max_distance // count)
            for length in range(2, count)
        ]

    def refinements(self, mask: int) -> list[int]:
        """Return wider masks for splitting an oversized bucket.

        Fingerprints within ``max_distance`` that match under ``mask`` also match under at least one of these.
        """
        return [mask | part for part in _split_mask(~mask, self.max_distance + 1)]


def _split_mask(mask: int, count: int) -> list[int]:
    bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if mask >> bit & 1
    ]
    return [
        sum(bits[len(bits) * part // count : len(bits) * (part + 1) // count])
        for part in range(count)
    ]


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each ``doc`` with its ``fingerprint`` and ``leader``, the smallest document key in its component."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 15"
        )
    fingerprint = apply_text_udf(
        lambda: partial(fingerprint_of, shingle_words=shingle_words), pa.int64()
    )

    def assign_representatives() -> DataFrame:
        fingerprinted_df = materialize(
            wrap_with_doc_key(docs).select("doc", fingerprint.alias("node"))
        )
        nodes = materialize(
            fingerprinted_df.groupBy("node").agg(*aliased_columns(first="min(doc)"))
        )
        edges = find_spanning_edges(
            nodes.selectExpr("node AS fingerprint"),
            SegmentRing(max_distance),
            bucket_size,
        )
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node"
        ).distinct()
        members = materialize(
            connected_components(endpoints, edges).join(nodes, "node")
        )
        representatives = materialize(
            members.groupBy("component").agg(*aliased_columns(leader="min(first)"))
        )
        assigned_df = nodes.join(
            members.join(representatives, "component").select("node", "leader"),
            "node",
            "left",
        )
        return fingerprinted_df.join(materialize(assigned_df), "node").selectExpr(
            "doc", "node AS fingerprint", "coalesce(leader, first) AS leader"
        )

    return run_and_materialize(docs.sparkSession, assign_representatives)


def find_spanning_edges(
    fingerprints: DataFrame, ring: SegmentRing, bucket_size: int
) -> DataFrame:
    """Return (``source``, ``target``) edges that span each near-duplicate group of distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of matching pairs. Each bucket emits fewer edges than
    it has members, regardless of how many of its pairs match.
    """
    spark = fingerprints.sparkSession
    max_bucket_size = max(bucket_size, 1 << ring.max_distance)
    key_structs = ", ".join(
        f"struct({start} AS start, {mask}L AS mask)" for start, mask in ring.keys()
    )
    members = fingerprints.selectExpr("fingerprint", f"inline(array({key_structs}))")
    bounded_dfs = []
    while True:
        bucketed_df = with_sql_columns(members, bits="fingerprint & mask")
        # Spark only splits a skewed bucket in the join if the bucket sizes are materialized first.
        bucket_sizes = materialize(
            bucketed_df.groupBy(_BUCKET_KEY).count().filter("count > 1")
        )
        sized_df, metrics = materialize_with_metrics(
            bucketed_df.join(bucket_sizes, _BUCKET_KEY),
            masks=f"collect_set(IF(count > {max_bucket_size}, mask, NULL))",
        )
        bounded_dfs.append(sized_df.filter(f"count <= {max_bucket_size}"))
        if not metrics["masks"]:
            break
        # The number of masks is bounded by the distance and the split depth, regardless of corpus size.
        refined_masks = [
            (mask, refined)
            for mask in metrics["masks"]
            for refined in ring.refinements(mask)
        ]
        members = (
            sized_df.filter(f"count > {max_bucket_size}")
            .join(
                F.broadcast(
                    spark.createDataFrame(refined_masks, "mask long, refined long")
                ),
                "mask",
            )
            .selectExpr("fingerprint", "start", "refined AS mask")
            .distinct()
        )
    buckets = (
        reduce(DataFrame.unionByName, bounded_dfs)
        .groupBy(_BUCKET_KEY)
        .agg(*aliased_columns(members="collect_set(fingerprint)"))
    )
    edges = buckets.select("start", "members").mapInArrow(
        partial(_link_buckets, ring), "source long, target long"
    )
    return materialize(edges)


def _link_buckets(
    ring: SegmentRing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and yield spanning edges for the matches.

    Each step compares every member with the one ``step`` positions after it, vectorized across many buckets.
    """
    distance_filters = [
        *ring.chains(),
        (np.full(len(ring.segments), -1), ring.max_distance),
    ]
    for batch in batches:
        for offset in range(0, len(batch), _BUCKETS_PER_BATCH):
            buckets = batch.slice(offset, _BUCKETS_PER_BATCH)
            members = buckets["members"].flatten().to_numpy()
            sizes = buckets["members"].value_lengths().to_numpy()
            ring_starts = np.repeat(buckets["start"].to_numpy(), sizes)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            nodes, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            active = np.arange(len(members))
            for step in range(1, sizes.max()):
                candidates = active = active[active + step < bucket_ends[active]]
                for masks, threshold in distance_filters:
                    diff_bits = (
                        members[candidates] ^ members[candidates + step]
                    ) & masks[ring_starts[candidates]]
                    candidates = candidates[
                        np.bitwise_count(diff_bits.view(np.uint64)) <= threshold
                    ]
                _union_sets(roots, node_ids[candidates], node_ids[candidates + step])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (``left``, ``right``) pair in place, keeping the union-find forest fully compressed."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
