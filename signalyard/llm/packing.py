"""Pack tokenized pieces into sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Each sequence is filled with the combination of remaining pieces that leaves the least slack. Pieces of equal length
are interchangeable, so the plan only needs a length histogram. The histogram has at most ``capacity`` entries for any
corpus size, so a single global plan covers the corpus and wastes no space at shard boundaries. Spark then assigns the
pieces to their planned positions.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators.ordered import with_prefix_sum
from signalyard.storage.scratch import materialize

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "end_rank", "copies", "sequence", "offset"), pa.int64()
    )
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Other columns are passed through, except that
    existing ``sequence_id`` and ``offset`` columns are replaced.

    Sequences are numbered from 0 and filled contiguously from offset 0. The result is independent of input
    partitioning. Every row is placed, including duplicates, and empty input gives empty output. Raises ``ValueError``
    if any length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    input_df = materialize(pieces.drop("sequence_id", "offset"))
    counts = dict(
        input_df.groupBy(F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    # Rank the n pieces of each length in about sqrt(n) hash blocks so that a common length doesn't become a hot key.
    block_counts = ", ".join(
        str(math.isqrt(counts.get(length, 1)))
        for length in range(max(counts, default=0) + 1)
    )
    keyed_df = input_df.selectExpr("struct(*) AS row", "doc_id", "piece", "length")
    salted_df = with_sql_columns(
        keyed_df, block=f"pmod(xxhash64(doc_id, piece), array({block_counts})[length])"
    )
    ranked_df = with_prefix_sum(
        salted_df, ["length"], ["doc_id", "piece"], "block", "1", "rank"
    )

    plan_df = spark.createDataFrame(
        pa.Table.from_pylist(
            list(_iter_placements(counts, capacity)), _PLACEMENT_SCHEMA
        )
    )
    assigned_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "row.*",
        "sequence + (rank - first_rank) DIV copies AS sequence_id",
        "offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``token_ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts_sql = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(*aliased_columns(length="sum(length)", parts=parts_sql))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (head, ids) -> concat(head, ids)) AS token_ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each ``{length: copies}`` combination with the number of sequences that use it.

    The fullest combination remains optimal until too few pieces of one of its lengths are left, so all its uses are
    emitted in one step. This happens only a few times per length, so the plan size is bounded by the capacity rather
    than by the piece counts.
    """
    remaining = dict(sorted(counts.items()))
    while remaining:
        combination = find_fullest_combination(remaining, capacity)
        num_sequences = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        yield combination, num_sequences
        for length, copies in combination.items():
            remaining[length] -= copies * num_sequences
            if not remaining[length]:
                del remaining[length]


def find_fullest_combination(
    counts: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the ``{length: copies}`` combination with the largest total length that fits in ``capacity``.

    ``counts`` must be sorted by ascending length. This solves bounded subset sum with a bitset, where bit n is set if
    the lengths seen so far can sum to n. Ties favour longer pieces, which saves the short ones for filling gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums = 1
    history = []
    for length, count in counts.items():
        history.append((length, reachable_sums))
        copies = min(count, capacity // length)
        chunk_size = 1
        while copies and reachable_sums != capacity_mask:
            chunk_size = min(chunk_size, copies)
            reachable_sums |= (reachable_sums << chunk_size * length) & capacity_mask
            copies = copies - chunk_size
            chunk_size = 2 * chunk_size

    combination = {}
    remaining = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if length <= remaining:
            copies = min(counts[length], remaining // length)
            while not previous_sums >> (remaining - copies * length) & 1:
                copies -= 1
            if copies:
                combination[length] = copies
                remaining -= copies * length
    return combination


def _iter_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield a placement row for each length in each combination: its rank range, first sequence and start offset."""
    next_rank, sequence_id = Counter(), 0
    for combination, num_sequences in minimum_slack_plan(counts, capacity):
        offset = 0
        for length, copies in combination.items():
            end_rank = next_rank[length] + copies * num_sequences
            yield dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (length, next_rank[length], end_rank, copies, sequence_id, offset),
                )
            )
            next_rank[length] = end_rank
            offset += copies * length
        sequence_id += num_sequences
