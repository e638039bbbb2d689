"""Bloom filters stored as rows of 64-bit words, so that no task holds a whole filter and probing is an equi-join."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.storage.scratch import materialize

# With each id setting five bits in a single word, 13 bits per id keeps the false positive rate below 1%.
BITS_PER_ID = 13
_BITS_SET_PER_ID = 5
_WORD_INDEX = "pmod(id_hash, word_count)"
# Bitmask for an id within its word. Shifts use only the low six bits of the shift distance.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(id_hash), {6 * i}) & 63))"
    for i in range(_BITS_SET_PER_ID)
)


def build_filters(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Build one Bloom filter over ``value_expr`` per ``keys`` group, rounding ``word_count`` up to a power of two."""
    hashes = materialize(
        df.selectExpr(*keys, f"xxhash64({value_expr}) AS id_hash").distinct()
    )
    word_count = f"shiftleft(1L, int(ceil(log2(ceil(count(*) * {BITS_PER_ID} / 64)))))"
    return (
        hashes.join(
            hashes.groupBy(*keys).agg(*aliased_columns(word_count=word_count)),
            list(keys),
        )
        .groupBy(*keys, "word_count", *aliased_columns(word_no=_WORD_INDEX))
        .agg(*aliased_columns(bits=f"bit_or({_MASK})"))
    )


def filter_sizes(filters: DataFrame) -> list[int]:
    """Return the sorted distinct word counts. There are always fewer than 64."""
    return sorted(filters.selectExpr("collect_set(word_count)").first()[0])


def probe_filters(
    filters: DataFrame, sizes: Collection[int], probes: DataFrame, value_expr: str
) -> DataFrame:
    """Join each probe row to the keys of the filters that may contain its ``value_expr``.

    Probe rows are replicated once per filter size rather than once per filter.
    """
    word_counts = ", ".join(f"{size}L" for size in sizes or [1])
    replicated = probes.selectExpr(
        "*",
        f"xxhash64({value_expr}) AS id_hash",
        f"explode(array({word_counts})) AS word_count",
    )
    keyed_probes = with_sql_columns(replicated, word_no=_WORD_INDEX, mask=_MASK)
    return keyed_probes.join(filters, ["word_count", "word_no"]).filter(
        "bits & mask = mask"
    )
