"""Ordered scans over skewed keys that have too many rows for one task.

A plain window function sorts all rows of a key in one task. These operators split each key's ordered rows into blocks,
scan the blocks in parallel and exchange only a row or two per block. ``block`` is a numeric SQL expression that is
non-decreasing in the sort order, such as an offset or a timestamp divided by a block size. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, struct_of


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the preceding row, or null for a key's first row."""
    value = F.expr(struct_of(columns))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    scanned = with_sql_columns(df, _block=block).withColumns(
        {
            "previous": F.lag(value).over(block_window),
            "_next": F.lead("_block").over(block_window),
        }
    )
    # Lag over only the block boundary rows, so each block's first row gets the last row of the previous block.
    first_rows = (
        scanned.filter("previous IS NULL OR _next IS NULL")
        .withColumn(
            "_across", F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter("previous IS NULL")
        .selectExpr(*df.columns, "_across AS previous")
    )
    return (
        scanned.filter("previous IS NOT NULL")
        .select(*df.columns, "previous")
        .unionByName(first_rows)
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the key's preceding rows, or 0 if there are none. Reads ``df`` twice."""
    scanned = _prefix_scan(df, keys, order, block, value, F.sum)
    return scanned.selectExpr(
        *df.columns, f"coalesce(_earlier_blocks, 0) + coalesce(_in_block, 0) AS {name}"
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``, the max ``value`` over the key's preceding rows, or null if there are none. Reads ``df`` twice."""
    scanned = _prefix_scan(df, keys, order, block, value, F.max)
    return scanned.selectExpr(
        *df.columns, f"greatest(_earlier_blocks, _in_block) AS {name}"
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    value: str,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    with_blocks = with_sql_columns(df, _block=block, _value=value)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        with_blocks.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_value"))
        .select(
            *keys,
            "_block",
            aggregate("_value").over(preceding_blocks).alias("_earlier_blocks"),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_blocks.join(block_prefixes, [*keys, "_block"]).withColumn(
        "_in_block", aggregate("_value").over(preceding_rows)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by the SQL ``order``, with a 1-based row number in column ``name``.

    For limits up to 1000 Spark applies the per-key limit before the shuffle, so each task shuffles at most ``limit``
    rows of a hot key.
    """
    ranked = with_sql_columns(
        df,
        **{
            name: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
        },
    )
    return ranked.filter(f"{name} <= {limit}")
