"""Interval overlap join, implemented as an equi-join on time bins."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns
from signalyard.functions.times import MINUTE_MS

_MIN_BIN_WIDTH_MS = 15 * MINUTE_MS
_BIN_GROWTH_FACTOR = 16
_NUM_LEVELS = 11


def join_overlapping_intervals(
    left: DataFrame,
    left_bounds: tuple[str, str],
    right: DataFrame,
    right_bounds: tuple[str, str],
    join_key: str,
) -> DataFrame:
    """Join rows with the same ``join_key`` whose closed intervals overlap, returning each pair once.

    Bounds are two SQL expressions in epoch milliseconds, in either order; callers that need exclusive endpoints must
    filter the result. The DataFrames must share no column names other than ``join_key``, and both are scanned twice.

    Joining on the key alone would produce a cross product for a high-volume service, so rows also join on a time bin.
    Bins are sixteen times wider at each level, and a pair is matched at the finest level that fits its longer
    interval. Even a multi-year interval therefore explodes to only a few rows, while short ones still use narrow bins.
    """
    left_with_level = _with_bin_level(left, left_bounds, "_left")
    right_with_level = _with_bin_level(right, right_bounds, "_right")
    levels = (
        left_with_level.select("_left_level")
        .union(right_with_level.select("_right_level"))
        .distinct()
    )
    active_levels = sorted(row[0] for row in levels.collect()) or [0]
    candidates = _explode_bins(left_with_level, "_left", active_levels).join(
        _explode_bins(right_with_level, "_right", active_levels),
        [join_key, "_level", "_cell_ms", "_cell"],
    )
    dedup_condition = f"""_level = greatest(_left_level, _right_level)
                        AND _cell = {_bin_index("greatest(_left_from, _right_from)")}"""
    overlap_condition = "_left_from <= _right_until AND _right_from <= _left_until"
    right_columns = [name for name in right.columns if name != join_key]
    return candidates.filter(f"{dedup_condition} AND {overlap_condition}").select(
        *left.columns, *right_columns
    )


def _bin_width_ms(level: int) -> int:
    return _MIN_BIN_WIDTH_MS * _BIN_GROWTH_FACTOR**level


def _bin_index(time_ms: str) -> str:
    return f"({time_ms} DIV _cell_ms)"


def _with_bin_level(df: DataFrame, bounds: tuple[str, str], side: str) -> DataFrame:
    endpoints = ", ".join(bounds)
    with_bounds = with_sql_columns(
        df,
        **{
            f"{side}_from": f"least({endpoints})",
            f"{side}_until": f"greatest({endpoints})",
        },
    )
    length = f"CAST({side}_until AS DOUBLE) - {side}_from"
    branches = " ".join(
        f"WHEN {length} <= {_bin_width_ms(level + 1)} THEN {level}"
        for level in range(_NUM_LEVELS - 1)
    )
    return with_sql_columns(
        with_bounds, **{f"{side}_level": f"CASE {branches} ELSE {_NUM_LEVELS - 1} END"}
    )


def _explode_bins(df: DataFrame, side: str, levels: list[int]) -> DataFrame:
    level_structs = ", ".join(
        f"named_struct('_level', {level}, '_cell_ms', {_bin_width_ms(level)}L)"
        for level in levels
    )
    per_level = df.selectExpr("*", f"inline(array({level_structs}))").filter(
        f"_level >= {side}_level"
    )
    return per_level.selectExpr(
        "*",
        f"explode(sequence({_bin_index(f'{side}_from')}, {_bin_index(f'{side}_until')})) AS _cell",
    )
