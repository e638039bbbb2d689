"""Exact percentiles for groups of any size.

Spark's built-in exact percentile holds all of a group's values in the memory of one task. Here equal values are counted
before the shuffle, and a group is only collected into one task once its cardinality is known to be low. For larger
groups, counts are summed into narrow log-scale buckets, and only the few buckets containing a target rank are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.storage.scratch import materialize

# Maximum number of histogram rows that a task collects for one group, about 2 MB.
COLLECT_LIMIT = 50_000

# Non-decreasing in the value; each bucket is about 0.1% wide.
_VALUE_BUCKET = "coalesce(floor(signum(value) * log1p(abs(value)) * 1024), 0)"


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, **counters: str
) -> DataFrame:
    """Return one row per group and ``value``, with its frequency as ``weight`` and any other additive aggregates."""
    return rows.groupBy(*keys, *aliased_columns(value=value)).agg(
        *aliased_columns(weight=f"count({value})", **counters)
    )


def summarise_histogram(
    counts: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    interpolate: bool = False,
    collect_limit: int = COLLECT_LIMIT,
) -> DataFrame:
    """Compute ``sample_count``, ``mean``, the named percentiles and each counter's sum per ``histogram`` group.

    Percentiles are nearest-rank, or linearly interpolated between adjacent ranks with ``interpolate``. A value may
    occur in several rows, so histograms can be merged by union. Null values do not count as samples, and a group
    without samples has a null mean and percentiles. ``counts`` is read several times, so materialise it first.
    """
    keys = list(keys)
    counters = [
        name for name in counts.columns if name not in (*keys, "value", "weight")
    ]
    totals = aliased_columns(
        sample_count="sum(weight)", total="sum(CAST(value AS DOUBLE) * weight)"
    )
    totals += aliased_columns(**{name: f"sum({name})" for name in counters})
    ranks = {
        name: _bounding_ranks(percent, interpolate)
        for name, percent in percentiles.items()
    }

    def collect_histograms(small_groups: DataFrame) -> DataFrame:
        return small_groups.groupBy(*keys).agg(
            *totals,
            *aliased_columns(steps="sort_array(collect_list(struct(value, weight)))"),
        )

    large_groups = (
        counts.groupBy(*keys)
        .agg(*totals, *aliased_columns(entries="count(*)"))
        .filter(f"entries > {collect_limit}")
    )
    if large_groups.isEmpty():
        groups = collect_histograms(counts)
    else:
        large_groups = materialize(large_groups.drop("entries"))
        target_ranks = sorted({rank for bounds in ranks.values() for rank in bounds})
        reduced = large_groups.join(
            _reduce_histogram_to_ranks(counts, large_groups, keys, target_ranks),
            keys,
            "left",
        )
        groups = collect_histograms(
            counts.join(large_groups, keys, "left_anti")
        ).unionByName(reduced)

    return groups.select(
        *keys,
        "sample_count",
        *aliased_columns(mean="try_divide(total, sample_count)"),
        *aliased_columns(
            **{
                name: _percentile(percentiles[name], *bounds)
                for name, bounds in ranks.items()
            }
        ),
        *counters,
    )


def _reduce_histogram_to_ranks(
    counts: DataFrame, groups: DataFrame, keys: list[str], ranks: Sequence[str]
) -> DataFrame:
    """Reduce the histogram of each of ``groups`` to a short ``steps`` array that preserves the values at ``ranks``."""

    def contains_target_rank(weight: str) -> str:
        return " OR ".join(
            f"{rank} BETWEEN reached - {weight} + 1 AND reached" for rank in ranks
        )

    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucketed = with_sql_columns(
        counts.select(*keys, "value", "weight"), band=_VALUE_BUCKET
    )
    buckets = bucketed.groupBy(*keys, "band").agg(
        *aliased_columns(band_weight="sum(weight)")
    )
    cumulative = with_sql_columns(
        buckets.join(groups, keys),
        reached=f"sum(band_weight) OVER ({partition_by} ORDER BY band)",
    )
    target_buckets = cumulative.filter(contains_target_rank("band_weight"))

    bucket_running_sum = f"sum(weight) OVER ({partition_by}, band ORDER BY value ROWS UNBOUNDED PRECEDING)"
    candidates = with_sql_columns(
        bucketed.join(target_buckets, [*keys, "band"]),
        reached=f"reached - band_weight + {bucket_running_sum}",
    )
    reweighted = with_sql_columns(
        candidates.filter(contains_target_rank("weight")),
        weight=f"reached - lag(reached, 1, 0) OVER ({partition_by} ORDER BY reached)",
    )
    return reweighted.groupBy(*keys).agg(
        *aliased_columns(steps="sort_array(collect_list(struct(value, weight)))")
    )


def _bounding_ranks(percent: int, interpolate: bool) -> tuple[str, str]:
    """Build SQL for a percentile's lower and upper 1-based ranks. Integer arithmetic keeps them exact."""
    if not interpolate:
        nearest_rank = f"(({percent} * sample_count + 99) DIV 100)"
        return nearest_rank, nearest_rank
    scaled_index = f"{percent} * (sample_count - 1)"
    return f"({scaled_index} DIV 100 + 1)", f"(({scaled_index} + 99) DIV 100 + 1)"


def _value_at_rank(rank: str) -> str:
    """Build SQL for the value of the first entry in ``steps`` whose cumulative weight reaches ``rank``."""
    initial_state = "struct(get(steps, 0).value AS value, 0L AS reached)"
    next_state = "struct(step.value AS value, found.reached + step.weight AS reached)"
    return f"aggregate(steps, {initial_state}, (found, step) -> IF(found.reached >= {rank}, found, {next_state})).value"


def _percentile(percent: int, lower_rank: str, upper_rank: str) -> str:
    if lower_rank == upper_rank:
        return _value_at_rank(lower_rank)
    fraction = f"({percent} * (sample_count - 1) % 100 / 100D)"
    interpolated = (
        f"IF(ends[0] = ends[1], ends[0], ends[0] + {fraction} * (ends[1] - ends[0]))"
    )
    return f"transform(array(array({_value_at_rank(lower_rank)}, {_value_at_rank(upper_rank)})), ends -> {interpolated})[0]"
