"""Sketches and Bloom filters for approximate queries without rescanning the log table."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators.bloom import build_filters, filter_sizes, probe_filters
from signalyard.operators.log_reports import with_event_date

# The log body with every alphanumeric token that contains a digit replaced by "#".
BODY_TEMPLATE = (
    r"regexp_replace(body, r'(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+', '#')"
)

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_PRECISION = 14
_MERGE_GROUPS = 256


def daily_trace_sketches(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of trace ids per service and day, with an exact count of rows that have one."""
    return (
        with_event_date(logs.filter("trace_id != ''"))
        .groupBy("service_name", "event_date")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sketch=f"hll_sketch_agg(trace_id, {_HLL_PRECISION})",
            )
        )
    )


def trailing_trace_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct traces per service for each day and its trailing seven-day window."""
    contributions = sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
    trailing_counts = contributions.groupBy(
        "service_name", *aliased_columns(event_date="date_add(event_date, days_later)")
    ).agg(
        *aliased_columns(
            row_count="max(IF(days_later = 0, row_count, NULL))",
            traces_day="max(IF(days_later = 0, hll_sketch_estimate(sketch), NULL))",
            traces_week="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    return trailing_counts.filter("row_count IS NOT NULL")


def find_frequent_templates(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every ``BODY_TEMPLATE`` covering at least ``min_share`` of the rows, and none below 80% of that threshold.

    Each task builds one frequent-items sketch with an error below a tenth of ``min_share``, and the sketches are
    merged in two stages. Log bodies are never shuffled, regardless of template cardinality.
    """
    max_items_tracked = round(30 / min_share)
    max_results = round(1.25 / min_share) + 1
    partial_sketches = (
        with_sql_columns(
            logs,
            shape=BODY_TEMPLATE,
            merge_group=f"spark_partition_id() % {_MERGE_GROUPS}",
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sketch=f"approx_top_k_accumulate(shape, {max_items_tracked})",
            )
        )
    )
    # Group by a key that all rows share. Without one, a task with no input emits an empty sketch Spark cannot merge.
    merged = partial_sketches.groupBy(
        *aliased_columns(whole=f"merge_group DIV {_MERGE_GROUPS}")
    ).agg(
        *aliased_columns(
            row_count="sum(row_count)",
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        )
    )
    top_templates = merged.selectExpr(
        "row_count", f"inline(approx_top_k_estimate(sketch, {max_results}))"
    )
    return top_templates.filter(f"count >= {0.9 * min_share}D * row_count").selectExpr(
        "item AS shape",
        "count AS estimated_rows",
        "count / row_count AS estimated_share",
    )


def build_trace_index(logs: DataFrame) -> DataFrame:
    """Build a Bloom filter of each day's trace ids."""
    return build_filters(with_event_date(logs), ["event_date"], "trace_id")


def probe_trace_index(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Return candidate dates for each ``trace_id`` in ``probes``: no false negatives, about 1% false positives."""
    trace_ids = probes.select("trace_id").distinct()
    return probe_filters(index, filter_sizes(index), trace_ids, "trace_id").select(
        "trace_id", "event_date"
    )
