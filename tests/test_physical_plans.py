"""Tests for physical plan properties that determine query scalability."""

import io
from contextlib import redirect_stdout

import pytest

from signalyard.plans import cold_path, hot_path, intake
from signalyard.sources.logs import read_logs
from signalyard.sources.tables import table_path


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_routing_has_no_shuffle_or_python_udfs(spark, large_tables):
    plan = get_physical_plan(intake.event_routes(spark, large_tables))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [hot_path.threshold_alerts, hot_path.host_pressure, intake.dead_letter_triage],
)
def test_filters_do_not_duplicate_json_parsing(spark, small_tables, query):
    assert (
        get_physical_plan(query(spark, small_tables)).count(
            "explode(transform(array(from_json("
        )
        == 1
    )


def test_alerts_use_single_shuffle_with_partial_aggregation(spark, small_tables):
    plan = get_physical_plan(hot_path.threshold_alerts(spark, small_tables))
    assert plan.count("hashpartitioning") == 1 and "partial_count" in plan


def test_anomaly_context_limits_rows_before_shuffle_and_uses_equi_join(
    spark, small_tables
):
    plan = get_physical_plan(hot_path.anomaly_context(spark, small_tables))
    assert "row_number(), 100, Partial" in plan and "NestedLoop" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    search_plan = get_physical_plan(cold_path.log_body_search(spark, small_tables))
    assert (
        "ReadSchema: struct<event_time:timestamp,service_name:string,body:string>"
        in search_plan
    )
    time_ranges_df = spark.sql(
        "SELECT 'shop' AS service_name, 0L AS from_ms, 1000L AS until_ms"
    )
    range_scan_plan = get_physical_plan(
        read_logs(table_path(small_tables, "stored_logs"), time_ranges_df)
    )
    assert (
        "LessThanOrEqual(event_time" in range_scan_plan
        and "EqualTo(service_name,shop)" in range_scan_plan
    )
