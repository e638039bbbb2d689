"""Reports built from the log table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.body_patterns import DEFAULT_CATEGORY
from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.loose_json import (
    coerce_to_double,
    string_of,
    with_json_object,
)
from signalyard.functions.times import MINUTE_MS, truncate_timestamp, utc_date
from signalyard.operators.percentiles import histogram, summarise_histogram
from signalyard.schemas import VARIANT, build_struct
from signalyard.storage.scratch import materialize

DAY_KEY = ("event_date", "service_name")


def with_event_date(logs: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of each row's ``event_time``."""
    return with_sql_columns(logs, event_date=utc_date("event_time"))


def with_stored_features(logs: DataFrame, *numeric_fields: str) -> DataFrame:
    """Add ``category`` and ``numeric_fields`` from the ``ml_features`` JSON. Missing or invalid numbers become 0."""
    schema = build_struct(
        **dict.fromkeys(("log_body_category", *numeric_fields), VARIANT)
    )
    category = f"coalesce(nullif({string_of('stored.log_body_category')}, ''), '{DEFAULT_CATEGORY}')"
    return with_sql_columns(
        with_json_object(logs, "nullif(ml_features, '')", schema, "stored"),
        category=f"IF(stored IS NULL, 'unreadable', {category})",
        **{
            name: f"coalesce({coerce_to_double(f'stored.{name}')}, 0D)"
            for name in numeric_fields
        },
    ).drop("stored")


def feature_profile(logs: DataFrame) -> DataFrame:
    """Aggregate volume, client errors and latency per service and log category."""
    profile = (
        with_stored_features(logs, "latency_ms", "span_duration_ms", "http_status")
        .groupBy("service_name", "category")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                client_errors="count_if(http_status >= 400 AND http_status < 500)",
                avg_latency_ms="avg(latency_ms)",
                max_span_duration_ms="max(span_duration_ms)",
            )
        )
    )
    share = (
        "row_count / sum(row_count) OVER (PARTITION BY service_name) AS service_share"
    )
    return profile.selectExpr(
        "service_name",
        "category",
        "row_count",
        share,
        "client_errors",
        "avg_latency_ms",
        "max_span_duration_ms",
    )


def search_bodies(logs: DataFrame, phrase: str) -> DataFrame:
    """Count bodies containing ``phrase`` (ASCII case-insensitive) and exact matches, per day and service."""
    escaped_phrase = "".join(f"\\x{{{ord(character):x}}}" for character in phrase)
    hits = with_event_date(logs.filter(F.col("body").rlike(f"(?i){escaped_phrase}")))
    return hits.groupBy(*DAY_KEY).agg(
        F.count("*").alias("hit_count"),
        F.count_if(F.col("body") == phrase).alias("exact_count"),
        F.min("event_time").alias("first_hit"),
        F.max("event_time").alias("last_hit"),
    )


def daily_log_stats(logs: DataFrame) -> DataFrame:
    """Compute the row count, distinct trace count, time range and total body size per day and service."""
    return (
        with_event_date(logs)
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                row_count="count(*)",
                trace_count="count(DISTINCT nullif(trace_id, ''))",
                first_event="min(event_time)",
                last_event="max(event_time)",
                body_bytes="sum(octet_length(body))",
            )
        )
    )


def get_latest_spans(logs: DataFrame) -> DataFrame:
    """Return the latest non-empty ``span_id`` for each service, breaking ties by the smallest id."""
    latest_span = "min(struct(-unix_micros(event_time), span_id)).span_id"
    return (
        logs.filter("span_id != ''")
        .groupBy("service_name")
        .agg(*aliased_columns(span_id=latest_span))
        .select("span_id")
    )


def ingestion_lag(logs: DataFrame) -> DataFrame:
    """Compute throughput and ingestion lag percentiles for each minute of insert time."""
    inserts = logs.select(
        *aliased_columns(
            window_start=truncate_timestamp("inserted_at", MINUTE_MS),
            delay_s="(unix_micros(inserted_at) - unix_micros(event_time)) / 1e6",
        )
    )
    delay_histogram = materialize(
        histogram(
            inserts, ["window_start"], "delay_s", over_a_minute="count_if(delay_s > 60)"
        )
    )
    percentiles = {"delay_p50_s": 50, "delay_p99_s": 99, "delay_max_s": 100}
    return summarise_histogram(
        delay_histogram, ["window_start"], percentiles
    ).selectExpr(
        "window_start",
        "sample_count AS inserted_rows",
        "sample_count / 60 AS rows_per_sec",
        *percentiles,
        "over_a_minute",
    )
