"""Summarize dead letters by rejection reason and repair those rejected only for badly formatted ids."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, case_when, aliased_columns
from signalyard.operators.validation import MISSING_SERVICE_NAME, invalid_reason


def summarise_dead_letters(processed: DataFrame) -> DataFrame:
    """Count dead letters per source, service and reason.

    Each row includes its fraction of all events from that source and service, and the earliest example request.
    """
    by_reason = processed.groupBy("source", "service_name", "invalid_reason").agg(
        *aliased_columns(
            dead_letters="count(*)",
            also_hot="count_if(is_invalid AND is_hot)",
            earliest="min(struct(received_at, request_id))",
            last_seen="max(received_at)",
        )
    )
    return by_reason.selectExpr(
        "source",
        "service_name",
        "invalid_reason",
        "dead_letters",
        "also_hot",
        "dead_letters / sum(dead_letters) OVER (PARTITION BY source, service_name) AS service_share",
        "earliest.received_at AS first_seen",
        "last_seen",
        "earliest.request_id AS example_request_id",
    ).filter("invalid_reason IS NOT NULL")


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Strip hyphens and whitespace from the ids of dead-letter messages and revalidate them.

    Adds ``old_reason`` and ``outcome``. The outcome is ``still_invalid``, ``already_hot`` (already delivered by the
    hot route) or ``replayed`` (now eligible for the cold route).
    """
    cleaned_ids = {
        name: rf"nullif(regexp_replace({name}, r'[-\s]', ''), '')"
        for name in ("trace_id", "span_id")
    }
    repaired = with_sql_columns(
        dead_letters, old_reason="invalid_reason", **cleaned_ids
    )
    revalidated = with_sql_columns(
        repaired,
        invalid_reason=invalid_reason(f"old_reason = '{MISSING_SERVICE_NAME}'"),
    )
    outcome = case_when(
        [("still_invalid", "invalid_reason IS NOT NULL"), ("already_hot", "is_hot")],
        "replayed",
    )
    return with_sql_columns(
        revalidated, is_invalid="invalid_reason IS NOT NULL", outcome=outcome
    )
