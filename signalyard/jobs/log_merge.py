"""Deduplicating merge of redelivered log lines into the log table."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators import cold_events
from signalyard.operators.log_reports import DAY_KEY, with_event_date
from signalyard.schemas import RECORD_KEY
from signalyard.storage.daily import daily_table
from signalyard.storage.log_table import LogTable
from signalyard.storage.scratch import materialize

LINE_KEY = ("event_time", "trace_id", "span_id", "service_name", "severity", "body")


def merge_cold_records(
    records: DataFrame, log_table_path: str, rejects_path: str, whole_table: bool = True
) -> DataFrame:
    """Merge cold topic records into the log table and return merge statistics per date and service.

    Among duplicates, the earliest stored line is kept. Malformed records go to the table at ``rejects_path``. If
    ``whole_table`` is false, only date partitions with incoming rows are deduplicated. New lines are appended as a
    regular insert so that the metrics job counts them. Only partitions that already contain duplicates are rewritten.
    """
    spark = records.sparkSession
    table = LogTable(spark, log_table_path)
    batch = table.next_batch("merge")
    decoded = materialize(cold_events.decode_cold_records(records))
    rejects_table = daily_table(
        spark, rejects_path, cold_events.MALFORMED_RECORDS, "record_time"
    )
    rejects_table.upsert(cold_events.select_malformed_records(decoded), RECORD_KEY)

    incoming = cold_events.select_log_rows(decoded)
    partitions = None if whole_table else table.partitions_of(incoming)
    deduplicated = with_event_date(
        materialize(
            _deduplicate_with_counts(
                table.read(partitions).select(*incoming.columns), incoming
            )
        )
    )
    existing = deduplicated.filter("stored_copies > 0")
    inserts = deduplicated.filter("stored_copies = 0")
    if partitions_to_rewrite := table.partitions_of(
        existing.filter("stored_copies > 1")
    ):
        table.replace(
            existing.filter(
                existing.event_date.cast("string").isin(partitions_to_rewrite)
            ),
            partitions_to_rewrite,
        )
    if not inserts.isEmpty():
        table.append(inserts, batch)

    merge_stats = deduplicated.groupBy(*DAY_KEY).agg(
        *aliased_columns(
            stored_rows="sum(stored_copies)",
            incoming_rows="sum(incoming_copies)",
            removed_repeats="sum(greatest(stored_copies - 1, 0))",
            inserted_rows="count_if(stored_copies = 0)",
        )
    )
    return merge_stats.join(
        table.read(partitions)
        .groupBy(*DAY_KEY)
        .agg(*aliased_columns(rows_after="count(*)")),
        list(DAY_KEY),
    )


def _deduplicate_with_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate on ``LINE_KEY`` and count occurrences in each input. Duplicates are combined before the shuffle."""
    value_columns = [
        name for name in incoming.columns if name not in (*LINE_KEY, "inserted_at")
    ]
    unioned = with_sql_columns(existing, is_incoming="false").unionByName(
        with_sql_columns(incoming, is_incoming="true")
    )
    deduplicated = unioned.groupBy(*LINE_KEY).agg(
        *aliased_columns(
            stored_copies="count_if(NOT is_incoming)",
            incoming_copies="count_if(is_incoming)",
            kept=f"min(struct(is_incoming, inserted_at, {', '.join(value_columns)}))",
        )
    )
    return deduplicated.select(*LINE_KEY, "stored_copies", "incoming_copies", "kept.*")
