"""Decode cold topic records into log table rows."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, case_when, aliased_columns
from signalyard.functions.loose_json import (
    is_true,
    as_number,
    string_of,
    string_or_integer_text,
    with_json_object,
)
from signalyard.functions.times import (
    SECOND_MS,
    floor_to,
    parse_timestamp,
    truncate_timestamp,
)
from signalyard.schemas import (
    BOOLEAN,
    COLD_MESSAGE,
    LONG,
    STORED_LOGS,
    STRING,
    TOPIC,
    VARIANT,
    build_struct,
)

BLOCK_RECORDS = 100_000
MAX_MALFORMED_PER_BLOCK = 10

MALFORMED_RECORDS = build_struct(TOPIC, fault=STRING)
BLOCK_AUDIT = build_struct(
    partition_no=LONG,
    block_no=LONG,
    record_count=LONG,
    not_json=LONG,
    bad_timestamp=LONG,
    first_broken_offset=LONG,
    over_limit=BOOLEAN,
)


def decode_cold_records(records: DataFrame) -> DataFrame:
    """Parse records into log columns, setting ``fault`` to ``not_json`` or ``bad_timestamp`` for malformed ones.

    Only malformed records retain ``record_value``, so the result can be materialized once and then split into valid
    and malformed rows.
    """
    messages = with_sql_columns(
        with_json_object(records, "record_value", COLD_MESSAGE, "message"),
        timestamp_text=string_or_integer_text("message.timestamp"),
        received_text=string_or_integer_text("message.aggregator_received_at"),
        service_text=string_of("message.service_name"),
    )
    # Some producers send the service name as {"name": ...}, either as a nested object or as a JSON string.
    service_json = """CASE WHEN service_text IS NULL THEN from_json(record_value, 'service_name STRING').service_name
                      WHEN contains(service_text, '{') THEN service_text END"""
    parsed = with_json_object(
        messages, service_json, build_struct(name=VARIANT), "service"
    )
    # Parsing as STRING turns any JSON value into text, so accept a non-object only if it was a JSON string.
    features_string = string_of(
        "from_json(record_value, 'ml_features VARIANT').ml_features"
    )
    features = f"IF(NOT startswith(message.ml_features, '{{'), {features_string}, message.ml_features)"
    string_columns = ("trace_id", "span_id", "severity", "body", "anomaly_reason")
    return with_sql_columns(
        parsed, event_time=parse_timestamp("timestamp_text")
    ).select(
        "partition_no",
        "record_offset",
        "record_time",
        "record_key",
        "event_time",
        *aliased_columns(
            fault=case_when(
                [
                    ("not_json", "message IS NULL"),
                    ("bad_timestamp", "event_time IS NULL"),
                ]
            ),
            record_value="IF(event_time IS NULL, record_value, NULL)",
            service_name=f"coalesce(nullif({string_of('service.name')}, ''), service_text, '')",
            ml_features=f"coalesce({features}, '')",
            is_anomalous=f"{is_true('message.is_anomalous')} OR {as_number('message.is_anomalous')} <=> 1",
            aggregator_received_at=parse_timestamp("received_text"),
            inserted_at=truncate_timestamp("current_timestamp()", SECOND_MS),
            **{
                name: f"coalesce({string_of(f'message.{name}')}, '')"
                for name in string_columns
            },
        ),
    )


def select_log_rows(decoded: DataFrame) -> DataFrame:
    """Return the valid records from ``decode_cold_records`` as log rows with their topic partition and offset."""
    return decoded.filter("fault IS NULL").select(
        "partition_no", "record_offset", *STORED_LOGS.names
    )


def select_malformed_records(decoded: DataFrame) -> DataFrame:
    """Return the malformed records from ``decode_cold_records`` in their raw form, with their ``fault``."""
    return decoded.filter("fault IS NOT NULL").select(*MALFORMED_RECORDS.names)


def audit_blocks(
    decoded: DataFrame, max_malformed: int = MAX_MALFORMED_PER_BLOCK
) -> DataFrame:
    """Count malformed records per block of consecutive offsets and flag blocks that exceed ``max_malformed``."""
    counts = decoded.select(
        "partition_no",
        *aliased_columns(
            block_no=f"{floor_to('record_offset', BLOCK_RECORDS)} DIV {BLOCK_RECORDS}",
            record_count="1",
            not_json="IF(fault = 'not_json', 1, 0)",
            bad_timestamp="IF(fault = 'bad_timestamp', 1, 0)",
            first_broken_offset="IF(fault IS NULL, NULL, record_offset)",
        ),
    )
    return merge_audits(counts, max_malformed)


def merge_audits(
    audits: DataFrame, max_malformed: int = MAX_MALFORMED_PER_BLOCK
) -> DataFrame:
    """Merge partial audits of disjoint records, since a block may span several batches."""
    return audits.groupBy("partition_no", "block_no").agg(
        *aliased_columns(
            **{
                name: f"sum({name})"
                for name in ("record_count", "not_json", "bad_timestamp")
            },
            first_broken_offset="min(first_broken_offset)",
            over_limit=f"sum(not_json + bad_timestamp) > {max_malformed}",
        )
    )
