"""Tests for ingesting raw lines from the landing zone. All events, including malformed ones, are synthetic."""

import json
import time

import pyarrow.parquet as pq

from signalyard import schemas
from signalyard.functions.body_patterns import body_category, with_searchable_body
from signalyard.jobs.dead_letter_replay import replay_dead_letters
from signalyard.operators.cold_events import decode_cold_records
from signalyard.operators.hot_events import decode_hot_events
from signalyard.operators.intake import decode_http
from signalyard.sources.routes import read_route
from signalyard.sources.tables import read_folder
from signalyard.streaming.intake import run_landing_intake
from signalyard.streaming.runtime import CATCH_UP
from tests.builders import (
    SPAN,
    TRACE,
    make_event,
    make_df,
    make_topic_records,
    make_requests,
)


def make_otlp_export(*log_records):
    resource = {
        "attributes": [{"key": "service.name", "value": {"stringValue": "till"}}]
    }
    scope_logs = [{"scope": {"name": "app"}, "logRecords": list(log_records)}]
    return json.dumps(
        {"resourceLogs": [{"resource": resource, "scopeLogs": scope_logs}]}
    )


def test_http_events_and_otlp_exports_are_routed_exactly_once(spark, tmp_path):
    routes_dir = tmp_path / "routes"

    def ingest_batch(file_name, http_lines, otlp_lines):
        for folder, lines in (("http", http_lines), ("otlp", otlp_lines)):
            (tmp_path / folder).mkdir(exist_ok=True)
            (tmp_path / folder / file_name).write_text(
                "".join(f"{line}\n" for line in lines)
            )
        run_landing_intake(
            spark,
            f"{tmp_path}/http",
            f"{tmp_path}/otlp",
            str(routes_dir),
            f"{tmp_path}/progress",
            CATCH_UP,
        )

    def read_bodies(route):
        return sorted(
            row.body
            for row in read_route(spark, f"{routes_dir}/{route}.parquet").collect()
        )

    base_record = {
        "traceId": TRACE,
        "spanId": SPAN,
        "timeUnixNano": "1741608000000000000",
    }
    error_fields = {
        "attributes": [{"key": "http.status_code", "value": {"intValue": "503"}}],
        "body": {"stringValue": "503"},
    }
    events = [
        make_event(body="fine"),
        make_event(body="down", severity="CRITICAL"),
        make_event(body="Unauthorized"),
    ]
    events += [
        make_event(body="lost", trace_id=...),
        make_event(body="dashed", trace_id=f"{TRACE[:8]}-{TRACE[8:]}"),
    ]
    exports = [
        make_otlp_export(
            base_record | {"body": {"stringValue": "paid"}}, base_record | error_fields
        ),
        make_otlp_export(),
        "[1]",
        '{"resourceLogs": 5}',
    ]
    ingest_batch("first", [*map(json.dumps, events), "{cut"], exports)
    ingest_batch("second", [json.dumps(events[0])], [])

    assert read_bodies("hot") == ["503", "Unauthorized", "down"]
    assert read_bodies("cold") == ["fine", "fine", "paid"] and read_bodies("dlq") == [
        "dashed",
        "lost",
    ]
    quarantined_df = read_folder(spark, f"{routes_dir}/broken.parquet", schemas.TOPIC)
    malformed_records = (
        json.loads(row.record_value) for row in quarantined_df.collect()
    )
    assert sorted(
        (record["source"], record["payload"]) for record in malformed_records
    ) == [
        ("http", "{cut"),
        *(("otlp", line) for line in exports[2:]),
    ]
    for route, codec in (("hot", "SNAPPY"), ("cold", "ZSTD")):
        footers = [
            pq.read_metadata(file)
            for file in routes_dir.glob(f"{route}.parquet/*/*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {codec}
    for _ in range(2):
        replay_dead_letters(spark, str(routes_dir))
    assert read_bodies("cold").count("dashed") == 1


def test_rejects_trailing_text_with_forged_end_sentinel(spark):
    forged_payload = '{"timestamp":1741608000000,"service_name":"x","severity":"ERROR"},{"_end_of_text":true}]} garbage'
    topic_df = make_df(spark, schemas.TOPIC, make_topic_records(forged_payload))
    assert (
        decode_http(make_df(spark, schemas.HTTP_EVENTS, make_requests(forged_payload)))
        .select("is_broken")
        .first()[0]
    )
    assert (
        decode_hot_events(topic_df).isEmpty()
        and decode_cold_records(topic_df).first().fault == "not_json"
    )


def test_body_with_many_partial_wait_matches_is_categorised_in_linear_time(spark):
    def categorise(body):
        return (
            with_searchable_body(make_df(spark, "body STRING", [(body,)]))
            .selectExpr(body_category())
            .first()[0]
        )

    assert (
        categorise("waited 1 waited 2" + " " * 100_000 + "for connection")
        == "connection_pool_wait"
    )
    start_time = time.monotonic()
    assert categorise("waited 1 " * 20_000) == "normal_operation"
    assert time.monotonic() - start_time < 5
