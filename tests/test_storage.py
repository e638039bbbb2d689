"""Tests for table storage and batch maintenance jobs. All malformed messages are synthetic."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from signalyard import schemas
from signalyard.functions.columns import with_sql_columns
from signalyard.jobs import exports, retention
from signalyard.jobs.backfill import backfill
from signalyard.jobs.compaction import compact_logs
from signalyard.jobs.log_merge import merge_cold_records
from signalyard.jobs.lookups import lookup_traces_by_span
from signalyard.operators import cold_events, log_reports, log_sketches
from signalyard.operators.hot_events import decode_hot_events
from signalyard.operators.intake import intake_events
from signalyard.operators.routing import process_events
from signalyard.sources.logs import read_logs
from signalyard.storage import table as table_module
from signalyard.storage.daily import daily_table
from signalyard.storage.files import Location
from signalyard.storage.id_index import IdIndex
from signalyard.storage.log_table import LogTable
from signalyard.storage.metrics_store import MetricsStore
from signalyard.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from signalyard.storage.table import BatchId, Layout, Table
from tests.builders import (
    START,
    TRACE,
    timestamp_at,
    make_event,
    make_df,
    make_log,
    message,
    to_epoch_micros,
    ms,
    make_topic_records,
    make_requests,
)
from tests.comparing import assert_same_rows, collect_rows

NUMBERS_LAYOUT = Layout(
    schemas.build_struct(n=schemas.LONG, part=schemas.STRING), partition_by=("part",)
)


def make_numbers_df(spark, *rows):
    return make_df(spark, NUMBERS_LAYOUT.schema, rows)


def load_logs(spark, path, rows):
    return LogTable(spark, str(path)).load(make_df(spark, schemas.STORED_LOGS, rows))


def read_stored_logs(spark, path):
    return LogTable(spark, str(path)).read().select(*schemas.STORED_LOGS.names)


@pytest.fixture
def failing_commits(monkeypatch):
    """Return a callable that makes all subsequent commits fail until ``monkeypatch.undo`` is called."""

    def fail_commit(*_):
        raise OSError("stopped before the commit")

    return lambda: monkeypatch.setattr(Location, "create_text", fail_commit)


def test_append_is_idempotent_after_failed_commit(
    spark, tmp_path, failing_commits, monkeypatch
):
    failing_commits()
    with pytest.raises(OSError):
        Table(spark, str(tmp_path), NUMBERS_LAYOUT).append(
            make_numbers_df(spark, (1, "a")), BatchId("s", 0)
        )
    monkeypatch.undo()
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    assert table.read().isEmpty()
    for batch_id in (BatchId("s", 0), BatchId("s", 0), BatchId("other", 0)):
        table.append(make_numbers_df(spark, (1, "a")), batch_id)
    assert table.read().collect() == [(1, "a")] * 2


def test_rewrite_preserves_concurrent_appends_and_rejects_concurrent_rewrites(
    spark, tmp_path
):
    Table(spark, str(tmp_path), NUMBERS_LAYOUT).replace(
        make_numbers_df(spark, (1, "a"), (2, "b"))
    )
    rewriter, appender, stale_writer = (
        Table(spark, str(tmp_path), NUMBERS_LAYOUT) for _ in range(3)
    )
    appender.append(make_numbers_df(spark, (3, "a")), BatchId("s", 0))
    rewriter.replace(rewriter.read(["a"]).selectExpr("n * 10 AS n", "part"), ["a"])
    assert sorted(rewriter.read().collect()) == [(2, "b"), (3, "a"), (10, "a")]
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.drop(["a"])


def test_cleanup_deletes_only_versions_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "COMMITS_KEPT_READABLE", 2)
    Table(spark, str(tmp_path), NUMBERS_LAYOUT).replace(
        make_numbers_df(spark, (0, "a"))
    )
    (previous_run_version,) = tmp_path.glob("version=*")
    table_module._owned_versions.clear()
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    for n in range(1, 5):
        table.replace(make_numbers_df(spark, (n, "a")))
    assert previous_run_version.exists() and len(list(tmp_path.glob("version=*"))) == 3
    table.free_retired()
    assert previous_run_version.exists() and len(list(tmp_path.glob("version=*"))) == 2


def test_retired_paths_lists_unreferenced_paths_past_idle_threshold(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    table.replace(make_numbers_df(spark, (0, "a")))
    (replaced_version,) = tmp_path.glob("version=*")
    table.replace(make_numbers_df(spark, (1, "a"), (2, "b")))
    table.drop(["b"])
    (tmp_path / "notes.txt").write_text("not the table's")
    assert table.retired_paths() == []
    expected = [
        *sorted(tmp_path.glob("_commits/*.json"))[:2],
        replaced_version,
        *tmp_path.glob("*/part=b"),
    ]
    assert sorted(table.retired_paths(idle_ms=-1000)) == sorted(map(str, expected))


def test_scratch_folder_is_created_under_checkpoint_folder_and_deleted_on_scope_exit(
    spark,
):
    with scratch_scope(spark):
        folder = create_scratch_folder(spark, "trial")
        folder.make_folder()
        assert folder.path.startswith(get_checkpoint_folder(spark).path)
    assert not folder.exists() and get_checkpoint_folder(spark).exists()


def test_daily_table_stores_and_expires_extreme_dates(spark, tmp_path):
    table = daily_table(
        spark,
        str(tmp_path),
        schemas.build_struct(ms=schemas.LONG),
        "timestamp_millis(ms)",
    )
    table.replace(
        make_df(spark, "ms LONG", [(-62_170_000_000_000,), (-1,), (0,), (10**15,)])
    )
    assert table.read().filter("day IS NOT NULL").count() == 4
    assert sorted(table.partitions_of(table.read())) == table.partitions()
    table.expire_before(0)
    assert sorted(row.ms for row in table.read().select("ms").collect()) == [0, 10**15]


def test_log_table_round_trips_rows_and_writes_sorted_files(spark, tmp_path):
    service_names = [
        "",
        "shop",
        "Shop",
        "shop ",
        "a/b=c%20",
        "zähler",
        "__HIVE_DEFAULT_PARTITION__",
        "007",
        "x" * 400,
    ]
    rows = [
        make_log(timestamp_at(-seconds), service_name=name, severity=severity)
        for name in service_names
        for seconds, severity in enumerate(["WARN", "INFO", "INFO", "INFO"])
    ]
    for _ in range(2):
        load_logs(spark, tmp_path, rows + rows[:3])
    assert_same_rows(read_stored_logs(spark, tmp_path), rows + rows[:3])
    (partition_folder,) = LogTable(spark, str(tmp_path)).folders()
    files = list((tmp_path / partition_folder).glob("*/*.parquet"))
    assert len({file.parent.name.lower() for file in files}) == len(service_names)
    for file in files:
        sort_keys = [
            (row["severity"], row["event_time"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_skewed_service_is_written_by_multiple_tasks(spark, tmp_path):
    replicated_df = make_df(spark, schemas.STORED_LOGS, [make_log()]).selectExpr(
        "*", "explode(sequence(1, 150000)) AS n"
    )
    logs_df = with_sql_columns(
        replicated_df,
        span_id="md5(string(n))",
        service_name="IF(n % 100 = 0, 'quiet', 'busy')",
    )
    assert LogTable(spark, str(tmp_path)).load(logs_df).read().count() == 150_000
    assert len(list(tmp_path.glob("*/*/service_key=quiet-*/*.parquet"))) == 1
    assert len(list(tmp_path.glob("*/*/service_key=busy-*/*.parquet"))) > 1


def test_lookup_pushdown_skips_files_using_bloom_filters(spark, tmp_path):
    rows = [
        make_log(service_name=f"s{n % 10}", trace_id=f"{n:032x}", span_id=f"{n:016x}")
        for n in range(20_000)
    ]
    table = load_logs(spark, tmp_path, rows)
    for column in ("trace_id", "span_id"):
        lookup_id = rows[9876][column]
        matched_df = table.lookup(column, [lookup_id, lookup_id, "absent"])
        assert [row.service_name for row in matched_df.collect()] == ["s6"]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 2 * 2000
        probe_sql = f"SELECT count_if(bloom_filter_excludes) FROM parquet_bloom_probe('{tmp_path}/**/*.parquet', ?, ?)"
        assert (
            duckdb.connect().execute(probe_sql, [column, lookup_id]).fetchall()[0][0]
            >= 8
        )
    assert [
        table.lookup("span_id", [lookup_id], [day]).count()
        for day in ("2025-03-09", "2025-03-10")
    ] == [0, 1]


def test_id_index_prunes_files_for_any_id_count_and_reflects_appends(spark, tmp_path):
    rows = [
        make_log(
            timestamp_at(days=-(n % 3)),
            service_name=f"s{n % 4}",
            trace_id=f"{n + 1:032x}",
            span_id=f"{n:016x}",
        )
        for n in range(2400)
    ]
    table = load_logs(spark, tmp_path, rows)
    index = IdIndex(table).refresh()
    trace_ids_df = make_df(
        spark, "trace_id STRING", [(row["trace_id"],) for row in rows[:60:12] * 2]
    )
    for matched_df in (
        index.lookup_all("trace_id", trace_ids_df),
        index.lookup_all("trace_id", trace_ids_df, most_pushed_down=4),
    ):
        assert_same_rows(matched_df.select(*schemas.STORED_LOGS.names), rows[:60:12])
        assert sum("service_key=" in file for file in matched_df.inputFiles()) <= 2

    unaffected_partitions = set(tmp_path.glob("id-index/*/event_date=2025-03-0?"))
    table.append(
        with_sql_columns(
            table.lookup("span_id", [rows[0]["span_id"]]), span_id="'new'"
        ),
        BatchId("s", 0),
    )
    assert (
        index.lookup("span_id", ["new"]).count()
        == index.refresh().lookup("span_id", ["new"]).count()
        == 1
    )
    assert (
        set(tmp_path.glob("id-index/*/event_date=2025-03-0?")) == unaffected_partitions
    )
    trace_df = lookup_traces_by_span(
        index, make_df(spark, "span_id STRING", [("new",)])
    ).orderBy("position_no")
    assert trace_df.select("position_no", "is_wanted").collect() == [
        (1, False),
        (2, True),
    ]


def test_read_logs_prunes_partitions_by_window_date_and_service(spark, tmp_path):
    timestamps = [
        datetime(1970, 1, 1, tzinfo=UTC),
        timestamp_at(days=-2),
        timestamp_at(days=-1),
        START,
    ]
    load_logs(
        spark,
        tmp_path,
        [
            make_log(ts, service_name=name)
            for ts in timestamps
            for name in ("shop", "other")
        ],
    )
    time_ranges_df = make_df(
        spark,
        "service_name STRING, from_ms LONG, until_ms LONG",
        [("shop", 0, 9), ("shop", ms(0), ms(9))],
    )
    logs_df = read_logs(str(tmp_path), time_ranges_df)
    assert len(logs_df.collect()) == 2
    assert (
        logs_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 2
    )


def test_concurrent_commits_all_succeed(spark, tmp_path):
    def commit_many(writer_id):
        table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
        for number in range(40):
            table._commit(added=[f"{writer_id}/part={number}"])

    with ThreadPoolExecutor(3) as executor:
        list(executor.map(commit_many, "abc"))
    assert len(Table(spark, str(tmp_path), NUMBERS_LAYOUT).folders()) == 120


def test_compaction_after_upserts_limits_folder_count_without_rewriting_base_data(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    table.replace(spark.range(100, 20_000).selectExpr("id AS n", "'a' AS part"))
    (base_folder,) = table.folders()
    for n in range(7):
        table.upsert(
            make_numbers_df(spark, (n, "a"), (n + 1, "a")), ["n"], BatchId("s", n)
        )
        table.gather(most_folders=4)
        assert base_folder in table.folders() and len(table.folders()) <= 4
    assert sorted(row.n for row in table.read().filter("n < 100").collect()) == list(
        range(8)
    )


def test_retention_rewrites_only_boundary_partition_and_is_idempotent(
    spark, tmp_path, failing_commits, monkeypatch
):
    expired_rows = [
        make_log(timestamp_at(days=-20)),
        make_log(timestamp_at(0.999999, days=-7)),
    ]
    retained_rows = [
        make_log(timestamp_at(1, days=-7)),
        make_log(timestamp_at(days=-1)),
    ]
    untouched_folders = load_logs(
        spark, tmp_path, expired_rows + retained_rows
    ).folders(["2025-03-09"])
    failing_commits()
    with pytest.raises(OSError):
        retention.expire_logs(spark, str(tmp_path), to_epoch_micros(timestamp_at(0.5)))
    monkeypatch.undo()

    report_df = retention.expire_logs(
        spark, str(tmp_path), to_epoch_micros(timestamp_at(0.5))
    ).orderBy("event_date")
    assert [row.outcome for row in report_df.collect()] == [
        "dropped",
        "trimmed",
        "untouched",
    ]
    assert_same_rows(read_stored_logs(spark, tmp_path), retained_rows)
    rows_on_disk = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row["event_time"] for row in rows_on_disk} == {
        row["event_time"] for row in retained_rows
    }
    folders = LogTable(spark, str(tmp_path)).folders()
    assert set(untouched_folders) < set(folders)
    retention.expire_logs(spark, str(tmp_path), to_epoch_micros(timestamp_at(0.5)))
    assert LogTable(spark, str(tmp_path)).folders() == folders


def test_expiry_cutoff_is_inclusive_for_metrics_and_exclusive_for_topic_records(
    spark, tmp_path
):
    logs_df = make_df(
        spark,
        schemas.STORED_LOGS,
        [make_log(timestamp_at(59, days=-30)), make_log(timestamp_at(60, days=-30))],
    )
    MetricsStore(spark, f"{tmp_path}/metrics").rebuild(logs_df)
    report_df = retention.expire_metrics(
        spark, f"{tmp_path}/metrics", to_epoch_micros(START)
    )
    assert report_df.drop("metric_date").collect() == [(2, 1, 1)]

    records = make_topic_records(None, seconds=-3600.000001) + make_topic_records(
        None, seconds=-3600, first_offset=1
    )
    retention.get_topic_table(spark, str(tmp_path), "features").replace(
        make_df(spark, schemas.TOPIC, records)
    )
    (day_report,) = collect_rows(
        retention.expire_topic(spark, str(tmp_path), "features", to_epoch_micros(START))
    )
    assert (
        day_report["records_before"],
        day_report["records_kept"],
        day_report["oldest_kept"],
    ) == (2, 1, timestamp_at(-3600))


def test_delivery_expiry_uses_topic_retention_period(spark, tmp_path):
    for name, age_hours in (("old", 25), ("recent", 23)):
        (tmp_path / name).mkdir()
        os.utime(tmp_path / name, (timestamp_at(hours=-age_hours).timestamp(),) * 2)
    assert retention.list_expired_deliveries(
        spark, str(tmp_path), "hot", to_epoch_micros(START)
    ) == [f"{tmp_path}/old"]
    assert (
        retention.list_expired_deliveries(
            spark, str(tmp_path), "dlq", to_epoch_micros(START)
        )
        == []
    )


def test_compaction_merges_appends_without_changing_rows(spark, tmp_path):
    table = load_logs(spark, tmp_path, [make_log(timestamp_at(days=-1)), make_log()])
    table.append(table.read(["2025-03-10"]), BatchId("s", 0))
    rows_before = collect_rows(table.read())
    assert table.compact() == ["2025-03-10"] and len(table.folders()) == 2
    assert_same_rows(table.read(), rows_before)


def test_compaction_removes_small_files_and_skips_compacted_partitions(spark, tmp_path):
    rows = [
        make_log(timestamp_at(n), inserted_at=timestamp_at(n % 4)) for n in range(40)
    ] + [make_log(timestamp_at(days=-1))]
    table = LogTable(spark, str(tmp_path))
    table.append_history(
        make_df(spark, schemas.STORED_LOGS, rows),
        "history",
        "unix_seconds(inserted_at)",
    )
    already_compact_files = set(tmp_path.glob("*/event_date=2025-03-09/*/*.parquet"))
    report_df = (
        compact_logs(spark, str(tmp_path), rows_per_file=20)
        .orderBy("event_date")
        .drop(*log_reports.DAY_KEY)
    )
    assert report_df.collect() in (
        [(1, 1, 1, 1, 1), (4, 4, file_count, 40, 40)] for file_count in (1, 2)
    )
    files = set(tmp_path.rglob("*.parquet"))
    assert already_compact_files < files and len(files) <= 3
    compact_logs(spark, str(tmp_path), rows_per_file=20)
    assert set(tmp_path.rglob("*.parquet")) == files
    assert_same_rows(read_stored_logs(spark, tmp_path), rows)


def test_append_history_writes_one_file_per_batch_day_and_service(spark, tmp_path):
    replicated_df = make_df(spark, schemas.STORED_LOGS, [make_log()]).selectExpr(
        "*", "explode(sequence(1, 90000)) AS n"
    )
    logs_df = with_sql_columns(
        replicated_df, span_id="md5(string(n))", inserted_at="timestamp_seconds(n % 6)"
    )
    LogTable(spark, str(tmp_path)).append_history(
        logs_df, "history", "unix_seconds(inserted_at)"
    )
    assert len(list(tmp_path.glob("*/*/service_key=*/*"))) == 6
    assert compact_logs(spark, str(tmp_path)).drop(*log_reports.DAY_KEY).collect() == [
        (6, 6, 1, 90_000, 90_000)
    ]
    (file,) = tmp_path.glob("*/*/service_key=*/*")
    probe_sql = (
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', 'span_id', ?)"
    )
    connection = duckdb.connect()
    assert (
        sum(
            connection.execute(probe_sql, [f"absent{n}"]).fetchone()[0]
            for n in range(200)
        )
        >= 194
    )


def test_corrupt_log_file_raises_checksum_error(spark, tmp_path):
    table = load_logs(spark, tmp_path, [make_log(body="0123456789")])
    (file,) = tmp_path.rglob("*.parquet")
    body_chunk = (
        pq.read_metadata(file)
        .row_group(0)
        .column(schemas.STORED_LOGS.names.index("body"))
    )
    content = bytearray(file.read_bytes())
    # Simulate corruption by flipping one bit in the last byte of the body column chunk.
    content[
        (body_chunk.dictionary_page_offset or body_chunk.data_page_offset)
        + body_chunk.total_compressed_size
        - 1
    ] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="(?i)checksum"):
        table.read().collect()


def test_cold_decoding_handles_unexpected_field_types_and_malformed_messages(spark):
    messages = [
        message(service_name={"name": "a"}, ml_features={"k": [1.5]}, is_anomalous=1),
        message(
            service_name=' {"name": "b"}',
            ml_features="[1]",
            is_anomalous="true",
            body=7,
        ),
        message(service_name='{"name": ""}', ml_features=[1], is_anomalous=2),
        message(service_name={"name": 7}, ml_features=5, is_anomalous=True),
        '{"timestamp":1,"service_name":{"name":"x","name":"y"},"ml_features":"{cut"}',
        message(timestamp="soon"),
        "[]",
    ]
    decoded_df = cold_events.decode_cold_records(
        make_df(spark, schemas.TOPIC, make_topic_records(*messages))
    ).orderBy("record_offset")
    assert cold_events.select_log_rows(decoded_df).select(
        "service_name", "ml_features", "is_anomalous", "body"
    ).collect() == [
        ("a", '{"k":[1.5]}', True, ""),
        ("b", "[1]", False, ""),
        ('{"name": ""}', "", False, ""),
        ("", "", True, ""),
        ("y", "{cut", False, ""),
    ]
    malformed_df = cold_events.select_malformed_records(decoded_df).select(
        "fault", "record_value"
    )
    assert malformed_df.collect() == [
        ("bad_timestamp", json.dumps(messages[5])),
        ("not_json", "[]"),
    ]


def test_merge_deduplicates_keeping_earliest_insert_and_is_idempotent(spark, tmp_path):
    earliest_log = make_log(span_id="", body="", inserted_at=timestamp_at(1))
    new_log = make_log(timestamp_at(5), span_id="", body="")
    load_logs(
        spark,
        tmp_path / "logs",
        [earliest_log | {"inserted_at": timestamp_at(9)}, earliest_log, earliest_log],
    )
    incoming_df = make_df(
        spark,
        schemas.TOPIC,
        make_topic_records(message(0), message(5), message(5), "{cut"),
    )
    args = (incoming_df, f"{tmp_path}/logs", f"{tmp_path}/rejects")

    assert merge_cold_records(*args).drop(*log_reports.DAY_KEY).collect() == [
        (3, 3, 2, 1, 2)
    ]
    retained_row, inserted_row = collect_rows(
        read_stored_logs(spark, tmp_path / "logs").orderBy("event_time")
    )
    assert retained_row == earliest_log and inserted_row == new_log | {
        "inserted_at": inserted_row["inserted_at"]
    }
    folders = LogTable(spark, f"{tmp_path}/logs").folders()
    assert merge_cold_records(*args, whole_table=False).drop(
        *log_reports.DAY_KEY
    ).collect() == [(2, 3, 0, 0, 2)]
    assert LogTable(spark, f"{tmp_path}/logs").folders() == folders
    assert (
        daily_table(
            spark, f"{tmp_path}/rejects", cold_events.MALFORMED_RECORDS, "record_time"
        )
        .read()
        .count()
        == 1
    )


def test_feature_export_upserts_by_window(spark, tmp_path):
    for messages in ([message(0), message(300)], [message(300), message(301)]):
        table = exports.export_feature_matrix(
            decode_hot_events(
                make_df(spark, schemas.TOPIC, make_topic_records(*messages))
            ),
            str(tmp_path),
        )
    assert [
        row.event_count for row in table.read().orderBy("window_start_ms").collect()
    ] == [1, 2]


def test_sampling_stores_all_events_of_anomalous_trace(spark, tmp_path):
    requests = make_requests(
        make_event(),
        make_event(trace_id=TRACE.upper(), body="panic"),
        make_event(span_id="bad"),
    )
    events_df = intake_events(
        make_df(spark, schemas.HTTP_EVENTS, requests),
        make_df(spark, schemas.OTLP_EXPORTS, []),
    )
    decisions_df = exports.export_sampled_traces(
        process_events(events_df), str(tmp_path)
    )
    assert decisions_df.collect() == [(TRACE, 2, True, True)]
    sampled_df = daily_table(
        spark, str(tmp_path), schemas.ROUTED_MESSAGE, "aggregator_received_at"
    ).read()
    assert sorted(row.request_id for row in sampled_df.collect()) == [0, 1]


def test_backfill_overwrites_previous_run(spark, tmp_path):
    empty_exports_df = make_df(spark, schemas.OTLP_EXPORTS, [])
    backfill(
        make_df(
            spark, schemas.HTTP_EVENTS, make_requests(make_event(service_name="gone"))
        ),
        empty_exports_df,
        str(tmp_path),
    )
    events = (
        [make_event()] * 5
        + [make_event(severity="CRITICAL")] * 3
        + [make_event(timestamp="soon"), {"body": "no context"}, "{cut"]
    )
    totals_df = backfill(
        make_df(spark, schemas.HTTP_EVENTS, make_requests(*events)),
        empty_exports_df,
        str(tmp_path),
    )
    assert sorted(totals_df.collect()) == [
        ("shop", 9, 3, 6, 0, 5, 1, 1, 1, 5),
        ("unknown", 1, 0, 0, 1, 0, 0, 0, 0, 0),
    ]
    assert list(Path(tmp_path).glob("messages/*/route=broken"))


def test_search_matches_phrase_literally_and_ignores_only_ascii_case(spark):
    phrase = "ä (k.*\\E 📦"
    bodies = [phrase, f"x {phrase.replace('k', 'K')} y", phrase.upper(), "ä (kk\\E 📦"]
    hits_df = log_reports.search_bodies(
        make_df(spark, schemas.STORED_LOGS, [make_log(body=body) for body in bodies]),
        phrase,
    )
    assert hits_df.select("hit_count", "exact_count").collect() == [(2, 1)]


def test_finds_frequent_templates_when_cardinality_exceeds_sketch_capacity(spark):
    unique_body_expr = "translate(CAST(id AS STRING), '0123456789', 'abcdefghij')"
    body_expr = f"""CASE WHEN id % 100 = 0 THEN '' WHEN id % 100 = 1 THEN concat('order x', id, '!')
                    WHEN id % 140 = 2 THEN 'too rare' ELSE {unique_body_expr} END AS body"""
    templates = log_sketches.find_frequent_templates(
        spark.range(0, 300_000, numPartitions=12).selectExpr(body_expr)
    ).collect()
    assert {row.shape: row.estimated_rows for row in templates} == pytest.approx(
        {"": 3000, "order #!": 3000}, abs=600
    )
    assert log_sketches.find_frequent_templates(
        spark.range(9).selectExpr("'x' AS body").filter("id < 0")
    ).isEmpty()
