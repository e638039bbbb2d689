"""Tests for the CLI and the parts of the Kafka connector that do not require a broker."""

import json

import pyarrow.parquet as pq
import pytest

from signalyard import cli, schemas
from signalyard.sources.kafka import KafkaTopic, as_topic_records
from signalyard.sources.logs import TimeRange, jdbc_options
from signalyard.sources.tables import read_folder, table_path
from signalyard.storage import table
from signalyard.storage.messages import to_kafka_messages
from tests.builders import (
    SPAN,
    START,
    TRACE,
    add_stream_file,
    make_alert,
    make_df,
    message,
    make_topic_records,
)
from tests.comparing import assert_same_rows

SAMPLE_TABLES = ("metric_samples", "offset_samples")


def test_cli_defaults_to_hot_path_job(spark, tmp_path):
    source = add_stream_file(
        tmp_path / "hot.parquet",
        schemas.TOPIC,
        make_topic_records(message(0, severity="ERROR")),
    )
    options = [
        "--source",
        source,
        "--progress",
        f"{tmp_path}/progress",
        "--alerts-output",
        f"{tmp_path}/alerts",
    ]
    cli.main([*options, "--job", "alerts", "--pace", "backlog"], spark)
    assert read_folder(spark, f"{tmp_path}/alerts", schemas.ALERTS, "json").count() == 1


def test_query_command_prints_results(spark, small_tables, capsys):
    cli.main(["query", "--name", "alert_routing", "--data-dir", small_tables], spark)
    assert "repeat_interval_s" in capsys.readouterr().out


def test_cli_rejects_unknown_jobs_and_missing_inputs(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["warm-path"], spark)
    with pytest.raises(FileNotFoundError):
        cli.main(
            [
                "export-features",
                "--source",
                f"{tmp_path}/typo",
                "--output",
                f"{tmp_path}/matrix",
            ],
            spark,
        )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: signalyard {job}" in capsys.readouterr().out


def test_parses_kafka_uris():
    assert KafkaTopic.parse("/data/hot") is None
    assert KafkaTopic.parse("kafka://a:9092,b:9092/hot").read_options(
        "latest", 100_000
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "hot",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100000",
    }
    with pytest.raises(ValueError):
        KafkaTopic.parse("kafka://a:9092")


def test_jdbc_options_configure_partitioned_read(spark):
    options = jdbc_options(
        spark,
        "jdbc:example://host/db#logs",
        TimeRange(0, 60_000, frozenset({"shop"})),
        4,
    )
    bounds_df = spark.sql(
        "SELECT unix_millis(timestamp(:lowerBound)), unix_millis(timestamp(:upperBound))",
        options,
    )
    assert (options["dbtable"], options["numPartitions"], bounds_df.first()) == (
        "logs",
        "4",
        (0, 60_000),
    )


def test_kafka_column_round_trip_preserves_key_and_value(spark):
    original = make_topic_records(message(0))[0] | {"record_key": "größe"}
    produced_df = to_kafka_messages(
        make_df(spark, schemas.TOPIC, [original]).selectExpr("*", "'hot' AS route"),
        "t",
        "route",
    )
    assert produced_df.first().topic == "t-hot"
    consumed_df = produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "0 AS partition",
        "0L AS offset",
        f"timestamp_seconds({int(START.timestamp())}) AS timestamp",
    )
    assert_same_rows(
        as_topic_records(consumed_df), make_df(spark, schemas.TOPIC, [original])
    )


def test_non_topic_rows_are_serialized_as_json_with_null_key(spark):
    kafka_message = to_kafka_messages(
        make_df(spark, schemas.ALERTS, [make_alert("a", 0)]), "alerts"
    ).first()
    assert (
        kafka_message.topic,
        kafka_message.key,
        json.loads(kafka_message.value),
    ) == ("alerts", None, make_alert("a", 0))


def test_maintenance_jobs_run_from_cli(spark, tmp_path, small_tables, capsys):
    cold_path = add_stream_file(
        tmp_path / "cold.parquet",
        schemas.TOPIC,
        make_topic_records(*[message(0, body="needle", span_id=SPAN)] * 2),
    )
    log_args = ["--log-table", f"{tmp_path}/logs"]
    topic_args = ["--topics", f"{tmp_path}/topics", "--topic", "cold"]

    def run_cli(*args):
        cli.main(args, spark)
        return capsys.readouterr().out

    run_cli(
        "merge-logs",
        "--source",
        cold_path,
        *log_args,
        "--rejects",
        f"{tmp_path}/rejects",
        "--no-whole-table",
    )
    run_cli("compact-logs", *log_args)
    run_cli("index-logs", *log_args)
    assert run_cli("follow-spans", *log_args, "--ids", SPAN).count("needle") == 1
    assert (
        pq.read_table(
            run_cli("current-paths", "--table", f"{tmp_path}/logs").strip()
        ).num_rows
        == 1
    )
    assert run_cli("lookup", *log_args, "--ids", f"{TRACE},other").count("needle") == 1
    table._owned_versions.clear()  # Reset version ownership to simulate a later run.
    assert "dropped" in run_cli("expire-logs", *log_args)
    assert "version=" in run_cli(
        "retired-paths", "--table", f"{tmp_path}/logs", "--idle-hours", "0"
    )
    run_cli("store-topic", "--source", cold_path, *topic_args)
    assert "2025-03-10" in run_cli("expire-topic", *topic_args)
    sample_args = [
        f"--{name.replace('_', '-')}={table_path(small_tables, name)}"
        for name in SAMPLE_TABLES
    ]
    run_cli("dashboard", *sample_args, "--output", f"{tmp_path}/dashboard")
    assert list(tmp_path.glob("dashboard/*/day=*/*.parquet"))
