"""Replay of repaired dead-letter queue (DLQ) records to the cold route."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import aliased_columns
from signalyard.operators.dead_letters import repair_dead_letters
from signalyard.operators.intake import EVENT_KEY
from signalyard.operators.routing import message_json
from signalyard.schemas import TOPIC
from signalyard.sources.routes import parse_messages, read_route, route_folder
from signalyard.sources.tables import infer_file_format
from signalyard.storage.files import Location
from signalyard.storage.messages import publish, with_partition_offsets
from signalyard.storage.scratch import materialize_with_metrics

_REPLAY_PREFIX = "replay-"


def read_pending_dead_letters(spark: SparkSession, routes: str) -> DataFrame:
    """Read the dead letters in the router's output directory that have not been replayed yet."""
    dead_letters = read_route(spark, route_folder(spark, routes, "dlq"))
    if replay_paths := _list_replay_paths(spark, routes):
        replayed = spark.read.load(
            replay_paths, infer_file_format(route_folder(spark, routes, "cold")), TOPIC
        )
        dead_letters = dead_letters.join(
            parse_messages(replayed), list(EVENT_KEY), "left_anti"
        )
    return dead_letters


def replay_dead_letters(spark: SparkSession, routes: str) -> DataFrame:
    """Repair pending dead letters, publish those that are now valid to the cold route, and return all outcomes.

    Replay is idempotent: the published messages also serve as the delivery log, so a repeated or interrupted run
    produces no duplicates. Events that are still invalid remain pending.
    """
    outcomes, counts = materialize_with_metrics(
        repair_dead_letters(read_pending_dead_letters(spark, routes)),
        replayed="count_if(outcome = 'replayed')",
    )
    if counts["replayed"]:
        replay_id = len(_list_replay_paths(spark, routes)) + 1
        messages = outcomes.filter("outcome = 'replayed'").select(
            *aliased_columns(
                record_time="current_timestamp()",
                record_key="trace_id",
                record_value=message_json(),
            )
        )
        # Replays use negative batch ids so that their offsets never collide with the router's.
        messages_with_offsets = with_partition_offsets(messages, -replay_id)
        publish(
            messages_with_offsets,
            route_folder(spark, routes, "cold"),
            f"{_REPLAY_PREFIX}{replay_id:06d}",
        )
    return outcomes


def _list_replay_paths(spark: SparkSession, routes: str) -> list[str]:
    cold_dir = Location(spark, route_folder(spark, routes, "cold"))
    return [
        f"{cold_dir.path}/{name}"
        for name in cold_dir.names()
        if name.startswith(_REPLAY_PREFIX)
    ]
