"""Publish JSON messages to a folder (exactly once) or to Kafka (at least once)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, struct_of
from signalyard.sources.kafka import KafkaTopic
from signalyard.sources.tables import infer_file_format
from signalyard.storage.files import Location, ScratchFolder, write_once

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_ROW_INDEX_BITS = 33


def with_partition_offsets(messages_df: DataFrame, delivery_number: int) -> DataFrame:
    """Add a synthetic ``partition_no`` and ``record_offset`` to messages that do not go through a broker.

    Each write task acts as a partition whose offsets increase across deliveries, which avoids a shuffle.
    """
    return with_sql_columns(
        messages_df,
        partition_no="CAST(spark_partition_id() AS BIGINT)",
        record_offset=f"{delivery_number << _ROW_INDEX_BITS}L + monotonically_increasing_id() % {1 << _ROW_INDEX_BITS}",
    )


def publish(
    df: DataFrame, destination: str, delivery_id: str, compression: str | None = None
) -> None:
    """Write rows as JSON messages, or as is to a Parquet folder. Folder writes are idempotent per ``delivery_id``."""
    if topic := KafkaTopic.parse(destination):
        topic.send(to_kafka_messages(df, topic.name), compression)
    else:
        target = Location(df.sparkSession, destination) / delivery_id
        options = JSON_OPTIONS | ({"compression": compression} if compression else {})
        write_once(
            target,
            df.write.format(infer_file_format(destination)).options(**options).save,
        )


def publish_by_column(
    df: DataFrame,
    column: str,
    destination: str,
    delivery_id: str,
    compression: str = "none",
) -> None:
    """Publish in one pass to a subfolder, or a ``name-value`` topic, per value of a low-cardinality column."""
    if topic := KafkaTopic.parse(destination):
        topic.send(to_kafka_messages(df, topic.name, column))
        return
    root = Location(df.sparkSession, destination)
    staging_folder = ScratchFolder(root, "_draft")
    try:
        df.write.options(**JSON_OPTIONS).partitionBy(column).json(
            staging_folder.path, compression=compression
        )
        for name in staging_folder.names():
            target = root / f"{name.partition('=')[2]}/{delivery_id}"
            if not target.exists():
                (staging_folder / name).publish_as(target)
    finally:
        staging_folder.remove()


def prepare_destination(
    spark: SparkSession, destination: str, *subfolders: str
) -> None:
    """Create the destination folders so that consumers can start before the first message is published."""
    if not KafkaTopic.parse(destination):
        for name in ("", *subfolders):
            (Location(spark, destination) / name).make_folder()


def to_kafka_messages(
    df: DataFrame, topic: str, routing_col: str | None = None
) -> DataFrame:
    """Convert rows to ``topic``, ``key`` and ``value``. Topic records keep their key and value; others have no key."""
    topic_col = (
        F.lit(topic)
        if routing_col is None
        else F.concat_ws("-", F.lit(topic), routing_col)
    )
    if "record_value" in df.columns:
        key = F.col("record_key")
        value = F.col("record_value")
    else:
        payload_expr = struct_of(
            column for column in df.columns if column != routing_col
        )
        key = F.lit(None).cast("string")
        value = F.to_json(F.expr(payload_expr), JSON_OPTIONS)
    return df.select(topic_col.alias("topic"), key.alias("key"), value.alias("value"))
