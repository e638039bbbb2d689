"""Kafka sources and sinks. Requires the ``spark-sql-kafka`` connector on the classpath."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SCHEME = "kafka://"


class KafkaTopic(NamedTuple):
    """A Kafka topic, addressed as ``kafka://host:9092,other-host:9092/name``."""

    servers: str
    name: str

    @classmethod
    def parse(cls, location: str) -> "KafkaTopic | None":
        """Parse a ``kafka://`` URI, or return ``None`` if ``location`` does not use that scheme."""
        if not location.startswith(SCHEME):
            return None
        servers, _, name = location.removeprefix(SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected {SCHEME}servers/topic, got {location!r}")
        return cls(servers, name)

    def read_options(
        self, starting_offsets: str, records_per_batch: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(records_per_batch)
        return options

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: str,
        records_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream records from ``earliest`` or ``latest``, splitting the few Kafka partitions across all cores."""
        reader = spark.readStream.format("kafka").options(
            **self.read_options(starting_offsets, records_per_batch)
        )
        return as_topic_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )

    def send(self, messages: DataFrame, compression: str | None = None) -> None:
        """Write rows with ``topic``, ``key`` and ``value`` columns to Kafka with at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": compression or "zstd",
        }
        messages.write.format("kafka").options(**options).save()


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``schemas.TOPIC``."""
    return kafka_df.selectExpr(
        "offset AS record_offset",
        "CAST(partition AS BIGINT) AS partition_no",
        "timestamp AS record_time",
        "CAST(key AS STRING) AS record_key",
        "CAST(value AS STRING) AS record_value",
    )
