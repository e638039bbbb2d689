"""Readers for messages published by the intake router."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.schemas import ROUTED_MESSAGE, TOPIC
from signalyard.sources.tables import infer_file_format, read_folder
from signalyard.storage.files import Location


def parse_messages(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the router's JSON messages into columns, keeping ``passthrough_columns``."""
    parsed = records.withColumn("message", F.from_json("record_value", ROUTED_MESSAGE))
    return parsed.select(*passthrough_columns, "message.*")


def route_folder(spark: SparkSession, routes_dir: str, route: str) -> str:
    """Return a route's directory in either router's output, preferring the Parquet path if it exists."""
    parquet_location = Location(spark, f"{routes_dir}/{route}.parquet")
    return (
        parquet_location.path if parquet_location.exists() else f"{routes_dir}/{route}"
    )


def read_route(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages in a route's directory as ``schemas.ROUTED_MESSAGE`` rows."""
    return parse_messages(read_folder(spark, path, TOPIC, infer_file_format(path)))
