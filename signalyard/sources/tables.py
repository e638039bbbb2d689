"""Read input tables from Parquet or JSON files using explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.schemas import TABLES
from signalyard.storage.files import Location
from signalyard.storage.table import create_empty_df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def infer_file_format(location: str) -> str:
    """Infer the format from the path: Parquet if it ends in ``.parquet``, otherwise JSON Lines."""
    return "parquet" if location.rstrip("/").endswith(".parquet") else "json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_folder(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output directory recursively, returning an empty DataFrame if nothing has been written yet."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    options: Mapping[str, int],
) -> DataFrame:
    """Stream a single file or the files in a directory, oldest first."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup="true", **options)
    )
    location = Location(spark, path)
    if location.is_file():
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        path = f"{location.parent.path}/{{{location.path.rpartition('/')[2]}}}"
    return reader.load(path)
