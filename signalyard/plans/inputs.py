"""Input readers and working directory helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.hot_events import decode_hot_events
from signalyard.sources.tables import read_table
from signalyard.storage.scratch import create_scratch_folder


def read_intakes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the JSON requests and the OTLP exports."""
    return read_table(spark, data_dir, "http_events"), read_table(
        spark, data_dir, "otlp_exports"
    )


def read_hot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the hot topic events."""
    return decode_hot_events(read_table(spark, data_dir, "hot_topic"))


def read_hot_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the hot topic events without their feature and resource fields."""
    return decode_hot_events(
        read_table(spark, data_dir, "hot_topic"), with_features=False
    )


def stored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log table."""
    return read_table(spark, data_dir, "stored_logs")


def max_timestamp_micros(df: DataFrame, time_col: str) -> int:
    """Return the maximum of ``time_col`` in epoch microseconds, used as the current time for recorded data."""
    return df.selectExpr(f"coalesce(unix_micros(max({time_col})), 0)").first()[0]


def new_job_folders(spark: SparkSession, job_name: str) -> tuple[str, str]:
    """Return new output and checkpoint directory paths for one run of a job."""
    root_dir = create_scratch_folder(spark, job_name).path
    return f"{root_dir}/output", f"{root_dir}/progress"


def new_output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a new output directory path for one run of a batch job."""
    return new_job_folders(spark, job_name)[0]
