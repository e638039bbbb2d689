"""Compaction of the small files created by inserts into the log table."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.session import default_settings
from signalyard.storage.log_table import LogTable
from signalyard.storage.scratch import materialize
from signalyard.storage.table import ROWS_PER_FILE

# With Spark's default file open cost of 4 MB, each task would read only a few small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}


def compact_logs(
    spark: SparkSession, log_table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the log table and report file and row counts per date and service.

    A date partition is rewritten if any service in it has more files than its row count requires. All partitions are
    replaced in one atomic commit, so an interrupted run changes nothing. Small files from the same run are deleted.
    """
    table = LogTable(spark, log_table)
    logs = table.read()
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        inventory_before = materialize(table.file_inventory("service_name", rows=logs))
        table.compact(rows_per_file, inventory_before, logs)
    table.free_retired()
    inventory_after = table.file_inventory("service_name")
    return (
        inventory_before.alias("before")
        .join(inventory_after.alias("after"), ["event_date", "service_name"], "left")
        .selectExpr(
            "event_date",
            "service_name",
            "before.versions AS batch_count",
            *(
                f"{side}.{metric} AS {metric}_{side}"
                for metric in ("files", "rows")
                for side in ("before", "after")
            ),
        )
    )
