"""Assign partitions and offsets to topic records."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns
from signalyard.operators.ordered import with_prefix_sum


def assign_partitions(records: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``target_partition`` and a contiguous ``target_offset`` that preserves arrival order.

    Records with the same key go to the same partition, and records without a key are distributed evenly. Offsets are
    computed in ten-second blocks, so parallelism is not limited to one task per target partition.
    """
    partition_hash = "IF(record_key IS NULL, xxhash64(partition_no, record_offset), xxhash64(record_key))"
    return with_prefix_sum(
        with_sql_columns(
            records,
            target_partition=f"CAST(pmod({partition_hash}, {num_partitions}) AS INT)",
        ),
        keys=["target_partition"],
        order=["record_time", "partition_no", "record_offset"],
        block="unix_seconds(record_time) DIV 10",
        value="1",
        name="target_offset",
    )
