"""The log table: partitioned by day and service, sorted, compressed and indexed for lookups by ID."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.functions.times import utc_date
from signalyard.schemas import DATE, LONG, RECORD_KEY, STORED_LOGS, STRING, build_struct
from signalyard.storage.daily import DailyTable
from signalyard.storage.table import Layout, RepartitionedRows

# Service names may be empty, very long or differ only by case, so partition by a sanitized prefix plus a hash.
SERVICE_KEY = """concat(lower(left(regexp_replace(service_name, '[^A-Za-z0-9]+', '-'), 40)), '-',
                        left(md5(service_name), 8))"""

_BLOOM_FILTER = {"enabled": "true", "fpp": "0.01", "candidates.number": "10"}
# Bloom filters are sized per row group; the largest (1 MB) holds this many IDs at a 1% false positive rate.
_ROWS_PER_GROUP = 750_000
_BLOOM_FILTER_SIZES = [1 << power for power in range(11, 21)]


def _bloom_filter_options(most_rows: int) -> dict[str, str]:
    """Cap the Bloom filter size at what ``most_rows`` needs, as every file populates all candidates up to the cap."""
    required_bytes = min(most_rows / _ROWS_PER_GROUP, 1) * _BLOOM_FILTER_SIZES[-1]
    return {
        "parquet.bloom.filter.max.bytes": str(
            next(size for size in _BLOOM_FILTER_SIZES if size >= required_bytes)
        )
    }


LOG_LAYOUT = Layout(
    schema=build_struct(
        STORED_LOGS,
        partition_no=LONG,
        record_offset=LONG,
        event_date=DATE,
        service_key=STRING,
    ),
    partition_by=("event_date", "service_key"),
    computed={"event_date": utc_date("event_time"), "service_key": SERVICE_KEY},
    sort_by=("service_name", "severity", "event_time", "trace_id"),
    split_by=("event_time", "trace_id", "span_id", "inserted_at", "record_offset"),
    options={
        "compression": "zstd",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.row.count.limit": str(_ROWS_PER_GROUP),
        **{
            f"parquet.bloom.filter.{setting}#{column}": value
            for column in ("trace_id", "span_id")
            for setting, value in _BLOOM_FILTER.items()
        },
    },
    fitted_options=_bloom_filter_options,
)


class LogTable(DailyTable):
    """Log rows, including the topic partition and offset of those ingested from the cold topic."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LOG_LAYOUT, "event_time")

    def load(self, logs_df: DataFrame) -> "LogTable":
        """Overwrite the table with ``logs_df``, which must match ``schemas.STORED_LOGS``."""
        self.replace(logs_df)
        return self

    def lookup(
        self, column: str, ids: Collection[str], days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows whose ``trace_id`` or ``span_id`` is in ``ids``, using Bloom filters to skip row groups.

        Pass ``days`` to prune partitions before listing files. ``IdIndex`` resolves days and services automatically.
        """
        return self.read(days).filter(F.col(column).isin(list(ids)))

    def _arranged(
        self, rows: DataFrame, **outer_partition_exprs: str
    ) -> RepartitionedRows:
        missing_cols = [name for name in RECORD_KEY if name not in rows.columns]
        return super()._arranged(
            with_sql_columns(
                rows, **dict.fromkeys(missing_cols, "CAST(NULL AS BIGINT)")
            ),
            **outer_partition_exprs,
        )
