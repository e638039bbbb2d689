"""Tables partitioned by UTC day, with time-based retention."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.functions.times import DAY_MS, utc_date
from signalyard.schemas import DATE, build_struct
from signalyard.storage.table import Layout, Table

_DAYS_IN_400_YEARS = 146_097


def epoch_day(day: str) -> int:
    """Convert a Spark date string to epoch days. Handles years outside Python's range, caused by bad sender clocks."""
    year, month, day_of_month = map(int, day.rsplit("-", 2))
    cycles, year_in_cycle = divmod(year - 2000, 400)
    return (
        date(2000 + year_in_cycle, month, day_of_month) - date(1970, 1, 1)
    ).days + cycles * _DAYS_IN_400_YEARS


class DailyTable(Table):
    """A table whose first partition column is the UTC date of ``time``, a SQL expression over its columns."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout, time: str):
        super().__init__(spark, path, layout)
        self.time = time

    def read_days(self, from_ms: int, until_ms: int) -> DataFrame:
        """Read the full daily partitions that overlap the inclusive time range."""
        first_day = from_ms // DAY_MS
        last_day = until_ms // DAY_MS
        return self.read(
            [
                day
                for day in self.partitions()
                if first_day <= epoch_day(day) <= last_day
            ]
        )

    def expire_before(self, cutoff_micros: int) -> None:
        """Delete rows older than the cutoff.

        Earlier partitions are dropped without being scanned. Only the partition containing the cutoff is rewritten,
        and only if it has expired rows. Retired files written by this run are then deleted.
        """
        cutoff_day = cutoff_micros // (DAY_MS * 1000)
        self.drop([day for day in self.partitions() if epoch_day(day) < cutoff_day])
        cutoff_partitions = [
            day for day in self.partitions() if epoch_day(day) == cutoff_day
        ]
        df = self.read(cutoff_partitions)
        expiry_predicate = f"{self.time} < timestamp_micros({cutoff_micros})"
        if not df.filter(expiry_predicate).isEmpty():
            self.replace(df.filter(f"NOT ({expiry_predicate})"), cutoff_partitions)
        self.free_retired()


def daily_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time: str,
    day_column: str = "day",
    **layout_options: Any,
) -> DailyTable:
    """Open a table with ``schema`` plus a ``day_column`` partition, passing ``layout_options`` to ``Layout``."""
    layout = Layout(
        build_struct(schema, **{day_column: DATE}),
        partition_by=(day_column,),
        computed={day_column: utc_date(time)},
        **layout_options,
    )
    return DailyTable(spark, path, layout, time)
