"""Read stored logs by time range from a log table, Parquet or JDBC."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import aliased_columns
from signalyard.functions.times import DAY_MS
from signalyard.schemas import STORED_LOGS
from signalyard.sources.tables import infer_file_format
from signalyard.storage.daily import epoch_day
from signalyard.storage.log_table import SERVICE_KEY, LogTable
from signalyard.storage.table import create_empty_df


class TimeRange(NamedTuple):
    """An inclusive time range and the services to read within it."""

    from_ms: int
    until_ms: int
    services: frozenset[str]

    def condition(self) -> Column:
        in_range = F.expr(
            f"event_time BETWEEN timestamp_millis({self.from_ms}) AND timestamp_millis({self.until_ms})"
        )
        return in_range & F.col("service_name").isin(sorted(self.services))


def read_logs(
    location: str, intervals: DataFrame, num_connections: int = 8
) -> DataFrame:
    """Read a superset of the logs in ``intervals`` (``service_name``, ``from_ms``, ``until_ms``; bounds inclusive).

    ``location`` is a ``LogTable`` path, a Parquet path ending in ``.parquet``, or ``jdbc:...#table``, which is read
    over ``num_connections`` connections. Time and service predicates are pushed down to the source, and days outside
    all intervals are skipped, so an outlier interval years away does not widen the scan.
    """
    spark = intervals.sparkSession
    time_ranges = merge_time_ranges(intervals)
    if not time_ranges:
        return create_empty_df(spark, STORED_LOGS)
    if location.startswith("jdbc:"):
        readers = (
            (
                spark.read.options(
                    **jdbc_options(spark, location, time_range, num_connections)
                ),
                time_range,
            )
            for time_range in time_ranges
        )
        logs = reduce(
            DataFrame.union,
            (
                reader.format("jdbc").load().filter(time_range.condition())
                for reader, time_range in readers
            ),
        )
    elif infer_file_format(location) == "parquet":
        logs = spark.read.schema(STORED_LOGS).parquet(location)
    else:
        logs = _read_log_table(LogTable(spark, location), intervals, time_ranges)
    return logs.filter(
        reduce(operator.or_, map(TimeRange.condition, time_ranges))
    ).select(*STORED_LOGS.names)


def merge_time_ranges(intervals: DataFrame) -> list[TimeRange]:
    """Merge intervals that are less than a day apart. Collects one row per day to the driver."""
    daily_ranges = intervals.groupBy(F.expr(f"from_ms DIV {DAY_MS}")).agg(
        *aliased_columns(
            from_ms="min(from_ms)",
            until_ms="max(until_ms)",
            services="collect_set(service_name)",
        )
    )
    time_ranges: list[TimeRange] = []
    for _, from_ms, until_ms, services in sorted(daily_ranges.collect()):
        if time_ranges and from_ms - time_ranges[-1].until_ms < DAY_MS:
            previous = time_ranges.pop()
            from_ms = previous.from_ms
            until_ms = max(previous.until_ms, until_ms)
            services = previous.services.union(services)
        time_ranges.append(TimeRange(from_ms, until_ms, frozenset(services)))
    return time_ranges


def jdbc_options(
    spark: SparkSession, location: str, time_range: TimeRange, num_connections: int
) -> dict[str, str]:
    """Build options for a JDBC read partitioned by event time. Spark parses the bounds in the session time zone."""
    url, _, table = location.rpartition("#")
    lower, upper = spark.sql(
        f"SELECT {', '.join(f'string(timestamp_millis({ms}))' for ms in time_range[:2])}"
    ).first()
    bounds = {"partitionColumn": "event_time", "lowerBound": lower, "upperBound": upper}
    return {
        "url": url,
        "dbtable": table,
        "numPartitions": str(num_connections),
        **bounds,
    }


def _read_log_table(
    table: LogTable, intervals: DataFrame, time_ranges: list[TimeRange]
) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(f"no log table at {table.root.path}")
    days = [
        day
        for day in table.partitions()
        if any(
            time_range.from_ms // DAY_MS
            <= epoch_day(day)
            <= time_range.until_ms // DAY_MS
            for time_range in time_ranges
        )
    ]
    return table.read(days).filter(
        F.col("service_key").isin(
            intervals.selectExpr(f"collect_set({SERVICE_KEY})").first()[0]
        )
    )
