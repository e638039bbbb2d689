"""Storage for one-minute rate, error and duration (RED) metrics and the partial aggregates that keep them exact."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import aliased_columns
from signalyard.operators.red_metrics import (
    MINUTE_KEY,
    latency_counts,
    metrics_from_counts,
)
from signalyard.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_struct
from signalyard.storage.daily import daily_table
from signalyard.storage.scratch import broadcast_if_small, materialize
from signalyard.storage.table import BatchId

_MINUTE_KEY = build_struct(service_name=STRING, window_start=TIMESTAMP)
MINUTE_METRICS = build_struct(
    _MINUTE_KEY,
    total_requests=LONG,
    error_count=LONG,
    avg_latency_ms=DOUBLE,
    p95_latency_ms=DOUBLE,
    p99_latency_ms=DOUBLE,
)
_LATENCY_COUNTS = build_struct(_MINUTE_KEY, value=DOUBLE, weight=LONG, error_count=LONG)
_MAX_PUSHDOWN_MINUTES = 500


class MetricsStore:
    """Incrementally maintained one-minute metrics. Dashboards read the ``minutes`` table.

    Means and percentiles are not additive, so ``counts`` stores the frequency of each latency. When a minute receives
    more rows, however late, it is recomputed from those counts without rescanning the logs.

    A job with many batches to process appends recomputed minutes to ``revisions`` and calls ``settle`` at the end,
    instead of rewriting daily partitions for every batch. ``read`` returns current results either way.
    """

    def __init__(self, spark: SparkSession, path: str):
        schemas = {
            "minutes": MINUTE_METRICS,
            "revised-minutes": MINUTE_METRICS,
            "latency-counts": _LATENCY_COUNTS,
        }
        self.minutes, self.revisions, self.counts = (
            daily_table(
                spark,
                f"{path}/{name}",
                schema,
                "window_start",
                "metric_date",
                sort_by=("window_start",),
            )
            for name, schema in schemas.items()
        )

    def read(self) -> DataFrame:
        base_df = self.minutes.read().select(*MINUTE_METRICS.names)
        if not self.revisions.folders():
            return base_df
        return base_df.join(
            self.revisions.read(), list(MINUTE_KEY), "left_anti"
        ).unionByName(self._newest_revisions())

    def rebuild(self, logs_df: DataFrame) -> "MetricsStore":
        """Overwrite the store with metrics computed from ``logs_df``."""
        self.revisions.drop(self.revisions.partitions())
        self.counts.replace(latency_counts(logs_df))
        self.minutes.replace(
            metrics_from_counts(self.counts.read().drop("metric_date"))
        )
        return self

    def add(
        self, logs_df: DataFrame, batch: BatchId, settle_later: bool = False
    ) -> None:
        """Update the metrics with newly inserted log rows. Idempotent per batch."""
        if self.minutes.has_applied(batch) or self.revisions.has_applied(batch):
            return
        new_counts_df = materialize(latency_counts(logs_df))
        self.counts.append(new_counts_df, batch)
        revised_df = metrics_from_counts(
            materialize(self._all_counts_for(new_counts_df))
            if self.minutes.exists()
            else new_counts_df
        )
        if settle_later and self.minutes.exists():
            self.revisions.append(revised_df, batch)
            self.revisions.gather()
        else:
            self.settle()
            self.minutes.upsert(revised_df, MINUTE_KEY, batch)
            self.minutes.gather()
        self.counts.gather()

    def settle(self) -> None:
        """Upsert pending revisions into ``minutes``. The result of ``read`` is unchanged, even if interrupted."""
        if self.revisions.folders():
            self.minutes.upsert(self._newest_revisions(), MINUTE_KEY)
            self.revisions.drop(self.revisions.partitions())
            self.revisions.free_retired()
            self.minutes.gather()

    def _newest_revisions(self) -> DataFrame:
        """Return the latest revision for each service and minute.

        This relies on ``total_requests`` increasing with every revision, so call ``settle`` before expiring counts.
        """
        latest_agg = aliased_columns(
            newest=f"max_by(struct({', '.join(MINUTE_METRICS.names)}), total_requests)"
        )
        return (
            self.revisions.read()
            .groupBy(*MINUTE_KEY)
            .agg(*latest_agg)
            .select("newest.*")
        )

    def _all_counts_for(self, new_counts_df: DataFrame) -> DataFrame:
        """Return the stored counts for the minutes in ``new_counts_df``.

        When there are few minutes, as is typical, a filter is pushed down to skip unrelated files.
        """
        stored_df = self.counts.read(self.counts.partitions_of(new_counts_df)).drop(
            "metric_date"
        )
        minutes = (
            new_counts_df.selectExpr("unix_seconds(window_start)")
            .distinct()
            .take(_MAX_PUSHDOWN_MINUTES + 1)
        )
        if 0 < len(minutes) <= _MAX_PUSHDOWN_MINUTES:
            stored_df = stored_df.filter(
                f"window_start IN ({', '.join(f'timestamp_seconds({row[0]})' for row in minutes)})"
            )
        return stored_df.join(
            broadcast_if_small(new_counts_df.select(*MINUTE_KEY).distinct()),
            list(MINUTE_KEY),
            "left_semi",
        )
