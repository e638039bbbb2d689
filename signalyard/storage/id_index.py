"""A data-skipping index that identifies the log table's day and service partitions that may contain a trace or span ID."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.operators.bloom import build_filters, filter_sizes, probe_filters
from signalyard.schemas import DATE, LONG, STRING, build_struct
from signalyard.storage.log_table import LogTable
from signalyard.storage.scratch import materialize
from signalyard.storage.table import Layout, Table

# ID lists up to this size are pushed down to Parquet to skip row groups; larger lists use a join.
MAX_PUSHDOWN_IDS = 1000

_LOCATION = build_struct(event_date=DATE, folder=STRING, service_key=STRING)
_LAYOUT = Layout(
    build_struct(_LOCATION, word_count=LONG, word_no=LONG, bits=LONG),
    partition_by=("event_date",),
    sort_by=("word_count", "word_no"),
)


class IdIndex:
    """An index with one Bloom filter (1% false positive rate) per service in each folder of a log table.

    Unindexed folders are always scanned, so a stale index affects performance but not correctness.
    """

    def __init__(self, logs: LogTable):
        self.logs = logs
        self._filters = Table(logs.spark, f"{logs.root.path}/id-index", _LAYOUT)

    def refresh(self) -> "IdIndex":
        """Index folders added since the last refresh and drop the entries for removed folders."""
        indexed_folders = set(self._filters.properties.get("folders", ()))
        current_folders = set(self.logs.folders())
        if indexed_folders == current_folders:
            return self
        changed_days = {
            folder.rpartition("=")[2] for folder in indexed_folders ^ current_folders
        }
        new_logs = self.logs.with_folder(
            self.logs.read_folders(sorted(current_folders - indexed_folders))
        )
        new_filters = materialize(
            build_filters(
                with_sql_columns(new_logs, id="explode(array(trace_id, span_id))"),
                _LOCATION.names,
                "id",
            )
        )
        retained_filters = self._filters.read(changed_days).filter(
            F.col("folder").isin(self.logs.folders(changed_days))
        )
        sizes = sorted(
            {*self._filters.properties.get("sizes", ()), *filter_sizes(new_filters)}
        )
        self._filters.replace(
            retained_filters.unionByName(new_filters),
            changed_days,
            properties={"folders": sorted(current_folders), "sizes": sizes},
        )
        return self

    def lookup(self, column: str, ids: Collection[str]) -> DataFrame:
        """Return log rows whose ``column`` (``trace_id`` or ``span_id``) is in a small collection of ``ids``."""
        ids_df = self.logs.spark.sql("SELECT 1").select(
            F.explode(F.lit(list(ids)).cast("array<string>")).alias(column)
        )
        return self._likely_rows(ids_df, column).filter(F.col(column).isin(list(ids)))

    def lookup_all(
        self, column: str, ids_df: DataFrame, most_pushed_down: int = MAX_PUSHDOWN_IDS
    ) -> DataFrame:
        """Like ``lookup``, but for a DataFrame with any number of IDs. The index prunes folders regardless of the count."""
        distinct_ids = ids_df.select(column).distinct()
        head_rows = distinct_ids.take(most_pushed_down + 1)
        if len(head_rows) <= most_pushed_down:
            return self.lookup(column, [row[0] for row in head_rows])
        distinct_ids = materialize(distinct_ids)
        return (
            self._likely_rows(distinct_ids, column)
            .join(distinct_ids, column, "left_semi")
            .select(*self.logs.layout.schema.names)
        )

    def _likely_rows(self, ids_df: DataFrame, column: str) -> DataFrame:
        index_properties = self._filters.properties
        current_folders = set(self.logs.folders())
        hits = probe_filters(
            self._filters.read(), index_properties.get("sizes", ()), ids_df, column
        )
        matched_partitions = hits.select("folder", "service_key").distinct().collect()
        candidate_folders = [
            f"{folder}/service_key={service}"
            for folder, service in matched_partitions
            if folder in current_folders
        ]
        return self.logs.read_folders(
            [
                *candidate_folders,
                *current_folders.difference(index_properties.get("folders", ())),
            ]
        )
