"""Tables of plain Parquet or JSON files with atomic commits.

Every write goes to a new ``version=...`` folder, and a small numbered manifest under ``_commits`` then lists the
folders that make up the table. A job can therefore read and overwrite a partition in one pass, readers never see a
partial write, and an interrupted job leaves the table unchanged.

A run deletes only the files that it wrote. Obsolete files from earlier runs stay in place, which is why the manifest
is needed. ``Table.retired_paths`` lists them for cleanup by the storage system.
"""

import json
import math
import time
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import DAY_MS
from signalyard.session import default_settings
from signalyard.storage.files import Location, ScratchFolder, write_once
from signalyard.storage.scratch import broadcast_if_small, materialize

INSERT_PREFIX = "version=insert"
_REWRITE_PREFIX = "version=rewrite"
# A run retains versions that it wrote and then replaced for this many commits, so that in-flight reads can finish.
COMMITS_KEPT_READABLE = 10
MAX_FOLDERS_PER_PARTITION = 48
ROWS_PER_FILE = 1_000_000
# Maps a file path to its entry in a partitioned table's ``folders()``.
_FILE_FOLDER_EXPR = "regexp_extract(_file, '.*/(version=[^/]+/[^/]+)/', 1)"
_MIN_ROWS_PER_SPLIT = 20_000
_ROWS_PER_TASK = 250_000
_RANGES_PER_SHARE = 4
_MAX_CONCURRENT_DELETES = 8
_WRITE_SETTINGS = {
    # Spark's default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A small batch may still open hundreds of files, so keep AQE from coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}
# On a local disk, listing thousands of folders is faster than starting a parallel listing job.
_LOCAL_READ_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000"
}
# On a local disk, Hadoop writes a checksum sidecar for each file and may spawn a process to set its permissions.
# Skip the sidecars and verify Parquet's own page checksums instead.
_LOCAL_PARQUET_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

# Versions written by this run that are still on disk, keyed by table path and version name.
_owned_versions: defaultdict[str, dict[str, ScratchFolder]] = defaultdict(dict)


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query. Stable across restarts."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:010d}"


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    The first ``partition_by`` column, usually a date, is the unit that can be read or overwritten independently.
    ``computed`` holds SQL expressions for the ``schema`` columns that writers need not supply. ``rebalance`` adds a
    shuffle so that each small partition is written as one file. With ``split_by``, rows are counted first, and skewed
    partitions that exceed the per-task row target are split by a hash of those columns. ``fitted_options`` then
    extends ``options`` based on the maximum number of rows per file.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    split_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=lambda: {"compression": "zstd"})
    fitted_options: Callable[[int], Mapping[str, str]] = lambda max_rows: {}


class RepartitionedRows(NamedTuple):
    """Rows repartitioned for writing, with an upper bound on the rows per file if one is known."""

    rows: DataFrame
    most_per_file: int | None = None


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A snapshot of a table as of when it was opened, plus the changes committed through this instance."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.root = Location(spark, path)
        self._commits = self.root / "_commits"
        self._state: dict[str, Any] = {
            "number": 0,
            "folders": [],
            "applied": {},
            "properties": {},
        }
        self._state = self._latest_commit()
        self._own = _owned_versions[self.root.path]
        self._rewrites: set[str] = set()
        self._recently_used: deque[set[str]] = deque(maxlen=COMMITS_KEPT_READABLE)

    def exists(self) -> bool:
        return self._state["number"] > 0

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values that a writer committed together with its rows."""
        return self._state["properties"]

    def has_applied(self, batch: BatchId) -> bool:
        return self._state["applied"].get(batch.stream, -math.inf) >= batch.number

    def partitions(self) -> list[str]:
        """Return the table's distinct values of the leading partition column, as strings."""
        return sorted({_get_partition_value(folder) for folder in self.folders()})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct values of the leading partition column for ``rows``."""
        column = self.layout.partition_by[0]
        partition_expr = self.layout.computed.get(column, column)
        return [
            row[0]
            for row in rows.selectExpr(f"CAST({partition_expr} AS STRING)")
            .distinct()
            .collect()
        ]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folders of the table or of the given partitions, relative to the table root."""
        if partitions is None:
            return list(self._state["folders"])
        selected_partitions = set(partitions)
        return [
            folder
            for folder in self._state["folders"]
            if _get_partition_value(folder) in selected_partitions
        ]

    def retired_paths(self, idle_ms: int = DAY_MS) -> list[str]:
        """List commits and folders that are safe to delete if no reader or writer runs longer than ``idle_ms``."""
        cutoff_ms = time.time_ns() // 1_000_000 - idle_ms
        old_commits = [self._commits / name for name in self._commits.names(cutoff_ms)]
        folders_in_use = set(self._latest_commit()["folders"])
        if old_commits:
            folders_in_use.update(json.loads(old_commits.pop().read_text())["folders"])
        obsolete_paths = [commit.path for commit in old_commits]
        versions_in_use = {folder.partition("/")[0] for folder in folders_in_use}
        for version in self.root.names(cutoff_ms):
            if version.startswith((INSERT_PREFIX, _REWRITE_PREFIX)):
                folders = (
                    self._folders_in(self.root / version)
                    if version in versions_in_use
                    else [version]
                )
                obsolete_paths += [
                    f"{self.root.path}/{folder}"
                    for folder in folders
                    if folder not in folders_in_use
                ]
        return obsolete_paths

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read a subset of ``folders()`` or their subfolders."""
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        schema = self.layout.schema
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = (
            self.spark.read.format(self.layout.file_format)
            .schema(schema)
            .option("basePath", self.root.path)
        )
        with default_settings(
            self.spark, _LOCAL_READ_SETTINGS if self.root.is_local() else {}
        ):
            return reader.load(paths, **_READ_OPTIONS).selectExpr(*schema.names)

    @staticmethod
    def with_folder(rows: DataFrame) -> DataFrame:
        """Add each row's source ``folder``. ``rows`` must be read directly from a partitioned table."""
        return with_sql_columns(
            with_sql_columns(rows, _file="input_file_name()"), folder=_FILE_FOLDER_EXPR
        ).drop("_file")

    def append(self, rows: DataFrame, batch: BatchId) -> None:
        """Append the rows of a micro-batch. Idempotent per batch."""
        self._insert(batch, lambda path: self._write(self._arranged(rows), path))

    def append_history(
        self, rows: DataFrame, stream: str, batch_number_expr: str
    ) -> None:
        """Append many batches in one pass. ``batch_number_expr`` is the SQL expression for a row's batch number."""
        staging_folder = ScratchFolder(self.root, "_draft")
        try:
            self._write(
                self._arranged(rows, batch_no=batch_number_expr),
                staging_folder.path,
                "batch_no",
            )
            for number in sorted(
                int(_get_partition_value(name)) for name in staging_folder.names()
            ):
                batch_folder = staging_folder / f"batch_no={number}"
                self._insert(
                    BatchId(stream, number),
                    lambda path: batch_folder.publish_as(Location(self.spark, path)),
                )
        finally:
            staging_folder.remove()

    def next_batch(self, stream: str) -> BatchId:
        """Return the next batch ID for a non-streaming append, first committing any written but uncommitted batch."""
        batch = BatchId(stream, self._state["applied"].get(stream, -1) + 1)
        if not self._insert_version(batch).exists():
            return batch
        self._commit(added=self._folders_in(self._insert_version(batch)), batch=batch)
        return self.next_batch(stream)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``, which may be derived from this table."""
        if batch is not None and self.has_applied(batch):
            return
        self._swap(self.folders(partitions), [self._arranged(rows)], batch, properties)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: BatchId | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``, rewriting only the folders that contain a matching key.

        The new rows go to a separate folder, so updating the same keys again soon rewrites only that folder.
        """
        if not self.folders():
            self.replace(rows, batch=batch)
        elif batch is None or not self.has_applied(batch):
            rows = materialize(rows)
            existing_keys_df = with_sql_columns(
                self.read(self.partitions_of(rows)).select(*keys),
                _file="input_file_name()",
            )
            matched_df = existing_keys_df.join(rows, list(keys), "left_semi")
            affected_folders = matched_df.selectExpr(
                f"collect_set({_FILE_FOLDER_EXPR})"
            ).first()[0]
            unchanged_dfs = (
                [
                    self.read_folders(affected_folders).join(
                        rows, list(keys), "left_anti"
                    )
                ]
                if affected_folders
                else []
            )
            self._swap(
                affected_folders,
                [self._arranged(df) for df in (*unchanged_dfs, rows)],
                batch,
            )

    def gather(self, most_folders: int | None = None) -> None:
        """In each partition with more than ``most_folders`` folders, compact the smaller half of them into one.

        Calling this after every batch bounds the file count per partition while keeping write amplification low.
        """
        most_folders = most_folders or MAX_FOLDERS_PER_PARTITION
        folder_groups = (
            [self.folders([partition]) for partition in self.partitions()]
            if self.layout.partition_by
            else [self.folders()]
        )
        smallest_folders = [
            folder
            for group in folder_groups
            if len(group) > most_folders
            for folder in sorted(group, key=lambda name: -(self.root / name).size())[
                most_folders // 2 :
            ]
        ]
        if smallest_folders:
            self._swap(
                smallest_folders, [self._arranged(self.read_folders(smallest_folders))]
            )

    def file_inventory(
        self, *extra_group_cols: str, rows: DataFrame | None = None
    ) -> DataFrame:
        """Count ``versions``, ``files`` and ``rows`` per leaf partition. Pass ``rows`` to reuse a ``read()`` result."""
        with_file_df = with_sql_columns(rows or self.read(), _file="input_file_name()")
        files_df = with_sql_columns(
            with_file_df.groupBy(
                *self.layout.partition_by, *extra_group_cols, "_file"
            ).count(),
            _folder=_FILE_FOLDER_EXPR,
        )
        return files_df.groupBy(*self.layout.partition_by, *extra_group_cols).agg(
            *aliased_columns(
                versions="count(DISTINCT _folder)", files="count(*)", rows="sum(count)"
            )
        )

    def compact(
        self,
        rows_per_file: int = ROWS_PER_FILE,
        inventory_df: DataFrame | None = None,
        rows: DataFrame | None = None,
    ) -> list[str]:
        """Compact the partitions in which any leaf partition has more files than needed, and return their values.

        Pass ``inventory_df`` to reuse a materialized ``file_inventory``, and ``rows`` to reuse a ``read()`` result.
        """
        partition_cols = list(self.layout.partition_by)
        rows = rows or self.read()
        inventory_df = inventory_df or materialize(self.file_inventory(rows=rows))
        split_counts_df = with_sql_columns(
            inventory_df, _pieces=f"ceil(rows / {rows_per_file})"
        )
        fragmented_partitions, max_rows = split_counts_df.selectExpr(
            f"collect_set(string({partition_cols[0]})) FILTER (WHERE files > _pieces)",
            "max(rows)",
        ).first()
        if fragmented_partitions:
            large_partitions_df = broadcast_if_small(
                split_counts_df.filter("_pieces > 1").select(*partition_cols, "_pieces")
            )
            fragmented_df = rows.filter(
                F.col(partition_cols[0]).cast("string").isin(fragmented_partitions)
            )
            repartitioned_df = _with_split_id(
                fragmented_df, large_partitions_df, self.layout
            ).repartition(*partition_cols, "_piece")
            self._swap(
                self.folders(fragmented_partitions),
                [RepartitionedRows(repartitioned_df.select(*rows.columns), max_rows)],
            )
        return sorted(fragmented_partitions)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop whole partitions with a metadata-only commit."""
        if partitions:
            self._commit(removed=self.folders(partitions))

    def free_retired(self) -> None:
        """Immediately delete unreferenced folders written by this run. Only safe if no reader still needs them."""
        active_folders = set(self._latest_commit()["folders"])
        obsolete_folders: list[tuple[ScratchFolder, str]] = []
        for name, version in list(self._own.items()):
            folders = self._folders_in(version)
            if active_folders.isdisjoint(folders):
                obsolete_folders.append((self._own.pop(name), ""))
            else:
                obsolete_folders += [
                    (version, folder.partition("/")[2])
                    for folder in set(folders) - active_folders
                ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_DELETES) as pool:
            for future in [
                pool.submit(version.remove, subfolder)
                for version, subfolder in obsolete_folders
            ]:
                future.result()

    def _insert_version(self, batch: BatchId) -> Location:
        return self.root / f"{INSERT_PREFIX}-{batch}"

    def _insert(self, batch: BatchId, write: Callable[[str], None]) -> None:
        if self.has_applied(batch):
            return
        version = self._insert_version(batch)
        new_version = write_once(version, write)
        self._commit(added=self._folders_in(version), batch=batch)
        if new_version is not None:
            self._own[_get_version_name(new_version)] = new_version

    def _swap(
        self,
        removed: Collection[str],
        parts: Sequence[RepartitionedRows],
        batch: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Write each of ``parts`` as a new version and atomically replace the ``removed`` folders with them."""
        versions = [ScratchFolder(self.root, _REWRITE_PREFIX) for _ in parts]
        for rows, version in zip(parts, versions):
            self._write(rows, version.path)
        self._commit(
            [name for version in versions for name in self._folders_in(version)],
            removed,
            batch,
            properties,
        )
        self._own.update((_get_version_name(version), version) for version in versions)
        self._rewrites.update(map(_get_version_name, versions))
        for name in self._rewrites.difference(*self._recently_used):
            self._rewrites.remove(name)
            if obsolete_version := self._own.pop(name, None):
                obsolete_version.remove()

    def _arranged(
        self, rows: DataFrame, **outer_partition_exprs: str
    ) -> RepartitionedRows:
        """Project ``rows`` onto the table schema and repartition them as the layout requires.

        ``outer_partition_exprs`` maps additional partition columns to their SQL expressions.
        """
        layout = self.layout
        rows = rows.selectExpr(
            *(
                f"{layout.computed.get(name, name)} AS {name}"
                for name in layout.schema.names
            )
        )
        rows = (
            with_sql_columns(rows, **outer_partition_exprs)
            if outer_partition_exprs
            else rows
        )
        if layout.partition_by and layout.rebalance:
            return _rebalance(rows, layout, *outer_partition_exprs)
        return RepartitionedRows(rows)

    def _write(
        self, repartitioned: RepartitionedRows, path: str, *outer_partition_cols: str
    ) -> None:
        layout, rows = self.layout, repartitioned.rows
        options = dict(layout.options)
        if repartitioned.most_per_file is not None:
            options |= layout.fitted_options(repartitioned.most_per_file)
        if layout.file_format == "parquet" and self.root.is_local():
            options |= _LOCAL_PARQUET_OPTIONS
        if layout.partition_by:
            rows = rows.sortWithinPartitions(
                *outer_partition_cols, *layout.partition_by, *layout.sort_by
            )
        with default_settings(rows.sparkSession, _WRITE_SETTINGS):
            writer = rows.write.format(layout.file_format).options(**options)
            writer.partitionBy(*outer_partition_cols, *layout.partition_by).save(path)

    def _folders_in(self, version: Location) -> list[str]:
        name = _get_version_name(version)
        return (
            [f"{name}/{partition}" for partition in version.names()]
            if self.layout.partition_by
            else [name]
        )

    def _commit_file(self, number: int) -> Location:
        return self._commits / f"{number:012d}.json"

    def _latest_commit(self) -> dict[str, Any]:
        """Return the latest commit, listing the commit log only if another job may have added to it."""
        cached_number = self._state["number"]
        if (
            cached_number
            and self._commit_file(cached_number).exists()
            and not self._commit_file(cached_number + 1).exists()
        ):
            return self._state
        names = self._commits.names()
        return (
            json.loads((self._commits / names[-1]).read_text())
            if names
            else self._state
        )

    def _commit(
        self,
        added: Collection[str] = (),
        removed: Collection[str] = (),
        batch: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a change on top of the latest commit, preserving concurrent appends by other jobs."""
        latest = self._latest_commit()
        active_folders = set(latest["folders"])
        if not active_folders.issuperset(removed):
            raise RuntimeError(
                f"another job rewrote {self.root.path} in the meantime; run this one again"
            )
        state = {
            "number": latest["number"] + 1,
            "folders": sorted(active_folders.difference(removed).union(added)),
            "applied": latest["applied"]
            | ({batch.stream: batch.number} if batch else {}),
            "properties": latest["properties"] | dict(properties or {}),
        }
        try:
            self._commit_file(state["number"]).create_text(json.dumps(state))
        except FileExistsError:
            self._commit(added, removed, batch, properties)
            return
        self._state = state
        self._recently_used.append(
            {folder.partition("/")[0] for folder in state["folders"]}
        )


def _rebalance(
    rows: DataFrame, layout: Layout, *outer_partition_cols: str
) -> RepartitionedRows:
    partition_cols = [*outer_partition_cols, *layout.partition_by]
    if not layout.split_by:
        return RepartitionedRows(rows.hint("rebalance", *partition_cols))
    # A single pass finds the total row count and the few partitions that could exceed the per-task target.
    num_tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    counts_df = rows.groupingSets([partition_cols, []], *partition_cols).agg(
        *aliased_columns(_pieces="count(*)", is_total="grouping_id()")
    )
    top_counts = counts_df.orderBy(F.desc("is_total"), F.desc("_pieces")).take(
        num_tasks + 1
    )
    total_rows, max_partition_rows = (
        (row["_pieces"] for row in top_counts[:2]) if len(top_counts) > 1 else (0, 0)
    )
    target_rows = max(_MIN_ROWS_PER_SPLIT, total_rows // num_tasks)
    split_df, keys = rows, partition_cols
    if skewed_partitions := [
        (*values, math.ceil(size / target_rows))
        for *values, size, _ in top_counts[1:]
        if size > target_rows
    ]:
        pieces = F.broadcast(
            rows.sparkSession.createDataFrame(
                skewed_partitions, counts_df.drop("is_total").schema
            )
        )
        split_df = _with_split_id(rows, pieces, layout)
        keys = [*partition_cols, "_piece"]
    if outer_partition_cols:
        # Each task writes its own copy of the folder tree, and the driver merges the copies. Range partitioning limits
        # folder overlap between tasks. Keep ranges small, as the same row count may produce one file or thousands.
        repartitioned_df = split_df.repartitionByRange(
            num_tasks * max(_RANGES_PER_SHARE, math.ceil(target_rows / _ROWS_PER_TASK)),
            *keys,
        )
    elif total_rows <= _ROWS_PER_TASK:
        repartitioned_df = split_df.hint("rebalance", *keys)
    else:
        # A rebalance hint would split a full task's rows in two, doubling its output files.
        repartitioned_df = split_df.repartition(
            num_tasks * math.ceil(target_rows / _ROWS_PER_TASK), *keys
        )
    return RepartitionedRows(repartitioned_df.select(*rows.columns), max_partition_rows)


def _with_split_id(rows: DataFrame, pieces: DataFrame, layout: Layout) -> DataFrame:
    """Add a hash-based split ID, ``_piece``, to rows whose partition has a split count (``_pieces``) in ``pieces``."""
    split_id_expr = (
        f"pmod(xxhash64({', '.join(layout.split_by or layout.schema.names)}), _pieces)"
    )
    return with_sql_columns(
        rows.join(pieces, pieces.drop("_pieces").columns, "left"), _piece=split_id_expr
    )


def _get_version_name(version: Location) -> str:
    return version.path.rpartition("/")[2]


def _get_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
