"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import aliased_columns
from signalyard.session import is_local
from signalyard.storage.files import Location, ScratchFolder

# Row count threshold for broadcasting: tens of megabytes, assuming a few short columns.
BROADCAST_ROWS = 500_000

_current_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalyard-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit."""
    scope = _current_scope.get()
    if scope is not None:
        return ScratchFolder(scope, purpose)
    folder = ScratchFolder(get_checkpoint_folder(spark), f"signalyard-{purpose}")
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so that long-running streams do not leak them."""
    folder = ScratchFolder(get_checkpoint_folder(spark), "signalyard-scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back, optionally in another session.

    Use this when an expensive DataFrame feeds several branches or an iteration. Each branch then reads only the
    columns it needs, the planner has accurate size statistics, and executor loss causes no recomputation.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows').path}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the values of the given global aggregates."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*aliased_columns(**aggregates)).first().asDict(),
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if there are at most ``max_rows`` rows. Runs a count, so ``rows`` should be materialized."""
    return rows.hint("broadcast") if rows.count() <= max_rows else rows
