"""SparkSession creation and configuration."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed JSON costs far more to parse than to read, so split even small inputs into many partitions.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``default_settings`` contexts using each setting, keyed by session ID and config key.
_settings_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "signalyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the library. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference-counted: when contexts overlap across threads, a setting stays until the last one exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _settings_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _settings_ref_counts[id(spark), key]:
                spark.conf.set(key, settings[key])
            _settings_ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[id(spark), key] -= 1
                if not _settings_ref_counts[id(spark), key]:
                    del _settings_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run the Spark jobs of independent steps concurrently. Errors are raised only after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    for future in futures:
        future.result()
