"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalyard.llm.expressions import DOC_KEY
from signalyard.session import default_settings
from signalyard.storage.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc``, ``text``, and all input columns nested in ``row`` to avoid name collisions."""
    return docs.selectExpr(f"{DOC_KEY} AS doc", "text", "struct(*) AS row")


def run_and_materialize(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` in the shared directory and clean up its scratch tables and shuffle files."""
    path = f"{create_scratch_folder(spark, 'outcome').path}/data"
    with scratch_scope(spark), default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        result_df = build_df()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
