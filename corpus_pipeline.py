"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but the last preserve
their input columns, including extra ones. Null and empty texts pass every filter but count as near duplicates of each
other, so only one is kept. Duplicate rows are also reduced to one. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns
from signalyard.llm.decontamination import drop_contaminated
from signalyard.llm.frames import run_and_materialize
from signalyard.llm.line_dedup import drop_repeated_lines
from signalyard.llm.queries import packing_manifest, read
from signalyard.llm.simhash import drop_near_duplicates
from signalyard.llm.toxicity import drop_toxic, fit_severity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_severity_model(docs, read(spark, sf_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, drop documents that become empty, and recompute ``n_chars``."""
    deduplicated = drop_repeated_lines(docs)
    return (
        with_sql_columns(deduplicated, n_chars="bigint(length(text))")
        if "n_chars" in deduplicated.columns
        else deduplicated
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_and_materialize(spark, partial(stage, spark, docs, sf_dir))
    return docs
