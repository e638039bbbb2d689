"""Corpus operators configured with production settings. Each query takes a Spark session and a data directory.

The directory contains the tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns
from signalyard.llm.decontamination import compute_benchmark_overlap
from signalyard.llm.language_id import fit_dictionaries, identify_language
from signalyard.llm.license_scan import scan_licenses
from signalyard.llm.line_dedup import deduplicate_lines
from signalyard.llm.packing import pack_pieces
from signalyard.llm.pseudonyms import pseudonymise
from signalyard.llm.quality import assess_quality, fit_quality_model
from signalyard.llm.secret_scan import BASE_RULES, scan_secrets
from signalyard.llm.simhash import find_near_duplicate_groups
from signalyard.llm.tokenization import tokenize_pieces
from signalyard.llm.toxicity import fit_severity_model, grade_toxicity
from signalyard.sources.tables import table_path

KEY_SETTING = "spark.signalyard.pseudonyms.secret"
# This key is public, so anyone with this library can reverse the pseudonyms it produces.
DEMO_KEY = "signalyard trial key"
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return with_sql_columns(
        groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the rules and a model fitted on the quality labels."""
    docs = read(spark, data_dir, "documents")
    return assess_quality(
        docs, fit_quality_model(docs, read(spark, data_dir, "labels"))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines from each document and report the earlier line that each one matches."""
    return deduplicate_lines(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and all spans as a string."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_kinds = tuple(rule.kind for rule in BASE_RULES)
    return scan_secrets(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions. Training excludes a 25% holdout set."""
    docs = read(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_dictionaries(docs.filter(f"NOT {_IS_HELD_OUT}"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "best_lang AS lang_pred",
        "score",
        "margin",
        "rejected",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key configured in ``KEY_SETTING``, or ``DEMO_KEY`` if unset."""
    return pseudonymise(
        read(spark, data_dir, "documents"), spark.conf.get(KEY_SETTING, DEMO_KEY)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, along with a digest of the matched item IDs."""
    return compute_benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return packing_manifest(read(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing token IDs with a checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_pieces(docs, str(tokenizer_path), SEQUENCE_TOKENS, by_word=True)
    return pack_pieces(
        with_sql_columns(pieces, ids_crc32="crc32(token_ids)").drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the toxicity labels and return each document's expected severity and rejection flag."""
    docs = read(spark, data_dir, "documents")
    return grade_toxicity(
        docs, fit_severity_model(docs, read(spark, data_dir, "labels"))
    )
