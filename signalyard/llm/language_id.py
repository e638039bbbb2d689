"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.llm.batches import apply_text_udf
from signalyard.operators.ordered import top_n_per_key
from signalyard.storage.scratch import materialize

UNDETERMINED = "und"
_COMPRESSION_LEVEL = 6
# Compress long texts in blocks; otherwise back-references within the text would outweigh the dictionary.
_BLOCK_BYTES = 4096
# Saving this many bytes over the runner-up gives a score of 1 - 1/e.
_SCORE_SCALE_BYTES = 8


def fit_dictionaries(
    docs: DataFrame,
    column: str = "lang",
    excerpts: int = 1000,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content zstd dictionary for each language in ``column`` from a bounded sample.

    Each dictionary holds the middle ``excerpt_chars`` characters of up to ``excerpts`` texts, sampled by hash and
    deduplicated. Rows with a null or undetermined language are skipped, as are excerpts with no letters. Raises
    ``ValueError`` if there are more than ``max_languages`` languages, which bounds the data collected and broadcast.
    """
    labelled = docs.select("doc_id", docs[column].alias("language"), "text").filter(
        f"language != '{UNDETERMINED}'"
    )
    language_counts = materialize(labelled.groupBy("language").count())
    if language_counts.count() > max_languages:
        raise ValueError(f"{column} holds more than {max_languages} languages")
    # Downsample each language to a few times its sample size before the shuffle, regardless of its share of the corpus.
    is_sampled = f"pmod(xxhash64(doc_id, text), count) < {4 * excerpts}"
    sampled = labelled.join(F.broadcast(language_counts), "language").filter(is_sampled)
    excerpt_expr = f"substr(text, greatest(int((length(text) - {excerpt_chars}) DIV 2), 0) + 1, {excerpt_chars})"
    excerpt_rows = sampled.selectExpr(
        "language", f"explode(array({excerpt_expr})) AS excerpt"
    ).filter(r"excerpt RLIKE r'\p{L}'")
    samples = defaultdict(list)
    for row in top_n_per_key(
        excerpt_rows.distinct(),
        ["language"],
        "xxhash64(excerpt), excerpt",
        excerpts,
        "rank",
    ).collect():
        samples[row.language].append(row.excerpt)
    return {
        language: "\n".join(sorted(texts)).encode()
        for language, texts in sorted(samples.items())
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``margin``, ``score``, ``rejected`` and ``lang`` for each input row.

    ``best_lang`` gives the smallest compressed size for the full text, with ties broken alphabetically. ``margin`` is
    the fraction of bytes saved over the runner-up, or over compression without a dictionary if there is only one
    language. ``score`` increases from 0 to 1 with the bytes saved. If ``margin`` is below ``min_margin``, the
    prediction is ``rejected`` and ``lang`` is ``und``.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if ``dictionaries`` is empty.
    IDs are passed through and may be null or duplicated.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    return_type = pa.struct(
        {"best_lang": pa.string(), "margin": pa.float64(), "score": pa.float64()}
    )
    prediction_col = apply_text_udf(
        lambda: _build_classifier(broadcast_dictionaries.value), return_type
    )
    predictions = docs.select("doc_id", prediction_col.alias("guess")).select(
        "doc_id", "guess.*"
    )
    flagged = with_sql_columns(
        predictions, rejected=f"best_lang = '{UNDETERMINED}' OR margin < {min_margin}D"
    )
    return with_sql_columns(flagged, lang=f"IF(rejected, '{UNDETERMINED}', best_lang)")


def _build_classifier(
    dictionaries: Mapping[str, bytes],
) -> Callable[[str], tuple[str, float, float]]:
    compressors = {
        language: zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            ),
        )
        for language, content in dictionaries.items()
    }
    baseline_compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)

    def classify(text: str) -> tuple[str, float, float]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        data = text.encode()
        blocks = [
            data[offset : offset + _BLOCK_BYTES]
            for offset in range(0, len(data), _BLOCK_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(block)) for block in blocks)

        (best_size, best_lang), *others = sorted(
            (compressed_size(compressor), language)
            for language, compressor in compressors.items()
        )
        runner_up_size = (
            others[0][0]
            if others
            else max(compressed_size(baseline_compressor), best_size)
        )
        bytes_saved = runner_up_size - best_size
        return (
            best_lang,
            bytes_saved / runner_up_size,
            1 - math.exp(-bytes_saved / _SCORE_SCALE_BYTES),
        )

    return classify
