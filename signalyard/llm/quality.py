"""Score document quality with fixed rules and a calibrated logistic regression on hashed word and character n-grams."""

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from signalyard.functions.columns import with_sql_columns
from signalyard.llm.batches import apply_text_udf
from signalyard.llm.fitting import SparseRows, sample_labelled_docs, minimise, sigmoid

_SYMBOLS = b"#*$%&|<>"
_WORD_ORDERS, _CHARACTER_ORDERS = (1, 2), (2, 3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5


class TextCounts(NamedTuple):
    """Text statistics for the quality rules. Words are split on ASCII whitespace, and lines on line feeds."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Thresholds:
    """Limits on word count, repeated-word percentage and model probability that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over ``2 ** hash_bits`` hashed n-gram features, with calibrated weights and bias."""

    hash_bits: int
    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        """Return the probability that the text would be labelled good quality."""
        indices, values = ngram_features(text, self.hash_bits)
        return float(sigmoid(self.bias + (self.weights[indices] * values).sum()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_chars: int = 16_000_000,
    hash_bits: int = 18,
    l2_penalty: float = 0.1,
) -> QualityModel:
    """Fit a calibrated quality model on a bounded sample from ``sample_labelled_docs``.

    ``labels`` must have ``doc_id`` and ``label_col``, where a value above 0 marks a good document.

    One fifth of the sample is held out from the L2-regularised regression and used to calibrate its scores with Platt
    scaling. If the training set lacks either class, the model predicts 0.5 for every text. If the holdout set lacks
    either class, calibration is skipped.
    """
    row_type = pa.struct(
        {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    features = apply_text_udf(
        lambda: lambda text: ngram_features(text, hash_bits), row_type
    )
    sample_df = sample_labelled_docs(docs, labels, label_col, max_rows, max_chars)

    def collect_split(condition: str) -> tuple[SparseRows, np.ndarray]:
        sorted_df = sample_df.filter(condition).orderBy("draw")
        table = (
            sorted_df.select("label", features.alias("row"))
            .select("label", "row.*")
            .toArrow()
        )
        return SparseRows(table, 1 << hash_bits), table["label"].to_numpy() > 0

    train_features, is_positive = collect_split(
        f"pmod(draw, {_CALIBRATION_STRIDE}) > 0"
    )
    if is_positive.all() or not is_positive.any():
        return QualityModel(hash_bits, np.zeros(1 << hash_bits), 0.0)
    weights, bias = _fit_logistic_regression(train_features, is_positive, l2_penalty)
    holdout_features, is_positive = collect_split(
        f"pmod(draw, {_CALIBRATION_STRIDE}) = 0"
    )
    slope, intercept = fit_platt_scaling(
        holdout_features.scores(weights) + bias, is_positive
    )
    return QualityModel(hash_bits, slope * weights, slope * bias + intercept)


def assess_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate each document against the quality rules and the model.

    Returns one row per input row with ``doc_id``, the ``TextCounts`` fields, ``base_failed``, ``kept`` and
    ``probability``. ``base_failed`` is true if a rule rejects the text, and ``kept`` is true if it passes both the
    rules and the model. A value equal to a threshold passes.

    Null text is treated as empty and therefore fails. IDs are passed through and may be null or duplicated.
    """
    result_type = pa.struct(
        {**dict.fromkeys(TextCounts._fields, pa.int64()), "probability": pa.float64()}
    )
    assessment = apply_text_udf(
        lambda: lambda text: (*compute_text_counts(text), model.probability(text)),
        result_type,
    )
    scored_df = docs.select("doc_id", assessment.alias("assessment")).select(
        "doc_id", "assessment.*"
    )
    failed_sql = f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    return with_sql_columns(scored_df, base_failed=failed_sql).selectExpr(
        "doc_id",
        *TextCounts._fields,
        "base_failed",
        f"NOT base_failed AND probability >= {thresholds.min_probability}D AS kept",
        "probability",
    )


def compute_text_counts(text: str) -> TextCounts:
    """Compute word, symbol and repetition counts for a text.

    A non-blank line is a duplicate if it equals an earlier line. A word counts as repeated if it is part of a word
    trigram that occurs more than once.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        []
        if len(counts) == len(trigrams)
        else [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    )
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - (len(data) - sum(map(len, words))),
        n_symbols=len(data) - len(data.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    )


def ngram_features(text: str, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's sparse hashed n-gram vector.

    Values are the square roots of the relative frequencies, so the vector has unit L2 norm.
    """
    word_hashes = np.fromiter(map(xxh32_intdigest, text.encode().split()), np.uint32)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.concatenate(
        [_ngram_hashes(word_hashes, order) for order in _WORD_ORDERS]
        + [_ngram_hashes(code_points, order) for order in _CHARACTER_ORDERS]
    )
    indices, counts = np.unique(hashes >> (32 - hash_bits), return_counts=True)
    return indices.astype(np.int32), np.sqrt(
        counts / max(len(hashes), 1), dtype=np.float32
    )


def _ngram_hashes(tokens: np.ndarray, order: int) -> np.ndarray:
    num_ngrams = max(len(tokens) - order + 1, 0)
    hashes = np.full(num_ngrams, order, np.uint32)
    for offset in range(order):
        hashes = (hashes + tokens[offset : offset + num_ngrams]) * _HASH_MULTIPLIER
    return hashes


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the logits."""
    return (np.logaddexp(0, logits) - targets * logits).sum(), sigmoid(logits) - targets


def _fit_logistic_regression(
    features: SparseRows, is_positive: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        loss, logit_grads = _log_loss(
            features.scores(weights) + params[-1], is_positive
        )
        gradient = np.append(
            features.gradient(logit_grads) + l2_penalty * weights, logit_grads.sum()
        )
        return loss + l2_penalty / 2 * (weights @ weights), gradient

    solution = minimise(objective, np.zeros(features.width + 1), tolerance=1e-4)
    return solution[:-1], float(solution[-1])


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map holdout scores to calibrated logits (Platt, 1999).

    Targets are smoothed using the class counts.
    """
    if is_positive.all() or not is_positive.any():
        return 1.0, 0.0
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _log_loss(params[0] * scores + params[1], targets)
        return loss, np.array([logit_grads @ scores, logit_grads.sum()])

    slope, intercept = minimise(objective, np.array([1.0, 0.0]))
    return float(slope), float(intercept)
