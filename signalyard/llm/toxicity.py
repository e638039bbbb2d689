"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text is scored as a weighted sum of its terms. The probability that its grade exceeds a threshold is
``sigmoid(score - threshold)``, so all grades share the same weights and the cumulative probabilities are monotonic.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.llm.expressions import let, quoted
from signalyard.llm.fitting import SparseRows, sample_labelled_docs, minimise, sigmoid

_WORDS = r"regexp_extract_all(coalesce(text, ''), r'[\p{L}\p{M}\p{N}]+', 0)"
_STEM_LETTERS = 5
# Term counts are divided by (1 + word count / this value), so length alone does not increase the score.
_NORMALIZATION_WORDS = 200
# Critical value of the likelihood-ratio test at p = 0.0001.
_LIKELIHOOD_RATIO_THRESHOLD = 15.14
# The L1 penalty is smoothed within this distance of zero, and weights in that range are pruned.
_NEGLIGIBLE_WEIGHT = 0.05


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and ``weights`` for words and stems (suffixed ``*``)."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    tiers: int = 3,
    max_rows: int = 20_000,
    max_chars: int = 200_000_000,
    max_terms: int = 2000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a severity model on a bounded sample from ``sample_labelled_docs``.

    ``labels`` contains ``doc_id`` and a grade in ``label_column``, where the lowest grade means clean. The features are
    up to ``max_terms`` words and stems that are significantly more frequent above the lowest grade. The L1 ``penalty``
    removes uninformative ones.

    Binary labels carry no severity information, so toxic texts are ranked by an initial fit and split into ``tiers``
    quantile grades starting at 1. Severity then reflects the strength of evidence; pass ``tiers=1`` to keep two grades.
    With fewer than two distinct labels, the returned model classifies every text as clean.
    """
    sample = sample_labelled_docs(docs, labels, label_column, max_rows, max_chars)
    label_counts = dict(sample.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return SeverityModel((0,), (), {})
    terms = _select_discriminative_terms(sample, label_counts, max_terms)
    table = _build_feature_rows(sample, terms).toArrow().sort_by("draw")
    features = SparseRows(table, len(terms))
    targets = table["label"].to_numpy()
    if len(label_counts) == 2 and tiers > 1:
        targets = _assign_severity_tiers(
            features, targets > min(label_counts), tiers, penalty
        )
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, ranks, penalty)
    term_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist())
        if abs(weight) > _NEGLIGIBLE_WEIGHT
    }
    return SeverityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), term_weights
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Score documents for toxicity, returning one row per input row.

    The output columns are ``doc_id``, ``expected_severity``, ``grade`` (the median), ``probabilities`` (per grade),
    ``p_toxic`` (the probability of any grade above the lowest) and ``rejected`` (``p_toxic > max_probability``).

    Null text is treated as empty and scores the same as any text with no weighted terms. Ids may be null or duplicated.
    """
    scored = docs.selectExpr(
        "doc_id", f"explode(array({_exceedance_probabilities(model)})) AS above"
    )
    graded = with_sql_columns(
        scored,
        grades=f"array({', '.join(map(str, model.grades))})",
        probabilities="zip_with(array_prepend(above, 1D), array_append(above, 0D), (from, beyond) -> from - beyond)",
        p_toxic="coalesce(get(above, 0), 0D)",
    )
    return graded.selectExpr(
        "doc_id",
        "aggregate(zip_with(grades, probabilities, (g, p) -> g * p), 0D, (sum, term) -> sum + term) expected_severity",
        "grades[size(filter(above, chance -> chance > 0.5))] AS grade",
        "probabilities",
        "p_toxic",
        f"p_toxic > {max_probability}D AS rejected",
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``grade_toxicity`` would reject, in a single pass with no shuffle."""
    return docs.filter(
        f"coalesce(get({_exceedance_probabilities(model)}, 0), 0D) <= {max_probability}D"
    )


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximize the penalized likelihood.

    ``ranks`` must number the grades consecutively from 0. Thresholds are parameterized as the first threshold followed
    by log increments, which guarantees that they stay ordered.
    """
    num_thresholds = ranks.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_thresholds:], np.cumsum(
            np.append(params[0], np.exp(params[1:num_thresholds]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.scores(weights)
        lower = edges[ranks] - scores
        upper = edges[ranks + 1] - scores
        # Factor the grade probability as sigmoid(upper) * sigmoid(-lower) * gap_factor to avoid underflow.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        smoothed_abs = np.hypot(weights, _NEGLIGIBLE_WEIGHT)
        grad_weights = (
            features.gradient(-grad_upper - grad_lower)
            + penalty * weights / smoothed_abs
        )
        return loss + penalty * smoothed_abs.sum(), np.concatenate(
            [grad_steps, grad_weights]
        )

    return unpack(minimise(objective, np.zeros(num_thresholds + features.width)))


def _assign_severity_tiers(
    features: SparseRows, is_toxic: np.ndarray, tiers: int, penalty: float
) -> np.ndarray:
    scores = features.scores(
        fit_cumulative_link(features, is_toxic.astype(int), penalty)[0]
    )
    cut_points = np.quantile(scores[is_toxic], np.arange(1, tiers) / tiers)
    return np.where(is_toxic, 1 + np.searchsorted(cut_points, scores), 0)


def _extract_terms(words: str) -> str:
    """Build SQL for the lowercased words and their stems.

    Words are lowercased individually because a single non-ASCII character slows down ``lower`` for the whole string.
    """
    stems = f"transform(filter(lowered, w -> length(w) >= {_STEM_LETTERS}), w -> concat(left(w, {_STEM_LETTERS}), '*'))"
    return let(
        f"concat(lowered, {stems})", lowered=f"transform({words}, w -> lower(w))"
    )


def _select_discriminative_terms(
    sample: DataFrame, label_counts: dict[int, int], max_terms: int
) -> list[str]:
    """Select the terms whose presence best separates higher grades from the lowest, using a likelihood-ratio test."""
    base_rate = 1 - label_counts[min(label_counts)] / sum(label_counts.values())
    doc_terms = sample.selectExpr(
        "label", f"explode(array_distinct({_extract_terms(_WORDS)})) AS term"
    )
    counts = doc_terms.groupBy("term").agg(
        *aliased_columns(
            texts="count(*)", toxic=f"count_if(label > {min(label_counts)})"
        )
    )
    clean_log_ratio = f"IF(toxic < texts, (texts - toxic) * ln((1 - toxic / texts) / {1 - base_rate}D), 0)"
    scored = with_sql_columns(
        counts.filter(f"toxic > texts * {base_rate}D"),
        evidence=f"2 * (toxic * ln(toxic / texts / {base_rate}D) + {clean_log_ratio})",
    )
    significant = scored.filter(f"evidence >= {_LIKELIHOOD_RATIO_THRESHOLD}").orderBy(
        ["evidence", "term"], ascending=[False, True]
    )
    return [row.term for row in significant.take(max_terms)]


def _bind_term_slots(body: str, terms: list[str]) -> str:
    """Bind ``found`` and ``unit`` in the SQL expression ``body``.

    ``found`` holds the index in ``terms`` of each term occurrence; ``unit`` is one occurrence's length-normalized value.
    """
    prefixes_sql = ", ".join(
        map(quoted, sorted({""} | {term[:_STEM_LETTERS] for term in terms}))
    )
    terms_sql = ", ".join(map(quoted, [*terms, ""]))
    return let(
        body,
        words=_WORDS,
        unit=f"1 / (1 + size(words) / {_NORMALIZATION_WORDS})",
        suspects=f"filter(words, w -> left(lower(w), {_STEM_LETTERS}) IN ({prefixes_sql}))",
        known=f"filter({_extract_terms('suspects')}, term -> term IN ({terms_sql}))",
        found=f"transform(known, term -> int(array_position(array({terms_sql}), term)) - 1)",
    )


def _build_feature_rows(sample: DataFrame, terms: list[str]) -> DataFrame:
    occurrences = _bind_term_slots(
        "transform(found, slot -> struct(slot AS slot, unit AS unit))", terms
    )
    entries = sample.selectExpr("draw", "label", f"inline_outer({occurrences})")
    term_frequencies = entries.groupBy("draw", "label", "slot").agg(
        *aliased_columns(value="count(*) * max(unit)")
    )
    row_expr = "sort_array(collect_list(IF(slot IS NULL, NULL, struct(slot, value))))"
    rows = term_frequencies.groupBy("draw", "label").agg(*aliased_columns(row=row_expr))
    return rows.selectExpr("draw", "label", "row.slot AS slots", "row.value AS values")


def _exceedance_probabilities(model: SeverityModel) -> str:
    """Build SQL for the probability that the grade of ``text`` exceeds each threshold."""

    def to_double_array(numbers) -> str:
        return f"CAST(array({', '.join(f'{number!r}D' for number in numbers)}) AS array<double>)"

    weighted_sum = f"unit * aggregate(found, 0D, (sum, slot) -> sum + {to_double_array(model.weights.values())}[slot])"
    probabilities = f"transform({to_double_array(model.thresholds)}, threshold -> 1 / (1 + exp(threshold - score)))"
    return let(probabilities, score=_bind_term_slots(weighted_sum, list(model.weights)))
