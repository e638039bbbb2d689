"""Shared text classifier helpers: bounded sampling of labelled documents, sparse matrices and an L-BFGS solver."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import aliased_columns
from signalyard.storage.scratch import materialize

_BLOCK_BYTES = 4 << 20
_LBFGS_HISTORY_SIZE = 8


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_chars: int
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts, totalling at most ``max_chars`` characters.

    Each row has an integer ``label`` and a pseudo-random ``draw``. The sample depends only on ids and texts. Rows with
    a null id, text or label are excluded. Texts are deduplicated, keeping the highest label, so that a heavily
    duplicated document cannot dominate.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IS NOT NULL")
    candidates = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(F.xxhash64("doc_id"), "label")
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(candidates.limit(max_rows)), "doc_id")
        .filter("text IS NOT NULL")
    )
    sample_df = materialize(
        texts.groupBy("text").agg(
            *aliased_columns(
                label="max(label)", draw="xxhash64(text)", chars="length(text)"
            )
        )
    )
    sizes = sample_df.select("draw", "chars").orderBy("draw").take(max_rows)
    draws_in_budget = [
        row.draw
        for row, total in zip(sizes, accumulate(row.chars for row in sizes))
        if total <= max_chars
    ]
    return sample_df.filter(
        f"draw <= {draws_in_budget[-1]}L" if draws_in_budget else "false"
    ).drop("chars")


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``width`` columns, read in batches from the Arrow list columns ``slots`` and ``values``."""

    table: pa.Table
    width: int

    def _blocks(self):
        offset = 0
        for batch in self.table.to_batches(
            1 + len(self.table) * _BLOCK_BYTES // (1 + self.table.nbytes)
        ):
            row_indices = np.repeat(
                np.arange(len(batch)), batch["slots"].value_lengths()
            )
            row_slice = slice(offset, offset := offset + len(batch))
            yield row_slice, row_indices, batch["slots"].flatten().to_numpy(), batch[
                "values"
            ].flatten().to_numpy()

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the vector ``weights``."""
        result = np.zeros(len(self.table))
        for row_slice, row_indices, col_indices, values in self._blocks():
            result[row_slice] = np.bincount(
                row_indices,
                weights[col_indices] * values,
                row_slice.stop - row_slice.start,
            )
        return result

    def gradient(self, score_gradients: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by ``score_gradients``, which has one value per row."""
        result = np.zeros(self.width)
        for row_slice, row_indices, col_indices, values in self._blocks():
            result += np.bincount(
                col_indices,
                score_gradients[row_slice][row_indices] * values,
                self.width,
            )
        return result


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth, positive ``objective`` returning (loss, gradient), using L-BFGS with backtracking line search.

    Stops when the relative improvement in loss over the last few steps falls below ``tolerance``.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf, loss], maxlen=4)
    while recent_losses[0] - loss > tolerance * max(loss, 1) and gradient.any():
        step = -_lbfgs_direction(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
        recent_losses.append(loss)
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
