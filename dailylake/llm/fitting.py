"""Shared classifier training utilities: bounded sampling of labelled documents and an L-BFGS optimiser."""

from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dailylake.llm.blocks import CLEAN_TEXT_EXPR

MAX_CLASSES = 1000

# Fixed per-row overhead, so that rows without text still count towards the byte limit.
_ROW_BYTES = 32


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_examples` untruncated documents within `max_bytes`, as `doc_id`, `text`, `label`, `weight`.

    `labels` has `doc_id` and `label`. Null labels are ignored, and a document with several labels
    gets the maximum. Sampling is roughly class-balanced and uses a hash of the id, so it is deterministic.
    `weight` has a mean of 1 and restores the original class distribution.
    """
    labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.expr("max(label) AS label"))
    )
    class_counts = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} different labels")
    sizes = docs.groupBy("doc_id").agg(
        F.expr(f"sum({_ROW_BYTES} + coalesce(octet_length(text), 0)) AS size")
    )
    class_size = (
        F.create_map(*map(F.lit, chain(*class_counts.items())))[F.col("label")]
        if class_counts
        else F.lit(0)
    )
    ranked = (
        labels.join(sizes.where(F.col("size") <= max_bytes // 2), "doc_id")
        .orderBy(F.expr("double(xxhash64(doc_id) >>> 1)") * class_size, "doc_id")
        .take(max_examples)
    )
    sampled = [
        row
        for row, total in zip(ranked, accumulate(row.size for row in ranked))
        if total <= max_bytes
    ]
    table = pa.Table.from_pylist(
        [row.asDict() for row in sampled], to_arrow_schema(labels.schema)
    )
    _, class_indices, sample_counts = np.unique(
        [row.label for row in sampled], return_inverse=True, return_counts=True
    )
    weights = (
        np.array([class_counts[row.label] for row in sampled], float)
        / sample_counts[class_indices]
    )
    table = table.append_column(
        "weight", pa.array(weights * len(sampled) / max(weights.sum(), 1))
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(docs.sparkSession.createDataFrame(table)), "doc_id"
    )
    return texts.selectExpr("doc_id", f"{CLEAN_TEXT_EXPR} AS text", "label", "weight")


def collect_sample(sample: DataFrame) -> pa.RecordBatch:
    """Collect a bounded sample to the driver in a deterministic pseudo-random order."""
    table = (
        sample.selectExpr("*", "xxhash64(doc_id, text) AS place")
        .toArrow()
        .sort_by("place")
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `loss_fn` must return the loss and its gradient."""
    x, history = x0, []
    loss, gradient = loss_fn(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_x = x + step_size * direction
            new_loss, new_gradient = loss_fn(new_x)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not new_loss < loss - 1e-7 * abs(loss):
            break
        if (new_x - x) @ (new_gradient - gradient) > 0:
            history = [*history[-9:], (new_x - x, new_gradient - gradient)]
        x, loss, gradient = new_x, new_loss, new_gradient
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
