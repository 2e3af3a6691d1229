"""Shared classifier training utilities: size-bounded sampling and a small L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.texts import TextBatch, sanitize_utf8


class TrainingSample(NamedTuple):
    """Untruncated texts in random order, with boolean labels (True for label 1)."""

    texts: TextBatch
    labels: np.ndarray


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_label: int = 4000,
    max_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TrainingSample:
    """Sample up to ``rows_per_label`` texts per label (0 and 1), within ``max_bytes`` in total.

    Rows are sampled by a hash of their id, so the result is independent of partitioning. Null
    labels, null texts and labels with no matching document are skipped, and duplicates are removed.
    """
    label_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    negatives, positives = (
        label_df.filter(F.col("y") == label)
        .orderBy(F.xxhash64("id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).dropna()
    sampled = texts.join(F.broadcast(negatives.union(positives)), "id")
    sampled = sampled.select(sanitize_utf8("text").alias("text"), "y").distinct()
    sampled = pin(sampled.withColumn("lot", F.xxhash64("text", "y")))

    hashes, remaining_bytes = [], max_bytes
    for row_hash, size in sorted(
        sampled.select("lot", F.octet_length("text")).take(2 * rows_per_label)
    ):
        if size <= remaining_bytes:
            hashes.append(str(row_hash))
            remaining_bytes -= size
    selected = (
        sampled.filter(f"lot IN ({', '.join(hashes) or 'NULL'})")
        .toArrow()
        .sort_by("lot")
    )
    return TrainingSample(TextBatch.of(selected["text"]), selected["y"].to_numpy() == 1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    steps: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS."""
    params = np.zeros(size)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        grad_delta = next_gradient - gradient
        if not loss - next_loss > 1e-7 * abs(loss) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
