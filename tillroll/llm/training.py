"""Shared classifier utilities: bounded sampling of labelled texts, sparse matrices and an optimiser."""

from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import sanitise_text
from tillroll.scratch import materialize, short_lived


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray | float
    shape: tuple[int, int]

    def transposed(self) -> "Sparse":
        return Sparse(self.column, self.row, self.value, self.shape[::-1])

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        if other.ndim == 2:
            return np.column_stack(
                [self @ np.ascontiguousarray(column) for column in other.T]
            )
        return np.bincount(
            self.row, other[self.column] * self.value, self.shape[0]
        ).astype(float, copy=False)


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample up to ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``, with labels.

    ``labels`` has two columns: a doc_id and its class. Rows with a null in either are ignored, and
    an ID with several labels or texts yields an example for each. Sampling is balanced across classes
    until a class is exhausted, and is independent of partitioning. Texts larger than one eighth of
    ``max_bytes`` are excluded.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    class_sizes = dict(labels.groupBy("label").count().collect())
    if not class_sizes:
        return pa.array([], pa.string()), np.empty(0, int)
    class_size_map = F.map_from_arrays(
        F.lit(list(class_sizes)), F.lit(list(class_sizes.values()))
    )
    keyed_labels = labels.distinct().withColumn(
        "lot", uniform("doc_id") * class_size_map[F.col("label")]
    )
    sampled_labels = keyed_labels.orderBy("lot", "doc_id", "label").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with short_lived(docs.sparkSession):
        examples = materialize(
            texts.groupBy(sanitise_text("text").alias("text"), "label")
            .agg(F.min("lot").alias("lot"))
            .withColumn("bytes", F.octet_length("text"))
            .filter(F.col("bytes") <= max_bytes // 8)
            .withColumn(
                "turn", F.struct("lot", F.xxhash64("text", "label").alias("hash"))
            )
        )
        candidates = examples.select("turn", "bytes").orderBy("turn").take(max_rows)
        num_selected = sum(
            total <= max_bytes for total in accumulate(size for _, size in candidates)
        )
        sampling_key, text_hash = (
            candidates[num_selected - 1].turn if num_selected else (0.0, 0)
        )
        cutoff = F.struct(
            F.lit(sampling_key).alias("lot"),
            F.lit(text_hash).cast("long").alias("hash"),
        )
        sample = (
            examples.filter(F.col("turn") <= cutoff)
            .select("turn.*", "text", "label")
            .toArrow()
        )
    sample = sample.sort_by([("lot", "ascending"), ("hash", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    num_params: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) from zero weights, with linear learning rate decay to zero."""
    weights, first_moment, second_moment = np.zeros((3, num_params))
    for step in range(1, steps + 1):
        grad = gradient(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
