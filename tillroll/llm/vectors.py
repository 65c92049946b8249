"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite component."""
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(
        has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), F.lit(False)
    )


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).astype(dtype)


def group_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> dict[int, pa.RecordBatch | pa.Table]:
    """Group rows by ``embedding`` dimension. Vectors of different dimensions are never compared."""
    dimensions = pc.list_value_length(batch["embedding"])
    return {
        dim: batch.filter(pc.equal(dimensions, dim))
        for dim in pc.unique(dimensions).to_pylist()
    }


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised vectors and their original norms. Zero vectors are unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count) - 1))
