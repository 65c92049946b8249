"""Approximate nearest neighbour search with one-bit quantisation (RaBitQ: Gao and Long, 2024).

Each vector is centred, randomly rotated and encoded as sign bits plus two scalars: its distance
from the centroid and its alignment with the quantised vector. Popcounts then estimate its distance
to a query, with an error bound. Exact distances are computed only for candidates whose lower bound
beats the current k-th best distance.

The index is partitioned into shards and the queries into blocks, both of bounded size, and each task
searches one block against one shard. Nothing that grows with either is broadcast or collected.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.vectors import (
    as_matrix,
    group_by_dimension,
    normalise_vectors,
    explode_range,
    is_valid_vector,
)
from tillroll.llm.words import as_lists
from tillroll.operators.joins import deterministic_salt
from tillroll.operators.ranking import top_per_group
from tillroll.scratch import materialize, short_lived
from tillroll.session import shuffle_partitions

# The default error bound, in standard deviations.
CONFIDENCE = 2.2

_QUERY_BITS = 4
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)
_Neighbours = tuple[np.ndarray, np.ndarray, np.ndarray]


class Quantiser(NamedTuple):
    centre: np.ndarray
    rotation: np.ndarray

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centre and rotate ``vectors``, returning unit vectors and distances from the centroid."""
        return normalise_vectors((vectors - self.centre) @ self.rotation)


class BitIndex(NamedTuple):
    """Quantised index with one row of ``codes`` per vector and one quantiser per embedding dimension."""

    codes: DataFrame
    quantisers: dict[int, Quantiser]


def build_index(vectors: DataFrame, seed: int = 0) -> BitIndex:
    """Build an index by quantising every valid vector.

    Rows with a null vec_id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Rows are deduplicated by vec_id, keeping the vector that sorts first.
    """
    valid_df = materialize(_get_valid_vectors(vectors))
    components = valid_df.select(
        F.size("embedding").alias("length"), F.posexplode("embedding")
    )
    means = components.groupBy("length", "pos").agg(
        F.avg("col").cast("float").alias("mean")
    )
    centroids = means.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    )
    quantisers = {
        dim: Quantiser(np.array(centroid), _random_rotation(dim, seed))
        for dim, centroid in centroids.collect()
    }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for dim, batch in group_by_dimension(input_batch).items():
                directions, radius = quantisers[dim].rotated(
                    as_matrix(batch["embedding"])
                )
                bits = _pack_bits(directions > 0)
                alignment = np.where(
                    radius > 0,
                    np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1]),
                    1,
                )
                codes = as_lists(
                    bits.view(np.int64).ravel(), np.full(len(bits), bits.shape[1])
                )
                yield pa.record_batch(
                    [*batch.columns, codes, radius, alignment], schema.names
                )

    code_schema = StructType.fromDDL(
        "bits array<long>, radius double, alignment double"
    )
    schema = StructType([*valid_df.schema, *code_schema])
    return BitIndex(materialize(valid_df.mapInArrow(encode, schema)), quantisers)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float | None = CONFIDENCE,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as (``query_id``, ``rank``, ``vec_id``, ``distance``).

    Distances are exact Euclidean distances in double precision, with ties broken by the smaller vec_id.
    A query never matches its own id or a vector of a different dimension. Queries are validated and
    deduplicated like indexed rows. The error bound is ``confidence`` standard deviations: higher values
    improve recall but compute more exact distances. Pass None for a brute-force search.
    """
    queries = materialize(_get_valid_vectors(queries))
    num_shards = index.codes.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    quantisers = index.quantisers

    def group_by_tile(
        df: DataFrame,
        salt_col: str,
        num_salts: int,
        replica_col: str,
        num_replicas: int,
    ):
        salted_df = df.withColumns(
            {
                "length": F.size("embedding"),
                salt_col: deterministic_salt("vec_id", F.lit(num_salts)),
            }
        )
        tile_keys = "length", "shard", "block"
        # Tiles are cheap to shuffle but expensive to search, so partitions must not be coalesced by size.
        num_partitions = shuffle_partitions(df.sparkSession)
        return (
            salted_df.withColumn(replica_col, explode_range(num_replicas))
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def search_tile(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        if confidence is None:
            results = _scan_shard(shard, block, k)
        else:
            results = _search_shard(
                shard, block, quantisers[key[0].as_py()], k, confidence
            )
        return pa.table(list(map(np.concatenate, zip(*results))), _RESULT_SCHEMA)

    candidates = (
        group_by_tile(index.codes, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_tile(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(search_tile, "query_id long, vec_id long, distance double")
    )
    top_k_df = top_per_group(candidates, ["query_id"], k, ["distance", "vec_id"])
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "distance"
    )


def recall(
    index: BitIndex, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
) -> float:
    """Return the recall@k of ``search``, or 1 if there are no true neighbours.

    The ground truth requires a brute-force search, so tune ``confidence`` on a few hundred queries.
    """
    with short_lived(queries.sparkSession):
        results = search(index, queries, k, confidence).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = search(index, queries, k, None).join(
            results, ["query_id", "vec_id"], "left"
        )
        hits, total = ground_truth.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def estimate_cosines(
    bits: np.ndarray, alignment: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Estimate the cosine similarity between a rotated unit ``query`` and each vector encoded in ``bits``.

    The query is quantised to four bits per component, so the dot product takes four AND-popcount passes.
    """
    min_value = query.min()
    step = np.ptp(query) / (2**_QUERY_BITS - 1) or 1.0
    levels = np.rint((query - min_value) / step).astype(np.uint8)
    bit_planes = _pack_bits(
        levels >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1
    )
    quantised_dot = sum(
        _popcount(bits & plane) << shift for shift, plane in enumerate(bit_planes)
    )
    masked_sum = step * quantised_dot + min_value * _popcount(bits)
    return (2 * masked_sum - (step * levels + min_value).sum()) / (
        math.sqrt(len(query)) * alignment
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, quantiser: Quantiser, k: int, confidence: float
) -> Iterator[_Neighbours]:
    ids, radius, alignment = (
        shard[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    vectors = as_matrix(shard["embedding"])
    bits = as_matrix(shard["bits"], np.uint64)
    error_bound = confidence * np.sqrt(
        np.maximum(alignment**-2 - 1, 0) / (64 * bits.shape[1] - 1)
    )
    queries = as_matrix(block["embedding"])

    for query_id, query, direction, query_radius in zip(
        block["vec_id"].to_numpy(), queries, *quantiser.rotated(queries)
    ):
        cosine = estimate_cosines(bits, alignment, direction)
        lower_bound = (
            radius**2
            + query_radius**2
            - 2 * radius * query_radius * (cosine + error_bound)
        )
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 4 * k:
            shortlist = candidates[
                np.argpartition(lower_bound[candidates], 4 * k)[: 4 * k]
            ]
            threshold = np.sort(((vectors[shortlist] - query) ** 2).sum(axis=1))[k - 1]
            candidates = np.union1d(
                shortlist, candidates[lower_bound[candidates] <= threshold * (1 + 1e-9)]
            )
        yield _find_top_k(query_id, query, ids[candidates], vectors[candidates], k)


def _scan_shard(shard: pa.Table, block: pa.Table, k: int) -> Iterator[_Neighbours]:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    for query_id, query in zip(
        block["vec_id"].to_numpy(), as_matrix(block["embedding"])
    ):
        yield _find_top_k(
            query_id, query, ids[ids != query_id], vectors[ids != query_id], k
        )


def _find_top_k(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> _Neighbours:
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    top_k = np.lexsort((ids, distance))[:k]
    return np.full(len(top_k), query_id), ids[top_k], distance[top_k]


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _random_rotation(dim: int, seed: int) -> np.ndarray:
    """Return a random rotation matrix whose output dimension is ``dim`` rounded up to a multiple of 64."""
    gaussian = np.random.default_rng(seed).normal(size=(64 * math.ceil(dim / 64), dim))
    return np.linalg.qr(gaussian).Q.T


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(flags, axis=1)).view(np.uint64)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int32)
