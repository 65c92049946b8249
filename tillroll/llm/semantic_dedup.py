"""Near-duplicate detection for embeddings using spherical k-means cells (Abbas et al., 2023).

Comparing only within cells would miss pairs that cross a cell boundary. In any such pair, one vector
lies within half the pair's distance of the boundary. Each vector is therefore replicated to every
cell whose boundary is that close and compared with the vectors assigned there, so no link is missed.

Cells of any size are split into blocks, and each task multiplies one pair of blocks (a tile). It emits
link counts and a spanning forest instead of pairs, which keeps the output small for dense clusters.

A dense cluster also pulls a centroid to its centre. The assigned vectors within half the threshold
angle of a centroid form the cell's core. Every pair in a core is linked, so those links are counted
without computing similarities.
"""

import math
from collections.abc import Iterator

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
from tillroll.llm.words import as_lists, list_lengths, run_ids
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import lookup_join, deterministic_salt
from tillroll.scratch import materialize_and_clean_up, materialize
from tillroll.session import shuffle_partitions

_CELL = ["label", "length", "cell"]
_ASSIGNED_AT_ONCE = 512
_LINKED = pa.schema({"node": pa.int64(), "links": pa.int64(), "root": pa.int64()})


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    max_cells: int = 2_048,
    sample_rows: int = 32_768,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return (``vec_id``, ``n_links``, ``component_id``, ``kept``) for each row of ``vectors``.

    Two rows are linked if they have the same non-null ``label``, the same dimension, and a cosine
    similarity of at least ``min_cosine`` in double precision. Vectors that are null, zero, or contain
    a null or non-finite element have no links. Repeated rows are linked like any other duplicates.
    Each connected component is identified by its smallest ``vec_id``, and rows with that id are
    marked ``kept``. Rows with a null id are never kept.

    Centroids are fitted on up to ``sample_rows`` vectors. Like ``max_cells`` and ``block_rows``,
    this only affects how the work is partitioned, not the result.
    """
    input_df = vectors.select("vec_id", "label", "embedding")
    is_valid = F.col("label").isNotNull() & is_valid_vector("embedding")

    def compute() -> DataFrame:
        grouped = input_df.filter(is_valid).groupBy("label", "embedding")
        nodes = materialize(
            grouped.agg(
                F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
            ).withColumn("node", F.monotonically_increasing_id())
        )
        centroids = _fit_centroids(nodes, max_cells, sample_rows, min_cosine)
        assignments = materialize(_assign_cells(nodes, centroids, min_cosine))
        links = materialize(_compare_within_cells(assignments, min_cosine, block_rows))
        valid_df = lookup_join(
            input_df.filter(is_valid),
            _summarise_nodes(nodes, links),
            ["label", "embedding"],
        )
        invalid_df = input_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
        return valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)

    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return materialize_and_clean_up(vectors.sparkSession, compute).withColumn(
        "kept", is_representative
    )


def spherical_kmeans(
    units: np.ndarray, num_cells: int, steps: int = 10, same_from: float = 1.0
) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids to randomly ordered unit vectors.

    Initial centroids with a cosine similarity of at least ``same_from`` are deduplicated. Otherwise
    a dense cluster would be split across many cells, with each of its vectors replicated to all of
    them. An empty cell keeps its previous centroid.
    """
    seeds = units[:num_cells]
    centroids = seeds[~np.tril(seeds @ seeds.T >= same_from, -1).any(axis=1)]
    blocks = np.array_split(units, math.ceil(len(units) / _ASSIGNED_AT_ONCE))
    for _ in range(steps):
        sums = np.zeros_like(centroids)
        for block in blocks:
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        new_centroids, norms = normalise_vectors(sums)
        centroids = np.where(norms[:, None] > 0, new_centroids, centroids)
    return centroids


def _fit_centroids(
    nodes: DataFrame, max_cells: int, sample_rows: int, min_cosine: float
) -> dict[int, np.ndarray]:
    """Fit centroids for each sampled dimension, scaling their count with the largest label group."""
    max_label_count, total_count = (
        nodes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total_count:
        return {}
    num_cells = min(math.ceil(math.sqrt(max_label_count) / 4), max_cells)
    sampled_df = nodes.select("embedding").sample(
        min(1.2 * sample_rows / total_count, 1.0), seed=0
    )
    sample = sampled_df.orderBy(F.xxhash64("embedding")).limit(sample_rows).toArrow()
    return {
        dim: spherical_kmeans(
            normalise_vectors(as_matrix(group["embedding"]))[0],
            num_cells,
            same_from=min_cosine,
        )
        for dim, group in group_by_dimension(sample).items()
    }


def _assign_cells(
    nodes: DataFrame, centroids_by_dim: dict[int, np.ndarray], min_cosine: float
) -> DataFrame:
    """Add each vector's nearest cell (``home``), core flag (``central``) and all ``cells`` it belongs to."""
    # Sine and cosine of half the threshold angle. The epsilon prevents false links from rounding error.
    max_boundary_distance = math.sqrt(2 - 2 * min_cosine) / 2
    core_cosine = math.sqrt(2 + 2 * min_cosine) / 2 + 1e-9

    def assign_batch(batch: pa.RecordBatch, centroids: np.ndarray) -> pa.RecordBatch:
        scores = normalise_vectors(as_matrix(batch["embedding"]))[0] @ centroids.T
        home_cells = scores.argmax(axis=1)
        best_scores = scores.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
        )
        # The distance to a boundary is the score difference divided by the distance between centroids.
        in_cell = (
            best_scores[:, None] - scores
            <= max_boundary_distance * centroid_distances + 1e-7
        )
        cells = as_lists(np.nonzero(in_cell)[1], in_cell.sum(axis=1))
        return pa.record_batch(
            [*batch.columns, home_cells, best_scores >= core_cosine, cells],
            schema.names,
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for dim, batch in group_by_dimension(input_batch).items():
                centroids = centroids_by_dim.get(dim, np.eye(1, dim))
                for start in range(0, len(batch), _ASSIGNED_AT_ONCE):
                    yield assign_batch(batch.slice(start, _ASSIGNED_AT_ONCE), centroids)

    input_df = nodes.drop("first_id")
    schema = StructType(
        [
            *input_df.schema,
            *StructType.fromDDL("home long, central boolean, cells array<long>"),
        ]
    )
    return input_df.mapInArrow(assign_partition, schema)


def _compare_within_cells(
    assignments: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return (``node``, ``links``, ``root``) rows for each core and each tile.

    A tile compares a block of the cell's assigned vectors with a block of its members, including replicas.
    """
    is_home_cell = F.col("cell") == F.col("home")
    members = (
        assignments.withColumn("length", F.size("embedding"))
        .withColumn("cell", F.explode("cells"))
        .withColumn("core", is_home_cell & F.col("central"))
    )
    is_core = F.col("core")
    cell_stats = members.groupBy(*_CELL).agg(
        F.ceil(F.count_if(is_home_cell & ~is_core) / block_rows).alias("row_blocks"),
        F.ceil(F.count_if(~is_core) / block_rows).alias("column_blocks"),
        F.ceil(F.count_if(is_core) / block_rows).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("core_root"),
    )
    members = lookup_join(
        members,
        cell_stats.filter(F.col("row_blocks") + F.col("core_blocks") > 0),
        _CELL,
    )
    core_links = members.filter(is_core).select(
        "node", F.col("core_copies") - F.col("copies"), "core_root"
    )
    left_df = _in_tiles(members.filter(is_home_cell), "row", "column").withColumn(
        "left", F.lit(True)
    )
    tiled_df = left_df.unionByName(
        _in_tiles(members, "column", "row").withColumn("left", F.lit(False))
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_left = tile["left"].to_numpy()
        if is_left.all() or not is_left.any():
            return _LINKED.empty_table()
        return _compare_blocks(tile.filter(is_left), tile.filter(~is_left), min_cosine)

    tile_keys = *_CELL, "row", "column"
    tiles = tiled_df.repartition(
        shuffle_partitions(assignments.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(compare_tile, "node long, links long, root long").union(
        core_links
    )


def _in_tiles(members: DataFrame, axis: str, other: str) -> DataFrame:
    """Assign each vector to a block on ``axis`` and replicate it across the ``other`` axis.

    Core blocks come last on both axes and are never paired with each other.
    """
    is_core = F.col("core")
    core_blocks = F.col("core_blocks")
    axis_blocks = F.col(f"{axis}_blocks")
    block = F.when(
        is_core, axis_blocks + deterministic_salt("node", core_blocks)
    ).otherwise(deterministic_salt("node", axis_blocks))
    num_tiles = F.col(f"{other}_blocks") + F.when(is_core, 0).otherwise(core_blocks)
    vector_cols = "node", "embedding", "copies", "home", "cells"
    return members.filter(num_tiles > 0).select(
        *_CELL, *vector_cols, block.alias(axis), explode_range(num_tiles).alias(other)
    )


def _compare_blocks(
    assigned: pa.Table, members: pa.Table, min_cosine: float
) -> pa.Table:
    left = as_matrix(assigned["embedding"])
    right = as_matrix(members["embedding"])
    cosine = left @ right.T
    cosine /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    adjacency = (cosine >= min_cosine) & _pair_dedup_mask(assigned, members)
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[np.ix_(rows, columns)]
    assigned = assigned.take(rows)
    members = members.take(columns)
    nodes = assigned["node"].to_numpy()
    link_counts = (
        adjacency @ members["copies"].to_numpy(),
        assigned["copies"].to_numpy() @ adjacency,
    )
    roots = nodes[_find_component_roots(adjacency)]
    return pa.table(
        [
            np.append(nodes, members["node"].to_numpy()),
            np.concatenate(link_counts),
            roots,
        ],
        _LINKED,
    )


def _pair_dedup_mask(assigned: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask that counts pairs compared in both home cells only in the smaller node's cell."""
    home_cells, member_home_indices = np.unique(
        members["home"].to_numpy(), return_inverse=True
    )
    cells = assigned["cells"].combine_chunks()
    row_indices = run_ids(list_lengths(cells))
    cell_ids = cells.flatten().to_numpy()
    is_member_home = np.isin(cell_ids, home_cells)
    in_cell = np.zeros((len(assigned), len(home_cells)), bool)
    in_cell[
        row_indices[is_member_home],
        np.searchsorted(home_cells, cell_ids[is_member_home]),
    ] = True
    return ~in_cell[:, member_home_indices] | np.less.outer(
        assigned["node"].to_numpy(), members["node"].to_numpy()
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest connected row index for each row, then each column, of a bipartite adjacency matrix."""
    row_root, column_root = (np.full(size, -1) for size in adjacency.shape)
    for root in range(len(adjacency)):
        rows = [root] if row_root[root] < 0 else []
        while len(rows):
            row_root[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_root < 0))
            column_root[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_root < 0))
    return np.append(row_root, column_root)


def _summarise_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct (label, embedding) pair."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = materialize(
        nodes.join(connected_components(links.select("root", "node")), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    return lookup_join(node_components, component_ids, "component").select(
        "label", "embedding", n_links, "component_id"
    )
