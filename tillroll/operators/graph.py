"""Connected components and PageRank on undirected graphs, implemented as iterative joins."""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators.joins import LookupTable, deterministic_salt
from tillroll.scratch import materialize
from tillroll.session import SHUFFLE_PARTITIONS, partitions_for, clone_session

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Number of PageRank iterations per job, after which the lineage is truncated.
_CHECKPOINT_INTERVAL = 11


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node linked to another in the two-column ``edges``.

    A component is identified by one of its nodes. Each iteration merges every node into the neighbour
    with the smallest hash, which removes a constant fraction of the nodes for any graph shape, so
    even a long chain needs only O(log n) iterations, each smaller than the last (randomised
    contraction: Bögeholz, Brand and Todor, 2020). The first iteration only merges into nodes from the
    first column, so star graphs with the hub in that column finish in one iteration.
    """
    edges = materialize(edges.toDF("a", "b").filter(F.col("a") != F.col("b")))
    mappings = []
    for seed in itertools.count():
        neighbours = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        hashed_endpoints = (
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("into"))
            for endpoint in "ab"
        )
        representative = (
            F.min(F.least(*hashed_endpoints))["into"] if seed else F.min("a")
        )
        mapping = LookupTable(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        relabelled = edges
        for endpoint in "ab":
            relabelled = mapping.join(
                relabelled, endpoint, names=[endpoint, f"new_{endpoint}"], like=edges
            )
        edges = _canonicalise_edges(
            relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )
        if edges.isEmpty():
            return _resolve_components(mappings)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Return (``node``, ``neighbours``, ``score``) rows from (a, b, weight) edges, each listed once.

    On an undirected graph the transition matrix has real eigenvalues, so second-order Richardson
    iteration applies (Golub and Varga, 1961). It needs a third as many steps as power iteration, and
    the step count is derived up front from ``tolerance``. Edges are shuffled once and cached; those of
    high-degree nodes are salted into slices of ``edges_per_task``.
    """
    directed_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    directed_edges = materialize(edges.toDF("a", "b", "weight")).select(
        directed_pairs, "weight"
    )
    node_lookup = LookupTable(
        directed_edges.groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("slices", F.ceil(F.col("neighbours") / edges_per_task))
    )
    nodes = node_lookup.stored
    num_nodes, num_directed_edges, num_hubs = nodes.agg(
        F.count("*"), measures.total("neighbours"), F.count_if(F.col("slices") > 1)
    ).first()
    join_keys = ["id", "slice"] if num_hubs else ["id"]
    num_partitions = partitions_for(
        edges.sparkSession, num_directed_edges, edges_per_task
    )
    # Disable AQE because the scores must stay co-partitioned with the transitions.
    no_aqe_session = clone_session(
        edges.sparkSession,
        {SHUFFLE_PARTITIONS: num_partitions, _AQE_ENABLED_KEY: "false"},
    )
    transitions = (
        materialize(_build_transitions(directed_edges, node_lookup), no_aqe_session)
        .repartition(num_partitions, *join_keys)
        .persist()
    )

    # Scores have a mean of 1 while iterating and are normalised at the end.
    scores = nodes.select(
        "id", "slices", F.lit(1.0).alias("score"), F.lit(1.0).alias("before")
    )
    update_scores = _pagerank_step(transitions, join_keys, damping)
    try:
        # Spark only uses a cached table's partitioning once the cache is populated.
        transitions.count()
        for iterations in itertools.batched(
            range(_required_iterations(damping, tolerance)), _CHECKPOINT_INTERVAL
        ):
            scores = materialize(scores, no_aqe_session)
            for _ in iterations:
                scores = update_scores(scores)
        scores = materialize(scores, edges.sparkSession)
    finally:
        transitions.unpersist()
    normalised_score = F.try_divide("score", F.lit(num_nodes))
    return nodes.join(scores, "id").select(
        "node", "neighbours", normalised_score.alias("score")
    )


def _build_transitions(
    directed_edges: DataFrame, node_lookup: LookupTable
) -> DataFrame:
    """Return (id, slice, target, share) rows, where ``share`` is the transition probability."""
    probability = (F.col("weight") / F.col("strength")).alias("share")
    with_source = node_lookup.join(directed_edges, "node").select(
        "id", "slices", "other", probability
    )
    with_target = node_lookup.join(
        with_source.toDF("source", "parts", "node", "share"),
        "node",
        like=directed_edges,
    )
    transitions = with_target.select(
        "source", deterministic_salt("id", F.col("parts")), "id", "share"
    )
    # Zero-weight self-loops carry each node's previous scores, so an iteration reads them only once.
    self_loops = node_lookup.stored.select("id", F.lit(0), "id", F.lit(0.0))
    return transitions.union(self_loops).toDF("id", "slice", "target", "share")


def _pagerank_step(
    transitions: DataFrame, join_keys: list[str], damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that propagates scores once, then extrapolates from those two iterations back."""
    is_self_loop = F.col("share") == 0
    state = {
        name: F.max(F.when(is_self_loop, F.col(name)))
        for name in ("slices", "score", "before")
    }
    propagated = 1 - damping + damping * F.sum(F.col("share") * F.col("score"))
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    updates = (
        state["slices"],
        state["before"] + relaxation_factor * (propagated - state["before"]),
        state["score"],
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        columns = scores.columns
        if "slice" in join_keys:
            scores = scores.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
        return (
            transitions.join(scores.hint("shuffle_hash"), join_keys)
            .groupBy("target")
            .agg(*updates)
            .toDF(*columns)
        )

    return update_scores


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _resolve_components(mappings: list[LookupTable]) -> DataFrame:
    """Resolve each node's final component by composing the mappings from last (smallest) to first."""
    first, *remaining = mappings
    if not remaining:
        return first.stored
    labels = (
        remaining[0]
        if len(remaining) == 1
        else LookupTable(_resolve_components(remaining))
    )
    resolved = labels.join(
        first.stored, "component", "left", names=["component", "final"]
    )
    return resolved.select("node", F.coalesce("final", "component").alias("component"))


def _required_iterations(damping: float, tolerance: float) -> int:
    """Return the number of accelerated iterations needed to reduce the relative error to ``tolerance``."""
    rate = damping / (1 + math.sqrt(1 - damping**2))
    return next(
        n for n in itertools.count(1) if (1 + n * (1 + rate)) * rate**n <= tolerance
    )
