"""Exact co-occurrence counts for item pairs that meet a minimum support.

To avoid a basket self-join, each item's co-occurring items are shuffled as compact arrays
("stripes": Lin and Dyer, 2010) and counted within the partition, so a task only emits pairs that
meet the threshold. Skew is handled in three ways:

- An item that appears in many baskets is counted across several shards.
- A large basket is split into tiles, so no single array or task holds all of it.
- A pair that shares n baskets shares one that is not among either item's n - 1 largest. Those
  largest baskets are therefore deferred: they generate no candidate pairs and are only checked for
  pairs found elsewhere, which makes the cost of a very large basket linear rather than quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import LookupTable, lookup_join, deterministic_salt
from tillroll.operators.ranking import top_per_group
from tillroll.scratch import materialize
from tillroll.session import shuffle_partitions


def frequent_pairs(
    basket_items: DataFrame,
    min_count: int,
    tile_size: int = 512,
    baskets_per_shard: int = 200_000,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_count`` baskets.

    ``basket_items`` holds distinct (basket, item) rows and is scanned several times. The result has
    ``item_a`` < ``item_b``, the pair count ``together``, and item counts ``baskets_a`` and ``baskets_b``.
    """
    basket_items = basket_items.toDF("basket", "name")
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = lookup_join(
        basket_items, basket_sizes.filter(F.col("size") > tile_size), "basket", "left"
    )
    large_basket_items = materialize(with_sizes.dropna(subset="size"))
    item_lookup = LookupTable(
        _find_frequent_items(basket_items, large_basket_items, min_count)
    )

    def build_tiles(df: DataFrame) -> DataFrame:
        return _tile_baskets(
            item_lookup.join(df, "name", like=basket_items),
            tile_size,
            baskets_per_shard,
        )

    stripes = _intra_tile_stripes(build_tiles(with_sizes)).unionByName(
        _cross_tile_stripes(build_tiles(large_basket_items))
    )
    pairs = candidate_pairs = materialize(_count_partners(stripes))
    for join_key, side in (("item", "one"), ("partner", "other")):
        pairs = item_lookup.join(
            pairs,
            join_key,
            names=[f"{side}_name", join_key, side],
            like=candidate_pairs,
        )
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    return (
        pairs.join(
            _count_deferred_pairs(pairs, large_basket_items, min_count),
            ["item", "partner"],
            "left",
        )
        .select(
            first["name"].alias("item_a"),
            second["name"].alias("item_b"),
            (F.col("together") + F.coalesce("count", F.lit(0))).alias("together"),
            first["baskets"].alias("baskets_a"),
            second["baskets"].alias("baskets_b"),
        )
        .filter(F.col("together") >= min_count)
    )


def _find_frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_count: int
) -> DataFrame:
    """Return each frequent item's name, ``item`` ID, and an ``about`` struct with its deferred baskets.

    Only an item's own large baskets can increase its pair counts later, so a pair must reach the
    ``needed`` count from the other baskets. For an item in no large basket, that equals ``min_count``.
    """
    largest_baskets = top_per_group(
        large_basket_items, ["name"], min_count - 1, [F.desc("size"), "basket"]
    )
    deferred = F.coalesce("deferred", F.array()).alias("deferred")
    metadata = F.struct(
        "name", "baskets", deferred, (min_count - F.size(deferred)).alias("needed")
    )
    return (
        basket_items.groupBy("name")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
        .join(
            largest_baskets.groupBy("name").agg(
                F.collect_list("basket").alias("deferred")
            ),
            "name",
            "left",
        )
        .select(
            "name",
            F.monotonically_increasing_id().alias("item"),
            metadata.alias("about"),
        )
    )


def _count_deferred_pairs(
    pairs: DataFrame, large_basket_items: DataFrame, min_count: int
) -> DataFrame:
    """Count the deferred baskets containing both items, for pairs that can still reach ``min_count``."""
    deferred_baskets = F.array_union("one.deferred", "other.deferred")
    pair_baskets = pairs.filter(
        F.col("together") + F.size(deferred_baskets) >= min_count
    ).select(
        "item",
        "partner",
        "one_name",
        "other_name",
        F.explode(deferred_baskets).alias("basket"),
    )
    for name in ("one_name", "other_name"):
        pair_baskets = pair_baskets.join(
            large_basket_items.withColumnRenamed("name", name), ["basket", name], "semi"
        )
    return pair_baskets.groupBy("item", "partner").count()


def _tile_baskets(
    basket_items: DataFrame, tile_size: int, baskets_per_shard: int
) -> DataFrame:
    shards = F.ceil(F.col("about.baskets") / baskets_per_shard).alias("shards")
    entry = F.struct("item", shards, "about.needed")
    return (
        basket_items.filter(~F.array_contains("about.deferred", F.col("basket")))
        .withColumn("tiles", F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1)))
        .groupBy(
            "basket", "tiles", deterministic_salt("item", F.col("tiles")).alias("tile")
        )
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("items", F.col("entries.item"))
    )


def _intra_tile_stripes(tiles: DataFrame) -> DataFrame:
    """Build stripes pairing each item with the higher item IDs in the same tile."""
    return (
        tiles.select("basket", "items", F.posexplode("entries").alias("index", "entry"))
        .filter(F.col("index") + 1 < F.size("items"))
        .select(
            "basket", "entry.*", F.slice("items", F.col("index") + 2, F.size("items"))
        )
        .toDF("basket", "item", "shards", "needed", "partners")
    )


def _cross_tile_stripes(tiles: DataFrame) -> DataFrame:
    """Build stripes pairing each item with the items in every other tile of its basket."""
    tiles = tiles.filter(F.col("tiles") > 1)
    other_tile_id = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    other_tiles = tiles.select(
        "basket", F.col("tile").alias("other"), F.col("items").alias("partners")
    )
    return (
        tiles.withColumn("other", other_tile_id)
        .filter(F.col("other") != F.col("tile"))
        .join(other_tiles.hint("merge"), ["basket", "other"])
        .select("basket", F.inline("entries"), "partners")
    )


def _count_partners(stripes: DataFrame) -> DataFrame:
    sharded = stripes.withColumn(
        "shard", deterministic_salt("basket", F.col("shards"))
    ).drop("basket")
    meets_threshold = F.col("together") >= F.col("needed")
    return (
        sharded.repartition(shuffle_partitions(stripes.sparkSession), "item", "shard")
        .withColumn("partner", F.explode("partners"))
        .filter(F.col("partner") > F.col("item"))
        .groupBy("item", "shard", "shards", "needed", "partner")
        .agg(F.count("*").alias("together"))
        # Counts for single-shard items are already final, so filter them before the next shuffle.
        .filter((F.col("shards") > 1) | meets_threshold)
        .groupBy("item", "needed", "partner")
        .agg(F.sum("together").alias("together"))
        .filter(meets_threshold)
        .drop("needed")
    )
