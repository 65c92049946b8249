"""Frequent itemset mining for sets of any size, extended by one item per iteration.

This is pattern growth over projected baskets (Han, Pei and Yin, 2000), with the projections stored as
DataFrame rows. MLlib's FPGrowth builds a tree of all of an item's baskets in one task, which runs out
of memory for very frequent items. Here the baskets stay distributed and only counts are aggregated.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return (sorted ``items``, ``baskets``) for sets of two or more items in at least ``min_count`` baskets.

    ``basket_items`` holds distinct (basket, item) rows. Arrays contain only frequent items, so their
    length is at most rows / ``min_count``. With a relative threshold, this bound does not grow with the data.
    """
    basket_items = basket_items.toDF("basket", "item")
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    baskets = (
        lookup_join(basket_items, frequent_items, "item", "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
    )
    empty_itemset = F.array().cast(baskets.schema["rest"].dataType)
    projected = _extend_itemsets(
        baskets.withColumns({"items": empty_itemset, "baskets": F.lit(1)})
    )
    levels = []
    while True:
        extensions = materialize(
            projected.select("items", F.explode("rest").alias("item"), "baskets")
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
        levels.append(
            extensions.select(
                F.array_append("items", F.col("item")).alias("items"), "baskets"
            )
        )
        # Apriori pruning: an itemset can only be extended by two items if it is frequent with each.
        extendable = extensions.groupBy("items").agg(
            F.collect_list("item").alias("useful")
        )
        extendable = extendable.filter(F.size("useful") > 1)
        if extendable.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        pruned = lookup_join(projected, extendable, "items")
        projected = _extend_itemsets(
            pruned.withColumn("rest", F.array_intersect("rest", "useful"))
        )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend each itemset by each remaining item, keep the suffix after it, and aggregate identical rows."""
    return materialize(
        baskets.select("*", F.posexplode("rest").alias("index", "item"))
        .filter(F.col("index") + 1 < F.size("rest"))
        .groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
