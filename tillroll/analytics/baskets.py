"""Market basket analysis. A basket is the set of stock codes sold under one invoice number."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.products import summarise_product_components
from tillroll.functions import measures
from tillroll.operators import itemsets
from tillroll.operators.cleaning import filter_known_customers
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.graph import pagerank
from tillroll.operators.similarity import find_similar_sets
from tillroll.scratch import materialize

MIN_SHARED_ORDERS = 5


def basket_items(sales: DataFrame) -> DataFrame:
    """Materialize the distinct (invoice number, stock code) pairs."""
    return materialize(sales.select("invoice_no", "stock_code").distinct())


def basket_pairs(sales: DataFrame, min_orders: int = MIN_SHARED_ORDERS) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    items = basket_items(sales)
    total_orders = items.select(measures.orders()).scalar()
    pair_orders = F.col("together")
    orders_a = F.col("baskets_a")
    orders_b = F.col("baskets_b")
    return frequent_pairs(items, min_orders).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        pair_orders.alias("pair_orders"),
        (pair_orders / orders_a).alias("confidence_ab"),
        (pair_orders / orders_b).alias("confidence_ba"),
        (
            pair_orders.cast("double")
            * total_orders
            / (orders_a.cast("double") * orders_b)
        ).alias("lift"),
    )


def frequent_itemsets(
    sales: DataFrame, min_support: float = 0.005, min_orders: int = 10
) -> DataFrame:
    """Return itemsets of any size meeting both ``min_support`` (a fraction of orders) and ``min_orders``."""
    items = basket_items(sales)
    total_orders = items.select(measures.orders()).first()[0]
    min_support_count = max(
        min_orders, math.ceil(Fraction(str(min_support)) * total_orders)
    )
    return itemsets.frequent_itemsets(items, min_support_count).select(
        F.col("items").alias("stock_codes"),
        F.size("items").alias("item_count"),
        F.col("baskets").alias("orders"),
        F.try_divide("baskets", F.lit(total_orders)).alias("support"),
    )


def product_families(
    sales: DataFrame, min_orders: int = MIN_SHARED_ORDERS, min_similarity: float = 0.1
) -> DataFrame:
    """Group products into families: the connected components of the co-purchase graph.

    A frequent pair forms an edge if the Jaccard similarity of its order sets is at least ``min_similarity``.
    """
    items = materialize(sales.groupBy("invoice_no", "stock_code").agg(measures.pence()))
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    pairs = frequent_pairs(items.drop("pence"), min_orders)
    edges = pairs.filter(F.col("together") / union_size >= min_similarity).select(
        "item_a", "item_b"
    )
    return summarise_product_components(items, edges).toDF(
        "stock_code", "family_code", "family_size", "family_revenue"
    )


def product_centrality(
    sales: DataFrame, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighting edges by shared order count."""
    pairs = frequent_pairs(basket_items(sales), min_orders)
    ranks = pagerank(pairs.select("item_a", "item_b", "together"))
    return ranks.withColumnRenamed("node", "stock_code")


def similar_customers(
    sales: DataFrame, threshold: float = 0.5, min_codes: int = 10
) -> DataFrame:
    """Find customer pairs with similar sets of purchased products, which may be duplicate accounts."""
    purchases = filter_known_customers(sales).select("customer_id", "stock_code")
    pairs = find_similar_sets(purchases, threshold, min_codes)
    return pairs.toDF("customer_a", "customer_b", "shared_codes", "similarity")
