"""Order-level aggregation and sampling of invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators.ranking import top_per_group
from tillroll.scratch import materialize


def order_table(sales: DataFrame) -> DataFrame:
    """Aggregate to one row per order, flagging orders with multiple customers or countries."""
    is_conflicting = (F.min("customer_id") != F.max("customer_id")) | (
        F.min("country") != F.max("country")
    )
    return sales.groupBy("invoice_no").agg(
        F.min("invoice_timestamp").alias("ordered_at"),
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        measures.line_count(),
        F.count_distinct("stock_code").alias("products"),
        measures.units(),
        measures.revenue(),
        is_conflicting.eqNullSafe(True).alias("is_conflicting"),
    )


def market_orders(sales: DataFrame) -> DataFrame:
    """Compute line count and revenue per country and order."""
    return sales.groupBy("country", "invoice_no").agg(
        measures.line_count(), measures.revenue()
    )


def order_sample(sales: DataFrame, per_country: int = 200, seed: int = 0) -> DataFrame:
    """Draw an audit sample of orders, stratified by country. ``weight`` scales it to the population.

    The orders with the smallest hashes are selected, so the sample is deterministic.
    """
    orders = materialize(market_orders(sales))
    sample_hash = F.xxhash64(F.lit(seed), "country", "invoice_no")
    sampled = top_per_group(
        orders, ["country"], per_country, [sample_hash, "invoice_no"]
    )
    order_counts = orders.groupBy(F.col("country").alias("market")).count()
    weight = F.col("count") / F.least("count", F.lit(per_country))
    return sampled.join(
        order_counts, F.col("country").eqNullSafe(F.col("market"))
    ).select(*orders.columns, weight.alias("weight"))
