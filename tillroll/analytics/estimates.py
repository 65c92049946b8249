"""Approximate aggregates from bounded-size sketches, where exact results would need a large shuffle.

Each task builds its own sketch per group. With hundreds of thousands of tasks, these would overload a
single reducer, so they are merged in two stages: within each shard of tasks, then across shards.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.analytics.orders import market_orders
from tillroll.functions import dates, measures
from tillroll.functions.sketches import distinct_sketch, estimate_distinct
from tillroll.operators.cleaning import filter_known_customers, filter_valid_timestamps
from tillroll.operators.series import fill_missing_dates, trailing_window

# Maps each stored sketch to the column whose distinct values it counts.
_SKETCHED = {
    "orders": "invoice_no",
    "customers": "customer_id",
    "products": "stock_code",
}
# Level names, indexed by the grouping ID over (year_month, country).
_LEVELS = ["month_country", "month", "country", "total"]
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
_NUM_MERGE_SHARDS = 256


def market_summaries(sales: DataFrame) -> DataFrame:
    """Compute revenue and three mergeable HLL sketches per month and country, at most 24 KB per row."""
    sketches = (
        distinct_sketch(column).alias(name) for name, column in _SKETCHED.items()
    )
    shards = _group_by_shard(sales, "year_month", "country").agg(
        measures.pence(), *sketches
    )
    merged_sketches = (F.hll_union_agg(name).alias(name) for name in _SKETCHED)
    return shards.groupBy("year_month", "country").agg(
        measures.pence(), *merged_sketches
    )


def distinct_rollup(summaries: DataFrame) -> DataFrame:
    """Cube the summaries by month and country to estimate distinct orders, customers and products."""
    counts = (
        estimate_distinct(F.hll_union_agg(name)).alias(name) for name in _SKETCHED
    )
    level = F.lit(_LEVELS)[F.grouping_id().cast("int")]
    return (
        summaries.cube("year_month", "country")
        .agg(level.alias("level"), measures.revenue(), *counts)
        .select("level", "year_month", "country", "revenue", *_SKETCHED)
    )


def active_customers(
    sales: DataFrame, window_days: tuple[int, ...] = (7, 28, 90)
) -> DataFrame:
    """Estimate distinct active customers for every date over each trailing window."""
    shards = _group_by_shard(
        filter_valid_timestamps(filter_known_customers(sales)), "day"
    ).agg(distinct_sketch("customer_id").alias("buyers"))
    daily_sketches = shards.groupBy("day").agg(
        F.hll_union_agg("buyers").alias("buyers")
    )
    return fill_missing_dates(daily_sketches, "day").select(
        F.col("day").alias("sale_date"),
        *(
            estimate_distinct(
                F.hll_union_agg("buyers").over(trailing_window("day", days))
            ).alias(f"active_{days}d")
            for days in window_days
        ),
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country, without interpolation."""
    quantiles = F.percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        market_orders(sales)
        .groupBy("country")
        .agg(
            F.count("*").alias("orders"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def best_sellers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all stock codes on at least ``min_share`` of a month's lines, and none below half that.

    A frequent-items sketch with ``16 / min_share`` counters has an error below a quarter of
    ``min_share``, so a threshold at three quarters of ``min_share`` satisfies both guarantees.
    """
    threshold = min_share * 0.75
    num_counters, num_candidates = (F.lit(math.ceil(n / min_share)) for n in (16, 2))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("stock_code"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, num_candidates)
    return (
        _group_by_shard(
            filter_valid_timestamps(sales), F.trunc("day", "month").alias("month")
        )
        .agg(measures.line_count(), sketch.alias("sketch"))
        .groupBy("month")
        .agg(F.sum("line_count").alias("month_lines"), top_items.alias("leaders"))
        .select(
            "month",
            "month_lines",
            F.inline("leaders").alias("stock_code", "line_estimate"),
        )
        .filter(F.col("line_estimate") >= F.col("month_lines") * threshold)
        .withColumn("year_month", dates.year_month(F.col("month")))
        .select("year_month", "stock_code", "month_lines", "line_estimate")
    )


def _group_by_shard(df: DataFrame, *keys: Column | str) -> GroupedData:
    return df.withColumn("shard", F.spark_partition_id() % _NUM_MERGE_SHARDS).groupBy(
        "shard", *keys
    )
