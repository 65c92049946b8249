"""Flag orders that are anomalous for their customer, so they can be reviewed before distorting reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.prices import median_prices
from tillroll.functions import measures
from tillroll.operators.cleaning import filter_known_customers
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize

# Per-order features: revenue, product count, maximum quantity, maximum deviation from median price,
# time of day, and the share of products that appear in none of the customer's other orders.
ORDER_FEATURES = ("value", "breadth", "bulk", "price", "timing", "novelty")

_ORDER_KEYS = ["invoice_no", "customer_id"]
# Prior weight, in orders, for shrinking each customer's statistics towards the global statistics.
_PRIOR_ORDERS = 5
# Lower bound on a customer's standard deviation, as a fraction of the global standard deviation.
_MIN_SPREAD = 0.5


def unusual_orders(sales: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Return one row per order and customer, with signed feature z-scores and their L2 norm as ``score``.

    Each order is compared with the customer's other orders (leave-one-out), so an outlier cannot skew
    its own baseline. New and anonymous customers fall back to global statistics. ``main_reason`` is
    the feature with the largest absolute z-score.
    """
    orders = materialize(_compute_order_features(sales))
    global_stats = orders.agg(
        *(F.struct(F.avg(name), F.var_pop(name)).alias(name) for name in ORDER_FEATURES)
    ).first()
    customer_stats = (
        filter_known_customers(orders)
        .groupBy("customer_id")
        .agg(*map(_customer_feature_stats, ORDER_FEATURES))
    )
    z_scores = {
        f"{name}_z": _leave_one_out_z_score(name, *global_stats[name])
        for name in ORDER_FEATURES
    }
    score = F.sqrt(sum(F.col(name) ** 2 for name in z_scores))
    abs_z_scores = (
        F.struct(F.abs(f"{name}_z").alias("size"), F.lit(name).alias("trait"))
        for name in ORDER_FEATURES
    )
    return (
        lookup_join(orders, customer_stats, "customer_id", "left")
        .withColumns(z_scores)
        .select(
            *_ORDER_KEYS,
            "ordered_at",
            "revenue",
            *z_scores,
            score.alias("score"),
            F.greatest(*abs_z_scores)["trait"].alias("main_reason"),
            (score >= review_threshold).alias("needs_review"),
        )
    )


def _compute_order_features(sales: DataFrame) -> DataFrame:
    price_deviation = F.abs(F.log("unit_price") - F.log("median_price"))
    items = materialize(
        lookup_join(sales, median_prices(sales), "stock_code")
        .groupBy(*_ORDER_KEYS, "stock_code")
        .agg(
            F.min("invoice_timestamp").alias("ordered_at"),
            measures.pence(),
            measures.units(),
            F.max(price_deviation).alias("off_price"),
        )
    )
    one_off_counts = (
        filter_known_customers(items)
        .groupBy("customer_id", "stock_code")
        .agg(F.count("*").alias("times"), F.min("invoice_no").alias("invoice_no"))
        .filter(F.col("times") == 1)
        .groupBy(*_ORDER_KEYS)
        .agg(F.count("*").alias("one_offs"))
    )
    product_count = F.count("stock_code")
    ordered_at = F.min("ordered_at")
    return (
        items.unionByName(one_off_counts, allowMissingColumns=True)
        .groupBy(*_ORDER_KEYS)
        .agg(
            ordered_at.alias("ordered_at"),
            measures.revenue(),
            F.log1p(F.sum("pence") / 100).alias("value"),
            F.log(product_count).alias("breadth"),
            F.log(F.max("quantity")).alias("bulk"),
            F.max("off_price").alias("price"),
            (F.hour(ordered_at) + F.minute(ordered_at) / 60).alias("timing"),
            F.when(
                F.isnotnull("customer_id"), measures.total("one_offs") / product_count
            ).alias("novelty"),
        )
    )


def _customer_feature_stats(trait: str) -> Column:
    aggregates = (
        F.count(trait).alias("n"),
        F.sum(trait).alias("sum"),
        F.sum(F.col(trait) ** 2).alias("squares"),
    )
    return F.struct(*aggregates).alias(f"{trait}_habit")


def _leave_one_out_z_score(
    trait: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Return the feature's z-score against the customer's other orders, or 0 if the feature is null."""
    if not global_variance or global_variance < 1e-12:
        return F.lit(0.0)
    value = F.col(trait)
    customer_stats = F.col(f"{trait}_habit")

    def leave_one_out_sum(
        field: str, contribution: Column | int, prior: float
    ) -> Column:
        return (
            F.coalesce(customer_stats[field] - contribution, F.lit(0))
            + _PRIOR_ORDERS * prior
        )

    order_count = leave_one_out_sum("n", 1, 1)
    mean = leave_one_out_sum("sum", value, global_mean) / order_count
    variance = (
        leave_one_out_sum("squares", value**2, global_variance + global_mean**2)
        / order_count
        - mean**2
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(global_variance * _MIN_SPREAD**2)))
    return F.coalesce(F.rint((value - mean) / stddev * 1_000) / 1_000, F.lit(0.0))
