"""Customer analytics: profiles, RFM scoring, cohort retention and repeat purchases.

Lines are aggregated by order, day or month before any window function runs, so even the largest
customer's window partition has at most one row per calendar date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, measures
from tillroll.operators.cleaning import (
    filter_known_customers,
    mask_non_sales,
    filter_valid_timestamps,
    valid_sales,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_total
from tillroll.scratch import materialize

_SCORE_LEVELS = 5


def purchase_totals(sales: DataFrame) -> DataFrame:
    """Return last purchase, order count and revenue per customer. Anonymous customers share one row."""
    return sales.groupBy("customer_id").agg(
        F.max("invoice_timestamp").alias("last_purchase"),
        measures.orders("frequency"),
        measures.revenue("monetary"),
    )


def rfm(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each known customer.

    Recency is measured in calendar days to the latest sale in the dataset rather than to today, so
    results are reproducible. It is null for customers with no valid timestamp.
    """
    totals = materialize(purchase_totals(sales))
    recency = _days_until_latest(totals, "last_purchase").alias("recency_days")
    return filter_known_customers(totals).select(
        "customer_id", recency, "frequency", "monetary"
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers who rank strictly lower.

    The score thresholds, at most five per measure, are computed in parallel and applied as literals,
    which avoids sorting all customers in a single partition.
    """
    customers = rfm(sales).dropna(subset="recency_days")
    metrics = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.col("monetary"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in _score_thresholds(
        customers.withColumns(metrics), list(metrics)
    ):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return customers.withColumns(scores).withColumn("segment", F.concat_ws("", *scores))


def customer_profile(lines: DataFrame) -> DataFrame:
    """Return each known buyer's latest country, purchase history, favourite product and cancellations."""
    lines = filter_known_customers(lines)
    per_order = (
        mask_non_sales(lines, "invoice_no", "country", "invoice_timestamp", "pence")
        .groupBy("customer_id", "invoice_no", "country", "invoice_timestamp")
        .agg(measures.pence(), F.count_if("is_cancellation").alias("cancelled_lines"))
    )
    timestamp = F.col("invoice_timestamp")
    latest_first = F.struct(timestamp.isNull(), -F.unix_micros(timestamp), "country")
    history = per_order.groupBy("customer_id").agg(
        F.min(F.when(F.col("country").isNotNull(), latest_first))["country"].alias(
            "country"
        ),
        F.min(timestamp).alias("first_purchase"),
        F.max(timestamp).alias("last_purchase"),
        measures.orders(),
        measures.revenue(),
        F.sum("cancelled_lines").alias("cancelled_lines"),
    )
    favourites = (
        valid_sales(lines)
        .groupBy("customer_id", "stock_code")
        .agg(measures.pence())
        .groupBy("customer_id")
        .agg(
            F.min(F.struct(-F.col("pence"), "stock_code"))["stock_code"].alias(
                "favourite_code"
            )
        )
    )
    return history.join(favourites, "customer_id").select(
        *history.drop("cancelled_lines").columns, "favourite_code", "cancelled_lines"
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase cohort and month offset."""
    customer_months = (
        filter_known_customers(filter_valid_timestamps(sales))
        .groupBy("customer_id", _month())
        .agg(measures.pence())
    )
    customer_months = customer_months.withColumn(
        "first", F.min("month").over(Window.partitionBy("customer_id"))
    )
    offset = dates.month_index(F.col("month")) - dates.month_index(F.col("first"))
    cohort_activity = customer_months.groupBy(
        dates.year_month(F.col("first")).alias("cohort_month"),
        offset.alias("month_offset"),
    ).agg(F.count("*").alias("active_customers"), measures.revenue())
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def new_returning_revenue(sales: DataFrame) -> DataFrame:
    """Break down monthly revenue by new, retained, returning and anonymous buyers."""
    per_order = materialize(
        filter_valid_timestamps(sales)
        .groupBy("customer_id", _month(), "invoice_no")
        .agg(measures.pence())
    )
    previous_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    buyer_type = (
        F.when(previous_month.isNull(), "new")
        .when(F.add_months(previous_month, 1) == F.col("month"), "retained")
        .otherwise("returning")
    )
    buyers = filter_known_customers(per_order).select("customer_id", "month").distinct()
    classified = lookup_join(
        per_order, buyers.withColumn("buyer_type", buyer_type), buyers.columns, "left"
    )
    return (
        classified.fillna({"buyer_type": "anonymous"})
        .groupBy(dates.year_month(F.col("month")).alias("year_month"), "buyer_type")
        .agg(measures.revenue(), measures.orders(), measures.customers())
    )


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute purchase intervals per repeat customer and flag those inactive beyond their longest gap."""
    purchase_days = sales.select("customer_id", "day").distinct()
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    interval_stats = materialize(
        purchase_days.withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            F.count("day").alias("purchase_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("day").alias("last_day"),
        )
    )
    return (
        filter_known_customers(interval_stats)
        .filter(F.col("purchase_days") >= 2)
        .withColumn("silent_days", _days_until_latest(interval_stats, "last_day"))
        .withColumn("is_overdue", F.col("silent_days") > F.col("max_gap"))
        .drop("last_day")
    )


def _month() -> Column:
    return F.trunc("day", "month").alias("month")


def _days_until_latest(df: DataFrame, time_col: str) -> Column:
    return F.datediff(df.select(F.max(time_col)).scalar(), time_col)


def _score_thresholds(customers: DataFrame, metric_cols: list[str]) -> list:
    """Collect (measure, score, minimum value) rows, sorted by measure and ascending score."""
    histogram = (
        customers.unpivot([], metric_cols, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = with_running_total(histogram, ["name", "merit"], "count")
    # The running total spans all measures in sequence, and each measure counts every customer once.
    num_customers = F.call_function("div", "grand_total", F.lit(len(metric_cols)))
    num_below = (F.col("running_total") - F.col("count")) % num_customers
    score = 1 + F.call_function("div", num_below * _SCORE_LEVELS, num_customers)
    return sorted(ranked.groupBy("name", score).agg(F.min("merit")).collect())
