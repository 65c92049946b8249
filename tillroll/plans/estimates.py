"""Approximate and sampling queries. Their tests check error bounds against exact results."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import estimates, orders
from tillroll.jobs.derived_tables import rebuild_table
from tillroll.plans import inputs
from tillroll.scratch import new_path


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products for any month or market from stored summaries."""
    summaries_df = rebuild_table(
        inputs.lines(spark, data_dir), new_path(spark, "tables"), "market_summaries"
    )
    return estimates.distinct_rollup(summaries_df)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over the trailing 7, 28 and 90 days for each date."""
    return estimates.active_customers(inputs.sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per country."""
    return estimates.order_value_quantiles(inputs.sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of each month's sales, using a fixed-size sketch."""
    return estimates.best_sellers(inputs.sales(spark, data_dir))


def order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted audit sample of up to 200 complete orders per country."""
    return orders.order_sample(inputs.sales(spark, data_dir))
