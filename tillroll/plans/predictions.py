"""Queries that learn. Each cutoff holds out the end of the history, to test the model against."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import (
    anomalies,
    categories,
    customer_value,
    forecasts,
    recommendations,
    risk,
    segments,
)
from tillroll.models.evaluation import classifier_metrics, forecast_metrics
from tillroll.plans import inputs
from tillroll.session import run_concurrently

QUARTER_CUTOFF = date(2024, 12, 1)
FOUR_WEEK_CUTOFF = date(2025, 1, 27)
# The last order date whose 30 days of possible cancellations the history still covers.
LAST_SCORED_DAY = date(2025, 1, 28)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four customer segments learned from recency, frequency and monetary value."""
    return segments.customer_clusters(inputs.sales(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers will buy nothing for 90 days, beside whether they did not."""
    return customer_value.churn_scores(inputs.sales(spark, data_dir), QUARTER_CUTOFF)


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's predicted revenue over 90 days, beside the actual."""
    return customer_value.spend_forecast(inputs.sales(spark, data_dir), QUARTER_CUTOFF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products to offer each customer that they have not bought yet."""
    return recommendations.product_recommendations(
        inputs.sales(spark, data_dir), QUARTER_CUTOFF
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's weekly units four weeks ahead, beside the actual."""
    return forecasts.product_demand_forecast(
        inputs.sales(spark, data_dir), FOUR_WEEK_CUTOFF
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total daily revenue four weeks ahead, beside the actual."""
    return forecasts.daily_revenue_forecast(
        inputs.sales(spark, data_dir), FOUR_WEEK_CUTOFF
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk that an ordered product is cancelled within 30 days, beside whether it was."""
    return risk.cancellation_risk(
        inputs.lines(spark, data_dir), QUARTER_CUTOFF, LAST_SCORED_DAY
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders scored by how far size, prices, timing and product mix depart from the buyer's habits."""
    return anomalies.unusual_orders(inputs.sales(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product in a category discovered from the descriptions, with the category's revenue."""
    return categories.product_categories(inputs.sales(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and products per month and discovered category."""
    return categories.category_revenue(inputs.sales(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the churn, risk, spend, demand and revenue models did on their held-out periods."""
    checks = {
        churn_scores: (classifier_metrics, "churn_probability", "churned"),
        cancellation_risk: (classifier_metrics, "risk", "cancelled"),
        customer_spend_forecast: (
            forecast_metrics,
            "predicted_revenue",
            "actual_revenue",
        ),
        product_demand_forecast: (forecast_metrics, "forecast_units", "actual_units"),
        daily_revenue_forecast: (
            forecast_metrics,
            "forecast_revenue",
            "actual_revenue",
        ),
    }

    def score(model: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        metrics, predicted, outcome = checks[model]
        measured = metrics(model(spark, data_dir), predicted, outcome)
        return measured.select(F.lit(model.__name__).alias("model"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(score, model) for model in checks]),
    )
