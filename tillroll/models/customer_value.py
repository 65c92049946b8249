"""Predict customer churn and spend after a cutoff date from earlier purchase history.

The models train on rolling cutoffs spaced one horizon apart, back to the first sale. Sales from the
cutoff onwards are held out and only populate the outcome column used for evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds
from tillroll.models import regression
from tillroll.operators.cleaning import filter_known_customers
from tillroll.scratch import materialize

HORIZON_DAYS = 90

# Prior weight, in visits, for shrinking a customer's average spend towards the global average.
_PRIOR_VISITS = 2


def churn_scores(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's probability of churn (no purchase within the horizon) and the actual outcome."""
    periods = _build_customer_periods(sales, cutoff, horizon)
    churned = F.col("visits_after") == 0
    baseline = F.col("recency") / (F.col("recency") + horizon)
    probability = regression.fit(
        periods.filter("period > 0"), _feature_columns(), churned, "binomial", baseline
    )
    return periods.filter("period = 0").select(
        "customer_id", probability.alias("churn_probability"), churned.alias("churned")
    )


def spend_forecast(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's predicted and actual revenue within the horizon.

    The prediction is the expected number of visits (days with a purchase) times the spend per visit.
    A model fitted directly on revenue would be dominated by the largest account.
    """
    periods = _build_customer_periods(sales, cutoff, horizon)
    baseline = F.col("visits") * horizon / (F.col("tenure") + horizon)
    predicted_visits = regression.fit(
        periods.filter("period > 0"),
        _feature_columns(),
        F.col("visits_after"),
        "poisson",
        baseline,
    )
    current_period = periods.filter("period = 0")
    global_mean_spend = current_period.select(
        F.avg(F.floor(F.col("pence") / F.col("visits")))
    ).scalar()
    spend_per_visit = (F.col("pence") + _PRIOR_VISITS * global_mean_spend) / (
        F.col("visits") + _PRIOR_VISITS
    )
    return current_period.select(
        "customer_id",
        pence_to_pounds(
            F.least(predicted_visits, F.lit(horizon)) * spend_per_visit
        ).alias("predicted_revenue"),
        pence_to_pounds(F.col("pence_after")).alias("actual_revenue"),
    )


def _build_customer_periods(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build customer features and outcomes at the cutoff (period 0) and each earlier cutoff (1, 2, ...)."""
    visits = (
        filter_known_customers(sales)
        .groupBy("customer_id", "day")
        .agg(measures.pence())
    )
    days_ago = F.datediff(F.lit(cutoff), "day")
    # A visit contributes to the outcome of one period and to the features of every later period.
    periods = F.explode(F.sequence(F.lit(0), F.ceil(days_ago / horizon).cast("int")))
    period_visits = visits.filter(days_ago > -horizon).withColumn("period", periods)
    age_days = days_ago - F.col("period") * horizon
    in_history = age_days > 0
    in_horizon = age_days.between(1 - horizon, 0)
    return materialize(
        period_visits.groupBy("customer_id", "period")
        .agg(
            F.min(F.when(in_history, age_days)).alias("recency"),
            F.max(F.when(in_history, age_days)).alias("tenure"),
            F.count_if(in_history).alias("visits"),
            F.count_if(age_days.between(1, horizon)).alias("recent_visits"),
            F.count_if(age_days.between(1, 365)).alias("year_visits"),
            F.sum(F.when(in_history, F.col("pence"))).alias("pence"),
            F.count_if(in_horizon).alias("visits_after"),
            F.sum(F.when(in_horizon, F.col("pence"))).alias("pence_after"),
        )
        .filter(F.col("visits") > 0)
    )


def _feature_columns() -> list[Column]:
    missed_visits = F.col("recency") * F.col("visits") / F.col("tenure")
    features = (
        "recency",
        "tenure",
        "visits",
        "recent_visits",
        "year_visits",
        "pence",
        missed_visits,
    )
    return [F.log1p(feature) for feature in features]
