"""Evaluate predictions against held-out outcomes, using all rows without sampling.

Each function returns (``metric``, ``value``) rows. Undefined metrics are omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_total
from tillroll.scratch import materialize


def classifier_metrics(rows: DataFrame, score: str, outcome: str) -> DataFrame:
    """Compute ROC AUC and the ratio of the mean score to the actual positive rate."""
    histogram = rows.groupBy(F.col(score).alias("score")).agg(
        F.count_if(outcome).alias("hits"), F.count_if(~F.col(outcome)).alias("misses")
    )
    ranked = with_running_total(histogram, ["score"], "misses")
    # A positive outranks every negative with a lower score; ties count as half.
    outranked_fraction = F.try_divide(
        F.col("running_total") - F.col("misses") / 2, "grand_total"
    )
    expected_positives = F.sum(F.col("score") * (F.col("hits") + F.col("misses")))
    return _compute_metrics(
        ranked,
        area_under_curve=F.try_divide(
            F.sum(F.col("hits") * outranked_fraction), F.sum("hits")
        ),
        predicted_over_actual=F.try_divide(expected_positives, F.sum("hits")),
    )


def forecast_metrics(rows: DataFrame, forecast: str, actual: str) -> DataFrame:
    """Compute Spearman correlation, weighted absolute percentage error and the ratio of forecast to actual totals."""
    ranked = pairs = materialize(
        rows.select(forecast, actual).toDF("forecast", "actual")
    )
    for name in pairs.columns:
        ranked = lookup_join(ranked, _compute_mean_ranks(pairs, name), name)
    stddev_product = F.stddev_pop("forecast_rank") * F.stddev_pop("actual_rank")
    abs_error = F.abs(F.col("forecast") - F.col("actual"))
    return _compute_metrics(
        ranked,
        rank_correlation=F.try_divide(
            F.covar_pop("forecast_rank", "actual_rank"), stddev_product
        ),
        error_over_actual=F.try_divide(F.sum(abs_error), F.sum("actual")),
        predicted_over_actual=F.try_divide(F.sum("forecast"), F.sum("actual")),
    )


def _compute_mean_ranks(rows: DataFrame, name: str) -> DataFrame:
    """Return each distinct value of column ``name`` with its rank, averaging the ranks of ties."""
    value_counts = with_running_total(rows.groupBy(name).count(), [name], "count")
    return value_counts.select(
        name, (F.col("running_total") - (F.col("count") - 1) / 2).alias(f"{name}_rank")
    )


def _compute_metrics(rows: DataFrame, **aggregates: Column) -> DataFrame:
    wide_metrics = rows.agg(*(value.alias(name) for name, value in aggregates.items()))
    return wide_metrics.unpivot([], list(aggregates), "metric", "value").dropna()
