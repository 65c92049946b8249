"""Fit a generalised linear model with MLlib and score it as a plain column expression."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize

# The trailing digits of the coefficients depend on task completion order. Rounding them keeps
# scores deterministic for the same training data.
_ROUNDING_DIGITS = 6


def fit(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["binomial", "poisson"],
    fallback: Column | None = None,
) -> Column:
    """Fit a model that predicts ``label`` from ``features`` and return its prediction expression.

    Examples with identical features are aggregated into one weighted row, which gives the same fit;
    with binned features, iteration cost is then independent of input size. If the label is constant
    across these rows, the prediction is ``fallback`` when provided, otherwise the mean label.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    training_df = materialize(
        examples.groupBy(
            *(x.cast("double").alias(name) for name, x in zip(feature_names, features))
        ).agg(F.avg(label.cast("double")).alias("label"), F.count("*").alias("weight"))
    )
    count, label_sum, label_varies, *feature_varies = training_df.agg(
        F.sum("weight"),
        F.sum(F.col("label") * F.col("weight")),
        *(F.min(name) < F.max(name) for name in ("label", *feature_names)),
    ).first()
    if not label_varies:
        return (
            F.lit(label_sum / count if count else 0.0) if fallback is None else fallback
        )
    varying_indices = [i for i in range(len(features)) if feature_varies[i]]
    vector = array_to_vector(F.array(*(feature_names[i] for i in varying_indices)))
    # Weak L2 regularisation keeps the coefficients finite when a feature separates the labels perfectly.
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1 / count, tol=1e-3
    )
    model = estimator.fit(training_df.withColumn("features", vector))
    terms = (
        round(float(w), _ROUNDING_DIGITS) * features[i]
        for i, w in zip(varying_indices, model.coefficients)
    )
    linear_predictor = sum(terms, F.lit(round(model.intercept, _ROUNDING_DIGITS)))
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.exp(linear_predictor)
    )
