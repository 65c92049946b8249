"""Cancellation risk for order items, trained on orders before a cutoff."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.cancellations import PURCHASE_KEYS, with_epoch_seconds
from tillroll.models import regression
from tillroll.operators.cleaning import (
    filter_cancellations,
    filter_known_customers,
    filter_valid_timestamps,
    valid_sales,
)
from tillroll.operators.joins import lookup_join, deterministic_salt
from tillroll.scratch import materialize

_ORDER_ITEM_KEYS = ["invoice_no", *PURCHASE_KEYS]
_FOLDS = 5
# Smooth product and customer cancellation rates with this many purchases at the overall rate.
_PRIOR_PURCHASES = 40


def cancellation_risk(
    lines: DataFrame, cutoff: date, last_day: date, within_hours: int = 720
) -> DataFrame:
    """Return the predicted risk and actual outcome of each order item from the cutoff through ``last_day``.

    The features are quantity, unit price, and the historical cancellation rates of the product and
    the customer. Training uses only purchases whose outcome was known at the cutoff. Their rates are
    computed out of fold, with folds assigned by order, to prevent target leakage.
    """
    cutoff_seconds = F.unix_seconds(F.lit(cutoff).cast("timestamp"))
    lines = with_epoch_seconds(filter_known_customers(filter_valid_timestamps(lines)))
    is_training = F.col("second") + within_hours * 3600 < cutoff_seconds
    is_scoring = F.timestamp_seconds("second").cast("date").between(cutoff, last_day)
    purchases = _aggregate_purchases(valid_sales(lines), cutoff_seconds).filter(
        is_training | is_scoring
    )
    purchases = _with_cancellation_label(
        purchases, filter_cancellations(lines), within_hours * 3600
    )
    fold = F.when(
        is_training, deterministic_salt("invoice_no", F.lit(_FOLDS))
    ).otherwise(_FOLDS)
    purchases = materialize(
        purchases.withColumns({"is_example": is_training, "fold": fold})
    )

    num_examples, num_cancelled = (
        purchases.filter("is_example")
        .agg(F.count("*"), F.count_if("cancelled"))
        .first()
    )
    base_rate = (num_cancelled + 1) / (num_examples + 2)
    with_rates = purchases
    for key in PURCHASE_KEYS:
        with_rates = lookup_join(
            with_rates, _out_of_fold_rates(purchases, key, base_rate), [key, "fold"]
        )
    # Bin log rates in steps of 0.1, and quantity and price in powers of two, to bound the distinct examples.
    features = [
        *(
            F.rint(10 * F.log(F.col(f"{key}_rate") / base_rate)) / 10
            for key in PURCHASE_KEYS
        ),
        F.rint(F.log2("quantity")),
        F.rint(F.log2(1 + F.col("pence") / F.col("quantity"))),
    ]
    fallback_risk = base_rate * F.col("quantity") / (F.col("quantity") + 1)
    risk = regression.fit(
        with_rates.filter("is_example"),
        features,
        F.col("cancelled"),
        "binomial",
        fallback_risk,
    )
    return with_rates.filter(~F.col("is_example")).select(
        *_ORDER_ITEM_KEYS, risk.alias("risk"), "cancelled"
    )


def _aggregate_purchases(sales: DataFrame, cutoff_seconds: Column) -> DataFrame:
    # For an order item that spans the cutoff, sum only the lines before the cutoff.
    totals = (
        F.coalesce(
            F.sum(F.when(F.col("second") < cutoff_seconds, F.col(name))),
            F.sum(name),
            F.lit(0),
        ).alias(name)
        for name in ("quantity", "pence")
    )
    return sales.groupBy(*_ORDER_ITEM_KEYS).agg(
        F.min("second").alias("second"), *totals
    )


def _with_cancellation_label(
    purchases: DataFrame, cancellations: DataFrame, within_seconds: int
) -> DataFrame:
    """Add ``cancelled``: whether a cancellation follows the purchase by at most ``within_seconds``.

    With time bucketed into periods of that length, only two cancellations matter: the last in the
    purchase's period and the first in the next. This replaces a range join with a lookup join.
    """
    epoch_seconds = F.col("second")
    period = F.floor(epoch_seconds / within_seconds)
    boundary_events = (
        cancellations.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*PURCHASE_KEYS, (period - F.col("ahead")).alias("period"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, epoch_seconds)).alias("last_of_own"),
            F.min(F.when(F.col("ahead") == 1, epoch_seconds)).alias("first_of_next"),
        )
    )
    is_cancelled = (F.col("last_of_own") >= epoch_seconds) | (
        F.col("first_of_next") <= epoch_seconds + within_seconds
    )
    joined = lookup_join(
        purchases.withColumn("period", period),
        boundary_events,
        [*PURCHASE_KEYS, "period"],
        "left",
    )
    return joined.select(
        *purchases.columns, is_cancelled.eqNullSafe(True).alias("cancelled")
    )


def _out_of_fold_rates(purchases: DataFrame, key: str, base_rate: float) -> DataFrame:
    counts = purchases.groupBy(key, "fold").agg(
        F.count_if("is_example").alias("bought"),
        F.count_if(F.col("is_example") & F.col("cancelled")).alias("cancelled"),
    )
    num_purchases, num_cancelled = (
        F.sum(name).over(Window.partitionBy(key)) - F.col(name)
        for name in ("bought", "cancelled")
    )
    rate = (num_cancelled + _PRIOR_PURCHASES * base_rate) / (
        num_purchases + _PRIOR_PURCHASES
    )
    return counts.select(key, "fold", rate.alias(f"{key}_rate"))
