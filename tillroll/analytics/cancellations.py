"""Returns analysis and matching of cancellations to their original sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds
from tillroll.operators.asof import asof_join
from tillroll.operators.cleaning import (
    filter_cancellations,
    filter_known_customers,
    is_sale,
    valid_sales,
)
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize

PURCHASE_KEYS = ["customer_id", "stock_code"]


def is_return() -> Column:
    """Return true for cancellations with a negative quantity, a positive price and a stock code."""
    return (
        F.col("is_cancellation")
        & (F.col("quantity") < 0)
        & (F.col("unit_price") > 0)
        & F.col("stock_code").isNotNull()
    )


def net_product_revenue(lines: DataFrame) -> DataFrame:
    """Compute revenue net of returns and the unit return rate for each product."""

    def sum_sales(col_name: str) -> Column:
        return measures.total(F.when(~F.col("is_cancellation"), F.col(col_name)))

    def sum_returns(col_name: str) -> Column:
        return -measures.total(F.when(F.col("is_cancellation"), F.col(col_name)))

    return (
        lines.filter(is_sale() | is_return())
        .groupBy("stock_code")
        .agg(
            pence_to_pounds(sum_sales("pence")).alias("gross_revenue"),
            pence_to_pounds(sum_returns("pence")).alias("returned_amount"),
            measures.revenue("net_revenue"),
            sum_sales("quantity").alias("units_sold"),
            sum_returns("quantity").alias("units_returned"),
            F.try_divide(sum_returns("quantity"), sum_sales("quantity")).alias(
                "return_rate"
            ),
        )
    )


def excess_returns(lines: DataFrame) -> DataFrame:
    """Find customer-product pairs whose cumulative returns exceed purchases at the end of any day.

    ``excess_units`` is the largest such excess. Missing timestamps are resolved in the customer's
    favour: undated sales are ordered first and undated returns are ignored.
    """
    transactions = filter_known_customers(lines).filter(
        is_sale() | (is_return() & F.col("day").isNotNull())
    )
    daily_units = transactions.groupBy(*PURCHASE_KEYS, "day").agg(measures.units())
    balance = F.sum("quantity").over(Window.partitionBy(*PURCHASE_KEYS).orderBy("day"))
    return (
        daily_units.withColumn("balance", balance)
        .filter(F.col("balance") < 0)
        .groupBy(*PURCHASE_KEYS)
        .agg(
            F.min("day").alias("first_excess_on"),
            (-F.min("balance")).alias("excess_units"),
        )
    )


def cancellation_matching(lines: DataFrame) -> DataFrame:
    """Match each cancellation line to the customer's latest prior purchase of the product, if any."""
    detail_cols = ["invoice_no", "stock_code", "customer_id", "quantity"]
    lines = with_epoch_seconds(lines)
    cancellations = materialize(
        filter_cancellations(lines).select(*detail_cols, "invoice_timestamp", "second")
    )
    matched = with_matched_sale(cancellations, valid_sales(lines), "invoice_no")
    sold_at = F.timestamp_seconds("match.second")
    return matched.select(
        *detail_cols,
        F.col("invoice_timestamp").alias("cancelled_at"),
        F.col("match.invoice_no").alias("sale_invoice_no"),
        sold_at.alias("sold_at"),
        F.datediff("invoice_timestamp", sold_at).alias("days_after"),
    )


def with_epoch_seconds(lines: DataFrame) -> DataFrame:
    """Add ``second``, the invoice timestamp in epoch seconds, for use in the as-of join."""
    return lines.withColumn("second", F.unix_seconds("invoice_timestamp"))


def with_matched_sale(
    cancellations: DataFrame, sales: DataFrame, sale_id_col: str
) -> DataFrame:
    """Add ``match``, the ``second`` and ID of the latest sale at or before each cancellation."""
    # Few purchases are ever cancelled, so a semi join first shrinks the input to the as-of join.
    cancelled_keys = cancellations.select(*PURCHASE_KEYS).distinct()
    candidates = lookup_join(sales, cancelled_keys, PURCHASE_KEYS, "semi")
    return asof_join(cancellations, candidates, PURCHASE_KEYS, "second", sale_id_col)
