"""Single-pass pre-aggregation of invoice lines, shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators.cleaning import add_calendar_columns, mask_non_sales

# Per-line measures that can be summed over any grouping.
ADDITIVE_MEASURES = ("raw_lines", "valid_lines", "cancelled_lines", "pence", "quantity")

_ORDER_KEYS = ("invoice_no", "customer_id", "country", "invoice_timestamp")
_PRODUCT_KEYS = ("stock_code", "description")


def with_additive_measures(lines: DataFrame, *keys: str) -> DataFrame:
    """Add count columns to enriched lines, setting ``keys`` and amounts to null for non-sales."""
    return mask_non_sales(lines, *keys, "pence", "quantity").withColumns(
        {
            "raw_lines": F.lit(1),
            "valid_lines": F.col("quantity").isNotNull().cast("int"),
            "cancelled_lines": F.col("is_cancellation").cast("int"),
        }
    )


def roll_up(
    lines: DataFrame,
    order_keys: Sequence[str] = _ORDER_KEYS,
    product_keys: Sequence[str] = _PRODUCT_KEYS,
) -> DataFrame:
    """Sum the measures of enriched lines by order and by product; ``by_product`` flags product rows."""
    keys = [*order_keys, *product_keys]
    by_product = (F.grouping("invoice_no") == 1).alias("by_product")
    return (
        with_additive_measures(lines, *keys)
        .groupingSets([order_keys, product_keys], *keys)
        .agg(by_product, *measures.totals(*ADDITIVE_MEASURES))
    )


def order_sales(rollup: DataFrame) -> DataFrame:
    """Return order-level aggregates, usable as the sales input to time, customer or country reports."""
    return add_calendar_columns(
        rollup.filter(~F.col("by_product") & (F.col("valid_lines") > 0))
    )


def product_sales(rollup: DataFrame) -> DataFrame:
    """Return product-level aggregates, usable as the sales input to product reports."""
    return rollup.filter(F.col("by_product") & (F.col("valid_lines") > 0))
