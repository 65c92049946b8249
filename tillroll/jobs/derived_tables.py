"""Tables derived from the invoice lines: orders, products, customers and market summaries."""

from pyspark.sql import DataFrame

from tillroll.analytics.customers import customer_profile
from tillroll.analytics.estimates import market_summaries
from tillroll.analytics.orders import order_table
from tillroll.analytics.products import product_catalog
from tillroll.operators.cleaning import valid_sales
from tillroll.sources.tables import replace_table

TABLE_BUILDERS = {
    "orders": lambda lines: order_table(valid_sales(lines)),
    "products": lambda lines: product_catalog(valid_sales(lines)),
    "customers": customer_profile,
    "market_summaries": lambda lines: market_summaries(valid_sales(lines)),
}


def rebuild_table(lines: DataFrame, folder: str, name: str) -> DataFrame:
    """Build a table from enriched lines, overwrite any previous version, and read it back."""
    return replace_table(TABLE_BUILDERS[name](lines), f"{folder}/{name}")
