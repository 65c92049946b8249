"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets
from tillroll.plans import inputs
from tillroll.plans.products import LINKED_GROUPS
from tillroll.plans.sql import HISTORY

_ITEMS = """
items AS (
  SELECT *, count(*) OVER (PARTITION BY stock_code) AS code_orders,
    count(DISTINCT invoice_no) OVER () AS all_orders
  FROM (SELECT DISTINCT invoice_no, stock_code FROM sales))"""
_PAIRS = f"""{_ITEMS},
pairs AS (
  SELECT x.stock_code AS a, y.stock_code AS b, x.code_orders AS with_a, y.code_orders AS with_b,
    x.all_orders, count(*) AS together
  FROM items x JOIN items y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code
  GROUP BY ALL HAVING together >= 5)"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with confidence and lift."""
    return baskets.basket_pairs(inputs.sales(spark, data_dir))


BASKET_PAIRS_SQL = f"""
WITH {HISTORY}, {_PAIRS}
SELECT a AS code_a, b AS code_b, together AS pair_orders, together / with_a AS confidence_ab,
  together / with_b AS confidence_ba, together * all_orders / (with_a * with_b) AS lift
FROM pairs WHERE a < b"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two or more products with at least 0.5% support and at least ten orders."""
    return baskets.frequent_itemsets(inputs.sales(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {HISTORY}, {_ITEMS},
held(invoice_no, stock_codes, orders, all_orders) AS (
  SELECT invoice_no, [stock_code], code_orders, all_orders FROM items
  UNION ALL
  SELECT invoice_no, list_append(stock_codes, stock_code),
    count(*) OVER (PARTITION BY stock_codes, stock_code), held.all_orders
  FROM held JOIN items USING (invoice_no)
  WHERE stock_code > stock_codes[-1] AND orders >= 10 AND orders * 200 >= held.all_orders)
SELECT DISTINCT stock_codes, len(stock_codes)::INT AS item_count, orders,
  orders / all_orders AS support
FROM held WHERE len(stock_codes) > 1 AND orders >= 10 AND orders * 200 >= all_orders"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of strong co-purchase links."""
    return baskets.product_families(inputs.sales(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {HISTORY}, {_PAIRS},
totals AS (SELECT stock_code, sum(amount) AS amount FROM sales GROUP BY ALL),
links AS (SELECT a, b FROM pairs WHERE together * 10 >= with_a + with_b - together),
{LINKED_GROUPS}
SELECT stock_code, first_code AS family_code, codes AS family_size, revenue AS family_revenue
FROM linked_groups"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each product in the co-purchase graph."""
    return baskets.product_centrality(inputs.sales(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who buy nearly the same products and may be duplicate accounts."""
    return baskets.similar_customers(inputs.sales(spark, data_dir))
