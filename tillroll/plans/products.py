"""Product and pricing queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import cancellations, prices, products
from tillroll.jobs.derived_tables import rebuild_table
from tillroll.plans import inputs, sql
from tillroll.plans.sql import HISTORY, PENCE, REVENUE
from tillroll.scratch import new_path

# Each stock code's connected component. Requires bidirectional links(a, b) and totals(stock_code, amount).
LINKED_GROUPS = """
reach(stock_code, other) AS (
  SELECT stock_code, stock_code FROM totals
  UNION
  SELECT stock_code, b FROM reach JOIN links ON other = a),
linked_groups AS (
  SELECT reach.stock_code, min(other) AS first_code, count(*) AS codes,
    sum(amount)::DOUBLE AS revenue
  FROM reach JOIN totals ON other = totals.stock_code GROUP BY ALL)"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the canonical description and median price for each stock code."""
    return rebuild_table(
        inputs.lines(spark, data_dir), new_path(spark, "tables"), "products"
    )


PRODUCT_CATALOG_SQL = f"""
WITH {HISTORY}, {sql.median_prices_cte("sales")},
labels AS (
  SELECT stock_code, first(description ORDER BY n DESC, description) AS label, count(*) AS labels
  FROM (SELECT stock_code, description, count(*) AS n FROM sales WHERE description <> '' GROUP BY ALL)
  GROUP BY stock_code)
SELECT stock_code, label AS description, coalesce(labels, 0) AS label_count,
  median_price::DOUBLE AS median_price, min(sale_date) AS first_sold, max(sale_date) AS last_sold,
  {REVENUE} AS revenue
FROM sales JOIN medians USING (stock_code) LEFT JOIN labels USING (stock_code) GROUP BY ALL"""


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each country."""
    return products.top_products_per_market(inputs.sales(spark, data_dir))


TOP_PRODUCTS_PER_MARKET_SQL = f"""
WITH {HISTORY}
SELECT country,
  {sql.row_number_sql("sum(amount) DESC, stock_code, description NULLS FIRST", "PARTITION BY country")},
  stock_code, description, {REVENUE} AS revenue,
  {PENCE} / nullif(sum({PENCE}) OVER (PARTITION BY country), 0) AS country_share
FROM sales GROUP BY country, stock_code, description QUALIFY position <= 10"""


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.product_abc(inputs.sales(spark, data_dir))


PRODUCT_ABC_SQL = f"""
WITH {HISTORY},
ranked AS (
  SELECT *, row_number() OVER best_first AS position, sum(amount) OVER best_first AS so_far,
    sum(amount) OVER () AS whole
  FROM (SELECT stock_code, sum(amount) AS amount FROM sales GROUP BY ALL)
  WINDOW best_first AS (ORDER BY amount DESC, stock_code))
SELECT stock_code, amount::DOUBLE AS revenue, position,
  (so_far * 100)::BIGINT / nullif(whole * 100, 0)::BIGINT AS cumulative_share,
  CASE WHEN so_far - amount < whole * 0.8 THEN 'A' WHEN so_far - amount < whole * 0.95 THEN 'B'
       ELSE 'C' END AS abc_class
FROM ranked"""


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve products reissued under new stock codes and descriptions to a canonical code."""
    return products.product_identity(inputs.sales(spark, data_dir))


PRODUCT_IDENTITY_SQL = f"""
WITH RECURSIVE {HISTORY},
totals AS (SELECT stock_code, sum(amount) AS amount FROM sales WHERE stock_code <> '' GROUP BY ALL),
labels AS (
  SELECT DISTINCT stock_code, description FROM sales WHERE stock_code <> '' AND description <> ''),
links AS (SELECT x.stock_code AS a, y.stock_code AS b FROM labels x JOIN labels y USING (description)),
{LINKED_GROUPS}
SELECT stock_code, first_code AS product_code, codes AS code_count, revenue AS product_revenue
FROM linked_groups"""


def net_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's net revenue (gross sales minus returns) and return rate."""
    return cancellations.net_product_revenue(inputs.lines(spark, data_dir))


NET_PRODUCT_REVENUE_SQL = f"""
WITH {HISTORY},
totals AS (
  SELECT stock_code,
    coalesce(sum(amount) FILTER (is_sale), 0) AS gross,
    coalesce(sum(abs(amount)) FILTER (NOT is_sale), 0) AS returned,
    coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (NOT is_sale), 0)::BIGINT AS units_returned
  FROM lines
  WHERE is_sale OR (is_cancellation AND quantity < 0 AND unit_price > 0 AND stock_code IS NOT NULL)
  GROUP BY stock_code)
SELECT stock_code, gross::DOUBLE AS gross_revenue, returned::DOUBLE AS returned_amount,
  (gross - returned)::DOUBLE AS net_revenue, units_sold, units_returned,
  units_returned / nullif(units_sold, 0) AS return_rate
FROM totals"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price validity periods from its sales."""
    return prices.price_history(inputs.sales(spark, data_dir))


PRICE_HISTORY_SQL = f"""
WITH {HISTORY},
daily AS (
  SELECT stock_code, sale_date, unit_price FROM sales WHERE ts IS NOT NULL
  GROUP BY stock_code, sale_date, unit_price
  QUALIFY row_number() OVER (PARTITION BY stock_code, sale_date
                             ORDER BY count(*) DESC, unit_price DESC) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_date)
    - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sale_date) AS run
  FROM daily)
SELECT stock_code, min(sale_date) AS valid_from,
  lead(min(sale_date)) OVER (PARTITION BY stock_code ORDER BY min(sale_date)) AS valid_to,
  unit_price, count(*) AS sale_days
FROM runs GROUP BY stock_code, unit_price, run"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above five times, or below one fifth of, the product's median price."""
    return prices.price_outliers(inputs.sales(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {HISTORY}, {sql.median_prices_cte("sales")}
SELECT invoice_no, stock_code, quantity, unit_price, median_price::DOUBLE AS median_price,
  amount::DOUBLE AS total_price
FROM sales JOIN medians m USING (stock_code)
WHERE unit_price::DECIMAL(24, 8) > 5 * m.median_price
   OR 5 * unit_price::DECIMAL(24, 8) < m.median_price"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's weekly demand."""
    return prices.price_elasticity(inputs.sales(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH {HISTORY},
weekly AS (
  SELECT stock_code, ln(sum(quantity * unit_price) / sum(quantity)) AS x, ln(sum(quantity)) AS y
  FROM sales WHERE ts IS NOT NULL GROUP BY stock_code, date_trunc('week', ts))
SELECT stock_code, count(*) AS weeks, regr_slope(y, x) AS elasticity,
  regr_intercept(y, x) AS intercept
FROM weekly GROUP BY stock_code HAVING weeks >= 10 AND var_pop(x) > 0.0001"""
