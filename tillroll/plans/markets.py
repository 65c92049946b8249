"""Queries that aggregate sales by time period, market and order."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import cube, kpis, trends
from tillroll.jobs.derived_tables import rebuild_table
from tillroll.plans import inputs, sql
from tillroll.plans.sql import CUSTOMERS, HISTORY, ORDERS, PENCE, REVENUE, UNITS
from tillroll.scratch import new_path


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per order, with its totals and a flag for conflicting lines."""
    return rebuild_table(
        inputs.lines(spark, data_dir), new_path(spark, "tables"), "orders"
    )


ORDER_TABLE_SQL = f"""
WITH {HISTORY}
SELECT invoice_no, min(ts) AS ordered_at, min(customer_id) AS customer_id, min(country) AS country,
  count(*) AS line_count, count(DISTINCT stock_code) AS products, {UNITS} AS quantity,
  {REVENUE} AS revenue, {CUSTOMERS} > 1 OR count(DISTINCT country) > 1 AS is_conflicting
FROM sales GROUP BY invoice_no"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by every combination of month, country and product, including all subtotals."""
    return cube.sales_cube(inputs.sales(spark, data_dir))


SALES_CUBE_SQL = f"""
WITH {HISTORY}
SELECT grouping(year_month, country, stock_code)::INT AS level, year_month, country, stock_code,
  {REVENUE} AS revenue, {UNITS} AS quantity, {ORDERS} AS orders, {CUSTOMERS} AS customers
FROM sales GROUP BY CUBE (year_month, country, stock_code) HAVING count(*) > 0"""


def market_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs per country and month."""
    return kpis.market_month_kpis(inputs.lines(spark, data_dir))


MARKET_MONTH_KPIS_SQL = f"""
WITH {HISTORY}
SELECT country, year_month, count(*) AS raw_lines,
  coalesce(sum(amount) FILTER (is_sale), 0)::DOUBLE AS revenue,
  {ORDERS} FILTER (is_sale) AS orders, {CUSTOMERS} FILTER (is_sale) AS customers,
  {sql.round_half_up_sql("100 * sum(amount) FILTER (is_sale)", "orders")} AS avg_order_value,
  {sql.round_half_up_sql("100 * sum(quantity) FILTER (is_sale)", "orders")} AS items_per_order,
  {sql.round_half_up_sql("10000 * count(*) FILTER (is_cancellation)", "raw_lines")} AS cancellation_pct
FROM lines GROUP BY country, year_month"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with its seven-day moving average and year-to-date total."""
    return trends.daily_revenue_trend(inputs.sales(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""
WITH {HISTORY},
calendar AS (
  SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
  FROM sales),
daily AS (
  SELECT sale_date, {PENCE} AS pence, {ORDERS} AS orders
  FROM calendar LEFT JOIN sales USING (sale_date) GROUP BY sale_date)
SELECT sale_date, pence / 100 AS revenue, orders,
  avg(pence::DOUBLE) OVER (ORDER BY sale_date ROWS 6 PRECEDING) / 100 AS average_7d,
  sum(pence) OVER (PARTITION BY year(sale_date) ORDER BY sale_date) / 100 AS year_to_date
FROM daily"""


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and share per country, with month-over-month and year-over-year ratios."""
    return trends.country_growth(inputs.sales(spark, data_dir))


COUNTRY_GROWTH_SQL = f"""
WITH {HISTORY},
monthly AS (
  SELECT country, year_month, year(ts) * 12 + month(ts) AS n, {PENCE} AS pence
  FROM sales WHERE ts IS NOT NULL GROUP BY ALL)
SELECT m.country, m.year_month, m.pence / 100 AS revenue,
  m.pence / nullif(sum(m.pence) OVER (PARTITION BY m.n), 0) AS month_share,
  m.pence / nullif(a.pence, 0) AS month_ratio, m.pence / nullif(b.pence, 0) AS year_ratio
FROM monthly m
LEFT JOIN monthly a ON a.country IS NOT DISTINCT FROM m.country AND a.n = m.n - 1
LEFT JOIN monthly b ON b.country IS NOT DISTINCT FROM m.country AND b.n = m.n - 12"""


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue for each of the 168 hours of the week."""
    return trends.weekday_hour_heatmap(inputs.sales(spark, data_dir))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {HISTORY},
slots AS (
  SELECT dayname(t) AS day_of_week, hour(t)::INT AS hour
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) week(t)),
placed AS (
  SELECT *, dayname(ts) AS day_of_week, hour(ts)::INT AS hour,
    {ORDERS} OVER (PARTITION BY sale_date, hour(ts)) AS that_day
  FROM sales)
SELECT day_of_week, hour, {REVENUE} AS revenue, {ORDERS} AS orders,
  count(DISTINCT sale_date) AS active_days, coalesce(max(that_day), 0) AS peak_orders
FROM slots LEFT JOIN placed USING (day_of_week, hour) GROUP BY ALL"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into volume, price, and gained and lost products."""
    return trends.revenue_bridge(inputs.sales(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
WITH {HISTORY},
monthly AS (
  SELECT stock_code, date_trunc('month', ts) AS month, (sum(amount) * 100)::HUGEINT AS pence,
    sum(quantity) AS units
  FROM sales WHERE ts IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT month, a.pence AS later, b.pence AS earlier, b.pence * a.units // b.units AS at_old_price
  FROM monthly a
  FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM monthly) b
    USING (stock_code, month))
SELECT strftime(month, '%Y-%m') AS year_month,
  coalesce(sum(earlier), 0) / 100 AS previous_revenue,
  coalesce(sum(at_old_price - earlier), 0) / 100 AS volume_effect,
  coalesce(sum(later - at_old_price), 0) / 100 AS price_effect,
  coalesce(sum(later) FILTER (earlier IS NULL), 0) / 100 AS gained,
  coalesce(-sum(earlier) FILTER (later IS NULL), 0) / 100 AS lost,
  coalesce(sum(later), 0) / 100 AS revenue
FROM compared WHERE month <= (SELECT max(month) FROM monthly) GROUP BY month"""
