"""Queries for the headline KPIs and standard reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import kpis, reports
from tillroll.plans import inputs, sql
from tillroll.plans.sql import (
    CUSTOMERS,
    HISTORY,
    ORDERS,
    REVENUE,
    UNITS,
    row_number_sql,
)

KPIS_OF_LINES = f"""
SELECT * EXCLUDE (pence, cancelled),
  {sql.round_half_up_sql("pence", "orders")} AS avg_order_value,
  {sql.round_half_up_sql("quantity * 100", "orders")} AS items_per_order,
  {sql.round_half_up_sql("cancelled * 10000", "raw_lines")} AS cancellation_pct
FROM (SELECT (SELECT count(*) FROM lines) AS raw_lines, count(*) AS valid_lines,
        {REVENUE} AS revenue, {ORDERS} AS orders, {CUSTOMERS} AS customers,
        count(DISTINCT stock_code) AS products, {UNITS} AS quantity,
        count(DISTINCT country) AS countries, sum(amount) * 100 AS pence,
        (SELECT count(*) FROM lines WHERE is_cancellation) AS cancelled
      FROM sales)"""

# One CTE per standard report. Requires a relation named sales.
REPORTS_OF_SALES = f"""
monthly_revenue AS (
  SELECT {row_number_sql("year_month NULLS FIRST")}, year_month,
    {REVENUE} AS revenue, {ORDERS} AS orders, {UNITS} AS quantity
  FROM sales GROUP BY year_month),
weekday_revenue AS (
  SELECT {row_number_sql("isodow(ts) NULLS FIRST")}, dayname(ts) AS day_of_week, {REVENUE} AS revenue
  FROM sales GROUP BY isodow(ts), dayname(ts)),
hourly_revenue AS (
  SELECT {row_number_sql("hour(ts) NULLS FIRST")}, hour(ts)::INT AS hour, {REVENUE} AS revenue
  FROM sales GROUP BY hour(ts)),
top_products_revenue AS (
  SELECT {row_number_sql("sum(amount) DESC, stock_code, description NULLS FIRST")},
    stock_code, description, {REVENUE} AS revenue
  FROM sales GROUP BY stock_code, description QUALIFY position <= 10),
top_products_quantity AS (
  SELECT {row_number_sql("sum(quantity) DESC, stock_code, description NULLS FIRST")},
    stock_code, description, {UNITS} AS quantity_sold
  FROM sales GROUP BY stock_code, description QUALIFY position <= 10),
top_customers AS (
  SELECT {row_number_sql("sum(amount) DESC, customer_id")}, customer_id,
    {REVENUE} AS revenue, {ORDERS} AS orders, {UNITS} AS quantity
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY position <= 10),
customer_rfm AS (
  SELECT {row_number_sql("sum(amount) DESC, customer_id")}, customer_id,
    ((SELECT max(sale_date) FROM sales) - max(sale_date))::INT AS recency_days,
    {ORDERS} AS frequency, {REVENUE} AS monetary
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY position <= 10),
country_revenue AS (
  SELECT {row_number_sql("sum(amount) DESC, country NULLS FIRST")}, country,
    {REVENUE} AS revenue, {ORDERS} AS orders, {CUSTOMERS} AS customers
  FROM sales GROUP BY country QUALIFY position <= 10),
export_markets AS (
  SELECT {row_number_sql("country_revenue.position")}, * EXCLUDE (position)
  FROM country_revenue WHERE country IS DISTINCT FROM 'United Kingdom')"""

_REPORT = f"WITH {HISTORY}, {REPORTS_OF_SALES} SELECT * FROM"


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven global KPIs as a single row."""
    return kpis.kpi_summary(inputs.lines(spark, data_dir))


KPI_SUMMARY_SQL = f"WITH {HISTORY} {KPIS_OF_LINES}"


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units per month in chronological order."""
    return reports.monthly_revenue(inputs.sales(spark, data_dir))


MONTHLY_REVENUE_SQL = f"{_REPORT} monthly_revenue"


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day of the week, ordered Monday to Sunday."""
    return reports.weekday_revenue(inputs.sales(spark, data_dir))


WEEKDAY_REVENUE_SQL = f"{_REPORT} weekday_revenue"


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per hour of the day."""
    return reports.hourly_revenue(inputs.sales(spark, data_dir))


HOURLY_REVENUE_SQL = f"{_REPORT} hourly_revenue"


def top_products_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products_revenue(inputs.sales(spark, data_dir))


TOP_PRODUCTS_REVENUE_SQL = f"{_REPORT} top_products_revenue"


def top_products_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return reports.top_products_quantity(inputs.sales(spark, data_dir))


TOP_PRODUCTS_QUANTITY_SQL = f"{_REPORT} top_products_quantity"


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue, excluding null customer IDs."""
    return reports.top_customers(inputs.sales(spark, data_dir))


TOP_CUSTOMERS_SQL = f"{_REPORT} top_customers"


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value for the top ten customers by revenue."""
    return reports.customer_rfm(inputs.sales(spark, data_dir))


CUSTOMER_RFM_SQL = f"{_REPORT} customer_rfm"


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue, with order and customer counts."""
    return reports.country_revenue(inputs.sales(spark, data_dir))


COUNTRY_REVENUE_SQL = f"{_REPORT} country_revenue"


def export_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the home market out of the top ten countries by revenue."""
    return reports.export_markets(country_revenue(spark, data_dir))


EXPORT_MARKETS_SQL = f"{_REPORT} export_markets"
