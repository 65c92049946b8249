"""Queries that run a streaming job over the entire feed and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import sql
from tillroll.plans.customers import SESSIONS_OF_SALES
from tillroll.plans.inputs import read_feed_stream, lines, create_temp_target
from tillroll.plans.sql import DELIVERIES, ORDERS, REVENUE, UNIQUE_FEED, UNITS
from tillroll.streaming import (
    cancellations,
    customer_value,
    ingest,
    products,
    sessions,
    totals,
)
from tillroll.streaming.runner import StreamJob


def _run_stream(
    start_job: Callable[..., StreamJob],
    spark: SparkSession,
    data_dir: str,
    *history: DataFrame,
) -> DataFrame:
    return start_job(
        read_feed_stream(spark, data_dir), *history, create_temp_target(spark, data_dir)
    ).wait()


def stream_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch cleaning rules to the feed and append valid sales to a table."""
    return _run_stream(ingest.start_valid_sales, spark, data_dir)


STREAM_VALID_SALES_SQL = (
    f"WITH {DELIVERIES} SELECT line_id, {sql.CLEAN_COLUMNS} FROM sales"
)


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of revenue, units and lines per country."""
    return _run_stream(totals.start_country_totals, spark, data_dir)


STREAM_COUNTRY_TOTALS_SQL = f"""
WITH {DELIVERIES}
SELECT country, {REVENUE} AS revenue, {UNITS} AS quantity, count(*) AS line_count
FROM sales GROUP BY country"""


def stream_approx_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order counts per country from the streaming country ranking."""
    return _run_stream(totals.start_country_ranking, spark, data_dir).select(
        "country", "orders"
    )


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the headline KPIs as feed records arrive."""
    return _run_stream(totals.start_kpis, spark, data_dir)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming revenue by hour and country, dropping sales sent more than 24 hours late."""
    return _run_stream(totals.start_hourly_revenue, spark, data_dir)


STREAM_HOURLY_REVENUE_SQL = f"""
WITH {DELIVERIES}
SELECT date_trunc('hour', ts) AS window_start, country, {REVENUE} AS revenue, {UNITS} AS quantity,
  count(*) AS line_count
FROM sales WHERE sent_at <= ts + INTERVAL 24 HOURS GROUP BY ALL"""


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed lines and aggregate them by order, including orders split across batches."""
    return _run_stream(totals.start_order_totals, spark, data_dir)


STREAM_ORDER_TOTALS_SQL = f"""
WITH {UNIQUE_FEED}
SELECT invoice_no, min(ts) AS ordered_at, count(*) AS line_count, {UNITS} AS quantity,
  {REVENUE} AS revenue
FROM sales GROUP BY invoice_no"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, rejected lines, unparseable dates and delay for each feed batch."""
    return _run_stream(totals.start_feed_health, spark, data_dir)


STREAM_FEED_HEALTH_SQL = f"""
WITH {DELIVERIES}
SELECT file_no, count(*) AS deliveries, count(DISTINCT line_id) AS line_count,
  count(DISTINCT line_id) FILTER (NOT is_sale) AS rejected,
  count(DISTINCT line_id) FILTER (ts IS NULL) AS untimed,
  count(DISTINCT line_id) FILTER (sent_at > ts + INTERVAL 24 HOURS) AS late,
  floor(max(epoch_us(sent_at) - epoch_us(ts)) / 1e6)::BIGINT AS max_delay_seconds
FROM lines GROUP BY file_no"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in each seven-day sliding window."""
    return _run_stream(products.start_trending_products, spark, data_dir)


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {UNIQUE_FEED},
windowed AS (SELECT *, sale_date - unnest(range(7))::INT AS window_start FROM sales)
SELECT window_start, {sql.row_number_sql("sum(quantity) DESC, stock_code", "PARTITION BY window_start")},
  stock_code, {UNITS} AS quantity, {REVENUE} AS revenue
FROM windowed WHERE ts IS NOT NULL GROUP BY window_start, stock_code QUALIFY position <= 10"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for streaming sales with unknown products or outlier prices."""
    return _run_stream(
        products.start_price_alerts, spark, data_dir, lines(spark, data_dir)
    )


STREAM_PRICE_ALERTS_SQL = f"""
WITH {UNIQUE_FEED}, {sql.cleaning_ctes("invoice_lines", "old_")}, {sql.median_prices_cte("old_sales")}
SELECT line_id, invoice_no, stock_code, unit_price, median_price::DOUBLE AS median_price,
  CASE WHEN m.median_price IS NULL THEN 'unknown_product'
       WHEN unit_price::DECIMAL(24, 8) > 5 * m.median_price THEN 'too_high'
       WHEN 5 * unit_price::DECIMAL(24, 8) < m.median_price THEN 'too_low' END AS alert
FROM sales LEFT JOIN medians m USING (stock_code) WHERE alert IS NOT NULL"""


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last purchase, frequency and monetary value from the history and feed."""
    return _run_stream(
        customer_value.start_customer_rfm, spark, data_dir, lines(spark, data_dir)
    )


STREAM_CUSTOMER_RFM_SQL = f"""
WITH {sql.HISTORY_AND_FEED}
SELECT customer_id, max(ts) AS last_purchase, {ORDERS} AS frequency, {REVENUE} AS monetary
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's sales into sessions, splitting on gaps longer than 30 minutes."""
    return _run_stream(sessions.start_order_sessions, spark, data_dir)


STREAM_ORDER_SESSIONS_SQL = f"WITH {UNIQUE_FEED}, {SESSIONS_OF_SALES}"


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed cancellations that match a sale in the preceding seven days."""
    return _run_stream(cancellations.start_quick_cancellations, spark, data_dir)


STREAM_QUICK_CANCELLATIONS_SQL = f"""
WITH {UNIQUE_FEED}
SELECT c.line_id, customer_id, stock_code, s.line_id AS sale_line_id,
  date_diff('second', s.ts, c.ts) AS seconds_after
FROM lines c JOIN sales s USING (customer_id, stock_code)
WHERE c.is_cancellation AND c.ts BETWEEN s.ts AND s.ts + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY s.ts DESC, s.line_id DESC) = 1"""
