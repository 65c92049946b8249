"""Customer and cancellation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import cancellations, customers, sessions
from tillroll.jobs.derived_tables import rebuild_table
from tillroll.plans import inputs
from tillroll.plans.sql import CUSTOMERS, HISTORY, ORDERS, REVENUE
from tillroll.scratch import new_path


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's latest country, purchase history, top product and cancellations."""
    return rebuild_table(
        inputs.lines(spark, data_dir), new_path(spark, "tables"), "customers"
    )


CUSTOMER_PROFILE_SQL = f"""
WITH {HISTORY}
SELECT customer_id,
  first(country ORDER BY ts DESC NULLS LAST, country) FILTER (country IS NOT NULL) AS country,
  min(ts) AS first_purchase, max(ts) AS last_purchase, {ORDERS} AS orders, {REVENUE} AS revenue,
  first(stock_code ORDER BY spent DESC, stock_code) AS favourite_code,
  (SELECT count(*) FROM lines WHERE is_cancellation AND customer_id = s.customer_id)
    AS cancelled_lines
FROM (SELECT *, sum(amount) OVER (PARTITION BY customer_id, stock_code) AS spent FROM sales) s
WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(inputs.sales(spark, data_dir))


RFM_SCORES_SQL = f"""
WITH {HISTORY},
measured AS (
  SELECT customer_id, ((SELECT max(sale_date) FROM sales) - max(sale_date))::INT AS recency_days,
    {ORDERS} AS frequency, {REVENUE} AS monetary
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(ts) > 0),
scored AS (
  SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
  FROM measured)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue by month for each monthly acquisition cohort."""
    return customers.cohort_retention(inputs.sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {HISTORY},
dated AS (
  SELECT *, min(ts) OVER (PARTITION BY customer_id) AS first_ts
  FROM sales WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
cohorts AS (
  SELECT *, strftime(first_ts, '%Y-%m') AS cohort_month,
    date_diff('month', first_ts, ts)::INT AS month_offset,
    {CUSTOMERS} OVER (PARTITION BY cohort_month) AS cohort_size
  FROM dated)
SELECT cohort_month, month_offset, {CUSTOMERS} AS active_customers, cohort_size,
  active_customers / cohort_size AS retention, {REVENUE} AS revenue
FROM cohorts GROUP BY cohort_month, month_offset, cohort_size"""


def new_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by new, retained, returning and anonymous customers."""
    return customers.new_returning_revenue(inputs.sales(spark, data_dir))


NEW_RETURNING_REVENUE_SQL = f"""
WITH {HISTORY},
dated AS (SELECT *, year(ts) * 12 + month(ts) AS n FROM sales WHERE ts IS NOT NULL),
typed AS (
  SELECT *,
    CASE WHEN customer_id IS NULL THEN 'anonymous'
         WHEN n = min(n) OVER (PARTITION BY customer_id) THEN 'new'
         WHEN EXISTS (FROM dated WHERE customer_id = d.customer_id AND n = d.n - 1) THEN 'retained'
         ELSE 'returning' END AS buyer_type
  FROM dated d)
SELECT year_month, buyer_type, {REVENUE} AS revenue, {ORDERS} AS orders, {CUSTOMERS} AS customers
FROM typed GROUP BY ALL"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat customers' purchase intervals, flagging those inactive beyond their longest gap."""
    return customers.repurchase_intervals(inputs.sales(spark, data_dir))


REPURCHASE_INTERVALS_SQL = f"""
WITH {HISTORY},
gaps AS (
  SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
  FROM (SELECT DISTINCT customer_id, sale_date FROM sales WHERE ts IS NOT NULL))
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap, max(gap)::INT AS max_gap,
  ((SELECT max(sale_date) FROM sales) - max(sale_date))::INT AS silent_days,
  (SELECT max(sale_date) FROM sales) - max(sale_date) > max(gap) AS is_overdue
FROM gaps WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2"""


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses, if any."""
    return cancellations.cancellation_matching(inputs.lines(spark, data_dir))


CANCELLATION_MATCHING_SQL = f"""
WITH {HISTORY},
cancelled AS (SELECT *, row_number() OVER () AS id FROM lines WHERE is_cancellation)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.quantity, c.ts AS cancelled_at,
  s.invoice_no AS sale_invoice_no, s.ts AS sold_at, (c.sale_date - s.sale_date)::INT AS days_after
FROM cancelled c
LEFT JOIN sales s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.ts <= c.ts
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY s.ts DESC, s.invoice_no DESC) = 1"""


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who returned more units of a product than they had bought up to that date."""
    return cancellations.excess_returns(inputs.lines(spark, data_dir))


EXCESS_RETURNS_SQL = f"""
WITH {HISTORY},
balances AS (
  SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code
                                ORDER BY sale_date NULLS FIRST) AS balance
  FROM lines
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
    AND (is_sale OR (is_cancellation AND quantity < 0 AND unit_price > 0 AND ts IS NOT NULL)))
SELECT customer_id, stock_code, min(sale_date) AS first_excess_on,
  (-min(balance))::BIGINT AS excess_units
FROM balances WHERE balance < 0 GROUP BY ALL"""


def order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize historical orders to show how many could have shipped together."""
    return sessions.order_sessions(inputs.sales(spark, data_dir))


SESSIONS_OF_SALES = f"""
paused AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 30 MINUTES AS opens
  FROM sales WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY ts) AS n FROM paused)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, {ORDERS} AS orders,
  {REVENUE} AS revenue
FROM numbered GROUP BY customer_id, n"""
ORDER_SESSIONS_SQL = f"WITH {HISTORY}, {SESSIONS_OF_SALES}"
