"""Queries that build the consolidated ledger, its revenue journal and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import ledger
from tillroll.jobs.star_schema import load_star_schema
from tillroll.plans import inputs, sql
from tillroll.plans.loading import WORKBOOK_TO_CSV_SQL
from tillroll.plans.sql import RAW_COLUMNS
from tillroll.scratch import new_path


def ledger_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all five sources into one ledger; count retained and superseded lines by source and month."""
    return ledger.consolidate(
        inputs.read_all_sources(spark, data_dir), new_path(spark, "ledger")
    )


_CSV_RECORDS = r"""(
  FROM (SELECT 3 AS rank, unnest(string_split_regex(csv_text, '\r?\n')[2:]) AS raw_text
        FROM (SELECT DISTINCT csv_text FROM drop_files WHERE NOT starts_with(file_name, '_'))
        UNION ALL SELECT 4, raw_text FROM export_lines WHERE line_no > 1)
  WHERE raw_text <> '')"""
LEDGER_CONSOLIDATION_SQL = f"""
WITH {sql.parsed_records_cte(_CSV_RECORDS)},
everything AS (
  SELECT 1 AS rank, {RAW_COLUMNS} FROM (SELECT DISTINCT * FROM feed_lines) UNION ALL
  SELECT 2, {RAW_COLUMNS} FROM invoice_lines UNION ALL
  SELECT rank, {RAW_COLUMNS} FROM parsed UNION ALL
  SELECT 5, {RAW_COLUMNS} FROM ({WORKBOOK_TO_CSV_SQL})),
{sql.cleaning_ctes("everything")},
judged AS (
  SELECT *, coalesce(invoice_no, '') = '' OR rank = min(rank) OVER (PARTITION BY invoice_no) AS is_kept
  FROM lines)
SELECT ['feed', 'history', 'drop', 'export', 'workbook'][rank] AS source, year_month,
  count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS superseded,
  coalesce(sum(amount) FILTER (is_kept AND is_sale), 0)::DOUBLE AS revenue
FROM judged GROUP BY rank, year_month"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily journal of changes to monthly revenue from new, late and corrected invoices."""
    history_df = inputs.history(spark, data_dir)
    feed_df = inputs.read_feed_table(spark, data_dir)
    return ledger.write_restatement_journal(
        history_df, feed_df, new_path(spark, "journal")
    )


REVENUE_RESTATEMENT_SQL = f"""
WITH {sql.HISTORY}, {sql.cleaning_ctes("(SELECT DISTINCT * FROM feed_lines)", "sent_")},
stays AS (
  SELECT year_month, amount, NULL::DATE AS enters,
    (SELECT min(sent_at)::DATE FROM sent_lines WHERE invoice_no = nullif(old.invoice_no, '')) AS leaves
  FROM sales old
  UNION ALL SELECT year_month, amount, sent_at::DATE, NULL FROM sent_sales),
days AS (SELECT DISTINCT coalesce(enters, leaves) AS d, year_month AS m FROM stays WHERE d IS NOT NULL)
SELECT d AS sent_date, m AS year_month,
  coalesce(sum(amount) FILTER (coalesce(enters < d, leaves >= d, true)), 0)::DOUBLE AS revenue_before,
  coalesce(sum(amount) FILTER (enters = d), 0)::DOUBLE AS added,
  coalesce(sum(amount) FILTER (leaves = d), 0)::DOUBLE AS reversed,
  coalesce(sum(amount) FILTER (coalesce(enters <= d, leaves > d, true)), 0)::DOUBLE AS revenue_after
FROM days JOIN stays ON m IS NOT DISTINCT FROM stays.year_month GROUP BY d, m"""


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table and its product and customer dimensions, and return the joined result."""
    return load_star_schema(inputs.sales(spark, data_dir), new_path(spark, "star"))


STAR_WITHOUT_KEYS_SQL = f"""
WITH {sql.HISTORY},
labels AS (
  SELECT stock_code, description AS label FROM sales WHERE description <> '' GROUP BY stock_code, description
  QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1),
daily AS (
  SELECT customer_id, sale_date, country FROM sales WHERE country <> '' AND sale_date IS NOT NULL
  GROUP BY customer_id, sale_date, country
  QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY count(*) DESC, country) = 1),
changes AS (
  FROM daily
  QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY sale_date)),
versions AS (
  SELECT customer_id, country, sale_date AS valid_from,
    lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS valid_to
  FROM changes)
SELECT invoice_no, sale_date, stock_code, label AS description, sales.customer_id, v.country, valid_from,
  valid_to, quantity, amount::DOUBLE AS total_price
FROM sales LEFT JOIN labels USING (stock_code)
LEFT JOIN versions v ON sales.customer_id = v.customer_id
  AND sale_date >= valid_from AND sale_date < coalesce(valid_to, 'infinity')"""
