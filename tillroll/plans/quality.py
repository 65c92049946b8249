"""Data quality queries that audit the raw data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import quality, repairs
from tillroll.jobs.quarantine import quarantine_export
from tillroll.plans import inputs, sql
from tillroll.schema import LINE_COLUMNS
from tillroll.scratch import new_path
from tillroll.sources.tables import read_table

_PROFILED_TABLES = ("invoice_lines", "feed_lines")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the CSV export into valid and malformed records; return the latter with a rejection reason."""
    export_df = read_table(spark, data_dir, "export_lines")
    return quarantine_export(export_df, new_path(spark, "validated"))


CSV_QUARANTINE_SQL = f"""
WITH {sql.EXPORT}
SELECT line_id, file_name, line_no, raw_text,
  CASE WHEN len(f) < 8 THEN 'too_few_fields'
       WHEN len(f) > 8 THEN 'too_many_fields'
       WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
       WHEN f[5] IS NOT NULL AND {sql.parse_timestamp_sql("invoice_date")} IS NULL THEN 'bad_date'
       WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_price'
       WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer' END AS reason
FROM parsed WHERE reason IS NOT NULL"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and amount removed by each cleaning rule per month."""
    return quality.cleaning_audit(inputs.lines(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH {sql.HISTORY}
SELECT year_month,
  CASE WHEN invoice_no IS NULL THEN 'missing_invoice'
       WHEN is_cancellation THEN 'cancelled'
       WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
       WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
       WHEN stock_code IS NULL THEN 'missing_stock_code'
       ELSE 'valid' END AS outcome,
  count(*) AS line_count, {sql.REVENUE} AS amount
FROM lines GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding and cardinality for each raw column of the history and feed."""
    return quality.column_profile(
        {t: read_table(spark, data_dir, t) for t in _PROFILED_TABLES}
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
  count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
  CASE WHEN typeof(min(v)) = 'VARCHAR' THEN count(*) FILTER (blank) END AS blank_count,
  CASE WHEN typeof(min(v)) = 'VARCHAR'
       THEN count(*) FILTER (NOT blank AND (t LIKE ' %' OR t LIKE '% ')) END AS padded_count,
  CASE WHEN typeof(min(v)) = 'VARCHAR' THEN coalesce(max(length(t)), 0)::INT END AS max_length
FROM (SELECT {column} AS v, {column}::TEXT AS t, replace(t, ' ', '') = '' AS blank FROM {table})"""
    for table in _PROFILED_TABLES
    for column in LINE_COLUMNS
)


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sales and the excess revenue they contribute."""
    return quality.duplicate_sales(inputs.sales(spark, data_dir))


DUPLICATE_SALES_SQL = f"""
WITH {sql.HISTORY}
SELECT {sql.RAW_COLUMNS}, count(*) AS copies, (sum(amount) - min(amount))::DOUBLE AS excess_revenue
FROM sales GROUP BY ALL HAVING count(*) > 1"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed invoices against the stored lines, marking each as new, unchanged or changed."""
    return quality.feed_reconciliation(
        inputs.history(spark, data_dir), inputs.read_feed_table(spark, data_dir)
    )


FEED_RECONCILIATION_SQL = f"""
WITH {sql.UNIQUE_FEED}, {sql.cleaning_ctes("invoice_lines", "old_")},
sent AS (SELECT {sql.RAW_COLUMNS} FROM lines),
kept AS (SELECT {sql.RAW_COLUMNS} FROM old_lines),
counts AS (
  SELECT invoice_no,
    count(*) FILTER (side = 'sent') AS feed_count, count(*) FILTER (side = 'kept') AS stored_count,
    count(*) FILTER (side = 'added') AS added, count(*) FILTER (side = 'removed') AS removed
  FROM (SELECT invoice_no, 'sent' AS side FROM sent UNION ALL
        SELECT invoice_no, 'kept' FROM kept UNION ALL
        SELECT invoice_no, 'added' FROM (FROM sent EXCEPT ALL FROM kept) UNION ALL
        SELECT invoice_no, 'removed' FROM (FROM kept EXCEPT ALL FROM sent))
  GROUP BY invoice_no)
SELECT invoice_no,
  CASE WHEN stored_count = 0 THEN 'new' WHEN added + removed = 0 THEN 'unchanged'
       ELSE 'changed' END AS status,
  feed_count, stored_count, added, removed
FROM counts WHERE feed_count > 0 AND invoice_no <> ''"""


def recovered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales with unparseable dates by recovered month and recovery method."""
    return repairs.recovered_dates(inputs.sales(spark, data_dir))


RECOVERED_DATES_SQL = rf"""
WITH {sql.HISTORY},
rewritten AS (
  SELECT *, min(ts) FILTER (invoice_no <> '') OVER (PARTITION BY invoice_no) AS sibling,
    trim(invoice_date, ' ')
      .regexp_replace('^(.{{10}})T', '\1 ')
      .regexp_replace('^(..)/(..)/(....) (..:..)$', '\3-\2-\1 \4:00')
      .regexp_replace('^(.{{10}})$', '\1 00:00:00') AS standard
  FROM sales),
reread AS (SELECT *, {sql.parse_timestamp_sql("standard")} AS reread FROM rewritten WHERE ts IS NULL)
SELECT strftime(coalesce(reread, sibling), '%Y-%m') AS year_month,
  CASE WHEN reread IS NOT NULL THEN 'other_format' WHEN sibling IS NOT NULL THEN 'same_invoice'
       ELSE 'unknown' END AS method,
  count(*) AS line_count, {sql.REVENUE} AS revenue
FROM reread GROUP BY ALL"""


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country name variants with their canonical spelling and the revenue under each variant."""
    return repairs.country_spellings(inputs.sales(spark, data_dir))


COUNTRY_SPELLINGS_SQL = rf"""
WITH {sql.HISTORY}
SELECT country,
  first(country) OVER (PARTITION BY regexp_extract_all(lower(country), '[^\s\v\x85\pZ]+')
                       ORDER BY count(*) DESC, country) AS usual_spelling,
  count(*) AS line_count, {sql.REVENUE} AS revenue
FROM sales GROUP BY country QUALIFY country <> usual_spelling"""
