"""Ingestion queries that convert, land and merge raw lines, then return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import landing, workbook
from tillroll.jobs.drop_folder import DropFolderArchive
from tillroll.jobs.feed_merge import InvoiceStore
from tillroll.jobs.monthly_refresh import MonthlySales
from tillroll.plans import inputs, sql
from tillroll.scratch import new_path
from tillroll.sources import invoice_csv
from tillroll.sources.tables import read_table, table_path

_EMPTY_TEXT_AS_NULL = """nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
  nullif(description, '') AS description, nullif(country, '') AS country"""


def workbook_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the decoded workbook to a CSV dataset with headers and read it back."""
    path = f"{new_path(spark, 'export')}/invoices.csv"
    workbook.convert_workbook(read_table(spark, data_dir, "workbook_rows"), path)
    return invoice_csv.read_files(spark, path).drop("file_name")


WORKBOOK_TO_CSV_SQL = f"""
SELECT * EXCLUDE (row_id) REPLACE ({_EMPTY_TEXT_AS_NULL},
  strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date,
  CASE WHEN customer_id = floor(customer_id) THEN try_cast(customer_id AS BIGINT) END AS customer_id)
FROM workbook_rows"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored history in the batch job's CSV format and read it back."""
    path = f"{new_path(spark, 'export')}/invoices.csv"
    workbook.export_csv(inputs.history(spark, data_dir), path)
    return invoice_csv.read_files(spark, path).drop("file_name")


CSV_EXPORT_SQL = f"""
SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}, nullif(invoice_date, '') AS invoice_date)
FROM invoice_lines"""


def land_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV export on shared storage and return per-file control totals for the landed copy."""
    source_path = table_path(data_dir, "export_lines")
    landed_df = landing.land_dataset(
        spark, source_path, new_path(spark, "landed"), "text-table"
    )
    return landing.control_totals(landed_df)


LAND_DATASET_SQL = f"""
WITH {sql.EXPORT}
SELECT file_name, count(*) AS records,
  8 * count(*) - count(invoice_no) - count(stock_code) - count(description) - count(quantity)
    - count(invoice_date) - count(unit_price) - count(customer_id) - count(country) AS null_fields,
  sum(strlen(concat(invoice_no, stock_code, description, invoice_date, country)))::BIGINT
    AS text_bytes,
  {sql.UNITS} AS quantity
FROM parsed GROUP BY file_name"""


def drop_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder into one compacted table and return the log of each file's load status."""
    archive = DropFolderArchive(spark, new_path(spark, "drops"))
    archive.load(read_table(spark, data_dir, "drop_files"))
    return archive.log()


DROP_FOLDER_LOAD_SQL = r"""
WITH files AS (
  SELECT *, starts_with(file_name, '_') AS unfinished,
    first(file_id) OVER (PARTITION BY csv_text, unfinished ORDER BY dropped_at, file_id) AS original
  FROM drop_files)
SELECT file_id, file_name,
  CASE WHEN unfinished THEN 'unfinished' WHEN original = file_id THEN 'loaded'
       ELSE 'duplicate' END AS status,
  CASE WHEN status = 'duplicate' THEN original END AS duplicate_of,
  CASE WHEN status = 'loaded'
       THEN len([x FOR x IN string_split_regex(csv_text, '\r?\n')[2:] IF x <> ''])
       ELSE 0 END AS records
FROM files"""


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a stored copy of the history and return the merged table."""
    store = InvoiceStore(spark, new_path(spark, "invoices"))
    store.initialise(inputs.history(spark, data_dir))
    store.merge(inputs.read_feed_table(spark, data_dir))
    return store.lines()


FEED_UPSERT_SQL = f"""
SELECT {sql.RAW_COLUMNS}, 'feed' AS origin FROM (SELECT DISTINCT * FROM feed_lines)
UNION ALL
SELECT *, 'history' FROM invoice_lines old
WHERE NOT EXISTS (FROM feed_lines
                  WHERE nullif(trim(invoice_no, ' '), '') = trim(old.invoice_no, ' '))"""


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored monthly report with each load and return the final report."""
    store = MonthlySales(spark, new_path(spark, "monthly"))
    store.load_history(inputs.history(spark, data_dir))
    store.load_feed(inputs.read_feed_table(spark, data_dir))
    return store.report()


MONTHLY_REPORT_REFRESH_SQL = f"""
WITH {sql.HISTORY_AND_FEED}
SELECT year_month, {sql.REVENUE} AS revenue, {sql.ORDERS} AS orders, {sql.UNITS} AS quantity
FROM sales GROUP BY year_month"""
