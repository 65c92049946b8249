"""Queries that parse, enrich and filter invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.plans import inputs, sql
from tillroll.schema import LINE_COLUMNS
from tillroll.sources import invoice_csv
from tillroll.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the CSV export, setting malformed fields to null."""
    records_df = invoice_csv.records(read_table(spark, data_dir, "export_lines"))
    return invoice_csv.parse_records(records_df).select("line_id", *LINE_COLUMNS)


CSV_SCAN_SQL = f"WITH {sql.EXPORT} SELECT line_id, {sql.RAW_COLUMNS} FROM parsed"


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from codes and names in the raw lines."""
    return cleaning.trim_text(inputs.history(spark, data_dir))


TRIM_TEXT_SQL = f"WITH {sql.HISTORY} SELECT {sql.RAW_COLUMNS} FROM lines"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw date string and parsed timestamp."""
    return inputs.lines(spark, data_dir).select(
        "invoice_no", "invoice_date", "invoice_timestamp"
    )


PARSE_TIMESTAMP_SQL = f"""
WITH {sql.HISTORY} SELECT invoice_no, invoice_date, ts AS invoice_timestamp FROM lines"""


def flag_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line belongs to a cancellation."""
    return inputs.lines(spark, data_dir).select(
        "invoice_no", "stock_code", "is_cancellation"
    )


FLAG_CANCELLATION_SQL = f"""
WITH {sql.HISTORY} SELECT invoice_no, stock_code, is_cancellation FROM lines"""


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's signed amount, rounded to pence."""
    columns = ("invoice_no", "stock_code", "quantity", "unit_price", "total_price")
    return inputs.lines(spark, data_dir).select(*columns)


LINE_TOTAL_SQL = f"""
WITH {sql.HISTORY}
SELECT invoice_no, stock_code, quantity, unit_price, amount::DOUBLE AS total_price FROM lines"""


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's year, month, weekday and hour."""
    columns = ("invoice_no", "invoice_date", *cleaning.CALENDAR_COLUMNS)
    return inputs.lines(spark, data_dir).select(*columns)


_CALENDAR = """year(ts)::INT AS year, month(ts)::INT AS month, year_month,
  dayname(ts) AS day_of_week, hour(ts)::INT AS hour"""
CALENDAR_COLUMNS_SQL = (
    f"WITH {sql.HISTORY} SELECT invoice_no, invoice_date, {_CALENDAR} FROM lines"
)


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines, trimmed, with timestamp, cancellation flag, amount and calendar columns."""
    return inputs.lines(spark, data_dir).select(*cleaning.ENRICHED_COLUMNS)


ENRICH_LINES_SQL = f"""
WITH {sql.HISTORY}
SELECT {sql.RAW_COLUMNS}, ts AS invoice_timestamp, is_cancellation, amount::DOUBLE AS total_price,
  {_CALENDAR}
FROM lines"""


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales lines on which every report is based."""
    return inputs.sales(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)


VALID_SALES_SQL = f"WITH {sql.HISTORY} SELECT {sql.CLEAN_COLUMNS} FROM sales"


def identified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a customer ID, on which the customer reports are based."""
    return cleaning.filter_known_customers(valid_sales(spark, data_dir))


IDENTIFIED_SALES_SQL = f"{VALID_SALES_SQL} WHERE customer_id IS NOT NULL"


def cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation lines excluded during cleaning, with their signed amounts."""
    return cleaning.filter_cancellations(inputs.lines(spark, data_dir)).select(
        *cleaning.CLEAN_COLUMNS
    )


CANCELLED_LINES_SQL = f"""
WITH {sql.HISTORY} SELECT {sql.CLEAN_COLUMNS} FROM lines WHERE is_cancellation"""
