"""Clean raw invoice lines into sales. The transformations are row-level, so batch and streaming share them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.money import line_pence, line_pounds
from tillroll.schema import CANCELLATION_PREFIX, DATE_FORMAT, LINE_COLUMNS
from tillroll.session import built_once

TRIMMED_COLUMNS = ("invoice_no", "stock_code", "description", "country")
CALENDAR_COLUMNS = ("year", "month", "year_month", "day_of_week", "hour")

# Output columns for enriched lines, and for cleaned sales and cancellations.
ENRICHED_COLUMNS = (
    *LINE_COLUMNS,
    "invoice_timestamp",
    "is_cancellation",
    "total_price",
    *CALENDAR_COLUMNS,
)
CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_timestamp",
    "unit_price",
    "customer_id",
    "country",
    "total_price",
)


def enrich(
    raw: DataFrame,
    date_format: str = DATE_FORMAT,
    cancellation_prefix: str = CANCELLATION_PREFIX,
) -> DataFrame:
    """Trim and parse raw lines and add derived columns. No rows are dropped."""
    return (
        raw.transform(trim_text)
        .transform(parse_timestamp, date_format)
        .transform(flag_cancellation, cancellation_prefix)
        .transform(add_line_total)
        .transform(add_calendar_columns)
    )


def trim_text(lines: DataFrame) -> DataFrame:
    """Trim spaces, but no other whitespace, from ``TRIMMED_COLUMNS``. The date is not trimmed."""
    return lines.withColumns(_trimmed_columns())


def parse_timestamp(lines: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Add ``invoice_timestamp``, which is null if the date cannot be parsed."""
    timestamp = dates.parse_time(F.col("invoice_date"), date_format)
    return lines.withColumn("invoice_timestamp", timestamp)


def flag_cancellation(lines: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Add ``is_cancellation``, which is null for a line without an invoice number."""
    return lines.withColumn("is_cancellation", F.col("invoice_no").startswith(prefix))


def add_line_total(lines: DataFrame) -> DataFrame:
    """Add the signed line amount: ``pence`` for calculations and ``total_price`` for display."""
    return lines.withColumns(_amount_columns())


def add_calendar_columns(lines: DataFrame) -> DataFrame:
    """Add the date (``day``) and the calendar parts of ``invoice_timestamp``."""
    return lines.withColumns(_calendar_columns())


def invoice_key() -> Column:
    """Return the join key for invoices across sources. Blank numbers become null and never match."""
    return F.nullif(F.trim("invoice_no"), F.lit("")).alias("invoice_key")


@built_once
def is_sale() -> Column:
    """Return a predicate that is true for enriched lines that earn revenue, and false or null otherwise."""
    return (
        ~F.col("is_cancellation")
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("stock_code").isNotNull()
    )


def valid_sales(lines: DataFrame) -> DataFrame:
    """Filter enriched lines to sales. Revenue is gross: sales that are later cancelled are kept."""
    return lines.filter(is_sale())


def mask_non_sales(lines: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null on non-sale lines, so one aggregation can cover both sales and all lines."""
    sale_condition = is_sale()
    return lines.withColumns(
        {name: F.when(sale_condition, F.col(name)) for name in columns}
    )


def filter_cancellations(lines: DataFrame) -> DataFrame:
    return lines.filter("is_cancellation")


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``customer_id``."""
    return lines.filter(F.col("customer_id").isNotNull())


def filter_valid_timestamps(lines: DataFrame) -> DataFrame:
    """Drop lines whose date cannot be parsed."""
    timestamp = F.col("invoice_timestamp")
    # The explode blocks predicate pushdown, which would make Spark parse every date twice.
    parsed = lines.withColumn("invoice_timestamp", F.explode(F.array(timestamp)))
    return add_calendar_columns(parsed.filter(timestamp.isNotNull()))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``. Streaming state never expires, so late duplicates are always dropped."""
    if feed.isStreaming:
        # Unlike batch, streaming does not deduplicate before the shuffle, so a heavily repeated line
        # would overload one task. A salted first pass leaves one copy per source partition.
        salted = feed.withColumn("_salt", F.spark_partition_id())
        feed = salted.dropDuplicates(["line_id", "_salt"]).drop("_salt")
    return feed.dropDuplicates(["line_id"])


@built_once
def _trimmed_columns() -> dict[str, Column]:
    return {name: F.trim(name) for name in TRIMMED_COLUMNS}


@built_once
def _amount_columns() -> dict[str, Column]:
    factors = F.col("quantity"), F.col("unit_price")
    return {"pence": line_pence(*factors), "total_price": line_pounds(*factors)}


@built_once
def _calendar_columns() -> dict[str, Column]:
    timestamp = F.col("invoice_timestamp")
    return {
        "day": timestamp.cast("date"),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "year_month": dates.year_month(timestamp),
        "day_of_week": dates.weekday_name(F.weekday(timestamp)),
        "hour": F.hour(timestamp),
    }
