"""Data quality issues that cleaning does not catch, with suggested corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, measures
from tillroll.functions.text import words
from tillroll.operators.joins import lookup_join
from tillroll.schema import DATE_FORMAT
from tillroll.scratch import materialize

# Formats to try for non-standard dates from point-of-sale systems and manual entry.
FALLBACK_DATE_FORMATS = (
    DATE_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd",
)


def recovered_dates(
    sales: DataFrame, formats: Sequence[str] = FALLBACK_DATE_FORMATS
) -> DataFrame:
    """Summarise sales with a null timestamp by recovered month and recovery ``method``.

    Each date is parsed with the fallback formats ('other_format') or, failing that, imputed from the
    invoice's earliest timestamped sale ('same_invoice'). The rest are 'unknown', with a null month.
    """
    timestamp = F.col("invoice_timestamp")
    undated_sales = materialize(
        sales.filter(timestamp.isNull())
        .groupBy("invoice_no", "invoice_date")
        .agg(measures.line_count(), measures.pence())
    )
    invoices = (
        undated_sales.filter(F.col("invoice_no") != "").select("invoice_no").distinct()
    )
    sales_by_invoice = lookup_join(sales, invoices, "invoice_no", "semi").groupBy(
        "invoice_no"
    )
    parsed_timestamp = F.coalesce(
        *(dates.parse_time(F.trim("invoice_date"), fmt) for fmt in formats)
    )
    method = (
        F.when(F.col("reread").isNotNull(), "other_format")
        .when(F.col("sibling").isNotNull(), "same_invoice")
        .otherwise("unknown")
    )
    month = dates.year_month(F.coalesce("reread", "sibling"))
    return (
        undated_sales.withColumn("reread", parsed_timestamp)
        .join(
            sales_by_invoice.agg(F.min(timestamp).alias("sibling")),
            "invoice_no",
            "left",
        )
        .groupBy(month.alias("year_month"), method.alias("method"))
        .agg(F.sum("line_count").alias("line_count"), measures.revenue())
    )


def country_spellings(sales: DataFrame) -> DataFrame:
    """Find country names that differ from a more common spelling only in case or whitespace.

    Reports treat each such ``country`` as a separate market from its ``usual_spelling``.
    """
    totals = sales.groupBy("country").agg(measures.line_count(), measures.revenue())
    spelling_window = Window.partitionBy(words(F.lower("country"))).orderBy(
        F.desc("line_count"), "country"
    )
    canonical_spelling = (
        F.first("country").over(spelling_window).alias("usual_spelling")
    )
    return totals.select("country", canonical_spelling, "line_count", "revenue").filter(
        "country <> usual_spelling"
    )
