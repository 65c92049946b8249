"""Data quality checks for raw invoice lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds
from tillroll.operators.cleaning import deduplicate_feed, trim_text
from tillroll.operators.joins import lookup_join
from tillroll.schema import LINE_COLUMNS, LINE_TYPES

_TEXT_COLUMNS = [name for name, dtype in LINE_TYPES.items() if dtype == "string"]


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Compute line count and signed amount by month and outcome (the first failed rule, or 'valid')."""
    outcome = (
        F.when(F.col("invoice_no").isNull(), "missing_invoice")
        .when(F.col("is_cancellation"), "cancelled")
        .when(_is_null_or_non_positive("quantity"), "bad_quantity")
        .when(_is_null_or_non_positive("unit_price"), "bad_price")
        .when(F.col("stock_code").isNull(), "missing_stock_code")
        .otherwise("valid")
    )
    return lines.groupBy("year_month", outcome.alias("outcome")).agg(
        measures.line_count(), measures.revenue("amount")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's raw columns: null, distinct, blank and padded counts, and maximum length."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, raw_df) for name, raw_df in tables.items()),
    )


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find duplicate sale lines and the excess revenue that the duplicates add."""
    row_count = F.count("*")
    return (
        sales.groupBy(*LINE_COLUMNS)
        .agg(
            row_count.alias("copies"),
            pence_to_pounds(F.max("pence") * (row_count - 1)).alias("excess_revenue"),
        )
        .filter(F.col("copies") > 1)
    )


def feed_reconciliation(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each invoice in the raw feed as new, unchanged or changed relative to the stored lines.

    The two versions are compared as multisets by counting each distinct line on both sides, which
    avoids a many-to-many join on duplicate lines.
    """
    keyed_feed = trim_text(feed).filter(F.col("invoice_no") != "")
    incoming = deduplicate_feed(keyed_feed).select(
        *LINE_COLUMNS, F.lit(True).alias("in_feed")
    )
    existing = lookup_join(
        trim_text(stored),
        keyed_feed.select("invoice_no").distinct(),
        "invoice_no",
        "semi",
    )
    per_line = (
        incoming.unionByName(
            existing.select(*LINE_COLUMNS, F.lit(False).alias("in_feed"))
        )
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.count_if("in_feed").alias("sent"),
            F.count_if(~F.col("in_feed")).alias("stored"),
        )
    )
    count_diff = F.col("sent") - F.col("stored")
    counts = {
        "feed_count": F.sum("sent"),
        "stored_count": F.sum("stored"),
        "added": F.sum(F.greatest(count_diff, F.lit(0))),
        "removed": F.sum(F.greatest(-count_diff, F.lit(0))),
    }
    status = (
        F.when(F.col("stored_count") == 0, "new")
        .when(F.col("added") + F.col("removed") == 0, "unchanged")
        .otherwise("changed")
    )
    return (
        per_line.groupBy("invoice_no")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("invoice_no", status.alias("status"), *counts)
    )


def _is_null_or_non_positive(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) <= 0)


def _profile_table(table_name: str, raw_df: DataFrame) -> DataFrame:
    # Aggregate first so that the string checks run once per distinct value rather than once per row.
    value_counts = (
        raw_df.select(_unpivot_raw_columns())
        .groupBy("column_name", "text", "whole", "real")
        .count()
    )
    # Add a placeholder row with a null count per column so that an empty table is still profiled.
    column_names = F.explode(F.lit(list(LINE_COLUMNS))).alias("column_name")
    value_counts = value_counts.unionByName(
        raw_df.sparkSession.range(0, 1, 1, 1).select(column_names), True
    )

    def count_rows_where(condition: Column) -> Column:
        return measures.total(F.when(condition, F.col("count")))

    text = F.col("text")
    is_null = text.isNull() & F.col("whole").isNull() & F.col("real").isNull()
    is_blank = F.trim(text) == ""
    is_text = F.col("column_name").isin(_TEXT_COLUMNS)
    return value_counts.groupBy(
        F.lit(table_name).alias("table_name"), "column_name"
    ).agg(
        measures.total("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.when(is_text, count_rows_where(is_blank)).alias("blank_count"),
        F.when(is_text, count_rows_where(~is_blank & (F.trim(text) != text))).alias(
            "padded_count"
        ),
        F.when(is_text, F.coalesce(F.max(F.length(text)), F.lit(0))).alias(
            "max_length"
        ),
    )


def _unpivot_raw_columns() -> Column:
    """Unpivot the raw columns, storing each value losslessly in the output column for its type."""
    widened_types = {
        "string": "string",
        "int": "bigint",
        "bigint": "bigint",
        "double": "double",
    }
    stack_args = []
    for name, dtype in LINE_TYPES.items():
        stack_args.append(F.lit(name))
        for target_type in ("string", "bigint", "double"):
            stack_args.append(
                (
                    F.col(name) if widened_types[dtype] == target_type else F.lit(None)
                ).cast(target_type)
            )
    return F.stack(F.lit(len(LINE_TYPES)), *stack_args).alias(
        "column_name", "text", "whole", "real"
    )
