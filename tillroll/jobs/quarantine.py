"""Validate CSV records and quarantine malformed ones before their fields are silently cast to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_time
from tillroll.functions.text import parse_number
from tillroll.schema import LINE_COLUMNS, LINE_TYPES
from tillroll.session import run_concurrently
from tillroll.sources import invoice_csv
from tillroll.sources.tables import replace_table


def validate_records(records: DataFrame) -> DataFrame:
    """Parse ``raw_text`` into typed fields and add the first validation error as ``reason`` (null if valid)."""
    field_count = F.col("field_count")
    reason = (
        F.when(field_count < len(LINE_COLUMNS), "too_few_fields")
        .when(field_count > len(LINE_COLUMNS), "too_many_fields")
        .when(_is_unparseable("quantity"), "bad_quantity")
        .when(_is_unparseable("invoice_date"), "bad_date")
        .when(_is_unparseable("unit_price"), "bad_price")
        .when(_is_unparseable("customer_id"), "bad_customer")
    )
    with_field_count = records.withColumn(
        "field_count", invoice_csv.field_count(F.col("raw_text"))
    )
    validated = (
        invoice_csv.split_fields(with_field_count)
        .withColumn("reason", reason)
        .drop("field_count")
    )
    return invoice_csv.cast_fields(validated)


def quarantine_export(text_lines: DataFrame, folder: str) -> DataFrame:
    """Write the ``accepted`` and ``quarantine`` tables under ``folder`` and return the latter.

    Raises ``RuntimeError`` if the stored row counts do not add up to the input record count.
    """
    records = invoice_csv.records(text_lines)
    validated = validate_records(records)
    valid_records = validated.filter(F.col("reason").isNull()).drop(
        "raw_text", "reason"
    )
    invalid_records = validated.filter(F.col("reason").isNotNull()).select(
        *records.columns, "reason"
    )
    spark = text_lines.sparkSession
    accepted, quarantined, expected_count = run_concurrently(
        spark,
        [
            lambda: replace_table(valid_records, f"{folder}/accepted"),
            lambda: replace_table(invalid_records, f"{folder}/quarantine"),
            records.count,
        ],
    )
    stored_count = sum(run_concurrently(spark, [accepted.count, quarantined.count]))
    if stored_count != expected_count:
        raise RuntimeError(
            f"{expected_count:,} records were read, but {stored_count:,} are stored in {folder}"
        )
    return quarantined


def _is_unparseable(name: str) -> Column:
    text = F.col(name)
    parsed = (
        parse_time(text)
        if name == "invoice_date"
        else parse_number(text, LINE_TYPES[name])
    )
    return text.isNotNull() & parsed.isNull()
