"""Supported input formats for raw invoice lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import filesystem, invoice_csv, tables

FORMATS = {
    "csv": invoice_csv.read_files,
    "multi-line-csv": partial(invoice_csv.read_files, multi_line=True),
    "text-table": invoice_csv.read_text_table,
    "parquet": partial(tables.read_as, name="invoice_lines"),
}


def read_raw_lines(
    spark: SparkSession, path: str, source_format: str = "csv"
) -> DataFrame:
    """Read the eight raw columns from a file, directory or glob. Fail fast if the input is missing."""
    filesystem.require_exists(spark, path, "Input")
    return FORMATS[source_format](spark, path)
