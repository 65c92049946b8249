"""Parquet I/O for the five raw invoice line sources and for result tables that are fully overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import LINE_SCHEMA, Schema, as_struct
from tillroll.session import configure, overridden
from tillroll.sources import filesystem

SCHEMAS = {
    # Historical invoice lines: typed, but not cleaned.
    "invoice_lines": LINE_SCHEMA,
    # The live feed. Lines can be redelivered; rows with the same line_id are duplicates.
    "feed_lines": f"line_id bigint, file_no bigint, sent_at timestamp, {LINE_SCHEMA}",
    # CSV exports, one row per line of text. Line 1 of each file is its header.
    "export_lines": "line_id bigint, file_name string, line_no int, raw_text string",
    # The archive of the watched directory, one row per CSV file.
    "drop_files": "file_id bigint, file_name string, dropped_at timestamp, csv_text string",
    # The decoded spreadsheet, with native timestamps and floating-point customer IDs.
    "workbook_rows": (
        "row_id bigint, invoice_no string, stock_code string, description string, quantity int, "
        "invoice_date timestamp, unit_price double, customer_id double, country string"
    ),
}

BYTES_PER_BATCH = 64 * 2**30
# By default, Spark silently skips new files with a modification time more than a week old.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Keeping one writer open per partition value avoids a sort. Above this limit, tasks fall back to sorting.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": 64}
# The row groups of all concurrent writers add up to 128 MB, Parquet's default for a single row group.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 2 * 2**20,
    "parquet.page.size": 32 * 2**10,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir``. Schemas are explicit, never inferred."""
    return read_as(spark, table_path(data_dir, name), name)


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at any path with the schema of the source table ``name``."""
    return configure(spark).read.schema(SCHEMAS[name]).parquet(path)


def read_feed(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the raw feed from Parquet, limiting micro-batches by ``max_files`` if set, or else by bytes."""
    filesystem.require_exists(spark, path, "Feed")
    if filesystem.is_file(spark, path):
        # Spark can stream a single file only if the path is a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = configure(spark).readStream.schema(SCHEMAS["feed_lines"])
    return reader.options(**rate_limit, **MAX_FILE_AGE_OPTIONS).parquet(path)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back.

    ``gather=False`` skips the rebalance shuffle, so each task writes one file per partition value it holds.
    """
    if partition_by and gather:
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    settings, buffer_options = (
        ({}, {}) if gather else (_CONCURRENT_WRITER_CONFIG, _SMALL_BUFFER_OPTIONS)
    )
    with overridden(df.sparkSession, settings):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(**buffer_options)
            .parquet(path, partitionBy=list(partition_by) or None)
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)
