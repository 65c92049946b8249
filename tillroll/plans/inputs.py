"""Shared inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import scratch
from tillroll.jobs.ledger import sources_by_priority
from tillroll.operators.cleaning import enrich, valid_sales
from tillroll.session import partitions_for
from tillroll.sources import filesystem
from tillroll.sources.tables import read_feed, read_table, table_path
from tillroll.streaming.runner import StreamTarget

_INPUT_BYTES_PER_STATE_PARTITION = 16 * 2**20


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(history(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_sales(lines(spark, data_dir))


def read_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def read_all_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = (
        "feed_lines",
        "invoice_lines",
        "drop_files",
        "export_lines",
        "workbook_rows",
    )
    return sources_by_priority(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_feed(spark, table_path(data_dir, "feed_lines")))


def create_temp_target(
    spark: SparkSession, data_dir: str, table: str = "feed_lines"
) -> StreamTarget:
    """Create a temporary target for a stream that drains ``table``, with state partitions sized to it."""
    input_bytes = filesystem.total_bytes(spark, table_path(data_dir, table))
    num_partitions = partitions_for(
        spark, input_bytes, _INPUT_BYTES_PER_STATE_PARTITION
    )
    temp_dir = scratch.new_path(spark, "stream")
    return StreamTarget(
        f"{temp_dir}/output",
        f"{temp_dir}/checkpoint",
        drain=True,
        state_partitions=num_partitions,
    )
