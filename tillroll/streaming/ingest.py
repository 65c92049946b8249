"""Streaming ingestion of raw or cleaned records into append-only tables."""

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import CLEAN_COLUMNS, deduplicate_feed, valid_sales
from tillroll.streaming.runner import StreamJob, StreamTarget


def start_raw_ingest(raw_df: DataFrame, target: StreamTarget) -> StreamJob:
    """Append records from the watched directory unchanged, ingesting each file exactly once."""
    return target.append(raw_df, "raw_lines")


def start_valid_sales(feed: DataFrame, target: StreamTarget) -> StreamJob:
    """Append every record that is a valid sale under the batch job's rules, including redeliveries."""
    return target.append(valid_sales(feed).select("line_id", *CLEAN_COLUMNS), "sales")


def deduplicate_sales(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of deduplicated sales, filtering and projecting first to limit state and shuffle."""
    sales_df = valid_sales(feed).select("line_id", *columns)
    return deduplicate_feed(sales_df).drop("line_id")
