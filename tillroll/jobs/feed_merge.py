"""Incrementally merge the feed into the stored invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import deduplicate_feed, invoice_key
from tillroll.operators.joins import lookup_join
from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA
from tillroll.sources.versioned import VersionedTable


class InvoiceStore:
    """Stores raw invoice lines. An invoice in the feed supersedes all of its historical lines.

    Feed lines are append-only, so an invoice may arrive across any number of merges. A merge writes
    only new lines, in a single commit, and is safe to interrupt and rerun.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = VersionedTable(spark, f"{path}/history", LINE_SCHEMA)
        feed_schema = f"line_id bigint, {LINE_SCHEMA}"
        self._feed = VersionedTable(
            spark, f"{path}/feed", feed_schema, bucket_by="line_id"
        )

    def initialise(self, history: DataFrame) -> None:
        """Write the history table if it does not already exist."""
        if not self._history.exists():
            self._history.replace(history)

    def merge(self, feed: DataFrame) -> None:
        """Deduplicate the feed and append the lines that are not already stored."""
        self._feed.write(
            deduplicate_feed(feed).join(self._feed.read(near=feed), "line_id", "anti")
        )

    def lines(self) -> DataFrame:
        """Return all feed lines plus historical lines of other invoices, tagged with their ``origin``."""
        feed = self._feed.read()
        history = self._history.read().select("*", invoice_key())
        history_only = lookup_join(
            history, feed.select(invoice_key()).distinct(), "invoice_key", "anti"
        )
        return feed.select(*LINE_COLUMNS, F.lit("feed").alias("origin")).union(
            history_only.select(*LINE_COLUMNS, F.lit("history"))
        )
