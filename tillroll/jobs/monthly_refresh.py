"""Incrementally maintain a sales table partitioned by month, along with its monthly report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.reports import monthly_totals
from tillroll.operators.cleaning import (
    CLEAN_COLUMNS,
    enrich,
    deduplicate_feed,
    valid_sales,
)
from tillroll.operators.joins import LookupTable
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources import filesystem
from tillroll.sources.tables import replace_table
from tillroll.sources.versioned import VersionedTable

_STORED_COLUMNS = ("line_id", *CLEAN_COLUMNS, "pence", "year_month")
_REPORT_SCHEMA = "year_month string, revenue double, orders bigint, quantity bigint"


class MonthlySales:
    """A sales table stored under ``sales/load=.../year_month=...`` and its monthly ``report``.

    Each load appends a partition containing only new lines. Order counts are not additive across
    loads, so the affected months are recomputed. No other month is read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._sales = f"{folder}/sales"
        self._history_invoices = f"{folder}/history_invoices"
        self._report = VersionedTable(
            spark, f"{folder}/report", _REPORT_SCHEMA, keys=["year_month"]
        )

    def load_history(self, history: DataFrame) -> None:
        """Backfill sales from the raw history once, and store its invoice numbers for feed loads to skip."""
        if self._report.exists():
            return
        lines = enrich(history).withColumn("line_id", F.lit(None).cast("bigint"))
        sales = valid_sales(lines).select(*_STORED_COLUMNS)
        invoice_numbers = lines.select("invoice_no").distinct()
        stored, _ = run_concurrently(
            self._spark,
            [
                lambda: self._store(sales, 0),
                lambda: replace_table(invoice_numbers, self._history_invoices),
            ],
        )
        self._report.write(monthly_totals(stored))

    def load_feed(self, feed: DataFrame) -> None:
        """Append the feed's new sales, with one load per calendar month of ``sent_at``.

        The feed may arrive in arbitrary, possibly overlapping batches. Invoices already in the
        history are skipped.
        """
        filesystem.require_exists(self._spark, self._history_invoices, "Loaded history")
        history_invoices = self._spark.read.schema("invoice_no string").parquet(
            self._history_invoices
        )
        sent_month = F.trunc("sent_at", "month").alias("sent")
        sales = _deduplicate_new_sales(
            valid_sales(enrich(feed)).select(sent_month, *_STORED_COLUMNS),
            history_invoices,
        )
        # Sort by sent month so that each load can skip data from other months when reading the files.
        staged = materialize(sales.sortWithinPartitions("sent"))
        affected_partitions = staged.select("sent", "year_month").distinct().collect()
        for load_month in sorted({row.sent for row in affected_partitions}):
            months = {
                row.year_month for row in affected_partitions if row.sent == load_month
            }
            self._load(
                staged.filter(F.col("sent") == load_month).drop("sent"),
                _is_in_months(months),
            )

    def report(self) -> DataFrame:
        return self._report.read()

    def _load(self, sales: DataFrame, month_filter: Column) -> None:
        """Append new lines and recompute the report for the affected months.

        Months are recomputed even if no line is new, so a retry completes an interrupted load.
        """
        load_paths = [
            f"{self._sales}/{name}"
            for name in filesystem.list_committed_folders(self._spark, self._sales)
        ]
        existing = (
            self._spark.read.schema(sales.schema)
            .option("basePath", self._sales)
            .parquet(*load_paths)
        )
        # Duplicates of a line always fall in the same month, so other partitions can be pruned.
        existing = existing.filter(month_filter).drop("load")
        loaded_ids = sales.select("line_id").join(
            existing.dropna(subset="line_id"), "line_id", "semi"
        )
        new_sales = (
            _flag_matching_lines(sales, loaded_ids)
            .filter(~F.col("is_marked"))
            .select(*sales.columns)
        )
        appended = self._store(new_sales, len(load_paths))
        self._report.write(monthly_totals(existing.unionByName(appended)))

    def _store(self, sales: DataFrame, load_id: int) -> DataFrame:
        return replace_table(
            sales, f"{self._sales}/load={load_id}", ["year_month"], gather=False
        )


def _deduplicate_new_sales(sales: DataFrame, known_invoices: DataFrame) -> DataFrame:
    """Deduplicate sales lines and drop those whose invoice is in ``known_invoices``.

    Candidates for removal are identified from line ids and invoice numbers alone, so only those
    rows are shuffled in full.
    """
    candidates = (
        sales.groupBy("line_id")
        .agg(
            F.first("invoice_no").alias("invoice_no"),
            (F.count("*") > 1).alias("is_repeated"),
        )
        .join(known_invoices.withColumn("is_known", F.lit(True)), "invoice_no", "left")
        .filter(F.col("is_repeated") | F.col("is_known"))
    )
    flagged = _flag_matching_lines(sales, candidates)
    is_candidate = F.col("is_marked") | F.col("line_id").isNull()
    deduplicated = deduplicate_feed(flagged.filter(is_candidate)).join(
        known_invoices, "invoice_no", "anti"
    )
    return (
        flagged.filter(~is_candidate).unionByName(deduplicated).select(*sales.columns)
    )


def _flag_matching_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``is_marked``, true if a sale's ``line_id`` is in ``lines``, a small table with unique ids."""
    id_lookup = LookupTable(lines.select("line_id", F.lit(True).alias("is_marked")))
    return id_lookup.sparse_join(sales, "line_id").fillna({"is_marked": False})


def _is_in_months(months: set[str | None]) -> Column:
    month = F.col("year_month")
    matches_month = month.isin(sorted(months - {None}))
    return matches_month | month.isNull() if None in months else matches_month
