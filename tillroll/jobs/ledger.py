"""Build the consolidated ledger and the journal of revenue restatements caused by the feed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds
from tillroll.jobs.workbook import to_raw_lines
from tillroll.operators.cleaning import (
    enrich,
    deduplicate_feed,
    invoice_key,
    mask_non_sales,
    valid_sales,
)
from tillroll.operators.joins import LookupTable, lookup_join
from tillroll.schema import LINE_COLUMNS
from tillroll.scratch import materialize, materialize_concurrently
from tillroll.session import run_concurrently
from tillroll.sources.invoice_csv import parse_records, records, split_lines
from tillroll.sources.tables import replace_table


def sources_by_priority(
    feed: DataFrame,
    history: DataFrame,
    file_drops: DataFrame,
    export: DataFrame,
    workbook: DataFrame,
) -> dict[str, DataFrame]:
    """Return the five sources as raw lines, highest priority first, excluding redeliveries and incomplete files."""
    drop_texts = (
        file_drops.filter(~F.col("file_name").startswith("_"))
        .select("csv_text")
        .distinct()
    )
    texts = split_lines(drop_texts).hint("rebalance"), export
    parsed = materialize_concurrently(
        *(parse_records(records(text)).select(*LINE_COLUMNS) for text in texts)
    )
    return {
        "feed": deduplicate_feed(feed),
        "history": history,
        "drop": parsed[0],
        "export": parsed[1],
        "workbook": to_raw_lines(workbook),
    }


def consolidate(sources: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Overwrite the ledger at ``path`` with each invoice's lines from the first source that contains it.

    All lines without an invoice number are kept. Reconciles the line counts, then returns the
    ``kept`` and ``superseded`` counts and the stored ``revenue`` per source and month.
    """
    ranked_sources = (
        raw.select(
            *LINE_COLUMNS,
            invoice_key(),
            F.lit(name).alias("source"),
            F.lit(rank).alias("rank"),
        )
        for rank, (name, raw) in enumerate(sources.items())
    )
    lines = reduce(DataFrame.union, ranked_sources)
    with_owner = _with_owner_rank(lines)
    is_superseded = F.col("rank") > F.coalesce("owner", "rank")

    group_keys = ["source", "year_month"]
    count_aggs = measures.line_count("read"), F.count_if(is_superseded).alias(
        "superseded"
    )
    ledger, input_counts = run_concurrently(
        lines.sparkSession,
        [
            lambda: replace_table(
                with_owner.filter(~is_superseded).select(*LINE_COLUMNS, "source"), path
            ),
            lambda: materialize(
                enrich(with_owner).groupBy(*group_keys).agg(*count_aggs)
            ),
        ],
    )
    stored = mask_non_sales(enrich(ledger), "pence").select(
        *group_keys, F.lit(1).alias("kept"), "pence"
    )
    grouped = input_counts.unionByName(stored, allowMissingColumns=True).groupBy(
        *group_keys
    )
    summary = materialize(
        grouped.agg(*measures.totals("read", "kept", "superseded"), measures.revenue())
    )
    if mismatch := summary.filter(
        F.col("kept") + F.col("superseded") != F.col("read")
    ).first():
        raise RuntimeError(f"The ledger does not account for every line: {mismatch}")
    return summary.drop("read")


def write_restatement_journal(
    history: DataFrame, feed: DataFrame, path: str
) -> DataFrame:
    """Overwrite the journal at ``path`` with the revenue added and reversed per feed date and sales month.

    A feed line is posted on the day it was sent. The first line of an invoice, whether or not it
    is a sale, reverses all revenue for that invoice in the raw ``history``. Feed lines never
    reverse each other.
    """
    dated_feed = feed.withColumn("sent_date", F.to_date("sent_at"))
    first_sent = dated_feed.groupBy(invoice_key()).agg(
        F.min("sent_date").alias("sent_date")
    )
    history_sales = valid_sales(enrich(history)).select("*", invoice_key())
    history_sales = lookup_join(history_sales, first_sent, "invoice_key", "left")
    group_keys = ["sent_date", "year_month"]
    feed_sales = valid_sales(enrich(dated_feed)).select(
        "line_id", *group_keys, F.col("pence").alias("added")
    )
    adjustments = (
        history_sales.select(*group_keys, F.col("pence").alias("reversed"))
        .unionByName(deduplicate_feed(feed_sales), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*measures.totals("added", "reversed"))
    )
    # History that is never reversed has a null sent_date and only contributes to the month's opening balance.
    month_window = Window.partitionBy("year_month")
    entries = adjustments.withColumn(
        "opening", F.sum("reversed").over(month_window)
    ).dropna(subset="sent_date")
    net_change = F.col("added") - F.col("reversed")
    revenue_after = F.col("opening") + F.sum(net_change).over(
        month_window.orderBy("sent_date")
    )
    journal = entries.select(
        *group_keys,
        pence_to_pounds(revenue_after - net_change).alias("revenue_before"),
        pence_to_pounds(F.col("added")).alias("added"),
        pence_to_pounds(F.col("reversed")).alias("reversed"),
        pence_to_pounds(revenue_after).alias("revenue_after"),
    )
    return replace_table(journal, path)


def _with_owner_rank(lines: DataFrame) -> DataFrame:
    """Add ``owner``, the rank of the invoice's highest-priority source, to lines that may be superseded.

    This applies only to invoices found in multiple sources, and excludes lines from the first
    source. All other lines avoid a shuffle.
    """
    rank = F.col("rank")
    multi_source_invoices = LookupTable(
        lines.dropna(subset="invoice_key")
        .groupBy("invoice_key")
        .agg(F.min(rank).alias("owner"), F.max(rank).alias("last"))
        .filter(F.col("owner") < F.col("last"))
        .drop("last")
    )
    lower_priority_lines = multi_source_invoices.sparse_join(
        lines.filter(rank > 0), "invoice_key"
    )
    return lower_priority_lines.unionByName(
        lines.filter(rank == 0), allowMissingColumns=True
    )
