"""Detect cancellations in the feed that quickly reverse a sale, regardless of arrival order.

A stream-stream join would pair every sale with every cancellation for the same customer and product.
Instead, both are appended to a ledger, and each micro-batch reruns the as-of join for the affected keys.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.cancellations import (
    PURCHASE_KEYS,
    with_matched_sale,
    with_epoch_seconds,
)
from tillroll.operators.cleaning import (
    filter_cancellations,
    deduplicate_feed,
    is_sale,
    filter_valid_timestamps,
)
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.runner import StreamJob, StreamTarget

_REVERSAL_SCHEMA = "line_id bigint, customer_id bigint, stock_code string, sale_line_id bigint, seconds_after bigint"


def start_quick_cancellations(
    feed: DataFrame, target: StreamTarget, within_hours: int = 168
) -> StreamJob:
    """Maintain ``quick_cancellations``, matching each to the latest sale up to ``within_hours`` earlier."""
    events_df = feed.filter(is_sale() | F.col("is_cancellation")).dropna(
        subset=PURCHASE_KEYS
    )
    lines = with_epoch_seconds(filter_valid_timestamps(events_df)).select(
        "line_id", *PURCHASE_KEYS, "second", "is_cancellation"
    )
    ledger = target.table(
        feed.sparkSession, "purchase_ledger", lines.schema, bucket_by="customer_id"
    )
    reversals = target.table(
        feed.sparkSession, "quick_cancellations", _REVERSAL_SCHEMA, ["line_id"]
    )
    batch_handler = partial(_process_batch, ledger, reversals, within_hours * 3600)
    return StreamJob(
        [target.each_batch(lines, "quick_cancellations", batch_handler)], reversals.read
    )


def _process_batch(
    ledger: VersionedTable,
    reversals: VersionedTable,
    seconds: int,
    lines: DataFrame,
    batch_id: int,
) -> None:
    candidates_df = batch_df = ledger.write(lines, batch_id)
    min_time, max_time = map(
        F.lit, batch_df.agg(F.min("second"), F.max("second")).first()
    )
    if batch_id > 0:
        # Literal bounds are pushed down, so the scan can skip files from older batches.
        in_range_df = ledger.read(near=batch_df).filter(
            F.col("second").between(min_time - seconds, max_time + seconds)
        )
        batch_keys_df = batch_df.select(*PURCHASE_KEYS).distinct()
        candidates_df = materialize(
            lookup_join(in_range_df, batch_keys_df, PURCHASE_KEYS, "semi")
        )
    cancellations_df = deduplicate_feed(
        filter_cancellations(candidates_df).filter(F.col("second") >= min_time)
    )
    matched_df = with_matched_sale(
        cancellations_df, candidates_df.filter(~F.col("is_cancellation")), "line_id"
    )
    delay = F.col("second") - F.col("match.second")
    updates_df = matched_df.withColumns(
        {"sale_line_id": F.col("match.line_id"), "seconds_after": delay}
    )
    # A late-arriving sale can create a match or provide a closer one, but never removes a match.
    reversals.write(updates_df.filter(delay <= seconds), batch_id)
