"""Incremental sessionization of customer orders from the feed.

Spark's session window would either drop late lines or emit all sessions after every batch, and it
processes the largest account in a single task. Instead, sales are stored in a table as order slots, and
each batch recomputes sessions only for its own customers, starting from the earliest one it can affect.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.sessions import (
    SESSION_GAP_MINUTES,
    order_slots,
    sessions_from_slots,
)
from tillroll.functions.money import PENCE_TYPE
from tillroll.operators.cleaning import filter_known_customers
from tillroll.operators.joins import LookupTable
from tillroll.scratch import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.ingest import deduplicate_sales
from tillroll.streaming.runner import StreamJob, StreamTarget

_SLOT_SCHEMA = f"customer_id bigint, slot bigint, invoice_no string, opens bigint, closes bigint, pence {PENCE_TYPE}"
_SESSION_SCHEMA = "customer_id bigint, session_start timestamp, session_end timestamp, orders bigint, revenue double"
_SESSION_KEYS = ["customer_id", "session_start"]


def start_order_sessions(
    feed: DataFrame, target: StreamTarget, gap_minutes: int = SESSION_GAP_MINUTES
) -> StreamJob:
    """Maintain ``order_sessions``. A line can merge two sessions no matter how late it arrives."""
    make_table = partial(target.table, feed.sparkSession, bucket_by="customer_id")
    slots = make_table("order_slots", _SLOT_SCHEMA)
    sessions = make_table("order_sessions", _SESSION_SCHEMA, _SESSION_KEYS)
    sales = deduplicate_sales(
        filter_known_customers(feed),
        "customer_id",
        "invoice_no",
        "invoice_timestamp",
        "pence",
    )
    query = target.each_batch(
        sales, "order_sessions", partial(_process_batch, slots, sessions, gap_minutes)
    )
    return StreamJob([query], lambda: _drop_tombstones(sessions.read()))


def _process_batch(
    slots: VersionedTable,
    sessions: VersionedTable,
    gap_minutes: int,
    sales: DataFrame,
    batch_id: int,
) -> None:
    new_slots = slots.write(order_slots(sales, gap_minutes), batch_id)
    if batch_id == 0:
        sessions.write(sessions_from_slots(new_slots, gap_minutes), batch_id)
        return
    batch_starts = LookupTable(_earliest_start_per_customer(new_slots))
    may_change = F.unix_seconds("session_end") >= F.col("since") - gap_minutes * 60
    existing = _drop_tombstones(
        sessions.read(before=batch_id, near=batch_starts.stored)
    )
    reopened = materialize(
        batch_starts.join(existing, "customer_id")
        .filter(may_change)
        .select(*_SESSION_KEYS)
    )
    reopened_starts = reopened.select(
        "customer_id", F.unix_seconds("session_start").alias("opens")
    )
    cutoffs = LookupTable(
        _earliest_start_per_customer(reopened_starts.union(batch_starts.stored))
    )
    # Use a literal lower bound so that predicate pushdown can skip files from older batches.
    min_cutoff = F.lit(cutoffs.stored.agg(F.min("since")).first()[0])
    recent = slots.read(near=cutoffs.stored).filter(F.col("opens") >= min_cutoff)
    affected = materialize(
        cutoffs.join(recent, "customer_id").filter(F.col("opens") >= F.col("since"))
    )
    recomputed = sessions_from_slots(affected, gap_minutes)
    sessions.write(recomputed.join(reopened, _SESSION_KEYS, "full"), batch_id)


def _earliest_start_per_customer(slots: DataFrame) -> DataFrame:
    return slots.groupBy("customer_id").agg(F.min("opens").alias("since"))


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    """Filter out the tombstone rows left by sessions that were merged into an earlier one."""
    return sessions.filter(F.col("session_end").isNotNull())
