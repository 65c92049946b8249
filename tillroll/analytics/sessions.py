"""Sessionize orders that a customer places in quick succession, so that they can ship together.

Sales are bucketed into time slots as long as the session gap. Sales in the same slot always share a
session, so the window runs over a customer's slots instead of their lines. This bounds the size of
each window partition by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators.cleaning import filter_known_customers, filter_valid_timestamps
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize

SESSION_GAP_MINUTES = 30


def order_sessions(
    sales: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per customer session. Inactivity longer than ``gap_minutes`` ends a session."""
    return sessions_from_slots(
        materialize(order_slots(sales, gap_minutes)), gap_minutes
    )


def order_slots(sales: DataFrame, gap_minutes: int) -> DataFrame:
    """Return revenue and first and last sale times (epoch seconds) per customer, slot and order."""
    epoch_seconds = F.unix_seconds("invoice_timestamp")
    return (
        filter_known_customers(filter_valid_timestamps(sales))
        .groupBy(
            "customer_id",
            F.floor(epoch_seconds / (gap_minutes * 60)).alias("slot"),
            "invoice_no",
        )
        .agg(
            F.min(epoch_seconds).alias("opens"),
            F.max(epoch_seconds).alias("closes"),
            measures.pence(),
        )
    )


def sessions_from_slots(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Build sessions from stored order slots, which may come from any number of loads."""
    slot_bounds = slots.groupBy("customer_id", "slot").agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    idle_seconds = F.col("opens") - F.lag("closes").over(customer_window)
    session_ids = slot_bounds.withColumn(
        "is_break", idle_seconds > gap_minutes * 60
    ).select(
        "customer_id",
        "slot",
        F.count_if("is_break").over(customer_window).alias("session"),
    )
    return (
        lookup_join(slots, session_ids, ["customer_id", "slot"])
        .groupBy("customer_id", "session")
        .agg(
            F.timestamp_seconds(F.min("opens")).alias("session_start"),
            F.timestamp_seconds(F.max("closes")).alias("session_end"),
            measures.orders(),
            measures.revenue(),
        )
        .drop("session")
    )
