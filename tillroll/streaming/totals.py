"""Running totals: per country, per hour, per order and overall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.kpis import cancellation_pct
from tillroll.functions import measures
from tillroll.functions.sketches import approx_distinct
from tillroll.operators.cleaning import (
    CLEAN_COLUMNS,
    deduplicate_feed,
    is_sale,
    mask_non_sales,
    valid_sales,
)
from tillroll.operators.ranking import with_row_number
from tillroll.sources.report_csv import show_report
from tillroll.streaming.ingest import deduplicate_sales
from tillroll.streaming.runner import StreamJob, StreamTarget

LATE_AFTER_HOURS = 24

_RANKING_SCHEMA = (
    "position int, country string, revenue double, orders bigint, quantity bigint"
)
_PRINTED_ROWS = 20


def start_country_ranking(lines: DataFrame, target: StreamTarget) -> StreamJob:
    """After each batch, write all countries ranked by cumulative revenue and print the top twenty.

    Order counts are approximate, so the state is one fixed-size row per country.
    """
    totals = (
        valid_sales(lines)
        .groupBy("country")
        .agg(
            measures.revenue(),
            approx_distinct("invoice_no").alias("orders"),
            measures.units(),
        )
    )
    table = target.table(lines.sparkSession, "country_ranking", _RANKING_SCHEMA)

    def write_ranking(batch_df: DataFrame, batch_id: int) -> None:
        ranking = table.replace(
            with_row_number(batch_df, [F.desc("revenue"), "country"]), batch_id
        )
        show_report(ranking, f"Countries after batch {batch_id}", _PRINTED_ROWS)

    return StreamJob(
        [target.each_batch(totals, "country_ranking", write_ranking, "complete")],
        table.read,
    )


def start_country_totals(lines: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain exact revenue, units and line counts per country, without deduplicating the input."""
    totals = (
        valid_sales(lines)
        .groupBy("country")
        .agg(measures.revenue(), measures.units(), measures.line_count())
    )
    return target.upsert(totals, "country_totals", ["country"])


def start_kpis(feed: DataFrame, target: StreamTarget) -> StreamJob:
    """Write the overall KPIs after each batch. The three distinct counts are approximate."""
    distinct_cols = {
        "orders": "invoice_no",
        "customers": "customer_id",
        "products": "stock_code",
    }
    totals = mask_non_sales(feed, *distinct_cols.values(), "pence", "quantity").agg(
        measures.line_count("raw_lines"),
        F.count("invoice_no").alias("valid_lines"),
        measures.revenue(),
        measures.units(),
        cancellation_pct(F.count_if("is_cancellation"), F.count("*")).alias(
            "cancellation_pct"
        ),
        *(
            approx_distinct(column).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    table = target.table(feed.sparkSession, "kpis", totals.schema)
    return StreamJob(
        [target.each_batch(totals, "kpis", table.replace, "complete")], table.read
    )


def start_hourly_revenue(
    feed: DataFrame, target: StreamTarget, late_after_hours: int = LATE_AFTER_HOURS
) -> StreamJob:
    """Aggregate on-time sales by hour and country.

    Sales that are late or have no event time go to ``late_sales``. Lateness is based on each line's
    ``sent_at``, because a watermark would depend on batch boundaries and silently drop late lines.
    """
    sales = valid_sales(feed)
    is_on_time = _is_late(late_after_hours).eqNullSafe(False)
    totals = (
        sales.filter(is_on_time)
        .groupBy(
            F.date_trunc("hour", "invoice_timestamp").alias("window_start"), "country"
        )
        .agg(measures.revenue(), measures.units(), measures.line_count())
    )
    late_sales = sales.filter(~is_on_time).select(
        "line_id", "sent_at", "invoice_date", *CLEAN_COLUMNS
    )
    hourly_job = target.upsert(totals, "hourly_revenue", ["window_start", "country"])
    late_sales_job = target.append(late_sales, "late_sales")
    return StreamJob([*hourly_job.queries, *late_sales_job.queries], hourly_job.read)


def start_order_totals(feed: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain per-order totals from deduplicated lines, which may arrive across multiple batches."""
    totals = (
        deduplicate_sales(feed, "invoice_no", "invoice_timestamp", "quantity", "pence")
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_timestamp").alias("ordered_at"),
            measures.line_count(),
            measures.units(),
            measures.revenue(),
        )
    )
    return target.upsert(totals, "order_totals", ["invoice_no"])


def start_feed_health(
    feed: DataFrame, target: StreamTarget, late_after_hours: int = LATE_AFTER_HOURS
) -> StreamJob:
    """For each source file, count deliveries and the lines that are rejected, late or have no event time."""
    deliveries = feed.select("file_no", F.lit(True).alias("is_delivery"))
    lines = feed.select(
        "line_id",
        "file_no",
        (~is_sale().eqNullSafe(True)).alias("rejected"),
        F.col("invoice_timestamp").isNull().alias("untimed"),
        _is_late(late_after_hours).alias("late"),
        (F.unix_seconds("sent_at") - F.unix_seconds("invoice_timestamp")).alias(
            "delay"
        ),
    )
    # Streaming has no exact distinct count, so union deduplicated lines with all deliveries and count each.
    totals = (
        deduplicate_feed(lines)
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("file_no")
        .agg(
            F.count("is_delivery").alias("deliveries"),
            F.count("line_id").alias("line_count"),
            *(F.count_if(flag).alias(flag) for flag in ("rejected", "untimed", "late")),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return target.upsert(totals, "feed_health", ["file_no"])


def _is_late(hours: int) -> Column:
    """Return whether a line was sent more than ``hours`` after its event time, or null if it has none."""
    return F.col("sent_at") > F.col("invoice_timestamp") + F.make_dt_interval(
        hours=F.lit(hours)
    )
