"""Streaming product analytics: trending products and price alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.prices import OUTLIER_FACTOR, median_prices, classify_price
from tillroll.analytics.reports import DEFAULT_TOP
from tillroll.functions.measures import total
from tillroll.functions.money import to_digit_groups, from_digit_groups, pence_to_pounds
from tillroll.operators.cleaning import deduplicate_feed, valid_sales
from tillroll.operators.joins import LookupTable
from tillroll.operators.ranking import top_per_group
from tillroll.scratch import materialize
from tillroll.streaming.ingest import deduplicate_sales
from tillroll.streaming.runner import StreamJob, StreamTarget

_TRENDING_SCHEMA = "window_start date, position int, stock_code string, quantity bigint, revenue double"
_ALERT_SCHEMA = (
    "line_id bigint, invoice_no string, stock_code string, unit_price double, "
    "median_price double, alert string"
)


def start_trending_products(
    feed: DataFrame, target: StreamTarget, window_days: int = 7, n: int = DEFAULT_TOP
) -> StreamJob:
    """Maintain the top ``n`` products by quantity per sliding window of ``window_days`` calendar days.

    Quantities only increase, so a window's new top ``n`` can be computed from its previous top ``n``
    and the products updated in the batch, without rereading any other totals.
    """
    amount_cols = {
        f"pence_{i}": group for i, group in enumerate(to_digit_groups(F.col("pence")))
    }
    sales = deduplicate_sales(
        feed.withColumns(amount_cols), "day", "stock_code", "quantity", *amount_cols
    )
    totals = _window_totals(sales, list(amount_cols), window_days)
    table = target.table(
        feed.sparkSession, "trending_products", _TRENDING_SCHEMA, ["window_start"]
    )

    def get_top_products(df: DataFrame) -> DataFrame:
        return top_per_group(
            df, ["window_start"], n, [F.desc("quantity"), "stock_code"]
        )

    def write_ranking(batch_df: DataFrame, batch_id: int) -> None:
        windows = batch_df.select("stock_code", F.inline("windows")).filter(
            F.col("quantity") > 0
        )
        batch_top = materialize(get_top_products(windows))
        previous_top = table.read(before=batch_id).join(
            batch_top, "window_start", "semi"
        )
        unchanged = previous_top.join(batch_top, ["window_start", "stock_code"], "anti")
        table.write(get_top_products(unchanged.unionByName(batch_top)), batch_id)

    return StreamJob(
        [target.each_batch(totals, "trending_products", write_ranking, "update")],
        table.read,
    )


def start_price_alerts(
    feed: DataFrame,
    history: DataFrame,
    target: StreamTarget,
    factor: int = OUTLIER_FACTOR,
) -> StreamJob:
    """Append one alert for each sale with an unknown product or an outlier price.

    Median prices are computed from ``history`` once, at startup. Redelivered lines are deduplicated
    against the small alerts table, so the job keeps no state for lines that trigger no alert.
    """
    medians = LookupTable(median_prices(valid_sales(history)))
    sales = valid_sales(feed).select(
        "line_id", "invoice_no", "stock_code", "unit_price"
    )
    # Every previously sold product has a median, so null means the left join found no match.
    is_unknown = F.col("median_price").isNull()
    alert = F.when(is_unknown, "unknown_product").otherwise(classify_price(factor))
    table = target.table(
        feed.sparkSession, "price_alerts", _ALERT_SCHEMA, bucket_by="line_id"
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        classified = medians.join(batch_df, "stock_code", "left").withColumn(
            "alert", alert
        )
        alerts = deduplicate_feed(classified.dropna(subset="alert"))
        table.write(
            alerts.join(table.read(before=batch_id, near=alerts), "line_id", "anti"),
            batch_id,
        )

    return StreamJob(
        [target.each_batch(sales, "price_alerts", write_alerts)], table.read
    )


def _window_totals(
    sales: DataFrame, amount_cols: list[str], window_days: int
) -> DataFrame:
    """Compute running totals per product, packing ``window_days`` consecutive windows into each state row.

    Each sale then updates at most two rows instead of one per overlapping window. ``amount_cols``
    hold the amount as digit groups because decimal sums would dominate the cost of the shuffle.
    """
    day = F.unix_date("day")
    blocks = F.explode(
        F.sequence(
            F.floor((day - window_days + 1) / window_days), F.floor(day / window_days)
        )
    )

    def aggregate_window(offset: int) -> Column:
        start = (F.col("block") * window_days + offset).cast("int")
        in_window = day.between(start, start + window_days - 1)
        units, *groups = (
            total(F.when(in_window, F.col(c)).otherwise(0))
            for c in ["quantity", *amount_cols]
        )
        return F.struct(
            F.date_from_unix_date(start).alias("window_start"),
            units.alias("quantity"),
            pence_to_pounds(from_digit_groups(groups)).alias("revenue"),
        )

    windows = F.array(*map(aggregate_window, range(window_days))).alias("windows")
    return sales.withColumn("block", blocks).groupBy("stock_code", "block").agg(windows)
