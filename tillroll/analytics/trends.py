"""Revenue trends over time and across markets. Windows run only on day, month or country aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, measures
from tillroll.functions.money import integer_divide, pence_to_pounds, safe_ratio
from tillroll.operators.cleaning import filter_valid_timestamps
from tillroll.operators.series import fill_missing_dates, trailing_window

_HOURS_PER_DAY = 24


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with a seven-day moving average and year-to-date total."""
    daily = (
        filter_valid_timestamps(sales)
        .groupBy("day")
        .agg(measures.pence(), measures.orders())
    )
    ytd_window = Window.partitionBy(F.year("day")).orderBy("day")
    return (
        fill_missing_dates(daily, "day")
        .fillna(0)
        .select(
            F.col("day").alias("sale_date"),
            pence_to_pounds(F.col("pence")).alias("revenue"),
            "orders",
            pence_to_pounds(
                F.avg(F.col("pence").cast("double")).over(trailing_window("day", 7))
            ).alias("average_7d"),
            pence_to_pounds(F.sum("pence").over(ytd_window)).alias("year_to_date"),
        )
    )


def country_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per country, its share, and month-over-month and year-over-year ratios."""
    month = F.trunc("day", "month").alias("month")
    monthly = (
        filter_valid_timestamps(sales).groupBy("country", month).agg(measures.pence())
    )
    country_window = Window.partitionBy("country").orderBy(
        dates.month_index(F.col("month"))
    )

    def growth_ratio(lag_months: int) -> Column:
        lag_window = country_window.rangeBetween(-lag_months, -lag_months)
        return safe_ratio(F.col("pence"), F.sum("pence").over(lag_window))

    return monthly.select(
        "country",
        dates.year_month(F.col("month")).alias("year_month"),
        pence_to_pounds(F.col("pence")).alias("revenue"),
        safe_ratio(
            F.col("pence"), F.sum("pence").over(Window.partitionBy("month"))
        ).alias("month_share"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Return revenue, orders and the peak single-date order count for all 168 hours of the week."""
    per_order = (
        filter_valid_timestamps(sales)
        .groupBy("day", "hour", "invoice_no")
        .agg(measures.pence())
    )
    # An order can fall in the same slot on two dates, so order counts are not additive across dates.
    slot_totals = (
        per_order.withColumn("slot", F.weekday("day") * _HOURS_PER_DAY + F.col("hour"))
        .groupingSets([["slot", "day"], ["slot"]], "slot", "day")
        .agg(measures.pence(), measures.orders())
    )
    all_slots = sales.sparkSession.range(
        0, len(dates.WEEKDAYS) * _HOURS_PER_DAY, 1, 1
    ).toDF("slot")
    is_subtotal = F.col("day").isNull()
    return (
        slot_totals.unionByName(all_slots, allowMissingColumns=True)
        .groupBy(
            dates.weekday_name((F.col("slot") / _HOURS_PER_DAY).cast("int")).alias(
                "day_of_week"
            ),
            (F.col("slot") % _HOURS_PER_DAY).cast("int").alias("hour"),
        )
        .agg(
            pence_to_pounds(F.sum(F.when(is_subtotal, F.col("pence")))).alias(
                "revenue"
            ),
            measures.total(F.when(is_subtotal, F.col("orders"))).alias("orders"),
            F.count("day").alias("active_days"),
            F.max(F.when(is_subtotal, 0).otherwise(F.col("orders"))).alias(
                "peak_orders"
            ),
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's change in revenue from the previous calendar month.

    Products sold in both months contribute a ``volume_effect`` (the change in units at the previous
    month's average price) and a ``price_effect`` (the remainder). Other products are ``gained`` or
    ``lost``. The four components sum exactly to ``revenue`` minus ``previous_revenue``. Months where
    revenue drops to zero are included, except after the last month with sales.
    """
    month = F.trunc("day", "month").alias("month")
    monthly = (
        filter_valid_timestamps(sales)
        .groupBy("stock_code", month)
        .agg(measures.pence(), measures.units())
    )
    # Emit each total twice: for its own month and as the baseline for the next month.
    exploded = monthly.withColumn("age", F.explode(F.lit([0, 1])))

    def sum_at_lag(name: str, lag_months: int) -> Column:
        return F.sum(F.when(F.col("age") == lag_months, F.col(name)))

    month_over_month = exploded.groupBy(
        "stock_code", F.add_months("month", "age").alias("month")
    ).agg(
        sum_at_lag("pence", 0).alias("now"),
        sum_at_lag("pence", 1).alias("before"),
        integer_divide(
            sum_at_lag("pence", 1) * sum_at_lag("quantity", 0),
            sum_at_lag("quantity", 1),
        ).alias("at_old_price"),
    )
    current = F.col("now")
    previous = F.col("before")
    at_old_price = F.col("at_old_price")
    components = {
        "previous_revenue": previous,
        "volume_effect": at_old_price - previous,
        "price_effect": current - at_old_price,
        "gained": F.when(previous.isNull(), current),
        "lost": F.when(current.isNull(), -previous),
        "revenue": current,
    }
    return (
        month_over_month.groupBy("month")
        .agg(
            *(
                pence_to_pounds(F.sum(expr)).alias(name)
                for name, expr in components.items()
            )
        )
        .withColumn("next_month", F.lead("month").over(Window.orderBy("month")))
        .dropna(subset="next_month")
        .select(dates.year_month(F.col("month")).alias("year_month"), *components)
    )
