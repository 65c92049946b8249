"""Standard sales reports. Each takes a sales DataFrame and returns rows numbered by ``position``.

Null timestamps, descriptions and countries form their own groups and sort first. Rankings break
ties on their grouping keys, so results are deterministic regardless of input partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import rfm
from tillroll.functions import dates
from tillroll.functions.measures import customers, orders, pence, revenue, units
from tillroll.operators.cleaning import filter_known_customers
from tillroll.operators.ranking import with_row_number, top
from tillroll.schema import HOME_MARKET

DEFAULT_TOP = 10


def monthly_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year_month").agg(revenue(), orders(), units())


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue, orders and units for each month with sales, in chronological order."""
    return with_row_number(monthly_totals(sales), ["year_month"])


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per day of the week, Monday to Sunday."""
    totals = sales.groupBy(F.weekday("invoice_timestamp").alias("weekday")).agg(
        revenue()
    )
    day_name = dates.weekday_name(F.col("weekday")).alias("day_of_week")
    return with_row_number(totals, ["weekday"]).select("position", day_name, "revenue")


def hourly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per hour of the day, aggregated across all dates."""
    return with_row_number(sales.groupBy("hour").agg(revenue()), ["hour"])


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by stock code and description. A renamed product has multiple rows."""
    return sales.groupBy("stock_code", "description").agg(revenue())


def product_sort_order(measure: str = "revenue") -> list[Column | str]:
    return [F.desc(measure), "stock_code", "description"]


def top_products_revenue(sales: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    return top(product_totals(sales), n, product_sort_order())


def top_products_quantity(sales: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    totals = sales.groupBy("stock_code", "description").agg(units("quantity_sold"))
    return top(totals, n, product_sort_order("quantity_sold"))


def top_customers(sales: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Return the top ``n`` known customers by revenue, with their order and unit counts."""
    totals = (
        filter_known_customers(sales)
        .groupBy("customer_id")
        .agg(revenue(), orders(), units())
    )
    return top(totals, n, [F.desc("revenue"), "customer_id"])


def customer_rfm(sales: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Return recency, frequency and monetary value for the top ``n`` customers by spend."""
    return top(rfm(sales), n, [F.desc("monetary"), "customer_id"])


def country_revenue(sales: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Return the top ``n`` countries by revenue, with counts of orders and known customers."""
    # Two distinct counts expand their input threefold, so pre-aggregate the lines by order.
    per_order = sales.groupBy("country", "invoice_no", "customer_id").agg(pence())
    totals = per_order.groupBy("country").agg(revenue(), orders(), customers())
    return top(totals, n, [F.desc("revenue"), "country"])


def export_markets(
    country_ranking: DataFrame, home_market: str = HOME_MARKET
) -> DataFrame:
    """Remove the home market from a country ranking and renumber it, without adding a replacement."""
    export_countries = country_ranking.filter(~F.col("country").eqNullSafe(home_market))
    return with_row_number(
        export_countries.withColumnRenamed("position", "overall"), ["overall"]
    ).drop("overall")
