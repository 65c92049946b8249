"""The six dashboard chart series, as one long-format table usable by any charting tool."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.reports import export_markets
from tillroll.functions.text import to_label, title_case
from tillroll.schema import HOME_MARKET

CHARTED_REPORTS = (
    "monthly_revenue",
    "weekday_revenue",
    "hourly_revenue",
    "top_products_revenue",
    "top_products_quantity",
    "country_revenue",
)
_LABEL_WIDTH = 34


def chart_series(
    reports: Mapping[str, DataFrame], home_market: str = HOME_MARKET
) -> DataFrame:
    """Union the numbered reports, keyed by name, into (series, position, label, value) rows.

    The home market is excluded from the country chart because it would dominate the scale.
    """
    months, weekdays, hours, top_by_revenue, top_by_quantity, countries = map(
        reports.get, CHARTED_REPORTS
    )
    product_label = F.substring(title_case(F.col("description")), 1, _LABEL_WIDTH)
    series_specs = {
        "month": (months, F.col("year_month"), "revenue"),
        "dow": (weekdays, F.substring("day_of_week", 1, 3), "revenue"),
        "hour": (hours, F.concat(to_label(F.col("hour")), F.lit("h")), "revenue"),
        "prodRev": (top_by_revenue, product_label, "revenue"),
        "prodQty": (top_by_quantity, product_label, "quantity_sold"),
        "country": (
            export_markets(countries, home_market),
            F.col("country"),
            "revenue",
        ),
    }
    series_dfs = (
        report.select(
            F.lit(name).alias("series"),
            F.col("position").cast("int"),
            to_label(label).alias("label"),
            F.col(measure).cast("double").alias("value"),
        )
        for name, (report, label, measure) in series_specs.items()
    )
    return reduce(DataFrame.unionByName, series_dfs)
