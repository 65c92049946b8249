"""Helpers for daily time series, which have one row per date and do not grow with sales volume."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_missing_dates(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the earliest and latest dates."""
    span_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), F.col(date_col)
    )
    spans_df = daily_df.withColumn("_span", F.sequence(date_col, span_end))
    is_observed = F.col("_day") == F.col(date_col)
    return spans_df.withColumn("_day", F.explode("_span")).select(
        F.col("_day").alias(date_col),
        *(
            F.when(is_observed, F.col(name)).alias(name)
            for name in daily_df.columns
            if name != date_col
        ),
    )


def trailing_window(date_col: str, days: int) -> WindowSpec:
    """Return a window of ``days`` rows ending at the current row. The series must have no gaps."""
    return Window.orderBy(date_col).rowsBetween(1 - days, 0)
