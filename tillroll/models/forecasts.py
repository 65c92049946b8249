"""Revenue and demand forecasts for the weeks after a cutoff, trained only on data before it."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, measures
from tillroll.operators.series import fill_missing_dates
from tillroll.scratch import materialize
from tillroll.session import run_concurrently

_LEVEL_HALF_LIFE_DAYS = 91
# Smooth each calendar effect with a prior of this many average days, so unseen effects default to 1.
_PRIOR_DAYS = 0.25
_FIT_ITERATIONS = 20


def daily_revenue_forecast(
    sales: DataFrame, cutoff: date, days: int = 28, **options
) -> DataFrame:
    """Return daily forecast and actual revenue for ``days`` from the cutoff, using ``seasonal_forecast``."""
    daily = sales.groupBy("day").agg(measures.revenue("actual"))
    forecast = seasonal_forecast(daily, cutoff, days, **options).select(
        "day", "forecast", "actual"
    )
    return forecast.toDF("sale_date", "forecast_revenue", "actual_revenue")


def product_demand_forecast(
    sales: DataFrame, cutoff: date, weeks: int = 4, half_life_weeks: float = 10
) -> DataFrame:
    """Return weekly forecast and actual units from the cutoff for each product sold before it.

    Per-product sales are too sparse to estimate seasonality, so the seasonal model forecasts total
    units and allocates them to products by recency-weighted market share.
    """
    week = F.floor(F.datediff("day", F.lit(cutoff)) / 7).cast("int")
    totals = materialize(
        sales.withColumn("week", week)
        .groupingSets([["stock_code", "week"], ["day"]], "stock_code", "week", "day")
        .agg(measures.units("units"))
    )
    weekly_units = totals.select("stock_code", "week", "units").dropna()
    daily_totals = totals.select("day", F.col("units").alias("actual")).dropna()
    shares, daily_forecast = run_concurrently(
        sales.sparkSession,
        [
            lambda: _compute_market_shares(
                weekly_units.filter(F.col("week") < 0), half_life_weeks
            ),
            lambda: seasonal_forecast(daily_totals, cutoff, weeks * 7),
        ],
    )
    weekly_forecast = daily_forecast.groupBy(week).agg(F.sum("forecast"))
    market_units = F.lit([units for _, units in sorted(weekly_forecast.collect())])
    return (
        shares.select("*", F.posexplode(market_units).alias("week", "market"))
        .join(
            weekly_units.filter(F.col("week").between(0, weeks - 1)),
            ["stock_code", "week"],
            "left",
        )
        .select(
            "stock_code",
            F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"),
            (F.col("share") * F.col("market")).alias("forecast_units"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
        )
    )


def seasonal_forecast(
    daily: DataFrame,
    cutoff: date,
    days: int,
    spike_factor: float | None = None,
    skip_gaps: bool = False,
) -> DataFrame:
    """Return (day, actual, forecast) rows from the cutoff onwards, given a (day, actual) series.

    The model multiplies the recent level by weekday, month and year-end holiday effects. By default
    it trains on the unmodified history. ``spike_factor`` caps daily values at that multiple of the
    non-zero median. ``skip_gaps`` excludes weeks without sales, for data with known missing records.
    """
    end = cutoff + timedelta(days - 1)
    boundary_rows = daily.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit([cutoff, end])), F.lit(0)
    )
    by_day = daily.filter(F.col("day") <= end).union(boundary_rows).groupBy("day")
    series = materialize(
        fill_missing_dates(by_day.agg(F.sum("actual").alias("actual")), "day").fillna(0)
    )

    history = series.filter(F.col("day") < cutoff)
    if skip_gaps:
        week_total = F.sum("actual").over(
            Window.partitionBy(dates.week_start(F.col("day")))
        )
        history = history.withColumn("week_total", week_total).filter(
            F.col("week_total") > 0
        )
    if spike_factor:
        nonzero_median = history.select(F.median(F.nullif("actual", F.lit(0)))).scalar()
        history = history.withColumn(
            "actual", F.least("actual", nonzero_median * spike_factor)
        )
    return series.filter(F.col("day") >= cutoff).withColumn(
        "forecast", _fit_seasonality(history, cutoff)
    )


def _fit_seasonality(history: DataFrame, cutoff: date) -> Column:
    """Fit the seasonal model and return its forecast as a column expression.

    Uses iterative proportional fitting on the totals of at most 98 calendar cells. This solves the
    same equations as a Poisson regression, but outliers cannot make it diverge.
    """
    day = F.col("day")
    is_holiday = ~F.date_format(day, "MM-dd").between("01-02", "12-23")
    features = F.weekday(day), F.month(day) - 1, is_holiday.cast("int")
    recency_weight = F.pow(0.5, F.datediff(F.lit(cutoff), day) / _LEVEL_HALF_LIFE_DAYS)
    aggs = (
        F.sum("actual"),
        F.count("*"),
        F.sum(F.col("actual") * recency_weight),
        F.sum(recency_weight),
    )
    cells = (
        np.array(sorted(history.groupBy(*features).agg(*aggs).collect()), float)
        .reshape(-1, 7)
        .T
    )
    indices, (actual, days, weighted_actual, weighted_days) = (
        cells[:3].astype(int),
        cells[3:],
    )
    if not weighted_actual.any():
        return F.lit(0.0)

    effects = np.ones((3, 12))

    def combine_effects() -> np.ndarray:
        return np.take_along_axis(effects, indices, axis=1).prod(axis=0)

    scaled_actual = actual / actual.sum() * days.sum()
    for _ in range(_FIT_ITERATIONS):
        for effect, index in zip(effects, indices):
            effect[:] = 1
            observed, expected = (
                np.bincount(index, w, 12)
                for w in (scaled_actual, days * combine_effects())
            )
            effect[:] = (observed + _PRIOR_DAYS) / (expected + _PRIOR_DAYS)
    # Trailing digits depend on summation order, so round them off to keep forecasts deterministic.
    forecast = F.lit(
        float(f"{weighted_actual.sum() / (weighted_days @ combine_effects()):.6e}")
    )
    for effect, index in zip(effects, features):
        forecast *= F.get(F.lit(effect.round(6).tolist()), index)
    return forecast


def _compute_market_shares(
    weekly_units: DataFrame, half_life_weeks: float
) -> DataFrame:
    """Return each product's share of all recency-weighted units sold since its first sale."""
    # Integer weights keep the sums exact regardless of summation order.
    weight = F.ceil(1e6 * F.pow(F.lit(2), F.col("week") / half_life_weeks)).cast(
        "decimal(7,0)"
    )
    weighted = materialize(weekly_units.withColumn("units", F.col("units") * weight))
    units_since_week = F.sum(F.sum("units")).over(Window.orderBy(F.desc("week")))
    market_totals = weighted.groupBy("week").agg(units_since_week.alias("market_since"))
    return (
        weighted.groupBy("stock_code")
        .agg(F.sum("units").alias("units"), F.min("week").alias("week"))
        .join(market_totals, "week")
        .select(
            "stock_code",
            (F.col("units").cast("double") / F.col("market_since")).alias("share"),
        )
    )
