"""Price analytics: median prices, outliers, price history and elasticity of demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.money import to_decimal_price
from tillroll.operators.cleaning import filter_valid_timestamps
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_total
from tillroll.scratch import materialize

OUTLIER_FACTOR = 5


def median_prices(sales: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute each product's exact ``median_price``, and ``twice_median`` as a decimal if representable.

    The median comes from a histogram, so a high-volume product contributes one row per distinct price
    rather than per sale, and the running total is range-partitioned across tasks. For pre-aggregated
    input, ``weight`` is the number of sales that each row represents.
    """
    histogram = sales.groupBy("stock_code", "unit_price").agg(
        F.sum(F.lit(1) if weight is None else weight).alias("lines")
    )
    cumulative = materialize(
        with_running_total(histogram, ["stock_code", "unit_price"], "lines")
    )
    bin_start = F.col("running_total") - F.col("lines")
    bin_end = F.col("running_total")
    midpoints = cumulative.groupBy("stock_code").agg(
        (F.min(bin_start) + F.max(bin_end)).alias("twice_centre")
    )
    is_median_bin = F.col("twice_centre").between(bin_start * 2, bin_end * 2)
    low = F.min("unit_price")
    high = F.max("unit_price")
    twice_median = to_decimal_price(low) + to_decimal_price(high)
    median = F.coalesce(twice_median.cast("double") / 2, low + (high - low) / 2)
    median_bins = lookup_join(cumulative, midpoints, "stock_code").filter(is_median_bin)
    return median_bins.groupBy("stock_code").agg(
        median.alias("median_price"), twice_median.alias("twice_median")
    )


def classify_price(factor: int = OUTLIER_FACTOR) -> Column:
    """Return 'too_high' or 'too_low' if ``unit_price`` is over ``factor`` times above or below the median.

    Compares doubles, falling back to decimals near the threshold where rounding could change the result.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    twice_price = to_decimal_price(price) * 2
    twice_median = F.col("twice_median")

    def exceeds_factor(ratio: Column, exact_comparison: Column) -> Column:
        return F.when(
            F.abs(ratio - factor) < factor * 1e-15, exact_comparison
        ).otherwise(ratio > factor)

    too_high = exceeds_factor(price / median, twice_price > twice_median * factor)
    too_low = exceeds_factor(median / price, twice_median > twice_price * factor)
    return F.when(too_high, "too_high").when(too_low, "too_low")


def price_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return sales priced far enough from the product's median to be likely data entry errors."""
    return (
        lookup_join(sales, median_prices(sales), "stock_code")
        .filter(classify_price(factor).isNotNull())
        .select(
            "invoice_no",
            "stock_code",
            "quantity",
            "unit_price",
            "median_price",
            "total_price",
        )
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 history of daily modal prices. Ties go to the higher price."""
    price_counts = (
        filter_valid_timestamps(sales)
        .groupBy("stock_code", "day", "unit_price")
        .count()
    )
    modal_price = F.max(F.struct("count", "unit_price"))["unit_price"].alias(
        "unit_price"
    )
    daily_prices = price_counts.groupBy("stock_code", "day").agg(modal_price)
    # The window functions run over one row per product and date, and share a single shuffle.
    product_window = Window.partitionBy("stock_code")
    price_changed = (
        ~F.lag("unit_price")
        .over(product_window.orderBy("day"))
        .eqNullSafe(F.col("unit_price"))
    )
    return (
        daily_prices.withColumn("changed_on", F.when(price_changed, F.col("day")))
        .withColumn(
            "valid_from", F.max("changed_on").over(product_window.orderBy("day"))
        )
        .groupBy("stock_code", "valid_from", "unit_price")
        .agg(F.count("*").alias("sale_days"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(product_window.orderBy("valid_from"))
        )
        .select("stock_code", "valid_from", "valid_to", "unit_price", "sale_days")
    )


def price_elasticity(
    sales: DataFrame, min_weeks: int = 10, min_variance: float = 1e-4
) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log weekly mean price for each product.

    Products with too few weeks or too little price variance for a meaningful fit are excluded.
    """
    weekly = (
        filter_valid_timestamps(sales)
        .groupBy("stock_code", dates.week_start(F.col("day")))
        .agg(
            F.log(
                F.sum(F.col("quantity") * F.col("unit_price")) / F.sum("quantity")
            ).alias("x"),
            F.log(F.sum("quantity")).alias("y"),
        )
    )
    is_constant_demand = F.min("y") == F.max("y")
    return (
        weekly.groupBy("stock_code")
        .agg(
            F.count("*").alias("weeks"),
            F.when(is_constant_demand, 0.0)
            .otherwise(F.regr_slope("y", "x"))
            .alias("elasticity"),
            F.when(is_constant_demand, F.min("y"))
            .otherwise(F.regr_intercept("y", "x"))
            .alias("intercept"),
            F.var_pop("x").alias("variance"),
        )
        .filter((F.col("weeks") >= min_weeks) & (F.col("variance") > min_variance))
        .drop("variance")
    )
