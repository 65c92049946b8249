"""Sales cube of revenue, units, orders and customers by month, country and product.

Distinct counts are not additive, so a standard cube with two of them expands each sale into 24 rows.
Here, an order or customer that appears in several (month, country) cells is counted only in its first
cell within each subtotal. This makes the counts additive, so subtotals are sums of aggregated cells.

Sales are shuffled once by product, and each task computes the cells and subtotals of its products.
The all-products total and skewed products that are too large for one task are instead pre-aggregated
to one row per cell and order or customer, then repartitioned by order or customer for counting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators.joins import deterministic_salt
from tillroll.scratch import materialize, workspace
from tillroll.session import SHUFFLE_PARTITIONS, overridden, partitions_at_least

_COLUMNS = [
    "customer_id",
    "country",
    "year_month",
    "invoice_no",
    "stock_code",
    "pence",
    "quantity",
]
_CELL_KEYS = ["year_month", "country"]
_DIMENSIONS = [*_CELL_KEYS, "stock_code"]
_DISTINCT_COUNT_COLUMNS = {"orders": "invoice_no", "customers": "customer_id"}
_OCCURRENCE_KEYS = ["stock_code", *_DISTINCT_COUNT_COLUMNS.values()]
# Grouping columns for each level, excluding the product.
_GROUPING_SETS = {0: _CELL_KEYS, 2: ["year_month"], 4: ["country"], 6: []}
_SUBTOTAL_COUNT_COLUMNS = [
    f"{name}_{level}" for name in _DISTINCT_COUNT_COLUMNS for level in _GROUPING_SETS
]
_SAMPLE_FRACTION = 0.01
_MAX_SKEWED_PRODUCTS = 100_000


def sales_cube(sales: DataFrame, sales_per_task: int = 300_000) -> DataFrame:
    """Compute all eight grouping sets, with exact distinct counts, in one scan of the sales.

    A rolled-up dimension is null and adds 4 (month), 2 (country) or 1 (product) to ``level``,
    which distinguishes subtotals from rows whose month or country is null in the data.

    The required columns are materialized until the cube is complete. Stock codes are sampled to
    detect skewed products with more than ``sales_per_task`` sales. Sampling only affects
    partitioning; every sale is counted.
    """
    spark = sales.sparkSession
    with workspace(spark) as persist_result:
        staged_sales = materialize(sales.select(*_COLUMNS))
        num_partitions, is_skewed = _plan_partitioning(staged_sales, sales_per_task)
        unskewed = _explode_occurrences(
            staged_sales.filter(~is_skewed).repartition(num_partitions, "stock_code")
        )
        skewed = _repartition_skewed(staged_sales, num_partitions, is_skewed)
        with overridden(spark, {SHUFFLE_PARTITIONS: num_partitions}):
            return persist_result(
                _aggregate_subtotals(unskewed).union(_aggregate_subtotals(skewed))
            )


def _aggregate_subtotals(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences into cube rows. Input already partitioned by product needs no shuffle."""

    def subtotal_struct(level: int) -> Column:
        return F.struct(
            (F.col("stock_code").isNull().cast("int") + level).alias("level"),
            *(
                F.when(F.lit(name in _GROUPING_SETS[level]), F.col(name)).alias(name)
                for name in _CELL_KEYS
            ),
            *(F.col(f"{name}_{level}").alias(name) for name in _DISTINCT_COUNT_COLUMNS),
        )

    return (
        _build_additive_cells(occurrences)
        .select(
            "stock_code",
            "pence",
            "quantity",
            F.inline(F.array(*map(subtotal_struct, _GROUPING_SETS))),
        )
        .groupBy("level", *_DIMENSIONS)
        .agg(
            measures.revenue(),
            measures.units(),
            *measures.totals(*_DISTINCT_COUNT_COLUMNS),
        )
    )


def _build_additive_cells(occurrences: DataFrame) -> DataFrame:
    """Return one row per cell and product, with amounts and counts that sum to each subtotal."""
    cells = _count_first_occurrences(occurrences).groupBy(*_DIMENSIONS)
    return cells.agg(*measures.totals("pence", "quantity", *_SUBTOTAL_COUNT_COLUMNS))


def _plan_partitioning(sales: DataFrame, sales_per_task: int) -> tuple[int, Column]:
    """Return a partition count and a predicate for skewed products, both estimated from a sample."""
    sample = sales.select(F.xxhash64("stock_code").alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    estimated_sizes = sample.rollup("key").agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("size")
    )
    oversized = estimated_sizes.filter(F.col("size") > sales_per_task).orderBy(
        F.desc("size")
    )
    skewed_sizes = dict(oversized.take(_MAX_SKEWED_PRODUCTS))
    num_partitions = partitions_at_least(
        sales.sparkSession, skewed_sizes.pop(None, 0), sales_per_task
    )
    # A single SQL string passes thousands of keys to the JVM in one call.
    keys_sql = ", ".join(map(str, skewed_sizes))
    return num_partitions, (
        F.expr(f"xxhash64(stock_code) IN ({keys_sql})")
        if skewed_sizes
        else F.lit(False)
    )


def _repartition_skewed(
    sales: DataFrame, num_partitions: int, is_skewed: Column
) -> DataFrame:
    """Pre-aggregate and repartition occurrences for skewed products and the overall total (null code)."""

    def pre_aggregate(df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = _explode_occurrences(df).groupBy(
            *extra_keys, *_CELL_KEYS, *_OCCURRENCE_KEYS
        )
        return grouped.agg(measures.pence(), measures.units()).drop(*extra_keys)

    # Map-side aggregation collapses an order's lines into one row before any shuffle.
    all_products = pre_aggregate(
        sales.withColumn("stock_code", F.lit(None).cast("string"))
    )
    # That barely helps within a product, so first salt its sales into buckets that fit in a task.
    # The source partition ID splits very large orders. More buckets than tasks balances the load.
    salt = deterministic_salt(
        F.struct("invoice_no", F.spark_partition_id()), F.lit(4 * num_partitions)
    )
    salted = (
        sales.filter(is_skewed)
        .withColumn("part", salt)
        .repartition(num_partitions, "stock_code", "part")
    )
    return all_products.union(pre_aggregate(salted, "part")).repartition(
        num_partitions, *_OCCURRENCE_KEYS
    )


def _explode_occurrences(sales: DataFrame) -> DataFrame:
    """Explode each sale into an order row with the amounts and, if the customer is known, a customer row."""
    is_order = F.col("is_order")
    customer_id = F.col("customer_id")
    order_cols = {
        name: F.when(is_order, F.col(name))
        for name in ("invoice_no", "pence", "quantity")
    }
    return (
        sales.withColumn("is_order", F.explode(F.lit([True, False])))
        .filter(is_order | customer_id.isNotNull())
        .withColumns(order_cols | {"customer_id": F.when(~is_order, customer_id)})
    )


def _count_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Add 0/1 flags that count each order and customer once per product and subtotal."""
    # Each window partition is one order or customer: a subset of an unskewed product's sales, or at most
    # one row per cell and salt bucket. Leading with a hash avoids most string comparisons in the sort.
    occurrence_window = Window.partitionBy("digest", *_OCCURRENCE_KEYS)
    by_cell = occurrence_window.orderBy(*_CELL_KEYS)
    by_country = occurrence_window.orderBy("country")
    window_cols = {
        "number": F.row_number().over(by_cell),
        "cell_start": F.rank().over(by_cell),
        "month_before": F.lag("year_month").over(by_cell),
        "starts_country": F.row_number().over(by_country) == F.rank().over(by_country),
    }
    row_number = F.col("number")
    is_first_by_level = {
        0: row_number == F.col("cell_start"),
        2: (row_number == 1) | ~F.col("month_before").eqNullSafe(F.col("year_month")),
        4: F.col("starts_country"),
        6: row_number == 1,
    }
    count_cols = {
        f"{name}_{level}": (F.col(column).isNotNull() & is_first).cast("bigint")
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
        for level, is_first in is_first_by_level.items()
    }
    return (
        occurrences.withColumn("digest", F.xxhash64(*_OCCURRENCE_KEYS))
        .withColumns(window_cols)
        .withColumns(count_cols)
    )
