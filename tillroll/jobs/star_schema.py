"""Build a star schema from flat sales: a fact table, a product dimension and an SCD Type 2 customer dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.products import most_common_descriptions
from tillroll.functions import measures
from tillroll.operators.joins import LookupTable
from tillroll.operators.ranking import with_running_total
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.tables import replace_table

_PRODUCT_COLUMNS = ["product_key", "stock_code", "description"]
_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "country", "valid_from", "valid_to"]
_MEASURE_COLUMNS = ["quantity", "total_price"]


def load_star_schema(sales: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``products``, ``customers`` and ``sales`` tables under ``folder`` and return their join.

    Surrogate keys are assigned in stock code and customer version order, so they are deterministic.
    """
    products, (customers, versions_by_day) = run_concurrently(
        sales.sparkSession,
        [
            lambda: replace_table(
                _build_product_dimension(sales), f"{folder}/products"
            ),
            lambda: _write_customer_dimension(sales, f"{folder}/customers"),
        ],
    )
    sales_with_visit = sales.withColumn("visit", F.struct("customer_id", "day"))
    keyed_sales = LookupTable(products.drop("description")).join(
        sales_with_visit, "stock_code"
    )
    keyed_sales = LookupTable(versions_by_day).join(
        keyed_sales, "visit", like=sales_with_visit
    )
    fact_columns = (
        "invoice_no",
        F.col("day").alias("sale_date"),
        "product_key",
        "customer_key",
        *_MEASURE_COLUMNS,
    )
    joined = facts = replace_table(keyed_sales.select(*fact_columns), f"{folder}/sales")
    for dimension, key in ((products, "product_key"), (customers, "customer_key")):
        check_referential_integrity(facts, dimension, key)
        joined = LookupTable(dimension).join(joined, key, like=facts)
    return joined.select(
        "invoice_no",
        "sale_date",
        *_PRODUCT_COLUMNS,
        *_CUSTOMER_COLUMNS,
        *_MEASURE_COLUMNS,
    )


def check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    """Raise ``RuntimeError`` unless every fact row matches exactly one dimension row."""
    match_counts = (
        facts.select(key).distinct().join(dimension.groupBy(key).count(), key, "left")
    )
    if violation := match_counts.filter(~F.col("count").eqNullSafe(1)).first():
        raise RuntimeError(
            f"{key} {violation[key]} has {violation['count'] or 0} rows in its dimension"
        )


def _build_product_dimension(sales: DataFrame) -> DataFrame:
    counts = materialize(
        sales.groupBy("stock_code", "description").agg(measures.line_count())
    )
    products = (
        counts.select("stock_code")
        .distinct()
        .join(most_common_descriptions(counts), "stock_code", "left")
    )
    return _with_surrogate_key(products, ["stock_code"], "product_key").select(
        *_PRODUCT_COLUMNS
    )


def _write_customer_dimension(
    sales: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the dimension and return it with a lookup from ``visit`` (customer, day) to the effective version's key.

    A new version starts when the most frequent country in a customer's daily sales changes. Sales
    with no customer or date, or before the customer's first known country, map to a version with
    null country and validity dates.
    """
    country_counts = sales.groupBy("customer_id", "day", "country").count()
    is_eligible = (
        F.col("customer_id").isNotNull()
        & F.col("day").isNotNull()
        & (F.col("country") != "")
    )
    most_common_country = F.min(
        F.when(is_eligible, F.struct(-F.col("count"), "country"))
    )["country"]
    # Aggregate first so that the windows process one row per customer and day, regardless of account size.
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    country_changed = ~F.col("country").eqNullSafe(
        F.lag("country").over(customer_window)
    )
    customer_days = materialize(
        country_counts.groupBy("customer_id", "day")
        .agg(most_common_country.alias("country"))
        .withColumn(
            "country", F.last("country", ignorenulls=True).over(customer_window)
        )
        .withColumn("changed_on", F.when(country_changed, F.col("day")))
        .withColumn("valid_from", F.max("changed_on").over(customer_window))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    versions = customer_days.select("customer_id", "country", "valid_from").distinct()
    versions = versions.withColumn(
        "valid_to", F.when(F.col("valid_from").isNotNull(), next_valid_from)
    )
    key_columns = ["customer_id", "valid_from"]
    stored = replace_table(
        _with_surrogate_key(versions, key_columns, "customer_key").select(
            *_CUSTOMER_COLUMNS
        ),
        path,
    )
    # Wrap the join key in a struct to make the join null-safe.
    version_key = F.struct(*key_columns).alias("version")
    visits = customer_days.select(
        F.struct("customer_id", "day").alias("visit"), version_key
    )
    return stored, visits.join(
        stored.select(version_key, "customer_key"), "version"
    ).drop("version")


def _with_surrogate_key(df: DataFrame, order_by: list[str], key: str) -> DataFrame:
    numbered = with_running_total(df.withColumn("one", F.lit(1)), order_by, "one")
    return numbered.withColumnRenamed("position", key)
