"""Product analytics: catalog, revenue rankings, ABC classification and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.prices import median_prices
from tillroll.analytics.reports import DEFAULT_TOP, product_sort_order
from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds, safe_ratio
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group, with_running_total
from tillroll.scratch import materialize


def most_common_descriptions(description_counts: DataFrame) -> DataFrame:
    """Return each stock code's top description by ``line_count`` and its distinct description count."""
    most_common = F.min(F.struct(-F.col("line_count"), "description"))["description"]
    return (
        description_counts.filter(F.col("description") != "")
        .groupBy("stock_code", "description")
        .agg(F.sum("line_count").alias("line_count"))
        .groupBy("stock_code")
        .agg(most_common.alias("description"), F.count("*").alias("label_count"))
    )


def product_catalog(sales: DataFrame) -> DataFrame:
    """Return each stock code's most common description, median price, sales date range and revenue."""
    variants = materialize(
        sales.groupBy("stock_code", "description", "unit_price").agg(
            measures.line_count(),
            measures.pence(),
            F.min("day").alias("first_sold"),
            F.max("day").alias("last_sold"),
        )
    )
    totals = variants.groupBy("stock_code").agg(
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        measures.revenue(),
    )
    return (
        totals.join(median_prices(variants, F.col("line_count")), "stock_code")
        .join(most_common_descriptions(variants), "stock_code", "left")
        .select(
            "stock_code",
            "description",
            F.coalesce("label_count", F.lit(0)).alias("label_count"),
            "median_price",
            "first_sold",
            "last_sold",
            "revenue",
        )
    )


def top_products_per_market(sales: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Return each country's top ``n`` products by revenue, with their share of the country total."""
    totals = materialize(
        sales.groupBy("country", "stock_code", "description").agg(measures.pence())
    )
    market_totals = totals.groupBy(F.col("country").alias("market")).agg(
        F.sum("pence").alias("whole")
    )
    return (
        top_per_group(totals, ["country"], n, product_sort_order("pence"))
        .join(market_totals, F.col("country").eqNullSafe(F.col("market")))
        .select(
            "country",
            "position",
            "stock_code",
            "description",
            pence_to_pounds(F.col("pence")).alias("revenue"),
            safe_ratio(F.col("pence"), F.col("whole")).alias("country_share"),
        )
    )


def product_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each stock code an ABC class from the cumulative revenue share of higher-ranked codes."""
    totals = sales.groupBy("stock_code").agg(measures.pence())
    ranked = with_running_total(totals, [F.desc("pence"), "stock_code"], "pence")
    scaled_prior_total = (F.col("running_total") - F.col("pence")) * 100
    grand_total = F.col("grand_total")
    abc_class = (
        F.when(scaled_prior_total < grand_total * a_percent, "A")
        .when(scaled_prior_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        pence_to_pounds(F.col("pence")).alias("revenue"),
        "position",
        safe_ratio(F.col("running_total"), grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_identity(sales: DataFrame) -> DataFrame:
    """Resolve stock codes linked by a shared description, directly or transitively, to one product."""
    variants = materialize(
        sales.filter(F.col("stock_code") != "")
        .groupBy("stock_code", "description")
        .agg(measures.pence())
    )
    described_variants = variants.filter(F.col("description") != "")
    # Linking each code to one anchor per description gives the same components as linking every pair.
    anchors = described_variants.groupBy("description").agg(
        F.min("stock_code").alias("anchor")
    )
    edges = lookup_join(described_variants, anchors, "description").select(
        "stock_code", "anchor"
    )
    return summarise_product_components(variants, edges).toDF(
        "stock_code", "product_code", "code_count", "product_revenue"
    )


def summarise_product_components(sales: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each stock code with the smallest code, size and revenue of its connected component."""
    code_totals = sales.groupBy("stock_code").agg(measures.pence())
    components = connected_components(edges).withColumnRenamed("node", "stock_code")
    members = materialize(
        code_totals.join(components, "stock_code", "left").withColumn(
            "component", F.coalesce("component", "stock_code")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("stock_code").alias("first_code"),
        F.count("*").alias("codes"),
        measures.revenue(),
    )
    return lookup_join(members, component_stats, "component").select(
        "stock_code", "first_code", "codes", "revenue"
    )
