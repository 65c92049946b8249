"""Headline business KPIs, overall and by market and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.rollup import ADDITIVE_MEASURES, roll_up, with_additive_measures
from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds, two_place_ratio
from tillroll.session import built_once

# The eleven KPIs in output order, with the labels that the dashboard expects.
KPI_LABELS = {
    "raw_lines": "Lignes brutes",
    "valid_lines": "Lignes de ventes valides",
    "revenue": "Chiffre d'affaires total (£)",
    "orders": "Nombre de commandes (factures)",
    "customers": "Nombre de clients distincts",
    "products": "Nombre de produits distincts",
    "quantity": "Quantite totale vendue",
    "countries": "Nombre de pays",
    "avg_order_value": "Panier moyen / AOV (£)",
    "items_per_order": "Articles moyens par commande",
    "cancellation_pct": "Taux d'annulation (%)",
}


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Compute all eleven KPIs as one row in one scan of the enriched lines. Empty input gives zeros."""
    # Four distinct counts expand the input fivefold, so pre-aggregate lines to orders and products.
    return kpis_from_rollup(
        roll_up(lines, ["invoice_no", "customer_id", "country"], ["stock_code"])
    )


def kpis_from_rollup(rollup: DataFrame) -> DataFrame:
    """Compute the KPI summary from a rollup, summing only order-level rows to avoid double counting."""
    is_order = ~F.col("by_product")
    totals = rollup.withColumns(
        {name: F.when(is_order, F.col(name)) for name in ADDITIVE_MEASURES}
    ).agg(
        *measures.totals(*ADDITIVE_MEASURES),
        measures.orders(),
        measures.customers(),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
    )
    return totals.withColumns(_ratios()).select(*KPI_LABELS)


def unpivot_kpis(summary: DataFrame) -> DataFrame:
    """Unpivot the KPI summary into rows of ``position``, ``indicator`` and ``value``."""
    kpi_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("indicator"),
            F.col(name).cast("double").alias("value"),
        )
        for position, (name, label) in enumerate(KPI_LABELS.items(), 1)
    ]
    return summary.select(F.inline(F.array(*kpi_structs)))


def market_month_kpis(lines: DataFrame) -> DataFrame:
    """Compute KPIs for each country and month in the input, including those with no valid sales."""
    group_keys = ["country", "year_month"]
    order_keys = ["invoice_no", "customer_id"]
    sums = measures.totals(*ADDITIVE_MEASURES)
    per_order = (
        with_additive_measures(lines, *order_keys)
        .groupBy(*group_keys, *order_keys)
        .agg(*sums)
    )
    totals = per_order.groupBy(*group_keys).agg(
        *sums, measures.orders(), measures.customers()
    )
    ratio_cols = ("avg_order_value", "items_per_order", "cancellation_pct")
    return totals.withColumns(_ratios()).select(
        *group_keys, "raw_lines", "revenue", "orders", "customers", *ratio_cols
    )


def cancellation_pct(cancelled_lines: Column, raw_lines: Column) -> Column:
    """Return cancelled lines (not invoices) as a percentage of all lines."""
    return two_place_ratio(cancelled_lines * 10_000, raw_lines)


@built_once
def _ratios() -> dict[str, Column]:
    return {
        "revenue": pence_to_pounds(F.col("pence")),
        "avg_order_value": two_place_ratio(F.col("pence"), F.col("orders")),
        "items_per_order": two_place_ratio(F.col("quantity") * 100, F.col("orders")),
        "cancellation_pct": cancellation_pct(
            F.col("cancelled_lines"), F.col("raw_lines")
        ),
    }
