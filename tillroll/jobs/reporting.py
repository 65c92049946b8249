"""Main batch job: build the KPI file and the eight standard reports from a single scan of the lines."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics import kpis, reports
from tillroll.analytics.rollup import order_sales, product_sales, roll_up
from tillroll.functions import measures
from tillroll.functions.text import to_label
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources import report_csv

KPI_TITLE = "kpis"
# The KPI file's header row is Indicateur,Valeur.
_KPI_HEADER = {"indicator": "indicateur", "value": "valeur"}


@dataclass(frozen=True)
class Report:
    """Definition of a standard report: its build function, input sales and file schema.

    The file name is derived from ``title``. Users and the dashboard rely on it to find the file.
    """

    title: str
    build: Callable[..., DataFrame]
    sales: Callable[[DataFrame], DataFrame]
    schema: str
    is_ranking: bool = True
    measure: str = "revenue"

    def of(self, rollup: DataFrame, top: int = reports.DEFAULT_TOP) -> DataFrame:
        sales = self.sales(rollup)
        return self.build(sales, top) if self.is_ranking else self.build(sales)


REPORTS = {
    "monthly_revenue": Report(
        "Ventes - CA par mois",
        reports.monthly_revenue,
        order_sales,
        "year_month string, revenue double, orders bigint, quantity bigint",
        is_ranking=False,
    ),
    "weekday_revenue": Report(
        "Ventes - CA par jour de semaine",
        reports.weekday_revenue,
        order_sales,
        "day_of_week string, revenue double",
        is_ranking=False,
    ),
    "hourly_revenue": Report(
        "Ventes - CA par heure",
        reports.hourly_revenue,
        order_sales,
        "hour int, revenue double",
        is_ranking=False,
    ),
    "top_products_revenue": Report(
        "Produits - Top par chiffre d'affaires",
        reports.top_products_revenue,
        product_sales,
        "stock_code string, description string, revenue double",
    ),
    "top_products_quantity": Report(
        "Produits - Top par quantite vendue",
        reports.top_products_quantity,
        product_sales,
        "stock_code string, description string, quantity_sold double",
        measure="quantity_sold",
    ),
    "top_customers": Report(
        "Clients - Top par chiffre d'affaires",
        reports.top_customers,
        order_sales,
        "customer_id bigint, revenue double, orders bigint, quantity bigint",
    ),
    "customer_rfm": Report(
        "Clients - Analyse RFM (meilleurs clients)",
        reports.customer_rfm,
        order_sales,
        "customer_id bigint, recency_days int, frequency bigint, monetary double",
        measure="monetary",
    ),
    "country_revenue": Report(
        "Pays - CA par pays",
        reports.country_revenue,
        order_sales,
        "country string, revenue double, orders bigint, customers bigint",
    ),
}


def run_reports(
    lines: DataFrame, folder: str, top: int = reports.DEFAULT_TOP
) -> dict[str, DataFrame]:
    """Write and print the KPIs and all reports for the enriched lines, and return the saved reports."""
    rollup = materialize(roll_up(lines))
    _, saved_reports = run_concurrently(
        lines.sparkSession,
        [
            lambda: publish_kpis(kpis.kpis_from_rollup(rollup), folder),
            lambda: save_reports(rollup, folder, list(REPORTS), top),
        ],
    )
    for name, report in saved_reports.items():
        report_csv.show_report(report, REPORTS[name].title)
    return saved_reports


def save_reports(
    rollup: DataFrame, folder: str, names: Sequence[str], top: int
) -> dict[str, DataFrame]:
    """Write and reload the named reports concurrently, since each is too small to saturate the cluster."""
    spark = rollup.sparkSession

    def save(name: str) -> DataFrame:
        report_csv.save_report(
            REPORTS[name].of(rollup, top), folder, REPORTS[name].title
        )
        return load_report(spark, folder, name)

    return dict(
        zip(names, run_concurrently(spark, [partial(save, name) for name in names]))
    )


def load_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return report_csv.load_report(
        spark, folder, REPORTS[name].title, REPORTS[name].schema
    )


def summarise_reports(saved_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports as (report, position, label, value), using each one's first key and main measure."""
    summaries = (
        report.select(
            F.lit(name).alias("report"),
            F.col("position").cast("int"),
            to_label(report[1]).alias("label"),
            F.col(REPORTS[name].measure).alias("value"),
        )
        for name, report in saved_reports.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def summarise_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each of the nine files by name and return its header, row count and main measure total."""

    def build_summary_rows(
        title: str, report_df: DataFrame, measure: Column
    ) -> DataFrame:
        name = report_csv.file_name(title)
        text = spark.read.text(f"{folder}/{name}", wholetext=True)
        header = text.select(F.substring_index("value", "\n", 1).alias("header"))
        rows = report_df.select(
            "position", measure.cast("decimal(38,2)").alias("measure")
        )
        return rows.unionByName(header, allowMissingColumns=True).withColumn(
            "file_name", F.lit(name)
        )

    revenue = F.when(F.col("indicator") == kpis.KPI_LABELS["revenue"], F.col("value"))
    file_dfs = [build_summary_rows(KPI_TITLE, load_kpis(spark, folder), revenue)]
    for name, report in REPORTS.items():
        file_dfs.append(
            build_summary_rows(
                report.title, load_report(spark, folder, name), F.col(report.measure)
            )
        )
    total = measures.total("measure").cast("double").alias("total")
    by_file = reduce(DataFrame.union, file_dfs).groupBy("file_name")
    return by_file.agg(
        F.max("header").alias("header"), F.count("position").alias("data_rows"), total
    )


def publish_kpis(summary: DataFrame, folder: str) -> DataFrame:
    """Write the labelled indicators to the KPI file, then print and return its contents."""
    report_csv.save_report(
        kpis.unpivot_kpis(summary).withColumnsRenamed(_KPI_HEADER), folder, KPI_TITLE
    )
    saved_kpis = load_kpis(summary.sparkSession, folder)
    report_csv.show_report(saved_kpis, KPI_TITLE)
    return saved_kpis


def load_kpis(spark: SparkSession, folder: str) -> DataFrame:
    saved_kpis = report_csv.load_report(
        spark, folder, KPI_TITLE, "indicator string, value double"
    )
    return saved_kpis.withColumn("position", F.col("position").cast("int"))
