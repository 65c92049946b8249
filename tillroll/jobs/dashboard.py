"""Build the dashboard's chart series and headline KPIs from the saved reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.charts import CHARTED_REPORTS, chart_series
from tillroll.analytics.kpis import KPI_LABELS
from tillroll.analytics.reports import DEFAULT_TOP
from tillroll.analytics.rollup import roll_up
from tillroll.jobs import reporting
from tillroll.jobs.landing import land_dataset
from tillroll.jobs.workbook import convert_workbook
from tillroll.operators.cleaning import enrich
from tillroll.schema import HOME_MARKET
from tillroll.scratch import materialize

HEADLINES = (
    "revenue",
    "orders",
    "customers",
    "avg_order_value",
    "products",
    "cancellation_pct",
)

_log = logging.getLogger(__name__)


def refresh_dashboard(
    lines: DataFrame,
    folder: str,
    top: int = DEFAULT_TOP,
    home_market: str = HOME_MARKET,
) -> DataFrame:
    """Rebuild the charted reports from enriched lines, then publish and return their series."""
    reporting.save_reports(materialize(roll_up(lines)), folder, CHARTED_REPORTS, top)
    return publish_series(lines.sparkSession, folder, home_market)


def publish_series(
    spark: SparkSession, folder: str, home_market: str = HOME_MARKET
) -> DataFrame:
    """Write chart series for the reports in ``folder`` as JSON Lines. Missing reports add no points."""
    saved_reports = {
        name: reporting.load_report(spark, folder, name) for name in CHARTED_REPORTS
    }
    series = chart_series(saved_reports, home_market)
    path = f"{folder}/chart_series.json"
    series.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(series.schema).json(path)


def headline_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dashboard's six headline KPIs from the saved KPI file."""
    labels = F.lit([KPI_LABELS[name] for name in HEADLINES])
    kpi_name = F.element_at(F.lit(list(HEADLINES)), F.col("position"))
    return (
        reporting.load_kpis(spark, folder)
        .withColumn(
            "position", F.array_position(labels, F.col("indicator")).cast("int")
        )
        .filter(F.col("position") > 0)
        .select("position", kpi_name.alias("indicator"), "value")
        .orderBy("position")
    )


def workbook_to_dashboard(
    workbook: DataFrame, folder: str, top: int = DEFAULT_TOP
) -> DataFrame:
    """Run the convert, land, report and chart stages under ``folder``; return the headline KPIs.

    A failure in any of the first three stages aborts the run. Charts are best-effort, so a failure
    there is logged and the reports remain valid.
    """
    spark = workbook.sparkSession
    csv_path, landing_path, reports_path = (
        f"{folder}/{stage}" for stage in ("invoices.csv", "landed", "reports")
    )
    convert_workbook(workbook, csv_path)
    raw = land_dataset(spark, csv_path, landing_path)
    reporting.run_reports(enrich(raw), reports_path, top)
    try:
        publish_series(spark, reports_path)
    except Exception:
        _log.exception(
            "The chart series were not written; the reports in %s are complete.",
            reports_path,
        )
    return headline_figures(spark, reports_path)
