"""Queries that publish reports and read back the written output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics import charts, kpis, reports
from tillroll.analytics.rollup import roll_up
from tillroll.jobs import dashboard, reporting
from tillroll.operators.cleaning import enrich
from tillroll.plans import inputs, sql
from tillroll.plans.loading import WORKBOOK_TO_CSV_SQL
from tillroll.plans.reports import KPIS_OF_LINES, REPORTS_OF_SALES
from tillroll.scratch import materialize, new_path
from tillroll.sources import report_csv
from tillroll.sources.formats import read_raw_lines
from tillroll.sources.tables import read_table, table_path

PRODUCT_LIST_TITLE = "Produits - Chiffre d'affaires / article"


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job on the CSV export and summarise the eight reports it writes."""
    output_dir = new_path(spark, "reports")
    raw_df = read_raw_lines(spark, table_path(data_dir, "export_lines"), "text-table")
    return reporting.summarise_reports(
        reporting.run_reports(enrich(raw_df), output_dir)
    )


BATCH_REPORT_SQL = f"""
WITH {sql.EXPORT}, {sql.cleaning_ctes("parsed")}, {REPORTS_OF_SALES}
SELECT report, position, coalesce(label, '') AS label, value::DOUBLE AS value FROM (
  SELECT 'monthly_revenue', position, year_month, revenue FROM monthly_revenue UNION ALL
  SELECT 'weekday_revenue', position, day_of_week, revenue FROM weekday_revenue UNION ALL
  SELECT 'hourly_revenue', position, hour::TEXT, revenue FROM hourly_revenue UNION ALL
  SELECT 'top_products_revenue', position, stock_code, revenue FROM top_products_revenue UNION ALL
  SELECT 'top_products_quantity', position, stock_code, quantity_sold
    FROM top_products_quantity UNION ALL
  SELECT 'top_customers', position, customer_id::TEXT, revenue FROM top_customers UNION ALL
  SELECT 'customer_rfm', position, customer_id::TEXT, monetary FROM customer_rfm UNION ALL
  SELECT 'country_revenue', position, country, revenue FROM country_revenue
) digest(report, position, label, value)"""


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPIs and eight reports as nine CSV files, then read back and summarise each file."""
    output_dir = new_path(spark, "reports")
    reporting.run_reports(inputs.lines(spark, data_dir), output_dir)
    return reporting.summarise_report_files(spark, output_dir)


REPORT_FILES_SQL = f"""
WITH {sql.HISTORY}, {REPORTS_OF_SALES}
SELECT name || '.csv' AS file_name, header, data_rows, coalesce(total, 0)::DOUBLE AS total FROM (
  SELECT 'kpis', 'Indicateur,Valeur', 11, sum(amount) FROM sales UNION ALL
  SELECT 'ventes_-_ca_par_mois', 'YearMonth,Revenue,Orders,Quantity', count(*), sum(revenue)
    FROM monthly_revenue UNION ALL
  SELECT 'ventes_-_ca_par_jour_de_semaine', 'DayOfWeek,Revenue', count(*), sum(revenue)
    FROM weekday_revenue UNION ALL
  SELECT 'ventes_-_ca_par_heure', 'Hour,Revenue', count(*), sum(revenue) FROM hourly_revenue UNION ALL
  SELECT 'produits_-_top_par_chiffre_daffaires', 'StockCode,Description,Revenue', count(*), sum(revenue)
    FROM top_products_revenue UNION ALL
  SELECT 'produits_-_top_par_quantite_vendue', 'StockCode,Description,QuantitySold', count(*),
    sum(quantity_sold) FROM top_products_quantity UNION ALL
  SELECT 'clients_-_top_par_chiffre_daffaires', 'CustomerID,Revenue,Orders,Quantity', count(*), sum(revenue)
    FROM top_customers UNION ALL
  SELECT 'clients_-_analyse_rfm_(meilleurs_clients)', 'CustomerID,RecencyDays,Frequency,Monetary', count(*),
    sum(monetary) FROM customer_rfm UNION ALL
  SELECT 'pays_-_ca_par_pays', 'Country,Revenue,Orders,Customers', count(*), sum(revenue)
    FROM country_revenue
) digest(name, header, data_rows, total)"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six dashboard series from the stored lines, without intermediate report files."""
    rollup = materialize(roll_up(inputs.lines(spark, data_dir)))
    report_dfs = {
        name: reporting.REPORTS[name].of(rollup) for name in charts.CHARTED_REPORTS
    }
    return charts.chart_series(report_dfs)


_PRODUCT_LABEL = r"""array_to_string(
  [upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(description, '[^\s\v\x85\pZ]+')], ' ')[:34]"""
CHART_SERIES_SQL = f"""
WITH {sql.HISTORY}, {REPORTS_OF_SALES}
SELECT series, position, coalesce(label, '') AS label, value::DOUBLE AS value FROM (
  SELECT 'month', position, year_month, revenue FROM monthly_revenue UNION ALL
  SELECT 'dow', position, day_of_week[:3], revenue FROM weekday_revenue UNION ALL
  SELECT 'hour', position, concat(hour, 'h'), revenue FROM hourly_revenue UNION ALL
  SELECT 'prodRev', position, {_PRODUCT_LABEL}, revenue FROM top_products_revenue UNION ALL
  SELECT 'prodQty', position, {_PRODUCT_LABEL}, quantity_sold FROM top_products_quantity UNION ALL
  SELECT 'country', position, country, revenue FROM export_markets
) points(series, position, label, value)"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the saved reports, reload them and publish the six dashboard series."""
    return dashboard.refresh_dashboard(
        inputs.lines(spark, data_dir), new_path(spark, "dashboard")
    )


DASHBOARD_REFRESH_SQL = CHART_SERIES_SQL


def workbook_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and ingest the workbook, run the reports and return the six headline KPIs."""
    workbook_df = read_table(spark, data_dir, "workbook_rows")
    return dashboard.workbook_to_dashboard(workbook_df, new_path(spark, "full-run"))


WORKBOOK_TO_DASHBOARD_SQL = f"""
WITH {sql.cleaning_ctes(f"({WORKBOOK_TO_CSV_SQL})")}
SELECT unnest(range(1, 7))::INT AS position,
  unnest(['revenue', 'orders', 'customers', 'avg_order_value', 'products', 'cancellation_pct'])
    AS indicator,
  unnest([revenue, orders, customers, avg_order_value, products, cancellation_pct]) AS value
FROM ({KPIS_OF_LINES})"""


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven labelled KPIs to the dashboard's input file and print them."""
    summary_df = kpis.kpi_summary(inputs.lines(spark, data_dir))
    return reporting.publish_kpis(summary_df, new_path(spark, "reports"))


KPI_TABLE_SQL = f"""
WITH {sql.HISTORY}
SELECT unnest(range(1, 12))::INT AS position,
  unnest([{", ".join(f"$${label}$$" for label in kpis.KPI_LABELS.values())}]) AS indicator,
  unnest([raw_lines, valid_lines, revenue, orders, customers, products, quantity, countries,
          avg_order_value, items_per_order, cancellation_pct]) AS value
FROM ({KPIS_OF_LINES})"""


def report_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full product revenue report to a CSV named after its title; return rows in file order."""
    output_dir = new_path(spark, "reports")
    products_df = reports.product_totals(inputs.sales(spark, data_dir))
    report_csv.save_large_report(
        products_df, reports.product_sort_order(), output_dir, PRODUCT_LIST_TITLE
    )
    saved_df = report_csv.load_report(
        spark, output_dir, PRODUCT_LIST_TITLE, products_df.schema
    )
    return saved_df.select(
        F.lit(report_csv.file_name(PRODUCT_LIST_TITLE)).alias("file_name"), "*"
    )


REPORT_CSV_SINK_SQL = f"""
WITH {sql.HISTORY}
SELECT 'produits_-_chiffre_daffaires___article.csv' AS file_name,
  row_number() OVER (ORDER BY sum(amount) DESC, sales.stock_code, sales.description NULLS FIRST)
    AS position,
  nullif(stock_code, '') AS stock_code, nullif(description, '') AS description,
  {sql.REVENUE} AS revenue
FROM sales GROUP BY sales.stock_code, sales.description"""
