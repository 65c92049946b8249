"""Sales analytics over invoice lines. Paths may be local or any URI that Hadoop can reach."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.reports import DEFAULT_TOP
from tillroll.jobs import (
    dashboard,
    derived_tables,
    landing,
    ledger,
    reporting,
    workbook,
)
from tillroll.jobs.drop_folder import DropFolderArchive
from tillroll.jobs.feed_merge import InvoiceStore
from tillroll.jobs.monthly_refresh import MonthlySales
from tillroll.jobs.quarantine import quarantine_export
from tillroll.jobs.star_schema import load_star_schema
from tillroll.operators.cleaning import enrich, valid_sales
from tillroll.operators.ranking import with_row_number
from tillroll.plans.catalog import named_queries
from tillroll.plans.inputs import read_all_sources
from tillroll.schema import CANCELLATION_PREFIX, DATE_FORMAT, HOME_MARKET
from tillroll.session import build_session
from tillroll.sources import invoice_csv
from tillroll.sources.filesystem import require_exists
from tillroll.sources.formats import FORMATS, read_raw_lines
from tillroll.sources.report_csv import show_report
from tillroll.sources.tables import read_as, read_feed
from tillroll.streaming import (
    cancellations,
    customer_value,
    ingest,
    products,
    sessions,
    totals,
)
from tillroll.streaming.runner import StreamTarget

FEED_JOBS = {
    "valid-sales": ingest.start_valid_sales,
    "kpis": totals.start_kpis,
    "country-totals": totals.start_country_totals,
    "hourly-revenue": totals.start_hourly_revenue,
    "order-totals": totals.start_order_totals,
    "feed-health": totals.start_feed_health,
    "trending-products": products.start_trending_products,
    "order-sessions": sessions.start_order_sessions,
    "quick-cancellations": cancellations.start_quick_cancellations,
}
FEED_JOBS_WITH_HISTORY = {
    "price-alerts": products.start_price_alerts,
    "customer-rfm": customer_value.start_customer_rfm,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{query.summary}")
        return
    if (
        args.command == "follow"
        and args.job in FEED_JOBS_WITH_HISTORY
        and not args.history
    ):
        parser.error(f"{args.job} needs --history")
    spark = build_session(f"tillroll {args.command}")
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        args.run(spark, args)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{error}\n")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Clean the lines, then write and print the KPIs and the eight standard reports."""
    reporting.run_reports(_read_enriched_lines(spark, args), args.output, args.top)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of CSV files and keep a live ranking of countries by revenue."""
    raw = invoice_csv.watch_folder(spark, args.input, args.max_files)
    totals.start_country_ranking(
        _enrich_from_args(raw, args), _build_stream_target(args)
    ).wait()


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Convert the workbook, land it, write reports and charts, and print the headline KPIs."""
    workbook_rows = _read_table(spark, args.input, "workbook_rows")
    show_report(
        dashboard.workbook_to_dashboard(workbook_rows, args.output, args.top),
        "headlines",
    )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the decoded workbook to CSV with a header row, unless the output exists."""
    workbook.convert_workbook(
        _read_table(spark, args.input, "workbook_rows"), args.output
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Store a CSV export as the raw dataset, replacing any older copy."""
    landing.land_dataset(
        spark, args.input, args.output, args.format, args.store_as, args.partition_by
    )


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Build the dashboard's six series from the saved reports; --input rebuilds the reports first."""
    if args.input:
        series = dashboard.refresh_dashboard(
            _read_enriched_lines(spark, args), args.reports, args.top, args.home_market
        )
    else:
        series = dashboard.publish_series(spark, args.reports, args.home_market)
    series.show(series.count(), truncate=False)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the tables of orders, products, customers and market summaries."""
    for name in args.only:
        table = derived_tables.rebuild_table(
            _read_enriched_lines(spark, args), args.output, name
        )
        print(f"{name}: {table.count():,} rows")


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a table of CSV text lines into accepted and quarantined records."""
    quarantined = quarantine_export(
        _read_table(spark, args.input, "export_lines"), args.output
    )
    quarantined.groupBy("reason").count().show(truncate=False)


def _load_drops(spark: SparkSession, args: Namespace) -> None:
    """Load archived drop files into one compacted table, and log each file's status."""
    archive = DropFolderArchive(spark, args.output)
    archive.load(_read_table(spark, args.input, "drop_files"))
    archive.log().groupBy("status").count().show(truncate=False)


def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed into the stored lines; --history initialises the table on the first run."""
    store = InvoiceStore(spark, args.output)
    if args.history:
        store.initialise(_read_table(spark, args.history, "invoice_lines"))
    store.merge(_read_table(spark, args.input, "feed_lines"))


def _refresh_monthly(spark: SparkSession, args: Namespace) -> None:
    """Add the feed to the stored sales and monthly report; the first run needs --history."""
    store = MonthlySales(spark, args.output)
    if args.history:
        store.load_history(_read_table(spark, args.history, "invoice_lines"))
    store.load_feed(_read_table(spark, args.input, "feed_lines"))
    show_report(with_row_number(store.report(), ["year_month"]), "monthly_revenue")


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge the five source tables into one ledger that takes each invoice from one source."""
    summary = ledger.consolidate(read_all_sources(spark, args.data), args.output)
    show_report(with_row_number(summary, ["source", "year_month"]), "ledger")


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Write the daily journal of how the feed changes each month's revenue."""
    history = _read_table(spark, args.history, "invoice_lines")
    feed = _read_table(spark, args.input, "feed_lines")
    print(
        f"journal: {ledger.write_restatement_journal(history, feed, args.output).count():,} rows"
    )


def _star_schema(spark: SparkSession, args: Namespace) -> None:
    """Load the sales into a fact table with product and customer dimensions."""
    print(
        f"sales: {load_star_schema(valid_sales(_read_enriched_lines(spark, args)), args.output).count():,} rows"
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of CSV files and append their records to a raw table."""
    raw = invoice_csv.watch_folder(spark, args.input, args.max_files)
    ingest.start_raw_ingest(raw, _build_stream_target(args)).wait()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs over a Parquet folder that receives the feed."""
    feed = _enrich_from_args(read_feed(spark, args.input, args.max_files), args)
    target = _build_stream_target(args)
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](feed, target)
    else:
        history = _enrich_from_args(
            _read_table(spark, args.history, "invoice_lines"), args
        )
        job = FEED_JOBS_WITH_HISTORY[args.job](feed, history, target)
    job.wait().show(args.preview, truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of source tables; preview it, or store it in a new folder."""
    result = named_queries()[args.name].run(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.preview, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(run=handler)
        for flag in required_flags:
            command_parser.add_argument(flag, required=True, metavar="PATH")
        command_parser.add_argument(
            "--log-level", default="ERROR", help="Spark's; default: %(default)s"
        )
        return command_parser

    report = add_command("report", _report, "--input", "--output")
    stream = add_command("stream", _stream, "--input", "--checkpoint")
    run_all = add_command("run-all", _run_all, "--input", "--output")
    add_command("convert", _convert, "--input", "--output")
    land = add_command("land", _land, "--input", "--output")
    charts = add_command("charts", _charts, "--reports")
    tables = add_command("tables", _tables, "--input", "--output")
    add_command("quarantine", _quarantine, "--input", "--output")
    add_command("load-drops", _load_drops, "--input", "--output")
    merge = add_command("merge-feed", _merge_feed, "--input", "--output")
    monthly = add_command("refresh-monthly", _refresh_monthly, "--input", "--output")
    add_command("consolidate", _consolidate, "--data", "--output")
    add_command("restate", _restate, "--history", "--input", "--output")
    star_schema = add_command("star-schema", _star_schema, "--input", "--output")
    raw_ingest = add_command("ingest", _ingest, "--input", "--output", "--checkpoint")
    follow = add_command("follow", _follow, "--input", "--output", "--checkpoint")
    query = add_command("query", _query, "--data")
    subparsers.add_parser("list", help="List the named queries.")

    land.add_argument("--store-as", choices=["parquet", "csv"], default="parquet")
    land.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")
    charts.add_argument(
        "--home-market", default=HOME_MARKET, help="default: %(default)s"
    )
    charts.add_argument("--input", metavar="PATH")
    table_names = list(derived_tables.TABLE_BUILDERS)
    tables.add_argument("--only", nargs="+", choices=table_names, default=table_names)
    follow.add_argument("job", choices=[*FEED_JOBS, *FEED_JOBS_WITH_HISTORY])
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    for subparser in (report, run_all, charts):
        subparser.add_argument(
            "--top",
            type=_positive_int,
            default=DEFAULT_TOP,
            help="length of the rankings",
        )
    for subparser in (report, charts, tables, star_schema, stream, follow):
        subparser.add_argument(
            "--date-format", default=DATE_FORMAT, help="default: %(default)s"
        )
        subparser.add_argument(
            "--cancellation-prefix",
            default=CANCELLATION_PREFIX,
            help="default: %(default)s",
        )
    for subparser in (report, land, charts, tables, star_schema):
        subparser.add_argument(
            "--format", choices=FORMATS, default="csv", help="form of the input"
        )
    for subparser in (merge, monthly, follow):
        subparser.add_argument(
            "--history", metavar="PATH", help="Parquet table of the stored lines"
        )
    for subparser in (follow, query):
        subparser.add_argument(
            "--preview",
            type=_positive_int,
            default=20,
            help="rows to print; default: %(default)s",
        )
    for subparser in (stream, query):
        subparser.add_argument("--output", metavar="PATH")
    for subparser, default in ((stream, 1), (raw_ingest, 1), (follow, None)):
        subparser.add_argument(
            "--max-files", type=_positive_int, default=default, help="files per batch"
        )
        subparser.add_argument(
            "--drain", action="store_true", help="stop once the input is worked off"
        )
        subparser.add_argument(
            "--state-partitions", type=_positive_int, help="fixed by the first start"
        )
    return parser


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    require_exists(spark, path, "Input")
    return read_as(spark, path, name)


def _read_enriched_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return _enrich_from_args(read_raw_lines(spark, args.input, args.format), args)


def _enrich_from_args(raw: DataFrame, args: Namespace) -> DataFrame:
    return enrich(raw, args.date_format, args.cancellation_prefix)


def _build_stream_target(args: Namespace) -> StreamTarget:
    output = args.output or f"{args.checkpoint}/output"
    return StreamTarget(output, args.checkpoint, args.drain, args.state_partitions)


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)
