"""Tests for batch job output, idempotency and failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import HEADER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_line,
    collect_tuples,
)
from tillroll.jobs import (
    dashboard,
    derived_tables,
    landing,
    quarantine,
    reporting,
    workbook,
)
from tillroll.jobs.drop_folder import DropFolderArchive
from tillroll.jobs.feed_merge import InvoiceStore
from tillroll.jobs.monthly_refresh import MonthlySales
from tillroll.operators.cleaning import enrich
from tillroll.plans import inputs
from tillroll.plans.loading import FEED_UPSERT_SQL, MONTHLY_REPORT_REFRESH_SQL
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.versioned import VersionedTable

SALE_CSV_LINE = "1,A,MUG,2,2024-01-01 10:00:00,1.5,7,France"
SHEET_ROW = (
    1,
    "007",
    " A",
    'TRAY 7", BLUE',
    2,
    datetime(2024, 1, 1, 9, 5, 59, 999_999),
    1.5,
    17850.0,
    None,
)


def make_workbook_df(spark, *rows):
    return make_df(spark, list(rows), SCHEMAS["workbook_rows"]).coalesce(1)


def read_part_files(directory: Path) -> str:
    return "".join(
        part_file.read_text("utf-8") for part_file in sorted(directory.glob("part-*"))
    )


def with_failing_column(df, column):
    return df.withColumn(column, F.raise_error("storage lost").cast("string"))


def fail(*_):
    raise OSError("storage lost")


def test_workbook_is_converted_only_once(spark, tmp_path):
    path = tmp_path / "new" / "invoices.csv"
    assert workbook.convert_workbook(make_workbook_df(spark, SHEET_ROW), str(path)) == 1
    assert (
        workbook.convert_workbook(
            make_workbook_df(spark, SHEET_ROW, SHEET_ROW), str(path)
        )
        is None
    )
    assert (
        read_part_files(path)
        == f'{HEADER}\n007, A,"TRAY 7"", BLUE",2,2024-01-01 09:05:59,1.5,17850,\n'
    )


def test_failed_conversion_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "invoices.csv")
    with pytest.raises(Exception, match="storage lost"):
        workbook.convert_workbook(
            with_failing_column(make_workbook_df(spark, SHEET_ROW), "country"), path
        )
    assert workbook.convert_workbook(make_workbook_df(spark, SHEET_ROW), path) == 1


def test_landing_overwrites_previous_data_and_prints_summary(spark, tmp_path, capsys):
    (tmp_path / "old.csv").write_text(
        f"{HEADER}\n{SALE_CSV_LINE.replace('France', 'Spain')}\n"
    )
    (tmp_path / "new.csv").write_text(f"{HEADER}\n{SALE_CSV_LINE}\n{SALE_CSV_LINE}\n")
    for source in (f"{tmp_path}/{name}.csv" for name in ("old", "new", "new")):
        landed_df = landing.land_dataset(
            spark, source, f"{tmp_path}/raw", partition_by=["country"]
        )
    assert collect_tuples(landing.control_totals(landed_df)) == [
        ("new.csv", 2, 0, 60, 4)
    ]
    stdout = capsys.readouterr().out
    assert "country=France" in stdout and "new.csv" in stdout


def test_landing_supports_csv_output(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n{SALE_CSV_LINE}\n")
    landing.land_dataset(
        spark, f"{tmp_path}/export.csv", f"{tmp_path}/raw", store_as="csv"
    )
    assert read_part_files(tmp_path / "raw") == f"{HEADER}\n{SALE_CSV_LINE}\n"


def test_landing_rejects_missing_source_and_unsafe_overwrites(spark, tmp_path):
    source = tmp_path / "export.csv"
    source.write_text(f"{HEADER}\n{SALE_CSV_LINE}\n")
    with pytest.raises(FileNotFoundError, match="Input not found: .*missing.csv"):
        landing.land_dataset(spark, f"{tmp_path}/missing.csv", str(tmp_path))
    with pytest.raises(ValueError, match="would overwrite the source"):
        landing.land_dataset(spark, str(source), str(tmp_path))
    (tmp_path / "home" / "letters").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="holds letters"):
        landing.land_dataset(spark, str(source), f"{tmp_path}/home")
    assert source.exists() and (tmp_path / "home" / "letters").exists()


@pytest.mark.parametrize("foreign", ["zz-notes.txt", ".git", "country=7/notes.txt"])
def test_landing_lists_and_validates_all_target_entries(
    spark, tmp_path, capsys, foreign
):
    source = tmp_path / "export.csv"
    source.write_text(
        "\n".join(
            [HEADER, *(SALE_CSV_LINE.replace("France", str(n)) for n in range(60))]
        )
    )
    landing.land_dataset(
        spark, str(source), f"{tmp_path}/raw", partition_by=["country"]
    )
    assert capsys.readouterr().out.count("/part-") == 60
    (tmp_path / "raw" / foreign).write_text("mine")
    with pytest.raises(FileExistsError, match=f"holds {foreign}"):
        landing.land_dataset(spark, str(source), f"{tmp_path}/raw")


def test_landing_preserves_multiline_fields_by_default(spark, tmp_path):
    workbook.export_csv(
        make_df(spark, [make_line(description="TWO\nLINES")]), f"{tmp_path}/export.csv"
    )
    landed_df = landing.land_dataset(
        spark, f"{tmp_path}/export.csv", f"{tmp_path}/raw", store_as="csv"
    )
    assert collect_tuples(landed_df.select("description", "country")) == [
        ("TWO\nLINES", "France")
    ]


@pytest.mark.parametrize("name", derived_tables.TABLE_BUILDERS)
def test_rebuild_overwrites_derived_table(spark, tmp_path, name):
    rows = [
        make_line(),
        make_line(invoice_no="2", stock_code="B", customer_id=2, country="Peru"),
    ]
    for count in (2, 1):
        derived_tables.rebuild_table(
            enrich(make_df(spark, rows[:count])), str(tmp_path), name
        )
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == count


def test_run_reports_writes_nine_files_and_truncates_them_on_empty_input(
    spark, tmp_path, capsys
):
    rows = [
        make_line(),
        make_line(invoice_no="2", stock_code="B", customer_id=2, quantity=3),
    ]
    reporting.run_reports(enrich(make_df(spark, rows)), str(tmp_path), top=1)
    outputs = {
        path.stem: path.read_text("utf-8").splitlines() for path in tmp_path.iterdir()
    }
    kpi_lines = outputs.pop("kpis")
    assert len(kpi_lines) == 12
    assert kpi_lines[:2] == ["Indicateur,Valeur", "Lignes brutes,2"]
    assert outputs == {
        "ventes_-_ca_par_mois": ["YearMonth,Revenue,Orders,Quantity", "2024-01,4,2,4"],
        "ventes_-_ca_par_jour_de_semaine": ["DayOfWeek,Revenue", "Monday,4"],
        "ventes_-_ca_par_heure": ["Hour,Revenue", "10,4"],
        "produits_-_top_par_chiffre_daffaires": [
            "StockCode,Description,Revenue",
            "B,MUG,3",
        ],
        "produits_-_top_par_quantite_vendue": [
            "StockCode,Description,QuantitySold",
            "B,MUG,3",
        ],
        "clients_-_top_par_chiffre_daffaires": [
            "CustomerID,Revenue,Orders,Quantity",
            "2,3,1,3",
        ],
        "clients_-_analyse_rfm_(meilleurs_clients)": [
            "CustomerID,RecencyDays,Frequency,Monetary",
            "2,0,1,3",
        ],
        "pays_-_ca_par_pays": ["Country,Revenue,Orders,Customers", "France,4,2,2"],
    }
    stdout = capsys.readouterr().out
    assert all(report.title in stdout for report in reporting.REPORTS.values())
    assert "Chiffre d'affaires total (£)" in stdout

    (tmp_path / "notes.txt").write_text("mine")
    reporting.run_reports(enrich(make_df(spark, [])), str(tmp_path))
    assert all(
        (tmp_path / f"{name}.csv").read_text() == f"{lines[0]}\n"
        for name, lines in outputs.items()
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_publish_series_skips_missing_reports(spark, tmp_path):
    (tmp_path / "ventes_-_ca_par_heure.csv").write_text("Hour,Revenue\n,1\n9,unknown\n")
    series_df = dashboard.publish_series(spark, str(tmp_path))
    assert collect_tuples(series_df) == [("hour", 1, "h", 1.0), ("hour", 2, "9h", 0.0)]


def test_pipeline_tolerates_chart_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(dashboard, "publish_series", fail)
        kpis = collect_tuples(
            dashboard.workbook_to_dashboard(
                make_workbook_df(spark, SHEET_ROW), str(tmp_path)
            )
        )
    assert kpis[:2] == [(1, "revenue", 3.0), (2, "orders", 1.0)]
    assert (
        collect_tuples(
            dashboard.workbook_to_dashboard(
                make_workbook_df(spark, SHEET_ROW), str(tmp_path)
            )
        )
        == kpis
    )
    assert (tmp_path / "reports" / "chart_series.json").exists()


def test_pipeline_aborts_when_landing_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard, "land_dataset", fail)
    with pytest.raises(OSError, match="storage lost"):
        dashboard.workbook_to_dashboard(
            make_workbook_df(spark, SHEET_ROW), str(tmp_path)
        )
    assert not (tmp_path / "reports").exists()


class TestQuarantine:
    @pytest.fixture
    def export(self, spark):
        # The last two records are synthetic and deliberately malformed.
        lines = [
            HEADER,
            SALE_CSV_LINE,
            ",,,,,,,",
            "",
            "1,A",
            SALE_CSV_LINE.replace(",2,", ",two,").replace("1.5", "£1"),
        ]
        return make_df(
            spark,
            [(n, "f", n, line) for n, line in enumerate(lines, 1)],
            SCHEMAS["export_lines"],
        )

    def test_quarantines_malformed_records_and_casts_valid_ones(
        self, spark, tmp_path, export
    ):
        quarantined_df = quarantine.quarantine_export(export, str(tmp_path)).select(
            "line_id", "reason"
        )
        assert sorted(collect_tuples(quarantined_df)) == [
            (5, "too_few_fields"),
            (6, "bad_quantity"),
        ]
        accepted_df = spark.read.parquet(f"{tmp_path}/accepted").select(
            "line_id", "quantity", "unit_price"
        )
        assert sorted(collect_tuples(accepted_df)) == [(2, 2, 1.5), (3, None, None)]

    def test_record_count_mismatch_fails_job(self, tmp_path, export, monkeypatch):
        monkeypatch.setattr(quarantine, "replace_table", lambda df, _: df.limit(1))
        with pytest.raises(RuntimeError, match="4 records were read, but 2 are stored"):
            quarantine.quarantine_export(export, str(tmp_path))


class TestDropFolderArchive:
    def files(self, spark, *file_ids):
        records_by_file = {
            1: [SALE_CSV_LINE, "damaged"],
            2: [SALE_CSV_LINE],
            3: [SALE_CSV_LINE, "damaged"],
        }
        contents = {
            n: "\r\n".join([HEADER, *records, ""])
            for n, records in records_by_file.items()
        }
        rows = [
            (n, f"{n}.csv", datetime(2025, 3, 9 - n), contents[n]) for n in file_ids
        ]
        return make_df(spark, rows, SCHEMAS["drop_files"])

    def test_incremental_loads_skip_processed_and_duplicate_files(
        self, spark, tmp_path
    ):
        archive = DropFolderArchive(spark, str(tmp_path))
        for file_ids in ([1], [1, 2, 3], [1, 2, 3]):
            archive.load(self.files(spark, *file_ids))
        assert sorted(collect_tuples(archive.log())) == [
            (1, "1.csv", "loaded", None, 2),
            (2, "2.csv", "loaded", None, 1),
            (3, "3.csv", "duplicate", 1, 0),
        ]
        stored_rows = collect_tuples(
            archive.records().select("file_id", "invoice_no", "country")
        )
        assert_same_rows(
            stored_rows, [(1, "1", "France"), (1, "damaged", None), (2, "1", "France")]
        )

    def test_load_can_be_retried_after_log_write_failure(
        self, spark, tmp_path, monkeypatch
    ):
        archive = DropFolderArchive(spark, str(tmp_path))
        original_write = VersionedTable.write

        def fail_on_log_write(table, *args):
            return (
                fail() if table.path.endswith("log") else original_write(table, *args)
            )

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(VersionedTable, "write", fail_on_log_write)
            archive.load(self.files(spark, 1, 2))
        assert archive.records().isEmpty()
        archive.load(self.files(spark, 1, 2))
        assert archive.records().count() == 3
        assert len(archive.records().inputFiles()) == 1


def test_merge_is_atomic_and_idempotent(spark, tmp_path, awkward_dir):
    history_df = inputs.history(spark, awkward_dir)
    feed_df = inputs.read_feed_table(spark, awkward_dir)
    store = InvoiceStore(spark, str(tmp_path))
    store.initialise(history_df)
    with pytest.raises(Exception, match="storage lost"):
        store.merge(with_failing_column(feed_df, "country"))
    assert store.lines().count() == history_df.count()
    for _ in range(2):
        store.merge(feed_df)
        store.initialise(history_df)
        assert_matches_sql(store.lines(), awkward_dir, FEED_UPSERT_SQL)


def test_incremental_feed_batches_match_full_load(spark, tmp_path, awkward_dir):
    history_df = inputs.history(spark, awkward_dir)
    feed_df = inputs.read_feed_table(spark, awkward_dir)
    store = InvoiceStore(spark, f"{tmp_path}/store")
    monthly_sales = MonthlySales(spark, f"{tmp_path}/monthly")
    # Invoices and months span multiple batches, and one batch is replayed.
    for batch_id in (0, 1, 0, 2):
        batch_df = feed_df.filter(
            F.pmod(F.col("file_no") + F.col("line_id"), 3) == batch_id
        )
        store.initialise(history_df)
        store.merge(batch_df)
        monthly_sales.load_history(history_df)
        monthly_sales.load_feed(batch_df)
    assert_matches_sql(store.lines(), awkward_dir, FEED_UPSERT_SQL)
    assert_matches_sql(monthly_sales.report(), awkward_dir, MONTHLY_REPORT_REFRESH_SQL)


def test_feed_load_recomputes_only_affected_months_and_is_idempotent(spark, tmp_path):
    def make_feed_line(line_id, month, **overrides):
        return make_line(
            line_id=line_id, file_no=1, sent_at=datetime(2024, month, 15), **overrides
        )

    store = MonthlySales(spark, str(tmp_path))
    store.load_history(
        make_df(
            spark,
            [
                make_line(),
                make_line(invoice_no="2", invoice_date="2023-06-01 10:00:00"),
            ],
        )
    )
    feed_rows = [
        make_feed_line(1, 2, invoice_no="3"),
        make_feed_line(1, 2, invoice_no="3"),
        make_feed_line(2, 3, invoice_no="3"),
        make_feed_line(3, 3, invoice_no="4", invoice_date="to follow"),
        make_feed_line(4, 3, invoice_no=" 2", invoice_date="2023-06-01 10:00:00"),
    ]
    # Corrupt this month's partition so that any attempt to reread it fails.
    for part_file in tmp_path.glob("sales/*/year_month=2023-06/*.parquet"):
        part_file.write_bytes(b"not Parquet")
    for _ in range(2):
        store.load_feed(make_df(spark, feed_rows, SCHEMAS["feed_lines"]))
        expected = [(None, 1.0, 1, 1), ("2023-06", 1.0, 1, 1), ("2024-01", 3.0, 2, 3)]
        assert_same_rows(collect_tuples(store.report()), expected)
