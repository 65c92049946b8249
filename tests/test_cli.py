"""End-to-end tests for the CLI commands."""

import pytest

from tests.awkward import HEADER
from tests.support import assert_matches_sql
from tillroll.cli import FEED_JOBS, FEED_JOBS_WITH_HISTORY, main
from tillroll.plans.catalog import named_queries

FEED_AND_HISTORY_ARGS = (
    "--input {data}/feed_lines.parquet --history {data}/invoice_lines.parquet"
)


@pytest.fixture
def run(spark, tmp_path, awkward_dir, capsys):
    """Provide a CLI runner that expands the {data} and {out} directory placeholders and returns stdout."""

    def run_command(command: str) -> str:
        main([arg.format(data=awkward_dir, out=tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_run_individually(run):
    assert "Wrote 400 rows" in run(
        "convert --input {data}/workbook_rows.parquet --output {out}/csv"
    )
    assert "Stored in" in run("land --input {out}/csv --output {out}/raw")
    assert "Lignes brutes" in run(
        "report --input {out}/raw --format parquet --output {out}/r --top 3"
    )
    assert all(
        f"|{series}" in run("charts --reports {out}/r")
        for series in ("prodRev", "country")
    )
    assert "prodRev" in run(
        "charts --reports {out}/fresh --input {out}/raw --format parquet --top 3"
    )


def test_report_accepts_custom_date_format_and_cancellation_prefix(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{HEADER}\nC1,A,MUG,2,31/01/2024,1.5,7,Peru\nR2,A,MUG,2,,9,7,Chad\n"
    )
    options = " --date-format dd/MM/yyyy --cancellation-prefix R"
    stdout = run("report --input {out}/in.csv --output {out}/r" + options)
    assert "2024-01" in stdout and "Peru" in stdout and "Chad" not in stdout


def test_stream_and_ingest_process_input_directory(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{HEADER}\n1,A,MUG,2,,1.5,7,Peru\n")
    assert "Peru" in run(
        "stream --input {out}/in --checkpoint {out}/ranked --max-files 5 --drain"
    )
    run(
        "ingest --input {out}/in --checkpoint {out}/ingested --output {out}/tables --drain"
    )
    assert spark.read.parquet(f"{tmp_path}/tables/raw_lines").count() == 1


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("run-all --input {data}/workbook_rows.parquet", "avg_order_value"),
        (
            "tables --input {data}/invoice_lines.parquet --format parquet --only orders",
            "orders: ",
        ),
        ("quarantine --input {data}/export_lines.parquet", "too_few_fields"),
        ("load-drops --input {data}/drop_files.parquet", "duplicate"),
        (f"merge-feed {FEED_AND_HISTORY_ARGS}", ""),
        (f"refresh-monthly {FEED_AND_HISTORY_ARGS}", "2023-12"),
        ("consolidate --data {data}", "workbook"),
        (f"restate {FEED_AND_HISTORY_ARGS}", "journal: "),
        (
            "star-schema --input {data}/invoice_lines.parquet --format parquet",
            "sales: ",
        ),
    ],
)
def test_batch_commands(run, tmp_path, command, printed):
    assert printed in run(command + " --output {out}/result")
    assert list(tmp_path.glob("result/**/_SUCCESS"))


@pytest.mark.parametrize("job", [*FEED_JOBS, *FEED_JOBS_WITH_HISTORY])
def test_feed_jobs(run, tmp_path, job):
    run(
        f"follow {job} {FEED_AND_HISTORY_ARGS} --output {{out}}/tables --checkpoint {{out}}/progress --drain"
    )
    assert list(tmp_path.glob("tables/**/*.parquet"))


def test_named_queries_are_listed_printed_and_stored(spark, run, tmp_path, awkward_dir):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        named_queries()
    )
    assert "United Kingdom" in run("query country_revenue --data {data}")
    run("query kpi_summary --data {data} --output {out}/kpis")
    stored_df = spark.read.parquet(f"{tmp_path}/kpis")
    assert_matches_sql(stored_df, awkward_dir, named_queries()["kpi_summary"].sql)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("report --input {out}/missing.csv --output {out}/r", "Input not found"),
        (
            "report --input {data} --output {out}/r --top 0",
            "not a positive whole number",
        ),
        (
            "follow customer-rfm --input {data} --output {out} --checkpoint {out}",
            "needs --history",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code != 0 and message in capsys.readouterr().err
