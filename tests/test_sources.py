"""Tests for CSV I/O, saved reports, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import HEADER
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_df,
    make_line,
    collect_tuples,
)
from tillroll import scratch
from tillroll.operators.ranking import with_row_number
from tillroll.schema import LINE_COLUMNS
from tillroll.session import overridden
from tillroll.sources import filesystem, invoice_csv, report_csv
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.ingest import start_raw_ingest
from tillroll.streaming.runner import StreamTarget

INVOICE_DATE = "2011-01-03 10:00:00"
# Synthetic, deliberately malformed CSV records mapped to their expected parsed fields.
RECORDS = {
    f'10,007,"TRAY 7"", BLUE",2,{INVOICE_DATE},1.50,1,Peru': (
        "10",
        "007",
        'TRAY 7", BLUE',
        2,
        INVOICE_DATE,
        1.5,
        1,
        "Peru",
    ),
    f"11,B,PEN,many,{INVOICE_DATE},1.00,2,Spain": (
        "11",
        "B",
        "PEN",
        None,
        INVOICE_DATE,
        1.0,
        2,
        "Spain",
    ),
    f"12,B,PEN,1,{INVOICE_DATE},1.00,17850.0,Spain": (
        "12",
        "B",
        "PEN",
        1,
        INVOICE_DATE,
        1.0,
        None,
        "Spain",
    ),
    "13,B,PEN": ("13", "B", "PEN", None, None, None, None, None),
    '#14, B ,"A\\",1,,"2,5",,"",extra': (
        "#14",
        " B ",
        "A\\",
        1,
        None,
        None,
        None,
        None,
    ),
    '15,B,9" BY 4",1,,,,X': ("15", "B", '9" BY 4"', 1, None, None, None, "X"),
    '16,B,"TWO\rLINES",1,,,,"X"': ("16", "B", "TWO\rLINES", 1, None, None, None, "X"),
    HEADER: (
        "InvoiceNo",
        "StockCode",
        "Description",
        None,
        "InvoiceDate",
        None,
        None,
        "Country",
    ),
    ' "17" ,B,PEN,1,,,,X ': (' "17" ', "B", "PEN", 1, None, None, None, "X "),
}


def read_report_parts(report_path: Path) -> list[str]:
    return [
        part.read_text("utf-8")
        for part in sorted(report_path.glob("part-*")) or [report_path]
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_is_consistent_across_files_streams_and_text_columns(
    spark, tmp_path, line_end
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a + 100%.csv").write_bytes(
        line_end.join([HEADER, *RECORDS, " \t ", "", ""]).encode()
    )
    expected = [("a + 100%.csv", *fields) for fields in RECORDS.values()]
    assert collect_tuples(invoice_csv.read_files(spark, str(input_dir))) == expected

    target = StreamTarget(f"{tmp_path}/out", f"{tmp_path}/progress", drain=True)
    streamed_df = start_raw_ingest(
        invoice_csv.watch_folder(spark, str(input_dir)), target
    ).wait()
    assert collect_tuples(streamed_df) == expected

    parsed_df = invoice_csv.parse_records(
        make_df(spark, [(text,) for text in RECORDS], "raw_text string")
    )
    assert collect_tuples(parsed_df.select(*LINE_COLUMNS)) == list(RECORDS.values())


def test_field_count_ignores_quoted_commas(spark):
    records = [*RECORDS, ",", '"",""""', f'"{"long, " * 20_000}",x', 'a" b,c,d" e']
    records_df = make_df(spark, [(text,) for text in records], "raw_text string")
    counts = collect_tuples(
        records_df.select(invoice_csv.field_count(F.col("raw_text")))
    )
    assert [count for (count,) in counts] == [8, 8, 8, 3, 9, 8, 8, 8, 8, 2, 2, 2, 3]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(" ,\"\\\n\r\t#;'aé  \U0001f381", max_size=6) | st.none(), min_size=40
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    rows = [
        make_line(invoice_no=text, description=text, country=text) for text in texts
    ]
    invoice_csv.write_files(make_df(spark, rows), path)
    loaded_df = invoice_csv.read_files(spark, path)
    assert_same_rows(
        collect_tuples(loaded_df.select("invoice_no", "description", "country")),
        [(text or None,) * 3 for text in texts],
    )


def test_large_uncompressed_file_is_split_and_only_header_is_dropped(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(
        "\r\n".join([HEADER, *list(RECORDS) * 500]).encode()
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        lines = invoice_csv.read_files(spark, str(tmp_path)).drop("file_name")
        assert lines.select(F.spark_partition_id()).distinct().count() > 5
        assert_same_rows(collect_tuples(lines), list(RECORDS.values()) * 500)


class TestSavedReports:
    SCHEMA = "stock_code string, description string, revenue double"
    ROWS = [("B", 'TRAY 7", BLUE', 12500000.5), ("A", None, 3.0), ("C", "É", 0.1)]

    def ranked(self, spark, rows):
        return with_row_number(make_df(spark, rows, self.SCHEMA), [F.desc("revenue")])

    def test_writes_single_csv_with_header_named_after_title(self, spark, tmp_path):
        report_csv.save_report(
            self.ranked(spark, self.ROWS), str(tmp_path), "L'an / Top"
        )
        assert read_report_parts(tmp_path / "lan___top.csv") == [
            'StockCode,Description,Revenue\nB,"TRAY 7"", BLUE",12500000.5\nA,,3\nC,É,0.1\n'
        ]

    def test_rerun_overwrites_report_even_with_empty_result(self, spark, tmp_path):
        report_csv.save_report(
            self.ranked(spark, self.ROWS), str(tmp_path), "top", limit=1
        )
        assert collect_tuples(
            report_csv.load_report(spark, str(tmp_path), "top", self.SCHEMA)
        ) == [(1, *self.ROWS[0])]
        report_csv.save_report(self.ranked(spark, []), str(tmp_path), "top")
        assert (tmp_path / "top.csv").read_text() == "StockCode,Description,Revenue\n"
        assert [path.name for path in tmp_path.iterdir()] == ["top.csv"]

    def test_does_not_overwrite_directory_with_same_name(self, spark, tmp_path):
        (tmp_path / "top.csv" / "letters").mkdir(parents=True)
        with pytest.raises(FileExistsError, match="is a folder"):
            report_csv.save_report(self.ranked(spark, self.ROWS), str(tmp_path), "top")
        assert (tmp_path / "top.csv" / "letters").exists()

    @pytest.mark.parametrize(
        "limit, in_parts, files", [(None, False, 1), (None, True, 8), (7, False, 1)]
    )
    def test_large_report_preserves_order_across_range_partitions(
        self, spark, tmp_path, limit, in_parts, files
    ):
        df = spark.range(200).repartition(6)
        with overridden(spark, LARGE_SCALE_CONF):
            report_csv.save_large_report(
                df, [F.desc("id")], str(tmp_path), "all", limit, in_parts
            )
        assert len(read_report_parts(tmp_path / "all.csv")) == files
        loaded_df = report_csv.load_report(spark, str(tmp_path), "all", "id bigint")
        assert sorted(collect_tuples(loaded_df)) == [
            (n, 200 - n) for n in range(1, (limit or 200) + 1)
        ]

    def test_non_numeric_measure_loads_as_zero(self, spark, tmp_path):
        (tmp_path / "edited.csv").write_bytes(
            b"Code,Label,Revenue\r\nA,x,n/a\r\nB,y,\r\nC,z, 2.5\r\n"
        )
        loaded_df = report_csv.load_report(spark, str(tmp_path), "edited", self.SCHEMA)
        assert collect_tuples(loaded_df) == [
            (1, "A", "x", 0.0),
            (2, "B", "y", 0.0),
            (3, "C", "z", 2.5),
        ]

    def test_missing_report_loads_as_empty_dataframe(self, spark, tmp_path):
        loaded_df = report_csv.load_report(
            spark, str(tmp_path), "never written", self.SCHEMA
        )
        assert loaded_df.columns == ["position", "stock_code", "description", "revenue"]
        assert loaded_df.isEmpty()

    def test_show_report_does_not_truncate_values(self, spark, capsys):
        report_csv.show_report(
            self.ranked(spark, [("A", "LONG " * 30, 12500000.5)]), "Top"
        )
        stdout = capsys.readouterr().out
        assert "LONG " * 30 in stdout and "12500000.5" in stdout

    def test_show_report_prints_all_rows(self, spark, capsys):
        report_csv.show_report(with_row_number(spark.range(1_500), ["id"]), "Long")
        assert capsys.readouterr().out.count("\n|") == 1_501


class TestVersionedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), self.SCHEMA, ["key"], merge_at=3)

    def write(self, table, rows, version=None):
        table.write(make_df(table.spark, rows, self.SCHEMA), version)

    def test_latest_version_replaces_all_rows_for_key(self, table):
        assert table.read().isEmpty()
        self.write(table, [("a", 1), ("a", 2), ("b", 1), (None, 1), ("", 1)])
        self.write(table, [("a", 3), (None, 2), (None, 2)])
        assert_same_rows(
            collect_tuples(table.read()),
            [("a", 3), ("b", 1), (None, 2), (None, 2), ("", 1)],
        )
        assert table.read(before=1).count() == 5

    def test_writes_are_idempotent_and_compaction_preserves_rows(self, table, tmp_path):
        for version in range(8):
            for _ in range(2):
                self.write(table, [(f"own {version}", 0), ("shared", version)], version)
            expected = [(f"own {n}", 0) for n in range(version + 1)] + [
                ("shared", version)
            ]
            assert sorted(collect_tuples(table.read())) == expected
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3

    def test_storage_overhead_is_bounded_and_directories_from_other_runs_are_retained(
        self, spark, tmp_path
    ):
        VersionedTable(spark, str(tmp_path), "id bigint").write(spark.range(100))
        table = VersionedTable(spark, str(tmp_path), "id bigint", merge_at=4)
        for version in range(1, 21):
            table.write(spark.range(version * 100, version * 100 + 100, 1, 1), version)
            stored_row_count = sum(
                pq.read_metadata(part).num_rows for part in tmp_path.glob("*/*.parquet")
            )
            assert stored_row_count <= 2 * (version + 1) * 100
        assert sorted(collect_tuples(table.read())) == [(n,) for n in range(2_100)]
        assert str(min(tmp_path.iterdir())) in table.superseded()

    def test_lookup_prunes_buckets_and_returns_latest_rows(self, spark, tmp_path):
        table = VersionedTable(
            spark,
            str(tmp_path),
            "id bigint, value int",
            ["id"],
            "id",
            bucket_bytes=4_096,
        )
        for value, row_count in enumerate([20_000, 2_000, 10]):
            table.write(
                spark.range(0, row_count, 1, 1).withColumn("value", F.lit(value))
            )
        pruned_df = table.read(near=make_df(spark, [(5,), (500,), (5_000,)], "id int"))
        assert len(pruned_df.inputFiles()) < len(table.read().inputFiles()) / 4
        actual = collect_tuples(pruned_df)
        assert (
            {(5, 2), (500, 1), (5_000, 0)}
            <= set(actual)
            <= set(collect_tuples(table.read()))
        )
        assert table.read().count() == 20_000

    def test_uncommitted_version_is_ignored_then_overwritten(
        self, spark, table, tmp_path
    ):
        self.write(table, [("a", 1)])
        failing_df = spark.range(1).select(
            F.lit("a").alias("key"), F.raise_error("lost").alias("value")
        )
        with pytest.raises(Exception, match="lost"):
            table.write(failing_df)
        assert (collect_tuples(table.read()), table.next_version()) == ([("a", 1)], 1)
        self.write(table, [("a", 2)])
        assert collect_tuples(table.read()) == [("a", 2)]

    def test_table_without_keys_is_append_only(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA)
        for version in (0, 1, 1):
            self.write(table, [("a", version)], version)
        assert sorted(collect_tuples(table.read())) == [("a", 0), ("a", 1)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 3
    assert all(
        filesystem.contains(spark, checkpoint_dir, path)
        for path in materialized_df.inputFiles()
    )


def test_short_lived_deletes_only_tables_created_in_its_scope(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        temp_files = scratch.materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
