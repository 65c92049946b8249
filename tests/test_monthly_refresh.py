"""Tests for shuffle volume, deduplication and partitioning in the monthly refresh."""

from datetime import datetime

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_df,
    make_line,
    steps_of_writes,
    collect_tuples,
)
from tillroll.jobs.monthly_refresh import MonthlySales
from tillroll.session import overridden
from tillroll.sources.tables import SCHEMAS


def sent(line_id, month, **overrides):
    return make_line(
        line_id=line_id, file_no=1, sent_at=datetime(2024, month, 15), **overrides
    )


def test_shuffles_full_rows_only_for_duplicates_and_existing_invoices(spark, tmp_path):
    history_rows = [make_line(invoice_no=f"old{n}") for n in range(500)]
    new_rows = [sent(n, 2 + n % 2, invoice_no=f"new{n}") for n in range(500)]
    duplicate_candidates = [sent(500, 2), sent(500, 2), sent(501, 3, invoice_no="old1")]
    store = MonthlySales(spark, str(tmp_path))
    with overridden(spark, LARGE_SCALE_CONF), steps_of_writes(spark) as steps:
        store.load_history(make_df(spark, history_rows))
        store.load_feed(
            make_df(spark, new_rows + duplicate_candidates, SCHEMAS["feed_lines"])
        )
    assert sum(
        step.shuffled_rows for step in steps if "description" in step.columns
    ) <= 3 * len(duplicate_candidates)
    assert collect_tuples(store.report()) == [("2024-01", 1001.0, 1001, 1001)]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["broadcast", "filtered"]
)
def test_deduplicates_edge_case_lines_across_repeated_loads(spark, tmp_path, settings):
    history_rows = [
        make_line(),
        make_line(invoice_no=None),
        make_line(invoice_no=" "),
        make_line(invoice_no="unsold", quantity=0),
    ]
    feed_rows = [
        *[sent(1, 2, invoice_no="2", description=None, country=None, customer_id=None)]
        * 3,
        *[sent(2, 2, invoice_no="1")] * 2,
        sent(3, 2, invoice_no=None),
        sent(4, 2, invoice_no=""),
        sent(5, 2, invoice_no="unsold"),
        sent(6, 2, invoice_no="3", invoice_date=None),
        sent(6, 3, invoice_no="3", invoice_date=None),
        sent(7, 3, invoice_no="2"),
    ]
    store = MonthlySales(spark, str(tmp_path))
    with overridden(spark, settings):
        store.load_history(make_df(spark, history_rows))
        for batch in ([], feed_rows + [sent(None, 2, invoice_no="4")] * 2, feed_rows):
            store.load_feed(make_df(spark, batch, SCHEMAS["feed_lines"]))
    assert_same_rows(
        collect_tuples(store.report()), [("2024-01", 5.0, 4, 5), (None, 1.0, 1, 1)]
    )
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/sales").select("line_id", "invoice_no")
        ),
        [(None, "1"), (None, ""), (1, "2"), (6, "3"), (7, "2"), (None, "4")],
    )


def test_partitions_history_by_month_when_months_exceed_open_file_limit(
    spark, tmp_path
):
    months = [
        f"{year}-{month:02}" for year in range(2019, 2025) for month in range(1, 13)
    ]
    history_rows = [
        make_line(invoice_date=f"{month}-01 10:00:00") for month in months
    ] * 2
    store = MonthlySales(spark, str(tmp_path))
    store.load_history(make_df(spark, history_rows).coalesce(1))
    assert len(list(tmp_path.glob("sales/load=0/year_month=*"))) == len(months)
    assert_same_rows(
        collect_tuples(store.report()), [(month, 2.0, 1, 2) for month in months]
    )
