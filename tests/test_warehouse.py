"""Tests for the consolidated ledger, its revenue restatement journal and the star schema."""

from datetime import date, datetime

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_line,
    make_sales_df,
    collect_tuples,
)
from tillroll.jobs import ledger, star_schema
from tillroll.operators import joins
from tillroll.plans import warehouse
from tillroll.session import overridden
from tillroll.sources.tables import SCHEMAS


@pytest.fixture
def sources(spark):
    first_rows = [
        make_line(invoice_no=" 1", quantity=0),
        make_line(invoice_no=""),
        make_line(invoice_no=None),
    ]
    second_rows = [
        make_line(quantity=50),
        *first_rows[1:],
        make_line(invoice_no="2", quantity=7),
    ]
    return {"first": make_df(spark, first_rows), "second": make_df(spark, second_rows)}


def test_consolidate_uses_first_source_per_invoice_and_is_idempotent(
    spark, tmp_path, sources
):
    for _ in range(2):
        summary = sorted(collect_tuples(ledger.consolidate(sources, str(tmp_path))))
        assert summary == [
            ("first", "2024-01", 3, 0, 1.0),
            ("second", "2024-01", 3, 1, 8.0),
        ]
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_consolidate_shuffles_only_lines_of_multi_source_invoices(
    spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []
    salted_join = joins.salted_join

    def spy_salted_join(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return salted_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    invoices_by_source = {
        "first": range(10),
        "second": range(7, 500),
        "third": [0, 7, 499, 500, ""],
    }
    sources = {
        name: make_df(
            spark,
            [
                make_line(invoice_no=None),
                *(make_line(invoice_no=str(n)) for n in invoice_numbers),
            ],
        )
        for name, invoice_numbers in invoices_by_source.items()
    }
    with overridden(spark, LARGE_SCALE_CONF):
        summary = ledger.consolidate(sources, str(tmp_path)).select(
            "source", "kept", "superseded"
        )
    assert sorted(collect_tuples(summary)) == [
        ("first", 11, 0),
        ("second", 491, 3),
        ("third", 3, 3),
    ]
    # Invoices 7, 8, 9 and 499 of the second source, and 0, 7 and 499 of the third.
    assert shuffled_row_counts == [7]


def test_consolidate_fails_on_row_count_mismatch(tmp_path, sources, monkeypatch):
    monkeypatch.setattr(ledger, "replace_table", lambda df, _: df.limit(5))
    with pytest.raises(RuntimeError, match="does not account for every line"):
        ledger.consolidate(sources, str(tmp_path))


def test_invoice_is_reversed_once_on_date_of_first_feed_line(spark, tmp_path):
    def make_feed_line(line_id, day, **overrides):
        return make_line(
            line_id=line_id, file_no=1, sent_at=datetime(2024, 3, day, 23), **overrides
        )

    history = make_df(
        spark, [make_line(quantity=10), make_line(invoice_no="2", quantity=100)]
    )
    rows = [
        make_feed_line(1, 1, quantity=0),
        make_feed_line(2, 2, quantity=3),
        make_feed_line(3, 2, invoice_date=""),
    ] * 2
    for _ in range(2):
        journal = ledger.write_restatement_journal(
            history, make_df(spark, rows, SCHEMAS["feed_lines"]), str(tmp_path)
        )
    assert_same_rows(
        collect_tuples(journal),
        [
            (date(2024, 3, 1), "2024-01", 110.0, 0.0, 10.0, 100.0),
            (date(2024, 3, 2), "2024-01", 100.0, 3.0, 0.0, 103.0),
            (date(2024, 3, 2), None, 0.0, 1.0, 0.0, 1.0),
        ],
    )


def test_sales_join_to_customer_country_as_of_sale_time(spark, tmp_path):
    country_history = [
        (1, ""),
        (2, "Peru"),
        (2, "Chad"),
        (3, None),
        (4, "Peru"),
        (5, "Chad"),
    ]
    rows = [
        make_line(invoice_date=f"2024-01-0{day} 10:00:00", country=country)
        for day, country in country_history
    ]
    star_df = star_schema.load_star_schema(
        make_sales_df(spark, [*rows, make_line(invoice_date=None)]), str(tmp_path)
    )
    actual_df = star_df.selectExpr(
        "day(sale_date)", "customer_key", "country", "day(valid_from)", "day(valid_to)"
    )
    unknown = (1, None, None, None)
    first = (2, "Chad", 2, 4)
    versions = {
        None: unknown,
        1: unknown,
        2: first,
        3: first,
        4: (3, "Peru", 4, 5),
        5: (4, "Chad", 5, None),
    }
    assert_same_rows(
        collect_tuples(actual_df.distinct()),
        [(day, *version) for day, version in versions.items()],
    )


@pytest.mark.parametrize(
    "tables, settings", [("sample_dir", {}), ("awkward_dir", LARGE_SCALE_CONF)]
)
def test_star_schema_matches_sql_and_surrogate_keys_are_one_to_one(
    spark, request, tables, settings
):
    data_dir = request.getfixturevalue(tables)
    with overridden(spark, settings):
        star_df = warehouse.sales_star_schema(spark, data_dir)
    assert_matches_sql(
        star_df.drop("product_key", "customer_key"),
        data_dir,
        warehouse.STAR_WITHOUT_KEYS_SQL,
    )
    for surrogate_key, *natural_key in (
        ("product_key", "stock_code"),
        ("customer_key", "customer_id", "valid_from"),
    ):
        pairs = collect_tuples(star_df.select(surrogate_key, *natural_key).distinct())
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs} - {None})
            == len({pair[1:] for pair in pairs})
        )


@pytest.mark.parametrize("keys", [[], [(0,), (0,)]])
def test_referential_integrity_check_rejects_missing_or_duplicate_dimension_rows(
    spark, keys
):
    with pytest.raises(RuntimeError, match=f"id 0 has {len(keys)} rows"):
        star_schema.check_referential_integrity(
            spark.range(1), make_df(spark, keys, "id bigint"), "id"
        )
