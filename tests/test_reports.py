"""Tests for KPIs and standard reports against hand-calculated results."""

import pytest

from tests.support import make_df, make_line, make_sales_df, collect_tuples
from tillroll.analytics import kpis, reports
from tillroll.operators.cleaning import filter_cancellations, enrich, valid_sales
from tillroll.plans import inputs
from tillroll.session import overridden

# Three sales in two orders, then a cancellation, a free item and a negative quantity.
SAMPLE_LINES = [
    (
        "536365",
        "85123A",
        "WHITE HANGING HEART",
        6,
        "2010-12-01 08:26:00",
        2.55,
        17850,
        "United Kingdom",
    ),
    (
        "536365",
        "71053",
        "WHITE METAL LANTERN",
        6,
        "2010-12-01 08:26:00",
        3.39,
        17850,
        "United Kingdom",
    ),
    ("536366", "22633", "HAND WARMER", 2, "2010-12-02 09:00:00", 1.85, 17851, "France"),
    (
        "C536379",
        "22633",
        "HAND WARMER",
        -1,
        "2010-12-02 09:10:00",
        1.85,
        17851,
        "France",
    ),
    (
        "536380",
        "99999",
        "FREE GIFT",
        5,
        "2010-12-03 10:00:00",
        0.0,
        None,
        "United Kingdom",
    ),
    (
        "536381",
        "85123A",
        "WHITE HANGING HEART",
        -3,
        "2010-12-03 11:00:00",
        2.55,
        17852,
        "Germany",
    ),
]
# Synthetic data: whitespace padding, duplicates, blanks, nulls and an unparseable date.
EDGE_CASES = [
    ("1", "A", "MUG", 2, "2011-01-01 23:59:00", 5.0, 1, "France"),
    (" 1 ", " A", "MUG ", 2, "2011-01-01 23:59:00", 5.0, 1, " France"),
    (" C2", "A", "MUG", -2, "2011-03-01 10:00:00", 5.0, 1, "France"),
    ("C2", "B", "PEN", 1, "2011-03-01 10:00:00", 1.0, 1, "France"),
    ("c3", "A", "BLUE MUG", 1, "2011-01-01 09:00:00", 4.0, 2, "Spain"),
    ("4", "B", "PEN", 3, "2011-01-02 00:01:00", 1.0, None, "Spain"),
    ("5", "B", None, 1, "not a date", 2.0, 3, None),
    ("6", "  ", "PAD", 1, "2011-01-01 09:00:00", 0.001, 2, "Spain"),
    (None, "A", "MUG", 1, "2011-01-01 09:00:00", 5.0, 1, "France"),
    ("7", None, "MUG", 1, "2011-01-01 09:00:00", 5.0, 1, "France"),
]


@pytest.fixture
def shop(spark):
    return enrich(make_df(spark, SAMPLE_LINES))


@pytest.fixture
def edges(spark):
    return enrich(make_df(spark, EDGE_CASES))


def test_cleaning_keeps_three_sales_and_one_cancellation(shop):
    columns = ("stock_code", "total_price", "year_month", "day_of_week", "hour")
    assert collect_tuples(valid_sales(shop).select(*columns)) == [
        ("85123A", 15.30, "2010-12", "Wednesday", 8),
        ("71053", 20.34, "2010-12", "Wednesday", 8),
        ("22633", 3.70, "2010-12", "Thursday", 9),
    ]
    assert collect_tuples(
        filter_cancellations(shop).select("invoice_no", "total_price")
    ) == [("C536379", -1.85)]


def test_kpi_summary(shop, edges):
    assert collect_tuples(kpis.kpi_summary(shop)) == [
        (6, 3, 39.34, 2, 2, 3, 14, 2, 19.67, 7.0, 16.67)
    ]
    assert collect_tuples(kpis.kpi_summary(edges)) == [
        (10, 6, 29.0, 5, 3, 3, 10, 2, 5.8, 2.0, 20.0)
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.monthly_revenue, [(1, "2010-12", 39.34, 2, 14)]),
        (reports.weekday_revenue, [(1, "Wednesday", 35.64), (2, "Thursday", 3.70)]),
        (reports.hourly_revenue, [(1, 8, 35.64), (2, 9, 3.70)]),
        (reports.top_customers, [(1, 17850, 35.64, 1, 12), (2, 17851, 3.70, 1, 2)]),
        (reports.customer_rfm, [(1, 17850, 1, 1, 35.64), (2, 17851, 0, 1, 3.70)]),
        (
            reports.country_revenue,
            [(1, "United Kingdom", 35.64, 1, 1), (2, "France", 3.70, 1, 1)],
        ),
    ],
)
def test_reports_return_expected_rows_in_order(shop, report, expected):
    assert collect_tuples(report(valid_sales(shop))) == expected


def test_rankings_limit_to_top_n_and_break_ties_by_stock_code(shop):
    sales = valid_sales(shop)
    assert collect_tuples(reports.top_products_revenue(sales, 1)) == [
        (1, "71053", "WHITE METAL LANTERN", 20.34)
    ]
    top_by_quantity = reports.top_products_quantity(sales).select(
        "stock_code", "quantity_sold"
    )
    assert collect_tuples(top_by_quantity) == [
        ("71053", 6),
        ("85123A", 6),
        ("22633", 2),
    ]


def test_null_months_and_countries_form_separate_groups(edges):
    sales = valid_sales(edges)
    assert collect_tuples(reports.monthly_revenue(sales)) == [
        (1, None, 2.0, 1, 1),
        (2, "2011-01", 27.0, 4, 9),
    ]
    assert collect_tuples(reports.country_revenue(sales)) == [
        (1, "France", 20.0, 1, 1),
        (2, "Spain", 7.0, 3, 1),
        (3, None, 2.0, 1, 1),
    ]


def test_recency_counts_calendar_days_to_latest_sale_including_anonymous(edges):
    assert collect_tuples(reports.customer_rfm(valid_sales(edges))) == [
        (1, 1, 1, 1, 20.0),
        (2, 2, 1, 2, 4.0),
        (3, 3, None, 1, 2.0),
    ]


def test_product_ranking_groups_by_stock_code_and_description(edges):
    ranking = reports.top_products_revenue(valid_sales(edges), 2)
    assert collect_tuples(ranking) == [(1, "A", "MUG", 20.0), (2, "A", "BLUE MUG", 4.0)]


def test_export_markets_excludes_home_country_after_top_n_limit(spark):
    rows = [
        make_line(country=name, quantity=n)
        for n, name in enumerate(["Peru", "Spain", "Home"], 1)
    ]
    top_countries = reports.country_revenue(make_sales_df(spark, rows), 2)
    assert collect_tuples(reports.export_markets(top_countries, "Home")) == [
        (1, "Spain", 2.0, 1, 1)
    ]


def test_only_spaces_are_trimmed(spark):
    lines = enrich(
        make_df(spark, [make_line(invoice_no=" \tC1 ", stock_code="  ", country="X  ")])
    )
    assert collect_tuples(
        valid_sales(lines).select("invoice_no", "stock_code", "country")
    ) == [("\tC1", "", "X ")]


def test_cancellation_prefix_is_configurable(spark):
    raw_df = make_df(spark, [make_line(invoice_no="C1"), make_line(invoice_no="R1")])
    assert (
        valid_sales(enrich(raw_df, cancellation_prefix="R")).first().invoice_no == "C1"
    )


def test_revenue_breakdowns_sum_to_total(spark, sample_dir):
    lines = inputs.lines(spark, sample_dir)
    total = kpis.kpi_summary(lines).first().revenue
    sales = valid_sales(lines)
    breakdowns = (
        reports.monthly_revenue,
        reports.weekday_revenue,
        reports.hourly_revenue,
    )
    for report in (
        *(build(sales) for build in breakdowns),
        reports.country_revenue(sales, 1000),
    ):
        assert sum(row.revenue for row in report.collect()) == pytest.approx(
            total, abs=1e-6
        )


def test_kpis_are_identical_after_repartitioning(spark, sample_dir):
    lines = inputs.lines(spark, sample_dir)
    assert collect_tuples(kpis.kpi_summary(lines.repartition(13))) == collect_tuples(
        kpis.kpi_summary(lines)
    )


def test_timestamps_are_independent_of_session_time_zone(spark, awkward_dir):
    expected = collect_tuples(
        inputs.sales(spark, awkward_dir).select("invoice_timestamp", "hour")
    )
    with overridden(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert (
            collect_tuples(
                inputs.sales(spark, awkward_dir).select("invoice_timestamp", "hour")
            )
            == expected
        )
