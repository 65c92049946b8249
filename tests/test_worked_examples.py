"""Tests for analytics tables and reports against hand-calculated results for a small dataset."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    make_sales_df,
    collect_tuples,
)
from tillroll.analytics import (
    cancellations,
    customers,
    kpis,
    orders,
    prices,
    products,
    quality,
    repairs,
    trends,
)
from tillroll.models import categories
from tillroll.operators.cleaning import enrich, valid_sales
from tillroll.sources.tables import SCHEMAS

# Three Mondays and a Tuesday.
JAN_1, JAN_8, FEB_5 = (
    datetime(2024, month, day, 10) for month, day in ((1, 1), (1, 8), (2, 5))
)
JAN_2 = datetime(2024, 1, 2, 15)
SAMPLE_LINES = [
    ("1", "A", "RED MUG", 2, str(JAN_1), 1.5, 1, "France"),
    ("1", "A", "RED MUG ", 2, str(JAN_1), 1.5, 1, "France"),
    ("1", "B", "BLUE MUG", 1, str(JAN_1), 4.0, 1, "France"),
    ("2", "A", "MUG", 5, str(JAN_8), 1.0, 1, "France"),
    ("3", "B", "BLUE MUG", 1, str(JAN_2), 5.0, 2, "Spain"),
    ("4", "B", "BLUE MUG", 5, str(FEB_5), 6.0, 2, "France"),
    ("4", "P", " ", 1, str(FEB_5), 10.0, None, "FRANCE"),
    ("C5", "A", "RED MUG", -3, str(FEB_5), 1.5, 1, "France"),
    ("6", "A", None, 4, "soon", 0.0, None, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return enrich(make_df(spark, SAMPLE_LINES))


@pytest.fixture(scope="module")
def sales(lines):
    return valid_sales(lines)


def assert_result_rows(result, *expected):
    assert_same_rows(collect_tuples(result), list(expected))


def test_cleaning_audit(lines):
    assert_result_rows(
        quality.cleaning_audit(lines),
        ("2024-01", "valid", 5, 20.0),
        ("2024-02", "valid", 2, 40.0),
        ("2024-02", "cancelled", 1, -4.5),
        (None, "bad_price", 1, 0.0),
    )


def test_column_profile(spark):
    profile = quality.column_profile({"shop": make_df(spark, SAMPLE_LINES)})
    assert_result_rows(
        profile.filter("column_name IN ('description', 'customer_id')"),
        ("shop", "description", 9, 1, 5, 1, 1, 8),
        ("shop", "customer_id", 9, 2, 2, None, None, None),
    )


def test_duplicate_sales(sales):
    assert_result_rows(quality.duplicate_sales(sales), (*SAMPLE_LINES[0], 2, 3.0))


def test_feed_reconciliation(spark):
    feed_rows = [
        SAMPLE_LINES[0],
        SAMPLE_LINES[2],
        SAMPLE_LINES[3],
        ("7", *SAMPLE_LINES[3][1:]),
    ]
    feed = make_df(
        spark,
        [(n, 1, FEB_5, *row) for n, row in enumerate(feed_rows)] * 2,
        SCHEMAS["feed_lines"],
    )
    assert_result_rows(
        quality.feed_reconciliation(make_df(spark, SAMPLE_LINES), feed),
        ("1", "changed", 2, 3, 0, 1),
        ("2", "unchanged", 1, 1, 0, 0),
        ("7", "new", 1, 0, 1, 0),
    )


def test_country_spellings(sales):
    assert_result_rows(repairs.country_spellings(sales), ("FRANCE", "France", 1, 10.0))


def test_order_table(sales):
    assert_result_rows(
        orders.order_table(sales),
        ("1", JAN_1, 1, "France", 3, 2, 5, 10.0, False),
        ("2", JAN_8, 1, "France", 1, 1, 5, 5.0, False),
        ("3", JAN_2, 2, "Spain", 1, 1, 1, 5.0, False),
        ("4", FEB_5, 2, "FRANCE", 2, 2, 6, 40.0, True),
    )


def test_product_catalog(sales):
    assert_result_rows(
        products.product_catalog(sales),
        ("A", "RED MUG", 2, 1.5, JAN_1.date(), JAN_8.date(), 11.0),
        ("B", "BLUE MUG", 1, 5.0, JAN_1.date(), FEB_5.date(), 39.0),
        ("P", None, 0, 10.0, FEB_5.date(), FEB_5.date(), 10.0),
    )


def test_customer_profile(lines):
    assert_result_rows(
        customers.customer_profile(lines),
        (1, "France", JAN_1, JAN_8, 2, 15.0, "A", 1),
        (2, "France", JAN_2, FEB_5, 2, 35.0, "B", 0),
    )


def test_market_month_kpis(lines):
    assert_result_rows(
        kpis.market_month_kpis(lines),
        ("France", "2024-01", 4, 15.0, 2, 1, 7.5, 5.0, 0.0),
        ("Spain", "2024-01", 1, 5.0, 1, 1, 5.0, 1.0, 0.0),
        ("France", "2024-02", 2, 30.0, 1, 1, 30.0, 5.0, 50.0),
        ("FRANCE", "2024-02", 1, 10.0, 1, 0, 10.0, 1.0, 0.0),
        (None, None, 1, 0.0, 0, 0, 0.0, 0.0, 0.0),
    )


def test_daily_revenue_trend(sales):
    series = sorted(collect_tuples(trends.daily_revenue_trend(sales)))
    assert len(series) == 36
    assert_same_rows(
        [series[1], series[2], series[7], series[35]],
        [
            (date(2024, 1, 2), 5.0, 1, 7.5, 15.0),
            (date(2024, 1, 3), 0.0, 0, 5.0, 15.0),
            (date(2024, 1, 8), 5.0, 1, 10 / 7, 20.0),
            (date(2024, 2, 5), 40.0, 1, 40 / 7, 60.0),
        ],
    )


def test_weekday_hour_heatmap(sales):
    heatmap = trends.weekday_hour_heatmap(sales)
    assert heatmap.count() == 168
    assert_result_rows(
        heatmap.filter("orders > 0"),
        ("Monday", 10, 55.0, 3, 3, 1),
        ("Tuesday", 15, 5.0, 1, 1, 1),
    )


def test_top_products_per_market(sales):
    assert_result_rows(
        products.top_products_per_market(sales, n=2),
        ("France", 1, "B", "BLUE MUG", 34.0, 34 / 45),
        ("France", 2, "A", "RED MUG", 6.0, 6 / 45),
        ("Spain", 1, "B", "BLUE MUG", 5.0, 1.0),
        ("FRANCE", 1, "P", "", 10.0, 1.0),
    )


def test_net_product_revenue(lines):
    assert_result_rows(
        cancellations.net_product_revenue(lines),
        ("A", 11.0, 4.5, 6.5, 9, 3, 1 / 3),
        ("B", 39.0, 0.0, 39.0, 7, 0, 0.0),
        ("P", 10.0, 0.0, 10.0, 1, 0, 0.0),
    )


def test_cohort_retention(sales):
    assert_result_rows(
        customers.cohort_retention(sales),
        ("2024-01", 0, 2, 2, 1.0, 20.0),
        ("2024-01", 1, 1, 2, 0.5, 30.0),
    )


def test_repurchase_intervals(sales):
    assert_result_rows(
        customers.repurchase_intervals(sales),
        (1, 2, 7.0, 7, 28, True),
        (2, 2, 34.0, 34, 0, False),
    )


def test_category_revenue(sales):
    assert_result_rows(
        categories.category_revenue(sales, min_products=2),
        ("2024-01", "Mug", 20.0, 11, 2),
        ("2024-02", "Mug", 30.0, 5, 1),
        ("2024-02", "Other", 10.0, 1, 1),
    )


def test_revenue_bridge_reconciles_across_month_without_sales(spark):
    rows = [
        make_line(quantity=9),
        make_line(quantity=4, invoice_date="2024-03-01 10:00:00"),
    ]
    assert_result_rows(
        trends.revenue_bridge(make_sales_df(spark, rows)),
        ("2024-01", 0.0, 0.0, 0.0, 9.0, 0.0, 9.0),
        ("2024-02", 9.0, 0.0, 0.0, 0.0, -9.0, 0.0),
        ("2024-03", 0.0, 0.0, 0.0, 4.0, 0.0, 4.0),
    )


def test_large_amounts_do_not_overflow(spark):
    rows = [
        make_line(unit_price=1e14),
        make_line(invoice_no="2", quantity=2**31 - 1, unit_price=5e7),
    ]
    summary = kpis.kpi_summary(enrich(make_df(spark, rows))).first()
    assert (summary.revenue, summary.avg_order_value) == (
        1.0747418235e17,
        5.3737091175e16,
    )


def test_median_prices_preserve_precision_at_any_magnitude(spark):
    medians = {"fine": 0.1234567890123, "tiny": 1e-12, "huge": 1e21, "minute": 3e-25}
    rows = [
        make_line(stock_code=code, unit_price=price) for code, price in medians.items()
    ] * 3
    rows += [
        make_line(stock_code="huge", unit_price=5e21),
        make_line(stock_code="fine", unit_price=1e20),
    ]
    sales = make_sales_df(
        spark, [*rows, make_line(stock_code="tiny", unit_price=1.9e-13)]
    )
    assert (
        dict(
            products.product_catalog(sales)
            .select("stock_code", "median_price")
            .collect()
        )
        == medians
    )
    assert_result_rows(
        prices.price_outliers(sales).select("stock_code", "unit_price"),
        ("fine", 1e20),
        ("tiny", 1.9e-13),
    )
