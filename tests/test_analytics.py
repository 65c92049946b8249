"""Test the analytics queries against hand-computed boundary cases."""

import math
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    make_sales_df,
    collect_tuples,
)
from tillroll.analytics import (
    baskets,
    cancellations,
    cube,
    customers,
    prices,
    products,
    repairs,
    trends,
)
from tillroll.operators.cleaning import enrich


def make_line_on(day: str | date, **overrides) -> dict:
    return make_line(invoice_date=f"{day} 10:00:00", **overrides)


def test_price_ratio_of_exactly_five_is_not_an_outlier(spark):
    # In floating point, 0.35 / 5 != 0.07 and 0.07 * 5 != 0.35.
    prices_by_code = {
        "A": [0.07, 0.07, 0.07, 0.35, 0.351],
        "B": [0.069, 0.07, 0.3, 0.4, 0.5, 0.6],
    }
    rows = [
        make_line(stock_code=code, unit_price=price)
        for code in prices_by_code
        for price in prices_by_code[code]
    ]
    outliers_df = prices.price_outliers(make_sales_df(spark, rows)).select(
        "stock_code", "unit_price", "median_price"
    )
    assert sorted(collect_tuples(outliers_df)) == [
        ("A", 0.351, 0.07),
        ("B", 0.069, 0.35),
    ]


def test_price_periods_span_days_without_sales_and_restart_when_price_reverts(spark):
    daily_prices = [
        (1, 2.0),
        (9, 2.0),
        (9, 1.0),
        (10, 3.0),
        (10, 1.0),
        (10, 1.0),
        (20, 2.0),
    ]
    sales_df = make_sales_df(
        spark,
        [
            make_line_on(date(2024, 1, day), unit_price=price)
            for day, price in daily_prices
        ],
    )
    assert sorted(collect_tuples(prices.price_history(sales_df))) == [
        ("A", date(2024, 1, 1), date(2024, 1, 10), 2.0, 2),
        ("A", date(2024, 1, 10), date(2024, 1, 20), 1.0, 1),
        ("A", date(2024, 1, 20), None, 2.0, 1),
    ]


def test_elasticity_recovers_known_demand_curve(spark):
    rows = []
    for week, price in enumerate([1.0, 2.0, 4.0, 2.0, 1.0] * 2):
        day = date(2024, 1, 1) + timedelta(weeks=week)
        rows += [
            make_line_on(
                day, stock_code="elastic", unit_price=price, quantity=int(64 / price**2)
            ),
            make_line_on(day, stock_code="steady demand", unit_price=price, quantity=7),
            make_line_on(day, stock_code="steady price", quantity=week + 1),
        ]
    assert sorted(
        collect_tuples(prices.price_elasticity(make_sales_df(spark, rows)))
    ) == [
        ("elastic", 10, pytest.approx(-2), pytest.approx(math.log(64))),
        ("steady demand", 10, 0.0, pytest.approx(math.log(7))),
    ]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(spark):
    rows = [
        make_line(stock_code=code, quantity=n)
        for code, n in zip("VWXYZ", [40, 40, 15, 4, 1])
    ]
    assert sorted(collect_tuples(products.product_abc(make_sales_df(spark, rows)))) == [
        ("V", 40.0, 1, 0.40, "A"),
        ("W", 40.0, 2, 0.80, "A"),
        ("X", 15.0, 3, 0.95, "B"),
        ("Y", 4.0, 4, 0.99, "C"),
        ("Z", 1.0, 5, 1.00, "C"),
    ]


def test_blank_codes_and_descriptions_do_not_link_products(spark):
    pairs = [
        ("C", "x"),
        ("B", "x"),
        ("B", "y"),
        ("A", "y"),
        ("A", ""),
        ("D", ""),
        ("", "x"),
        ("", "z"),
    ]
    rows = [
        make_line(stock_code=code, description=description)
        for code, description in [*pairs, ("D", "z")]
    ]
    assert sorted(
        collect_tuples(products.product_identity(make_sales_df(spark, rows)))
    ) == [
        ("A", "A", 3, 5.0),
        ("B", "A", 3, 5.0),
        ("C", "A", 3, 5.0),
        ("D", "D", 1, 2.0),
    ]


def test_product_family_link_requires_ten_percent_cooccurrence(spark):
    orders = ["AB"] * 5 + ["A"] * 45 + ["CD"] * 5 + ["C"] * 46
    rows = [
        make_line(invoice_no=str(n), stock_code=code)
        for n, codes in enumerate(orders)
        for code in codes
    ]
    families_df = baskets.product_families(make_sales_df(spark, rows)).select(
        "stock_code", "family_code"
    )
    assert dict(collect_tuples(families_df)) == {"A": "A", "B": "A", "C": "C", "D": "D"}


def test_tied_customers_get_equal_rfm_scores(spark):
    rows = [
        make_line(customer_id=n, quantity=units)
        for n, units in enumerate([1, 2, 2, 2, 9])
    ]
    scores_df = customers.rfm_scores(
        make_sales_df(spark, [*rows, make_line(customer_id=9, invoice_date=None)])
    )
    assert [row.segment for row in sorted(scores_df.collect())] == [
        "111",
        "112",
        "112",
        "112",
        "115",
    ]


def test_retention_and_growth_span_year_boundary_but_not_missing_months(spark):
    sales_df = make_sales_df(
        spark,
        [
            make_line_on("2023-12-01"),
            make_line_on("2024-01-31"),
            make_line_on("2024-03-01"),
        ],
    )
    buyer_types_df = customers.new_returning_revenue(sales_df).select(
        "year_month", "buyer_type"
    )
    assert dict(collect_tuples(buyer_types_df)) == {
        "2023-12": "new",
        "2024-01": "retained",
        "2024-03": "returning",
    }
    ratios_df = trends.country_growth(sales_df).select("year_month", "month_ratio")
    assert dict(collect_tuples(ratios_df)) == {
        "2023-12": None,
        "2024-01": 1.0,
        "2024-03": None,
    }


def test_order_in_multiple_cube_cells_counts_once_per_subtotal(spark):
    rows = [
        make_line(),
        make_line(country=None),
        make_line(invoice_date=None),
        make_line(stock_code="B", customer_id=None),
    ]
    subtotals_df = cube.sales_cube(make_sales_df(spark, rows)).filter(
        "level IN (3, 5, 7)"
    )
    assert_same_rows(
        collect_tuples(subtotals_df.drop("stock_code", "revenue")),
        [
            (3, "2024-01", None, 3, 1, 1),
            (3, None, None, 1, 1, 1),
            (5, None, "France", 3, 1, 1),
            (5, None, None, 1, 1, 1),
            (7, None, None, 4, 1, 1),
        ],
    )


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark):
    rows = [
        make_line_on("2024-01-05", quantity=10, unit_price=2.0),
        make_line_on("2024-01-05", stock_code="dropped", unit_price=5.0),
        make_line_on("2024-02-05", quantity=12, unit_price=2.5),
        make_line_on("2024-02-05", stock_code="launched", unit_price=7.0),
    ]
    assert sorted(
        collect_tuples(trends.revenue_bridge(make_sales_df(spark, rows)))
    ) == [
        ("2024-01", 0.0, 0.0, 0.0, 25.0, 0.0, 25.0),
        ("2024-02", 25.0, 4.0, 6.0, 7.0, -5.0, 37.0),
    ]


def test_return_is_not_matched_to_later_purchase(spark):
    rows = [
        make_line_on("2024-01-01"),
        make_line_on("2024-01-03", invoice_no="C2", quantity=-3),
        make_line_on("2024-01-04", quantity=9),
    ]
    lines_df = enrich(make_df(spark, rows))
    assert collect_tuples(cancellations.excess_returns(lines_df)) == [
        (1, "A", date(2024, 1, 3), 2)
    ]
    matched_df = cancellations.cancellation_matching(lines_df).select(
        "sale_invoice_no", "days_after"
    )
    assert collect_tuples(matched_df) == [("1", 2)]


def test_date_recovery_tries_other_formats_before_invoice_fallback(spark):
    # The malformed dates are synthetic test data.
    raw_dates = ["2024-01-01 10:00:00", "02/03/2024 09:30", "to follow"]
    rows = [
        *(make_line(invoice_date=text) for text in raw_dates),
        make_line(invoice_no="2", invoice_date="2024-02-30"),
    ]
    assert_same_rows(
        collect_tuples(repairs.recovered_dates(make_sales_df(spark, rows))),
        [
            ("2024-03", "other_format", 1, 1.0),
            ("2024-01", "same_invoice", 1, 1.0),
            (None, "unknown", 1, 1.0),
        ],
    )
