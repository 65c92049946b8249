"""Test the sales cube's shuffle volume and its aggregates when products are split across tasks."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_line,
    make_sales_df,
    steps_of_writes,
    collect_tuples,
)
from tillroll.analytics.cube import sales_cube
from tillroll.functions import measures
from tillroll.plans import inputs
from tillroll.scratch import materialize
from tillroll.session import overridden


@pytest.fixture(scope="module")
def sales(spark):
    rng = random.Random(9)
    rows = [
        make_line(
            invoice_no=str(rng.randrange(2_000)),
            stock_code=rng.choice(["hot", str(rng.randrange(20))]),
            quantity=rng.randint(1, 9),
            invoice_date=rng.choice(
                [None, "2024-01-01 10:00:00", "2024-02-01 10:00:00"]
            ),
            customer_id=rng.choice([None, 1, rng.randrange(500)]),
            country=rng.choice([None, "Chad", "Peru"]),
        )
        for _ in range(8_000)
    ]
    return materialize(make_sales_df(spark, rows).repartition(4))


def shuffled_rows(sales_df: DataFrame) -> int:
    with steps_of_writes(sales_df.sparkSession) as plan_nodes:
        materialize(sales_cube(sales_df))
    return sum(node.shuffled_rows for node in plan_nodes)


@pytest.mark.parametrize("limits", [{}, {"sales_per_task": 1_000}])
def test_matches_builtin_cube_with_and_without_splitting_skewed_products(
    spark, sales, limits
):
    dimensions = ["year_month", "country", "stock_code"]
    aggregates = (
        measures.revenue(),
        measures.units(),
        measures.orders(),
        measures.customers(),
    )
    expected_df = sales.cube(*dimensions).agg(
        F.grouping_id().alias("level"), *aggregates
    )
    with overridden(spark, LARGE_SCALE_CONF):
        cube_df = sales_cube(sales, **limits)
        assert_same_rows(
            collect_tuples(cube_df),
            collect_tuples(expected_df.select(*cube_df.columns)),
        )


def test_each_sale_is_shuffled_once_for_its_product_and_once_for_totals(spark):
    rows = [
        make_line(invoice_no=str(n), customer_id=n, stock_code=str(c))
        for n in range(200)
        for c in range(20)
    ]
    assert shuffled_rows(make_sales_df(spark, rows)) < 2.5 * len(rows)


def test_totals_are_preaggregated_by_order_and_final_cells_are_not_shuffled(spark):
    rows = [
        make_line(invoice_no=str(n), customer_id=n, country=str(n), stock_code=str(c))
        for n in range(50)
        for c in range(80)
    ]
    assert len(rows) < shuffled_rows(make_sales_df(spark, rows)) < 1.25 * len(rows)


def test_scans_invoice_lines_once_and_prunes_description_column(spark, awkward_dir):
    with steps_of_writes(spark) as plan_nodes:
        materialize(sales_cube(inputs.sales(spark, awkward_dir)))
    (scan,) = [node for node in plan_nodes if "invoice_lines.parquet" in node.text]
    assert "description" not in scan.columns


@pytest.mark.parametrize("limits", [{}, {"sales_per_task": 500}])
def test_handles_blank_strings_null_amounts_and_heavily_duplicated_rows(spark, limits):
    blank_line = make_line(
        invoice_no=" ",
        stock_code="",
        country=" ",
        customer_id=None,
        unit_price=float("inf"),
    )
    cube_df = sales_cube(
        make_sales_df(spark, [make_line()] * 3_000 + [blank_line] * 2).repartition(4),
        **limits,
    )
    assert_same_rows(
        collect_tuples(cube_df.filter("level IN (5, 6, 7)").drop("year_month")),
        [
            (5, "France", None, 3_000.0, 3_000, 1, 1),
            (5, "", None, 0.0, 2, 1, 0),
            (6, None, "A", 3_000.0, 3_000, 1, 1),
            (6, None, "", 0.0, 2, 1, 0),
            (7, None, None, 3_000.0, 3_002, 2, 1),
        ],
    )


def test_empty_input_returns_empty_cube(spark):
    assert sales_cube(make_sales_df(spark, [])).isEmpty()
