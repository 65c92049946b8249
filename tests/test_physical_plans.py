"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from tests.support import get_executed_plan
from tillroll.plans import products, reports
from tillroll.plans.catalog import named_queries
from tillroll.session import overridden


@pytest.mark.parametrize(
    "name", ["top_products_revenue", "top_customers", "customer_rfm", "country_revenue"]
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, name):
    plan = get_executed_plan(named_queries()[name].run(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["kpi_summary", "monthly_revenue", "sales_cube", "approx_best_sellers"]
)
def test_query_scans_once_and_prunes_description_column(spark, sample_dir, name):
    plan = get_executed_plan(named_queries()[name].run(spark, sample_dir))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "description" not in columns


def test_sales_filter_is_pushed_down_to_scan(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.hourly_revenue(spark, sample_dir))
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(unit_price,0.0)" in plan


def test_top_products_per_market_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(products.top_products_per_market(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
