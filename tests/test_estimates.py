"""Test that estimates, samples and iterative algorithms match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.accuracy import exact_pagerank, query_sales
from tests.support import run_sql, collect_tuples
from tillroll.analytics.estimates import best_sellers
from tillroll.analytics.orders import order_sample
from tillroll.plans import baskets, estimates, inputs
from tillroll.plans.sql import CUSTOMERS, ORDERS, REVENUE

ORDER_VALUES_SQL = f"SELECT country, invoice_no, count(*), {REVENUE} FROM sales GROUP BY ALL ORDER BY 4"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_values_by_country(orders: list[tuple]) -> dict:
    values = defaultdict(list)
    for country, _, _, revenue, *_ in orders:
        values[country].append(revenue)
    return {country: sorted(revenues) for country, revenues in values.items()}


def test_distinct_rollup(spark, data_dir):
    exact = query_sales(
        data_dir,
        f"""SELECT ['month_country', 'month', 'country', 'total'][grouping(year_month, country) + 1],
              year_month, country, {REVENUE}, {ORDERS}, {CUSTOMERS}, count(DISTINCT stock_code)
            FROM sales GROUP BY CUBE (year_month, country)""",
    )
    estimated = {
        row[:4]: row[4:]
        for row in collect_tuples(estimates.approx_distinct_rollup(spark, data_dir))
    }
    assert estimated == {row[:4]: pytest.approx(row[4:], rel=0.05) for row in exact}


def test_active_customers(spark, data_dir):
    count_exprs = ", ".join(
        f"{CUSTOMERS} FILTER (day - sale_date < {days})" for days in (7, 28, 90)
    )
    exact = query_sales(
        data_dir,
        f"""WITH visits AS (SELECT DISTINCT customer_id, sale_date FROM sales WHERE customer_id NOT NULL),
            days AS (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
                       AS day FROM visits)
            SELECT day, {count_exprs} FROM days JOIN visits ON sale_date <= day GROUP BY day""",
    )
    estimated = {
        row[0]: row[1:]
        for row in collect_tuples(estimates.approx_active_customers(spark, data_dir))
    }
    assert estimated == {row[0]: pytest.approx(row[1:], rel=0.05) for row in exact}


def test_order_value_quantiles(spark, data_dir):
    values = group_values_by_country(query_sales(data_dir, ORDER_VALUES_SQL))
    rows = collect_tuples(estimates.approx_order_value_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        country: len(v) for country, v in values.items()
    }
    for country, n, *quantiles in rows:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values[country], value) + 1,
                bisect_right(values[country], value) + 1,
            )
            assert any(abs(rank - q * n) <= n / 100 + 1 for rank in ranks)


def test_best_sellers(spark, data_dir):
    exact = query_sales(
        data_dir,
        """SELECT year_month, stock_code, sum(count(*)) OVER (PARTITION BY year_month), count(*)
           FROM sales WHERE ts NOT NULL GROUP BY year_month, stock_code""",
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(estimates.approx_best_sellers(spark, data_dir))
    }
    for month, code, month_lines, count in exact:
        estimate = estimated.pop((month, code, month_lines), None)
        if estimate is None:
            assert count < month_lines * 0.005
        else:
            assert count >= month_lines * 0.0025 >= abs(estimate - count)
    assert not estimated


def test_best_sellers_are_found_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = F.col("id")
    code = F.when(row_id % 200 == 0, "just in").when(row_id % 401 == 1, "just out")
    sales_df = spark.range(400_000).select(
        code.otherwise(row_id.cast("string")).alias("stock_code"),
        F.lit("2024-01-01").cast("timestamp").alias("invoice_timestamp"),
        F.lit("2024-01-01").cast("date").alias("day"),
    )
    assert collect_tuples(best_sellers(sales_df)) == [
        ("2024-01", "just in", 400_000, pytest.approx(2_000, abs=500))
    ]


def test_order_sample_keeps_complete_orders_and_is_weighted_representative_and_deterministic(
    spark, data_dir
):
    orders = query_sales(data_dir, ORDER_VALUES_SQL)
    sample = collect_tuples(estimates.order_sample(spark, data_dir))
    assert {row[:4] for row in sample} <= set(orders)
    assert set(sample) == set(
        collect_tuples(order_sample(inputs.sales(spark, data_dir).repartition(7)))
    )
    sampled_by_country = group_values_by_country(sample)
    for country, population in group_values_by_country(orders).items():
        sampled = sampled_by_country[country]
        assert len(sampled) == min(200, len(population))
        assert {row[4] for row in sample if row[0] == country} == {
            len(population) / len(sampled)
        }
        cdf_diffs = (
            bisect_left(sampled, x) / len(sampled)
            - bisect_left(population, x) / len(population)
            for x in population
        )
        assert max(map(abs, cdf_diffs)) <= 0.16


def test_similar_customers(spark, data_dir):
    exact = query_sales(
        data_dir,
        """WITH sets AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n
                         FROM (SELECT DISTINCT customer_id, stock_code FROM sales))
           SELECT a.customer_id, b.customer_id, count(*), count(*) / (a.n + b.n - count(*)) AS overlap
           FROM sets a JOIN sets b ON a.stock_code = b.stock_code AND a.customer_id < b.customer_id
           WHERE least(a.n, b.n) >= 10 GROUP BY 1, 2, a.n, b.n HAVING overlap >= 0.5""",
    )
    actual = collect_tuples(baskets.similar_customers(spark, data_dir))
    assert set(actual) <= set(exact)
    assert len(set(actual)) == len(actual) >= 0.9 * len(exact) > 0


def test_product_centrality(spark, data_dir):
    exact = exact_pagerank(
        [row[:3] for row in run_sql(data_dir, baskets.BASKET_PAIRS_SQL)]
    )
    scores = {
        row.stock_code: row.score
        for row in baskets.product_centrality(spark, data_dir).collect()
    }
    assert scores == pytest.approx(exact, rel=2e-9)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
