"""Tests that named queries match their reference SQL on sample, edge-case and empty datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, get_executed_plan
from tillroll.plans.catalog import named_queries
from tillroll.session import overridden

QUERIES = named_queries()
# Spark config overrides per dataset, so that both broadcast and shuffle joins are covered.
CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": LARGE_SCALE_CONF, "empty_dir": {}}


@pytest.fixture
def run(spark, monkeypatch):
    """Return a query runner that rejects plans with Cartesian products, nested loop joins or Python UDFs."""
    original_write = DataFrameWriter.parquet

    def validate_plan(df):
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
            get_executed_plan(df),
        )
        return df

    def validate_and_write(writer, *args, **options):
        validate_plan(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", validate_and_write)
    return lambda name, data_dir: validate_plan(QUERIES[name].run(spark, data_dir))


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, run, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with overridden(spark, CONF_BY_DATASET[tables]):
        assert_matches_sql(run(name, data_dir), data_dir, QUERIES[name].sql)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_sql_handles_edge_case_and_empty_tables(
    run, awkward_dir, empty_dir, name
):
    edge_case_df = run(name, awkward_dir)
    empty_case_df = run(name, empty_dir)
    assert edge_case_df.dtypes == empty_case_df.dtypes
    rows = edge_case_df.collect()
    assert rows
    double_columns = [name for name, dtype in edge_case_df.dtypes if dtype == "double"]
    assert all(abs(row[name]) < float("inf") for row in rows for name in double_columns)
    assert len(empty_case_df.collect()) == {
        "stream_kpis": 1,
        "daily_revenue_forecast": 28,
    }.get(name, 0)
