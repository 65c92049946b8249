"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.operators.cleaning import enrich, valid_sales
from tillroll.session import overridden
from tillroll.sources.tables import SCHEMAS

# Simulate cluster-scale inputs, which are too large to broadcast or coalesce into one partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


def make_line(**overrides) -> dict:
    """Return a default invoice line with the given column overrides."""
    return {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-01-01 10:00:00",
        "unit_price": 1.0,
        "customer_id": 1,
        "country": "France",
    } | overrides


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: list, schema: str = SCHEMAS["invoice_lines"]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sales_df(spark: SparkSession, rows: list) -> DataFrame:
    return valid_sales(enrich(make_df(spark, rows)))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class StageMetrics(NamedTuple):
    text: str
    columns: list[str]
    shuffled_rows: int


@contextmanager
def steps_of_writes(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Capture physical plan node metrics for every Parquet write in the block, including intermediate ones."""
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def record_metrics(node) -> None:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        shuffled_rows = metric.get().value() if metric.isDefined() else 0
        plan_nodes.append(
            StageMetrics(
                node.simpleString(100), list(node.schema().fieldNames()), shuffled_rows
            )
        )
        for i in range(children.size()):
            record_metrics(children.apply(i))

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        df = writer._df.select("*")
        df.collect()
        record_metrics(df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, conf), patch.object(
        DataFrameWriter, "parquet", write_with_metrics
    ):
        yield plan_nodes


def run_sql(data_dir: str | Path, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str | Path, statement: str
) -> None:
    schema_rows = run_sql(data_dir, f"DESCRIBE {statement}")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema_rows
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(collect_tuples(result_df), run_sql(data_dir, statement))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-10."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]
