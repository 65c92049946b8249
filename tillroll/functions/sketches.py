"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^13 registers: at most 8 KB and a standard error near 1%. Small counts are exact.
_PRECISION = 13


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of a column of any type into a sketch."""
    # Hashing first also counts empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _PRECISION)


def estimate_distinct(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))


def approx_distinct(column: Column | str) -> Column:
    """Estimate the number of distinct non-null values. Also works in streaming aggregations."""
    return estimate_distinct(distinct_sketch(column))
