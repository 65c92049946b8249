"""Aggregate expressions shared by the reports, with their standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import pence_to_pounds
from tillroll.session import built_once


@built_once
def revenue(name: str = "revenue") -> Column:
    return pence_to_pounds(F.sum("pence")).alias(name)


@built_once
def units(name: str = "quantity") -> Column:
    return total("quantity").alias(name)


@built_once
def orders(name: str = "orders") -> Column:
    return F.count_distinct("invoice_no").alias(name)


@built_once
def customers(name: str = "customers") -> Column:
    return F.count_distinct("customer_id").alias(name)


@built_once
def line_count(name: str = "line_count") -> Column:
    return F.count("*").alias(name)


@built_once
def pence() -> Column:
    """Sum revenue in pence, for use in further aggregation."""
    return total("pence").alias("pence")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


@built_once
def totals(*names: str) -> tuple[Column, ...]:
    """Sum each column, keeping its name as the alias."""
    return tuple(total(name).alias(name) for name in names)
