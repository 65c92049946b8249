"""Row numbering, top-N selection and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.scratch import materialize

SortOrder = Sequence[Column | str]


def with_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df`` and prepend a 1-based ``position`` column.

    This runs in a single task, so the input must be inherently small, such as a top-N list or one row
    per period or country. Use ``with_running_total`` to number tables that grow with the data.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.select(row_number.alias("position"), "*").orderBy("position")


def top(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task keeps only its local top ``n``."""
    return with_row_number(df.orderBy(*order_by).limit(n), order_by)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Spark also applies the row number filter before the shuffle, so even a skewed group shuffles only
    ``n`` rows per task. This holds for ``n`` up to spark.sql.optimizer.windowGroupLimitThreshold.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)


def with_running_total(df: DataFrame, order_by: SortOrder, value_col: str) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total`` of ``value_col`` to a table of any size.

    Rows are range-partitioned by ``order_by``, which must have no ties. Each partition is summed
    independently, then offset by the total of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("amount")
    )
    cumulative_window = Window.orderBy("_range")
    offsets_df = partition_totals_df.select(
        "_range",
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("_rows_before"),
        (F.sum("amount").over(cumulative_window) - F.col("amount")).alias(
            "_amount_before"
        ),
        F.sum("amount").over(Window.partitionBy()).alias("grand_total"),
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: the offsets have one row per shuffle partition regardless of table size.
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            "position", F.col("_rows_before") + F.row_number().over(partition_window)
        )
        .withColumn(
            "running_total",
            F.col("_amount_before") + F.sum(value_col).over(partition_window),
        )
        .drop("_range", "_rows_before", "_amount_before")
    )
