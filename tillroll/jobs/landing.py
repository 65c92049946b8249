"""Land a CSV export on shared storage as the raw dataset."""

from collections.abc import Iterator, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.schema import LINE_COLUMNS, LINE_TYPES
from tillroll.sources import filesystem, invoice_csv
from tillroll.sources.formats import read_raw_lines
from tillroll.sources.tables import replace_table

_PREVIEW_ROWS = 5
# Prefixes of the files that Spark creates in a dataset, including those from incomplete writes.
_MANAGED_FILE_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    invoice_csv.MULTI_LINE_MARKER,
)


def land_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    source_format: str = "csv",
    store_as: Literal["parquet", "csv"] = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write all raw records from ``source`` to ``target``, overwriting it, and read them back.

    With Parquet, the text is parsed once and downstream jobs read only the columns they need.
    """
    raw = read_raw_lines(spark, source, source_format)
    _check_replaceable(spark, source, target)
    if store_as == "parquet":
        landed = replace_table(raw, target, partition_by)
    elif partition_by:
        raise ValueError(
            "CSV fields bind by position, so only a Parquet copy can be partitioned"
        )
    else:
        invoice_csv.write_files(raw.select(*LINE_COLUMNS), target, "overwrite")
        landed = invoice_csv.read_files(spark, target)
    print(f"Stored in {target}: {filesystem.total_bytes(spark, target):,} bytes")
    for partition_path, entry in _list_dataset_entries(spark, target):
        print(f"{entry.size:>15,}  {partition_path}{entry.name}")
    landed.show(_PREVIEW_ROWS, truncate=False)
    return landed


def control_totals(landed: DataFrame) -> DataFrame:
    """Compute control totals per source file to detect missing records, fields or bytes of text."""
    null_count = sum(F.col(name).isNull().cast("int") for name in LINE_COLUMNS)
    string_columns = (
        name for name, data_type in LINE_TYPES.items() if data_type == "string"
    )
    return landed.groupBy("file_name").agg(
        measures.line_count("records"),
        F.sum(null_count).alias("null_fields"),
        sum(measures.total(F.octet_length(name)) for name in string_columns).alias(
            "text_bytes"
        ),
        measures.units(),
    )


def _check_replaceable(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` contains the source or unrelated files, so a typo cannot cause data loss."""
    if filesystem.contains(spark, target, source):
        raise ValueError(f"Landing in {target} would overwrite the source {source}")
    for partition_path, entry in _list_dataset_entries(spark, target, hidden=True):
        if not entry.name.removeprefix(".").startswith(_MANAGED_FILE_PREFIXES):
            raise FileExistsError(
                f"{target} holds {partition_path}{entry.name}, so it is no landed dataset"
            )


def _list_dataset_entries(
    spark: SparkSession,
    dataset_path: str,
    hidden: bool = False,
    partition_path: str = "",
) -> Iterator[tuple[str, filesystem.FileEntry]]:
    """Yield ``(partition_path, entry)`` for each entry in a dataset, recursing into partitions."""
    for entry in filesystem.list_entries(
        spark, f"{dataset_path}/{partition_path}", hidden
    ):
        if entry.is_folder and "=" in entry.name:
            yield from _list_dataset_entries(
                spark, dataset_path, hidden, f"{partition_path}{entry.name}/"
            )
        else:
            yield partition_path, entry
