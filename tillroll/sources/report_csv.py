"""Write reports as sorted CSV with a header, and read them back with lenient parsing."""

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tillroll.functions.text import parse_number, plain_number
from tillroll.schema import Schema, as_struct, heading
from tillroll.session import built_once
from tillroll.sources import filesystem, invoice_csv
from tillroll.sources.tables import empty_table

_MAX_ROW_LIMIT = 2**31 - 1

# Sanitizes a title for use as a file name: spaces and slashes become "_", and apostrophes are dropped.
_TITLE_TO_NAME = str.maketrans({" ": "_", "/": "_", "'": None})


def file_name(title: str) -> str:
    return f"{title.lower().translate(_TITLE_TO_NAME)}.csv"


def save_report(
    report_df: DataFrame, report_dir: str, title: str, limit: int | None = None
) -> None:
    """Save a report as a single CSV file named after its title, overwriting any existing file.

    Rows are sorted by ``position``, which is not written. An empty report produces only the header.
    """
    if limit is not None:
        report_df = report_df.filter(F.col("position") <= limit)
    _write_atomically(
        report_df.coalesce(1).sortWithinPartitions("position").drop("position"),
        report_dir,
        title,
    )


def save_large_report(
    df: DataFrame,
    order_by: list[Column | str],
    report_dir: str,
    title: str,
    limit: int | None = None,
    as_part_files: bool = False,
) -> None:
    """Save a report that grows with the data (e.g. one row per product), sorted by ``order_by``.

    Range partitions are sorted and formatted in parallel, then streamed into one file of any size.
    With ``as_part_files``, the output is a directory of part files with headers, ordered by file name.
    """
    sorted_df = (
        df.orderBy(*order_by) if limit is None else df.orderBy(*order_by).limit(limit)
    )
    if as_part_files:
        invoice_csv.write_files(
            _format_doubles(sorted_df), f"{report_dir}/{file_name(title)}", "overwrite"
        )
    else:
        _write_atomically(sorted_df, report_dir, title)


def load_report(
    spark: SparkSession, report_dir: str, title: str, schema: Schema
) -> DataFrame:
    """Read a saved report, adding the row number as ``position``. Columns map to ``schema`` in order.

    A missing report yields an empty DataFrame, and unparseable ``double`` values default to 0.0.
    """
    path = f"{report_dir}/{file_name(title)}"
    fields = as_struct(schema).fields
    string_schema = ", ".join(f"{field.name} string" for field in fields)
    num_files = len(list(islice(filesystem.list_entries(spark, path), 2)))
    if num_files:
        reader = spark.read.options(**invoice_csv.DIALECT, **invoice_csv.MULTI_LINE)
        df = _with_position(
            reader.csv(path, string_schema, header=True), is_one_file=num_files == 1
        )
    else:
        df = empty_table(spark, f"position bigint, {string_schema}")
    return df.select("position", *map(_cast_field, fields))


def show_report(
    report_df: DataFrame, title: str, max_rows: int = _MAX_ROW_LIMIT
) -> None:
    """Print up to ``max_rows`` rows (all by default) in ``position`` order, without truncating values."""
    print(f"\n{title}")
    _format_doubles(report_df.coalesce(1).sortWithinPartitions("position")).show(
        max_rows, truncate=False
    )


def _write_atomically(sorted_df: DataFrame, report_dir: str, title: str) -> None:
    """Write to a staging file and rename it when complete, so readers never see a partial report."""
    spark = sorted_df.sparkSession
    header = f"{','.join(map(heading, sorted_df.columns))}\n".encode()
    with filesystem.temporary_folder(spark, report_dir, "_report") as staging:
        _format_doubles(sorted_df).write.options(
            **invoice_csv.DIALECT, lineSep="\n"
        ).csv(f"{staging}/parts")
        parts = [
            f"{staging}/parts/{part.name}"
            for part in filesystem.list_entries(spark, f"{staging}/parts")
        ]
        # Sort by length first, because part numbers gain a digit after 99,999.
        sorted_parts = sorted(parts, key=lambda part: (len(part), part))
        filesystem.concatenate_files(spark, header, sorted_parts, f"{staging}/whole")
        filesystem.replace_file(
            spark, f"{staging}/whole", f"{report_dir}/{file_name(title)}"
        )


def _format_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: _format_number_column(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


@built_once
def _format_number_column(name: str) -> Column:
    return plain_number(F.col(name))


@built_once
def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == DoubleType():
        parsed_value = parse_number(F.btrim(raw_value, F.lit(" \t\r")), "double")
        return F.coalesce(parsed_value, F.lit(0.0)).alias(field.name)
    return raw_value.try_cast(field.dataType).alias(field.name)


def _with_position(df: DataFrame, is_one_file: bool) -> DataFrame:
    # A multi-line file is never split, so its rows get consecutive IDs in file order.
    row_id = F.monotonically_increasing_id()
    if is_one_file:
        return df.withColumn("position", row_id + 1)
    df = df.withColumns({"_part": F.col("_metadata.file_name"), "_id": row_id})
    row_offset = F.sum("count").over(
        Window.orderBy(F.length("_part"), "_part")
    ) - F.col("count")
    offsets_df = (
        df.groupBy("_part").count().select("_part", row_offset.alias("_before"))
    )
    file_row_number = F.row_number().over(Window.partitionBy("_part").orderBy("_id"))
    return df.join(offsets_df, "_part").withColumn(
        "position", F.col("_before") + file_row_number
    )
