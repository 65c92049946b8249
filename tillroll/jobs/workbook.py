"""Convert the decoded spreadsheet into the CSV dataset that the other jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import DATE_FORMAT, LINE_COLUMNS
from tillroll.sources import filesystem, invoice_csv


def to_raw_lines(workbook: DataFrame) -> DataFrame:
    """Convert sheet rows to raw lines, truncating timestamps to seconds and casting customer ids to bigint or null."""
    customer_id = F.col("customer_id")
    is_integer = (customer_id % 1 == 0) & (customer_id < 2.0**63)
    return workbook.withColumns(
        {
            "invoice_date": F.date_format("invoice_date", DATE_FORMAT),
            "customer_id": F.when(is_integer, customer_id.try_cast("bigint")),
        }
    ).select(*LINE_COLUMNS)


def export_csv(raw_lines: DataFrame, path: str) -> int | None:
    """Write raw lines as CSV with a header and return the row count, or None if ``path`` already exists.

    Files are written to a staging folder that is renamed on success. Otherwise a failed run would
    leave partial output that later runs would treat as the complete dataset.
    """
    spark = raw_lines.sparkSession
    if filesystem.exists(spark, path):
        print(f"Keeping the existing CSV dataset {path}")
        return None
    with filesystem.temporary_folder(
        spark, filesystem.get_parent_path(spark, path), "_export"
    ) as staging:
        row_count = invoice_csv.write_files(
            raw_lines.select(*LINE_COLUMNS), f"{staging}/csv"
        )
        filesystem.rename(spark, f"{staging}/csv", path)
    print(f"Wrote {row_count:,} rows to {path}")
    return row_count


def convert_workbook(workbook: DataFrame, path: str) -> int | None:
    """Export the workbook as CSV and return the row count, or None if ``path`` already exists."""
    return export_csv(to_raw_lines(workbook), path)
