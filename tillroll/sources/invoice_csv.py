"""CSV I/O for invoice lines, read from files, a watched directory, or a table of text lines.

All sources share one dialect and casting step. Fields are mapped by position, missing or malformed
fields become null, extra fields are dropped, and strings are not trimmed.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import parse_number
from tillroll.schema import LINE_COLUMNS, LINE_TYPES, heading
from tillroll.session import built_once, configure
from tillroll.sources import filesystem, tables

# Quotes inside a quoted field are doubled, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# This library's output format: records end in LF, and quoted fields may contain any line break.
MULTI_LINE = {"multiLine": "true", "lineSep": "\n"}
# Empty marker file written alongside output that contains multi-line records.
MULTI_LINE_MARKER = "_MULTI_LINE"

# With quoting disabled and Unicode noncharacters as the delimiter, the CSV reader returns whole lines.
# Unlike the text reader, it skips each file's header, even if the file is split across tasks.
_WHOLE_LINE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "quote": "",
    "sep": "\ufdd0\ufdd1",
}
_STRING_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
_QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*+")++'


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines and their ``file_name`` from a Parquet table of CSV text lines."""
    lines_df = tables.read_as(spark, path, "export_lines")
    return parse_records(records(lines_df)).select("file_name", *LINE_COLUMNS)


def read_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read raw invoice lines and their ``file_name`` from CSV files with headers, skipping blank lines.

    ``multi_line`` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    It is enabled automatically for this library's exports when the multi-line marker is present.
    """
    reader = configure(spark).read
    marker_dirs = path, filesystem.get_parent_path(spark, path)
    if multi_line or any(
        filesystem.exists(spark, f"{directory}/{MULTI_LINE_MARKER}")
        for directory in marker_dirs
    ):
        raw_df = reader.options(**DIALECT, **MULTI_LINE).csv(
            path, _STRING_SCHEMA, header=True
        )
        return cast_fields(raw_df.select(_file_name(), *LINE_COLUMNS))
    return _parse_lines(
        reader.options(**_WHOLE_LINE_OPTIONS).csv(path, "raw_text string")
    )


def watch_folder(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Stream raw invoice lines from incoming CSV files, at most ``max_files`` files per micro-batch.

    Names that start with ``_`` or ``.`` are ignored, so a producer can write a file and then rename it.
    """
    filesystem.require_exists(spark, path, "Watched folder")
    reader = configure(spark).readStream.options(
        **_WHOLE_LINE_OPTIONS, **tables.MAX_FILE_AGE_OPTIONS
    )
    return _parse_lines(
        reader.option("maxFilesPerTrigger", max_files).csv(path, "raw_text string")
    )


def write_files(df: DataFrame, path: str, mode: str = "error") -> int:
    """Write any DataFrame as CSV files with headers in the shared dialect, and return the row count."""
    observation = Observation()
    has_newline = F.concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    ).contains("\n")
    observed_df = df.observe(
        observation, F.count("*").alias("rows"), F.count_if(has_newline).alias("broken")
    )
    output_df = observed_df.toDF(*map(heading, df.columns))
    output_df.write.options(**DIALECT, **MULTI_LINE).csv(path, mode, header=True)
    if observation.get["broken"]:
        filesystem.make_file(df.sparkSession, f"{path}/{MULTI_LINE_MARKER}")
    return observation.get["rows"]


def records(lines_df: DataFrame) -> DataFrame:
    """Filter out header lines and empty lines, based on ``line_no`` and ``raw_text``."""
    return lines_df.filter((F.col("line_no") > 1) & (F.col("raw_text") != ""))


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into rows of ``line_no`` and ``raw_text``, splitting on LF or CRLF."""
    exploded_lines = F.posexplode(F.split("csv_text", r"\r?\n")).alias(
        "line_no", "raw_text"
    )
    return (
        files_df.select("*", exploded_lines)
        .drop("csv_text")
        .withColumn("line_no", F.col("line_no") + 1)
    )


def parse_records(df: DataFrame) -> DataFrame:
    """Parse ``raw_text`` and add its eight fields as typed columns."""
    return cast_fields(split_fields(df))


def split_fields(df: DataFrame) -> DataFrame:
    """Split ``raw_text`` and add its eight fields as string columns."""
    # The generator ensures each record is parsed once; a filter on a struct would reparse it per field.
    return df.select(
        "*", F.inline(F.array(F.from_csv("raw_text", _STRING_SCHEMA, DIALECT)))
    )


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast the numeric columns. A malformed value becomes null without affecting other fields."""
    return df.withColumns(_parse_numeric_columns())


def field_count(raw_text: Column) -> Column:
    """Count the fields in a CSV record, ignoring commas inside quotes."""
    return (
        F.regexp_count(
            F.regexp_replace(raw_text, _QUOTED_FIELD_PATTERN, ""), F.lit(",")
        )
        + 1
    )


@built_once
def _parse_numeric_columns() -> dict[str, Column]:
    return {
        name: parse_number(F.col(name), dtype)
        for name, dtype in LINE_TYPES.items()
        if dtype != "string"
    }


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    raw_text = F.regexp_replace("raw_text", r"\r\z", "").alias("raw_text")
    return parse_records(lines_df.select(_file_name(), raw_text)).drop("raw_text")


def _file_name() -> Column:
    # Spark returns a URI-encoded name, where "+" is literal and must not be decoded as a space.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
