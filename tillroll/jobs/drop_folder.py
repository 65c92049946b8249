"""Compact the drop folder's many small files into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.schema import LINE_SCHEMA
from tillroll.scratch import materialize
from tillroll.sources import invoice_csv
from tillroll.sources.versioned import VersionedTable

LOG_COLUMNS = ("file_id", "file_name", "status", "duplicate_of", "records")

_RECORD_SCHEMA = f"file_id bigint, {LINE_SCHEMA}"
_LOG_SCHEMA = (
    "file_id bigint, file_name string, status string, duplicate_of bigint, records bigint, "
    "digest string"
)


class DropFolderArchive:
    """Stores the ingested ``records`` and a ``log`` of each file's load status under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._records = VersionedTable(spark, f"{folder}/records", _RECORD_SCHEMA)
        self._log = VersionedTable(spark, f"{folder}/log", _LOG_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Load records from the files that are not yet in the log.

        Unfinished files and files with duplicate content are skipped. The log is committed last and
        determines the load's version, so an interrupted load is redone on the next run.
        """
        version = self._log.next_version()
        load_log = self._log.read()
        if version > 0:
            new_file_ids = files.select("file_id").join(load_log, "file_id", "anti")
            files = lookup_join(files, new_file_ids, "file_id", "semi")
        statuses = _assign_file_statuses(files, load_log)
        files_to_load = files.join(
            statuses.filter(F.col("status") != "loaded"), "file_id", "anti"
        )
        # Rebalance the lines to parse a large file in parallel and compact the output of small ones.
        lines = invoice_csv.records(invoice_csv.split_lines(files_to_load)).hint(
            "rebalance"
        )
        loaded_records = self._records.write(invoice_csv.parse_records(lines), version)
        counts = loaded_records.groupBy("file_id").agg(F.count("*").alias("records"))
        self._log.write(
            statuses.join(counts, "file_id", "left").fillna({"records": 0}), version
        )

    def records(self) -> DataFrame:
        return self._records.read(before=self._log.next_version())

    def log(self) -> DataFrame:
        return self._log.read().select(*LOG_COLUMNS)


def _assign_file_statuses(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Assign each file a status, detecting duplicates by hash to avoid shuffling file contents."""
    digest = F.when(~F.col("file_name").startswith("_"), F.sha2("csv_text", 256)).alias(
        "digest"
    )
    file_digests = materialize(
        files.select("file_id", "file_name", "dropped_at", digest)
    )
    # Previously loaded files get a null dropped_at in the union, so they sort first.
    previously_loaded = load_log.filter(F.col("status") == "loaded").select(
        "file_id", "digest"
    )
    originals = (
        file_digests.unionByName(previously_loaded, allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.min(F.struct("dropped_at", "file_id"))["file_id"].alias("original"))
    )
    status = (
        F.when(F.col("digest").isNull(), "unfinished")
        .when(F.col("original") == F.col("file_id"), "loaded")
        .otherwise("duplicate")
    )
    return lookup_join(file_digests, originals, "digest", "left").withColumns(
        {"status": status, "duplicate_of": F.nullif("original", "file_id")}
    )
