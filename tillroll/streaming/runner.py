"""Shared sinks and query handles for streaming jobs.

No job sets a watermark: lines can arrive weeks late and must still be counted, so state is retained
indefinitely in RocksDB. Every sink is written by batch ID, which makes replays idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll import scratch
from tillroll.schema import Schema
from tillroll.session import SHUFFLE_PARTITIONS, overridden, shuffle_partitions
from tillroll.sources import filesystem
from tillroll.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A job's running streaming queries and a reader for its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job ends and return its table. If one query fails, the others stop too."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamTarget:
    """Output and checkpoint directories for a streaming job, which must be used as a pair.

    A job restarted with the same target resumes from its checkpoint; a new target starts from
    scratch. With ``drain``, the job stops after processing all available input. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change after the first run.
    Tables used for per-batch lookups are split into buckets of about ``bucket_bytes``.
    """

    output: str
    checkpoint: str
    drain: bool = False
    state_partitions: int | None = None
    bucket_bytes: int = VersionedTable.bucket_bytes

    def append(self, df: DataFrame, name: str) -> StreamJob:
        """Append each row of a stream to a table exactly once."""
        path = f"{self.output}/{name}"
        query = self._start(
            df.sparkSession, df.writeStream.format("parquet").option("path", path), name
        )
        return StreamJob(
            [query], lambda: df.sparkSession.read.schema(df.schema).parquet(path)
        )

    def upsert(self, totals: DataFrame, name: str, keys: Sequence[str]) -> StreamJob:
        """Upsert a streaming aggregate by ``keys``, writing only the rows updated in each batch."""
        table = self.table(totals.sparkSession, name, totals.schema, keys)
        return StreamJob(
            [self.each_batch(totals, name, table.write, "update")], table.read
        )

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: Schema,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            spark,
            f"{self.output}/{name}",
            schema,
            keys,
            bucket_by,
            bucket_bytes=self.bucket_bytes,
        )

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``write_batch``, which writes the table ``name``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.short_lived(df.sparkSession):
                write_batch(batch_df, batch_id)

        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(mode).foreachBatch(process_batch),
            name,
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        table_path = f"{self.output}/{name}"
        checkpoint_path = f"{self.checkpoint}/{name}"
        # A new checkpoint would restart batch IDs at zero, colliding with the batches already written.
        if any(filesystem.list_entries(spark, table_path)) and not filesystem.exists(
            spark, checkpoint_path
        ):
            raise FileExistsError(
                f"{table_path} belongs to another checkpoint; choose a new output too."
            )
        if self.drain:
            writer = writer.trigger(availableNow=True)
        with overridden(
            spark,
            {SHUFFLE_PARTITIONS: self.state_partitions or shuffle_partitions(spark)},
        ):
            return writer.start(checkpointLocation=checkpoint_path)
