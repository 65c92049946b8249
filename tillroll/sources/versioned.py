"""A merge-on-read Parquet table that supports appends and upserts without a full rewrite."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.schema import Schema, as_struct
from tillroll.sources import filesystem
from tillroll.sources.tables import empty_table, replace_table


class _VersionFolder(NamedTuple):
    """A folder holding versions ``first`` through ``last``, hash-bucketed if ``buckets`` > 1."""

    last: int
    first: int
    buckets: int = 1

    def __str__(self) -> str:
        return f"{self.last:012d}-{self.first:012d}-{self.buckets}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as version folders. With ``keys``, a key's latest version replaces all its rows.

    A version is visible only after it is committed, and rewriting it overwrites it, so an interrupted
    job can safely retry its last step. Compaction merges at least ``merge_at`` folders, and only when
    the newer ones together are at least as large as the oldest, so write amplification is logarithmic.
    Large folders are hash-bucketed on ``bucket_by``, which must be one of the keys if there are any,
    so that a lookup reads only the relevant buckets.

    A compacted or replaced folder is deleted one write later, if this instance wrote it. Folders from
    earlier runs are not deleted; ``superseded`` lists them.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str] = ()
    bucket_by: str | None = None
    merge_at: int = 8
    bucket_bytes: int = 32 * 2**20
    _removers: dict[_VersionFolder, Callable[[], object]] = field(
        default_factory=dict, init=False, compare=False
    )

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, or append it if the table has no keys, and read back the written rows."""
        version = self.next_version() if version is None else version
        written_df = self._store(df, _VersionFolder(version, version))
        self._retire(version)
        self._merge(self._live(before=version))
        return written_df

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df``. Readers see the old rows until the write is committed."""
        snapshot = _VersionFolder(
            self.next_version() if version is None else version, 0
        )
        written_df = self._store(df, snapshot)
        self._retire(snapshot.last)
        # A caller-supplied version may be rewritten, so defer bucketing it until the next write.
        if version is None:
            self._merge([snapshot])
        return written_df

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the previous snapshot if the latest version is passed as ``before``.

        ``near`` enables bucket pruning: buckets that none of its rows hash to may be skipped.
        """
        return self._resolve(self._live(before), near)

    def exists(self) -> bool:
        return bool(self._live())

    def next_version(self) -> int:
        """The version after the last committed one; 0 for a table that was never written."""
        return max((folder.last for folder in self._committed()), default=-1) + 1

    def superseded(self) -> list[str]:
        """Return the paths of folders no longer needed for reads or for retrying the last write."""
        required_folders = {*self._live(), *self._live(before=self.next_version() - 1)}
        return [
            f"{self.path}/{folder}"
            for folder in self._committed()
            if folder not in required_folders
        ]

    def _committed(self) -> list[_VersionFolder]:
        names = filesystem.list_committed_folders(self.spark, self.path)
        return [_VersionFolder(*map(int, name.split("-"))) for name in names]

    def _live(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the minimal set of folders covering each version exactly once, oldest first."""
        live_folders = []
        for folder in sorted(
            self._committed(), key=lambda f: (-f.last, f.first, -f.buckets)
        ):
            if before is None or folder.last < before:
                live_folders.insert(0, folder)
                before = folder.first
        return live_folders

    def _retire(self, version: int) -> None:
        for folder in self._removers.keys() - {
            *self._live(),
            *self._live(before=version),
        }:
            self._removers.pop(folder)()

    def _merge(self, folders: list[_VersionFolder]) -> None:
        """Compact from the oldest folder no larger than all newer ones combined; bucket oversized ones."""
        sizes = {
            folder: filesystem.total_bytes(self.spark, f"{self.path}/{folder}")
            for folder in folders
        }
        groups = [[folder] for folder in folders]
        for start in range(len(folders) - self.merge_at + 1):
            if sizes[folders[start]] <= sum(map(sizes.get, folders[start + 1 :])):
                groups[start:] = [folders[start:]]
                break
        for group in groups:
            bucket_bits = (sum(map(sizes.get, group)) // self.bucket_bytes).bit_length()
            compacted = _VersionFolder(
                group[-1].last, group[0].first, 2**bucket_bits if self.bucket_by else 1
            )
            if len(group) > 1 or compacted.buckets > group[0].buckets == 1:
                self._store(self._resolve(group), compacted)

    def _resolve(
        self, folders: list[_VersionFolder], near: DataFrame | None = None
    ) -> DataFrame:
        max_buckets = max((folder.buckets for folder in folders), default=1)
        bucket_ids = range(max_buckets)
        if near is not None and max_buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in near.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        df = self._scan(folders, bucket_ids)
        if len(bucket_ids) < max_buckets:
            # Folders with fewer buckets return extra rows that may be stale: their newer versions were not read.
            df = df.filter(self._bucket(max_buckets).isin(bucket_ids))
        if self.keys and len(folders) > 1:
            # Wrap the keys in a struct to make the join null-safe.
            join_key = F.struct(*self.keys).alias("_key")
            latest_df = (
                self._scan(folders[1:], bucket_ids)
                .groupBy(join_key)
                .agg(F.max("_version").alias("_newest"))
            )
            joined_df = df.select("*", join_key).join(latest_df, "_key", "left")
            df = joined_df.filter(
                F.col("_newest").isNull() | (F.col("_version") == F.col("_newest"))
            )
        return df.drop("_key", "_version", "_newest")

    def _bucket(self, num_buckets: int) -> Column:
        bucket_key = F.col(self.bucket_by).cast(
            as_struct(self.schema)[self.bucket_by].dataType
        )
        return F.pmod(F.xxhash64(bucket_key), F.lit(num_buckets))

    def _store(self, df: DataFrame, folder: _VersionFolder) -> DataFrame:
        versioned_df = df.withColumn("_version", F.lit(folder.last))
        typed_df = versioned_df.select(
            *(F.col(f.name).cast(f.dataType) for f in self._stored_schema())
        )
        path = f"{self.path}/{folder}"
        if not filesystem.exists(self.spark, path):
            self._removers[folder] = filesystem.make_folder_with_cleanup(
                self.spark, path
            )
        if folder.buckets > 1:
            replace_table(
                typed_df.withColumn("_bucket", self._bucket(folder.buckets)),
                path,
                ["_bucket"],
            )
        else:
            replace_table(typed_df, path)
        return self._resolve([folder])

    def _scan(
        self, folders: list[_VersionFolder], bucket_ids: Sequence[int]
    ) -> DataFrame:
        paths = []
        for folder in folders:
            path = f"{self.path}/{folder}"
            if folder.buckets == 1:
                paths.append(path)
                continue
            # Bucket counts are powers of two, so each finer bucket maps to exactly one coarser bucket.
            bucket_dirs = {
                f"_bucket={bucket % folder.buckets}" for bucket in bucket_ids
            }
            paths += [
                f"{path}/{name}"
                for name in bucket_dirs
                if filesystem.exists(self.spark, f"{path}/{name}")
            ]
        if not paths:
            return empty_table(self.spark, self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stored_schema(self) -> StructType:
        return StructType(
            [*as_struct(self.schema).fields, StructField("_version", LongType())]
        )
