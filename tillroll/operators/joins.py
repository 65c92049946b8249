"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize, materialize_with_size
from tillroll.session import broadcast_limit, shuffle_partitions

ROWS_PER_TASK = 200_000

_SAMPLE_SHARE = 0.01
# A hot key must also exceed this fraction of all rows, which keeps the number of hot keys below 100,000.
_HOT_SHARE = 1e-5
# Bloom filter size in 64-bit words. The false positive rate climbs beyond a few million keys.
_FILTER_WORDS = 2**18


class LookupTable:
    """A lookup table that is materialized once so its actual size can determine the join strategy.

    Tables within the session's broadcast threshold use a broadcast join, which avoids a shuffle.
    Larger tables use ``salted_join``.
    """

    def __init__(self, table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> None:
        self.stored, self._bytes = materialize_with_size(table)
        self._rows_per_task = rows_per_task

    def join(
        self,
        rows: DataFrame,
        on: str | list[str],
        how: str = "inner",
        names: list[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table (inner, left, semi or anti). ``names`` renames the table's columns.

        Pass ``like`` to detect hot keys from a DataFrame that has the same keys but is cheaper to scan.
        """
        table = self.stored.toDF(*names) if names else self.stored
        if self._bytes <= broadcast_limit(rows.sparkSession):
            return rows.join(F.broadcast(table), on, how)
        return salted_join(
            rows, table, on, how, like, rows_per_task=self._rows_per_task
        )

    def sparse_join(self, rows: DataFrame, on: str) -> DataFrame:
        """Left join ``rows`` to this table, minimizing the shuffle when few rows have a match.

        If the table is too large to broadcast, a bounded-size Bloom filter is broadcast instead and
        only the rows that pass it are shuffled. In that case ``rows`` is scanned more than once.
        """
        if self._bytes <= broadcast_limit(rows.sparkSession):
            return self.join(rows, on, "left")
        key_hash = F.xxhash64(F.col(on).try_cast(dict(rows.dtypes)[on]))
        word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS)).alias("_word")
        bit_offsets = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
            for offset in bit_offsets
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        bloom_df = materialize(
            self.stored.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
        )
        probe_df = rows.select("*", word_index).join(
            F.broadcast(bloom_df), "_word", "left"
        )
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined_df = self.join(
            probe_df.filter(might_match).select(*rows.columns), on, "left"
        )
        return joined_df.unionByName(
            probe_df.filter(~might_match).select(*rows.columns),
            allowMissingColumns=True,
        )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table).join(rows, on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    Adaptive query execution is not enough on its own: it measures skew in compressed bytes, so it
    misses large numbers of identical rows.

    Hot keys come from ``counts`` if a per-key ``count`` is already available, or else from a sample of
    ``like`` (default: ``rows``). The sample is only used to detect hot keys; every row is joined.
    """
    join_keys = [on] if isinstance(on, str) else on
    # Hash keys as the same type on both sides so that they agree on the number of salts per key.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in join_keys))
    if counts is None:
        sample_df = (
            (rows if like is None else like)
            .select(key_hash.alias("key"))
            .sample(_SAMPLE_SHARE, seed=0)
        )
        key_counts_df = sample_df.groupBy("key").agg(
            (F.count("*") / _SAMPLE_SHARE).alias("count")
        )
    else:
        key_counts_df = counts.select(key_hash.alias("key"), "count")
    hot_keys = _find_hot_keys(key_counts_df, rows_per_task)
    if not hot_keys:
        return rows.join(table, on, how)
    # Serialize to JSON so that thousands of keys need only one plan literal and one JVM call.
    hot_keys_array = F.from_json(
        F.lit(json.dumps(hot_keys)), "array<struct<_hash: long, _salts: int>>"
    )
    hot_keys_df = F.broadcast(
        rows.sparkSession.range(1).select(F.inline(hot_keys_array))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = df.withColumn("_hash", key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return with_salt_counts_df.withColumn("_salt", salt).drop("_hash", "_salts")

    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    # Salt by source partition ID, which spreads identical rows and is stable across task retries.
    return (
        add_salt(rows, F.spark_partition_id() % num_salts)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def deterministic_salt(value: Column | str, num_salts: Column) -> Column:
    """Hash ``value`` to one of ``num_salts`` salts. The result is stable across task retries."""
    return F.pmod(F.xxhash64(value), num_salts)


def _find_hot_keys(counts: DataFrame, rows_per_task: int) -> list[dict[str, int]]:
    """Return the hash and number of salts for each hot key."""
    hot_keys = (
        counts.filter(F.col("count") > rows_per_task)
        .orderBy("key")
        .take(round(1 / _HOT_SHARE))
    )
    if len(hot_keys) * _HOT_SHARE >= 1:
        total_rows = counts.agg(F.sum("count")).first()[0]
        hot_keys = counts.filter(
            F.col("count") > max(rows_per_task, total_rows * _HOT_SHARE)
        ).collect()
    max_salts = shuffle_partitions(counts.sparkSession)
    return [
        {"_hash": key, "_salts": min(math.ceil(count / rows_per_task), max_salts)}
        for key, count in hot_keys
    ]
