"""Build shingle signatures (shared shingles and prefixes) for a prefix-filtered similarity join."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import (
    as_lists,
    chunk_texts,
    run_offsets,
    run_ids,
    positions_in_runs,
    mix_hashes,
    split,
    sum_runs,
    hash_words,
)
from tillroll.scratch import materialize_and_clean_up, materialize
from tillroll.session import shuffle_partitions

# Global shingle orderings, as sort key functions of (shingles, frequency). Ties are broken by
# shingle hash, and shingles unique to one text sort first in every ordering.
ORDERS = {
    "rarest_first": lambda shingles, frequency: frequency,
    "commonest_first": lambda shingles, frequency: -frequency,
    "shuffled": lambda shingles, frequency: mix_hashes(shingles.view(np.uint64)),
}

# Maximum bytes of input text per shard. A task counts the shingles of one shard at a time.
_BYTES_PER_SHARD = 8 * 2**20
# Fraction of texts sampled up front to detect hot shingles that would skew the shuffle.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_SHINGLES = 2**18


def fingerprint(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def build_signatures(
    texts: DataFrame, width: int, threshold_pct: int, flood_texts: int = 10_000
) -> DataFrame:
    """Materialize one row per distinct ``text`` with its ``fingerprint``, ``node`` ID and shingle set ``size``.

    For texts that could reach ``threshold_pct`` similarity with another, ``shared`` lists the shingles
    also found in other texts, and one column per entry in ``ORDERS`` lists those in the text's prefix.
    """
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent."
        )
    hashed_texts = texts.select(F.xxhash64("text").alias("address"), "text")

    def compute() -> DataFrame:
        hot_shingles = _find_hot_shingles(texts, width, flood_texts)
        shared = materialize(_find_shared_shingles(hashed_texts, width, hot_shingles))
        shared_by_text = shared.groupBy("address").agg(
            F.flatten(F.collect_list("counted")).alias("counted")
        )
        # Deduplicate before the shuffle. Each address maps to one text unless hashes collide.
        distinct = hashed_texts.groupBy("address").agg(
            F.collect_set("text").alias("texts")
        )
        joined = distinct.join(shared_by_text, "address", "left").select(
            F.explode("texts").alias("text"), "counted"
        )
        signatures = _compute_signatures(
            joined.withColumn("fingerprint", fingerprint("text")),
            width,
            threshold_pct,
            hot_shingles,
        )
        return signatures.withColumn("node", F.monotonically_increasing_id())

    return materialize_and_clean_up(texts.sparkSession, compute)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    words = split(pc.ascii_lower(texts))
    # Zero padding completes the only shingle of a short text and stops shingles from spanning texts.
    padded = np.zeros(len(words.index) + (len(texts) + 1) * (width - 1), np.uint64)
    padded_indices = np.arange(len(words.index)) + words.owners().astype(np.int64) * (
        width - 1
    )
    padded[padded_indices] = hash_words(words.distinct)[words.index]
    rolling_hashes = padded
    for offset in range(1, width):
        rolling_hashes = mix_hashes(rolling_hashes[:-1]) + padded[offset:]
    counts = np.maximum(words.per_text - (width - 1), words.per_text > 0)
    position = positions_in_runs(counts)
    hashes = rolling_hashes.view(np.int64)[
        np.repeat(run_offsets(words.per_text + width - 1)[:-1], counts) + position
    ]
    for start, end in pairwise(run_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_new = (position == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_new], sum_runs(is_new, counts)


def _find_hot_shingles(texts: DataFrame, width: int, flood_texts: int) -> pa.Table:
    """Return a capped table of shingles and estimated frequencies of at least ``flood_texts`` texts.

    Hot shingles are treated as shared and bypass the shuffle; all others are counted exactly.
    Every global ordering yields the same matches, so the estimates only affect load balancing.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield pa.record_batch(
                    {"shingle": shingle_sets(batch["text"][chunk], width)[0]}
                )

    sampled_shingles = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        extract_shingles, "shingle long"
    )
    counts = sampled_shingles.groupBy("shingle").agg(
        (F.count("*") / _SAMPLE_FRACTION).cast("long").alias("frequency")
    )
    hot_shingles = counts.filter(F.col("frequency") >= flood_texts)
    return (
        hot_shingles.orderBy(F.desc("frequency"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )


def _find_shared_shingles(
    hashed_texts: DataFrame, width: int, hot_shingles: pa.Table
) -> DataFrame:
    """Return (address, ``counted``) rows, each listing some of a text's shared shingles with frequencies.

    Shingles are packed into arrays for the shuffle, so each costs little more than its eight bytes.
    """
    total_bytes = hashed_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(hashed_texts.sparkSession)
    num_shards = num_partitions * (
        total_bytes // (num_partitions * _BYTES_PER_SHARD) + 1
    )
    hot_hashes = hot_shingles["shingle"].combine_chunks()

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_addresses = set()
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                addresses = batch["address"][chunk].to_pylist()
                new_rows = {
                    address: row
                    for row, address in enumerate(addresses)
                    if address not in seen_addresses
                }
                seen_addresses.update(new_rows)
                deduplicated = batch[chunk].take(
                    pa.array(new_rows.values(), pa.int64())
                )
                shingles, sizes = shingle_sets(deduplicated["text"], width)
                non_hot_indices = np.flatnonzero(
                    pc.invert(pc.is_in(shingles, hot_hashes))
                )
                order, shard, counts = _sort_and_count_keys(
                    (shingles[non_hot_indices] % num_shards).astype(np.int32)
                )
                source_addresses = np.repeat(deduplicated["address"].to_numpy(), sizes)
                lists = (
                    as_lists(values[non_hot_indices[order]], counts)
                    for values in (shingles, source_addresses)
                )
                yield pa.record_batch(
                    [shard, *lists], ["shard", "shingles", "addresses"]
                )

    sharded = hashed_texts.mapInArrow(
        assign_shards, "shard int, shingles array<long>, addresses array<long>"
    )
    return (
        sharded.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            _count_shard,
            "address long, counted array<struct<shingle: long, frequency: long>>",
        )
    )


def _count_shard(shard: pa.Table) -> pa.Table:
    shingles, addresses = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("shingles", "addresses")
    )
    order, _, counts = _sort_and_count_keys(shingles)
    repeated_indices = order[np.repeat(counts > 1, counts)]
    # Deduplicate so that copies of a text emitted by different tasks are counted once.
    pairs = pa.table(
        {"shingle": shingles[repeated_indices], "address": addresses[repeated_indices]}
    )
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    order, _, counts = _sort_and_count_keys(pairs["shingle"].to_numpy())
    frequency = np.repeat(counts, counts)
    pairs = (
        pairs.take(order)
        .append_column("frequency", pa.array(frequency))
        .filter(frequency > 1)
    )
    order, address, counts = _sort_and_count_keys(pairs["address"].to_numpy())
    field_names = ["shingle", "frequency"]
    shingle_counts = pa.StructArray.from_arrays(
        [pairs[name].to_numpy()[order] for name in field_names], field_names
    )
    return pa.table({"address": address, "counted": as_lists(shingle_counts, counts)})


def _sort_and_count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, the sorted distinct keys, and their counts."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))[
        : len(keys)
    ]
    return order, sorted_keys[starts], np.diff(starts, append=len(keys))


def _compute_signatures(
    df: DataFrame, width: int, threshold_pct: int, hot_shingles: pa.Table
) -> DataFrame:
    def process_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = shingle_sets(batch["text"], width)
        exact_counts = pa.Table.from_struct_array(batch["counted"].flatten())
        lookup = pa.concat_tables(
            [hot_shingles.cast(exact_counts.schema), exact_counts]
        )
        frequency = (
            lookup["frequency"]
            .take(pc.index_in(shingles, lookup["shingle"]))
            .fill_null(1)
            .to_numpy()
        )
        num_shared = sum_runs(frequency > 1, sizes)
        # Count the shared shingles in the prefix, which omits the last ceil(size * threshold_pct / 100) - 1.
        prefix_sizes = np.maximum(
            num_shared + (-sizes * threshold_pct // 100) + 1, 0
        ) * (sizes > 0)
        keep_mask = (frequency > 1) & np.repeat(prefix_sizes > 0, sizes)
        shingles = shingles[keep_mask]
        frequency = frequency[keep_mask]
        num_shared = num_shared * (prefix_sizes > 0)
        in_prefix = positions_in_runs(num_shared) < np.repeat(prefix_sizes, num_shared)
        columns = {
            "fingerprint": batch["fingerprint"],
            "size": sizes,
            "shared": as_lists(shingles, num_shared),
        }
        for name, sort_key in ORDERS.items():
            order = np.lexsort((sort_key(shingles, frequency), run_ids(num_shared)))
            columns[name] = as_lists(shingles[order[in_prefix]], prefix_sizes)
        return pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            process_chunk(batch[chunk])
            for batch in batches
            for chunk in chunk_texts(batch["text"])
        )

    array_fields = ", ".join(f"{name} array<long>" for name in ("shared", *ORDERS))
    return df.mapInArrow(
        process_partition, f"fingerprint binary, size long, {array_fields}"
    )
