"""Jaccard set similarity join using MinHash LSH followed by exact verification.

Sets whose MinHash signatures match on a whole band become candidates (Broder, 1997). Signatures of
large sets are computed in parts, and identical sets are deduplicated before the search.

Frequent items put a fixed fraction of all sets into the same buckets, so false positives grow
quadratically with the number of sets. Two filters prune them without dropping any qualifying pair:

- In an oversized bucket, sets are compared only if they share one of their rarest items (prefix filtering:
  Chaudhuri et al., 2006). Buckets that remain oversized are split into tiles, never skipped.
- For each comparison, compact item bitmaps give an upper bound on similarity (Sandes et al., 2020), so
  only pairs that can reach the threshold are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import LookupTable, lookup_join, deterministic_salt
from tillroll.scratch import materialize
from tillroll.session import shuffle_partitions

# Field names for the 64-bit words of two independent bitmaps. Items that collide in one rarely do in both.
_BITMAPS = [[f"word_{seed}_{index}" for index in range(8)] for seed in range(2)]


def find_similar_sets(
    members_df: DataFrame,
    threshold: float,
    min_size: int = 1,
    miss_rate: float = 0.005,
    band_hashes: int = 4,
    tile_size: int = 256,
    items_per_part: int = 4_096,
) -> DataFrame:
    """Return similar pairs (``set_a`` < ``set_b``) with their exact ``shared`` count and ``similarity``.

    ``members_df`` holds (set, item) rows. Every returned pair meets ``threshold``. A pair exactly at
    the threshold is missed with probability ``miss_rate``, and more similar pairs far less often. Whether
    a pair is found depends only on its two sets. Raising ``band_hashes`` costs more hashing but leaves
    fewer false positives to verify, which pays off beyond a few million sets.
    """
    members_df = materialize(members_df.toDF("id", "item").distinct())
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    )
    sets_df = materialize(
        members_df.groupBy("id")
        .agg(
            F.count("*").alias("size"),
            fingerprint.alias("fingerprint"),
            _parity_bitmap().alias("bitmap"),
        )
        .filter(F.col("size") >= min_size)
    )
    unique_sets_df = materialize(
        sets_df.groupBy("size", "fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    unique_set_items_df = lookup_join(
        members_df, unique_sets_df.select("id", "size"), "id"
    )
    buckets_df = _build_lsh_buckets(
        unique_set_items_df,
        band_hashes,
        required_bands(band_hashes, threshold, miss_rate),
        items_per_part,
    )
    candidate_buckets_df = _split_oversized_buckets(
        _filter_candidate_buckets(buckets_df), members_df, threshold, tile_size
    )
    candidates_df = _candidates(
        candidate_buckets_df.join(sets_df.select("id", "bitmap"), "id"),
        threshold,
        tile_size,
    )
    return _expand_to_duplicates(
        _verified(candidates_df, members_df, threshold),
        sets_df.drop("bitmap"),
        unique_sets_df,
        tile_size,
    )


def required_bands(band_hashes: int, threshold: float, miss_rate: float) -> int:
    """Return the fewest bands that keep the false negative rate at ``threshold`` within ``miss_rate``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_hashes)))


def _build_lsh_buckets(
    members_df: DataFrame, band_hashes: int, num_bands: int, items_per_part: int
) -> DataFrame:
    """Return one bucket row per set and band. Small sets are hashed in one task, large sets in parts."""
    num_parts = F.ceil(F.col("size") / items_per_part)
    parts_df = (
        members_df.withColumn("part", deterministic_salt("item", num_parts))
        .repartition(shuffle_partitions(members_df.sparkSession), "id", "part")
        .groupBy("id", "size", "part")
        .agg(F.collect_list(F.xxhash64("item")).alias("digests"))
    )
    minhash_cols = [f"minimum_{i}" for i in range(band_hashes)]
    minhashes_df = (
        parts_df.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("digest", F.explode("digests"))
        .groupBy("id", "size", "part", "band")
        .agg(
            *(
                F.min(F.xxhash64("digest", F.col("band") * band_hashes + i)).alias(name)
                for i, name in enumerate(minhash_cols)
            )
        )
        .drop("part")
    )
    merged_df = (
        minhashes_df.filter(num_parts > 1)
        .groupBy("id", "size", "band")
        .agg(*map(F.min, minhash_cols))
    )
    signatures_df = minhashes_df.filter(num_parts == 1).union(merged_df)
    return materialize(
        signatures_df.select("id", "size", F.xxhash64(*minhash_cols).alias("bucket"))
    )


def _parity_bitmap() -> Column:
    """XOR one bit per item into each bitmap. Hamming distance is a lower bound on the unshared item count."""
    words = []
    for seed, field_names in enumerate(_BITMAPS):
        bit_index = F.pmod(
            F.xxhash64(F.lit(seed), "item"), F.lit(64 * len(field_names))
        ).cast("int")
        word_index, mask = F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_index % 64
        )
        words += [
            F.bit_xor(F.when(word_index == i, mask).otherwise(0)).alias(name)
            for i, name in enumerate(field_names)
        ]
    return F.struct(*words)


def _filter_candidate_buckets(
    buckets_df: DataFrame, is_anchor: Column | bool = True
) -> DataFrame:
    """Keep buckets with multiple sets and at least one ``is_anchor`` row, adding their size as ``count``."""
    counts_df = buckets_df.groupBy("bucket").agg(
        F.when(F.bool_or(F.lit(is_anchor)), F.count("*")).alias("count")
    )
    return materialize(
        lookup_join(buckets_df, counts_df.filter(F.col("count") > 1), "bucket")
    )


def _split_oversized_buckets(
    buckets_df: DataFrame, members_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Split each bucket larger than ``tile_size`` by prefix item, if that yields fewer candidate pairs."""
    is_oversized = F.col("count") > tile_size
    oversized_df = buckets_df.filter(is_oversized).withColumnsRenamed(
        {"bucket": "crowd", "count": "crowd_size"}
    )
    if oversized_df.isEmpty():
        return buckets_df
    prefix_df = _select_prefix_items(
        members_df, oversized_df.select("id", "size").distinct(), threshold
    )
    sub_bucket = F.xxhash64("crowd", "item").alias("bucket")
    split_df = _filter_candidate_buckets(
        lookup_join(prefix_df, oversized_df, "id").select(
            *oversized_df.columns, sub_bucket, "early"
        ),
        F.col("early"),
    )
    # Near-duplicate sets share most of their prefix items and would be compared once per shared item.
    pair_counts_df = split_df.groupBy("crowd", "crowd_size").agg(
        F.sum("count").alias("meetings")
    )
    unsplit_lookup = LookupTable(
        pair_counts_df.filter(F.col("meetings") >= F.col("crowd_size") ** 2).select(
            "crowd"
        )
    )
    return (
        buckets_df.filter(~is_oversized)
        .unionByName(
            unsplit_lookup.join(
                buckets_df.filter(is_oversized), "bucket", "semi", names=["bucket"]
            )
        )
        .unionByName(
            unsplit_lookup.join(split_df, "crowd", "anti").select(*buckets_df.columns)
        )
    )


def _select_prefix_items(
    members_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's prefix: enough of its rarest items that any two similar sets share one.

    The smaller set of a pair overlaps proportionally more, so it only needs the shorter ``early`` prefix.
    """
    items_df = lookup_join(
        materialize(lookup_join(members_df, sets_df, "id")),
        members_df.groupBy("item").count(),
        "item",
    )
    rarity_rank = F.row_number().over(Window.partitionBy("id").orderBy("count", "item"))
    prefix_length = F.col("size") - F.floor(F.col("size") * threshold) + 1
    prefix_df = items_df.withColumn("position", rarity_rank).filter(
        F.col("position") <= prefix_length
    )
    short_prefix_length = (
        F.col("size") - F.floor(F.col("size") * 2 * threshold / (1 + threshold)) + 1
    )
    return materialize(
        prefix_df.select(
            "id", "item", (F.col("position") <= short_prefix_length).alias("early")
        )
    )


def _candidates(buckets_df: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    num_tiles = F.ceil(F.col("count") / tile_size)
    salted_df = buckets_df.select(
        "bucket", deterministic_salt("id", num_tiles), "id", "size", "bitmap"
    )
    replicated_df = buckets_df.select(
        "bucket", F.explode(F.sequence(F.lit(0), num_tiles - 1)), "id", "size", "bitmap"
    )
    # Put the smaller set first, because verification scans the items of the first set.
    is_ordered = F.struct("size_a", "set_a") < F.struct("size_b", "set_b")
    combined_size = F.col("size_a") + F.col("size_b")
    a, b = F.col("a"), F.col("b")
    hamming_distance = F.greatest(
        *(sum(F.bit_count(a[w].bitwiseXOR(b[w])) for w in words) for words in _BITMAPS)
    )
    return (
        salted_df.toDF("bucket", "tile", "set_a", "size_a", "a")
        .join(
            replicated_df.toDF("bucket", "tile", "set_b", "size_b", "b").hint("merge"),
            ["bucket", "tile"],
        )
        .filter(is_ordered & (F.col("size_a") / F.col("size_b") >= threshold))
        .filter(
            (combined_size - hamming_distance) / (combined_size + hamming_distance)
            >= threshold
        )
        .select("set_a", "set_b", combined_size.alias("sizes"))
        .distinct()
    )


def _verified(
    candidates_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return (
        lookup_join(members_df.toDF("set_a", "item"), candidates_df, "set_a")
        .join(members_df.toDF("set_b", "item"), ["set_b", "item"], "semi")
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .select("set_a", "set_b", "shared", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _expand_to_duplicates(
    matches_df: DataFrame, sets_df: DataFrame, unique_sets_df: DataFrame, tile_size: int
) -> DataFrame:
    """Expand matches between unique sets to their duplicates, which also match each other exactly.

    Every pair generated here is an output row. Large duplicate groups are expanded in parallel by tile.
    """
    tiles_df = (
        lookup_join(
            sets_df,
            unique_sets_df.withColumnRenamed("id", "original"),
            ["size", "fingerprint"],
        )
        .groupBy(
            "original", deterministic_salt("id", F.ceil(F.col("copies") / tile_size))
        )
        .agg(F.collect_list("id"))
    )
    self_matches_df = unique_sets_df.select("id", "id", "size", F.lit(1.0))
    return (
        matches_df.union(self_matches_df)
        .join(tiles_df.toDF("set_a", "tile_a", "ones"), "set_a")
        .join(tiles_df.toDF("set_b", "tile_b", "others"), "set_b")
        .repartition(
            shuffle_partitions(sets_df.sparkSession),
            "set_a",
            "tile_a",
            "set_b",
            "tile_b",
        )
        .withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other"), F.greatest("one", "other"), "shared", "similarity"
        )
        .toDF("set_a", "set_b", "shared", "similarity")
    )
