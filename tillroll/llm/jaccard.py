"""An exact self-join on the Jaccard similarity of word shingles, reported as connected components.

Uses prefix filtering: when two similar sets are sorted by the same global order, their prefixes must
overlap. Candidates are generated from the prefixes under one order (rarest shingle first) and filtered
under two more before their full sets are compared (multiple global orders: Rong et al., 2013).

1. Compute each shingle's document frequency. Most shingles occur in only one text and are dropped.
2. Build three prefixes per distinct text. Most texts have only unique shingles there and are dropped.
3. Bucket texts by prefix shingle. Compare each bucket's members with a few leaders, merge the linked
   components, and repeat for buckets that still span several components. A matching pair is skipped
   only if it is already connected, yet n near-duplicates cost n comparisons rather than n squared.

Shingles are compared by 64-bit hashes, and texts by SHA-256.
"""

from collections.abc import Callable
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import ORDERS, fingerprint, build_signatures
from tillroll.llm.vectors import explode_range
from tillroll.llm.words import sanitise_text
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import LookupTable, lookup_join, deterministic_salt
from tillroll.operators.ranking import top_per_group
from tillroll.scratch import materialize_and_clean_up, materialize
from tillroll.session import shuffle_partitions

# Leaders per bucket in the first iterations and in all later ones. Spark selects up to 1,000 map-side.
_FIRST_LEADERS, _MOST_LEADERS = (1, 64), 1000
_INDEX_ORDER, *_OTHER_ORDERS = ORDERS


def components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return (doc_id, ``n_shingles``, ``component_id``, ``component_size``) for each row of ``docs``.

    Each text is lower-cased (ASCII only) and converted to a set of ``shingle_words``-word shingles. A
    shorter text becomes a single shingle. Two rows are linked if their Jaccard similarity is at least
    ``min_percent`` percent. Texts that are null or have no words are never linked.

    The component id is the smallest doc_id in the component, and is null only if all of them are.
    Rows that share a doc_id are still matched independently, each on its own text.
    """

    def compute() -> DataFrame:
        rows = _assign_row_groups(docs, shingle_words, min_percent)
        groups = rows.groupBy("group").agg(
            F.min("key.doc_id").alias("component_id"),
            F.count("*").alias("component_size"),
        )
        size = (
            F.when(F.col("size") > 0, F.col("component_size"))
            .otherwise(1)
            .alias("component_size")
        )
        labelled = lookup_join(rows, groups, "group")
        return labelled.select(
            "key.doc_id", F.col("size").alias("n_shingles"), "component_id", size
        )

    return materialize_and_clean_up(docs.sparkSession, compute)


def deduplicate(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the ``components``, preserving all columns.

    Rows with the same doc_id and text are reduced to one, even if the text has no words.
    """

    def select_keys_to_keep() -> DataFrame:
        groups = _assign_row_groups(docs, shingle_words, min_percent).groupBy("group")
        min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
        return groups.agg(min_key.alias("key")).select("key")

    rows = docs.select(_row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = rows.dropDuplicates(["key"]).join(
        materialize_and_clean_up(docs.sparkSession, select_keys_to_keep), "key", "semi"
    )
    return deduplicated.select("row.*")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return all linked pairs of distinct texts as ``doc_a`` < ``doc_b``, with their exact ``similarity``.

    Exact duplicates are represented by their smallest doc_id (see ``link_counts`` for the mapping), and
    rows with a null id are ignored. Near-duplicates all link to each other, so ``components`` is far
    cheaper when only the groups are needed.

    Large buckets are split into tiles of ``tile_rows`` by ``tile_rows``; this does not affect the result.
    """
    docs = docs.select("doc_id", sanitise_text("text").alias("text")).dropna()

    def compute() -> DataFrame:
        signatures = build_signatures(docs, shingle_words, min_percent).filter(
            F.size("shared") > 0
        )
        links = _find_all_links(signatures, min_percent, tile_rows)
        representatives = docs.groupBy(fingerprint("text").alias("fingerprint")).agg(
            F.min("doc_id").alias("doc_id")
        )
        doc_pairs = _join_pair_attributes(
            links,
            LookupTable(
                signatures.join(representatives, "fingerprint").select("node", "doc_id")
            ),
        )
        ordered_ids = F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias(
            "doc_b"
        )
        return doc_pairs.select(*ordered_ids, "similarity")

    return materialize_and_clean_up(docs.sparkSession, compute)


def link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return (doc_id, ``representative``, ``n_links``) for each row of ``docs``.

    The representative is the smallest doc_id with the same text, as in ``similar_pairs``, which has the
    same cost. ``n_links`` is the number of other rows a row links to, including duplicate rows and rows
    with a null id. Exact duplicates are counted without generating pairs. A null text is treated as
    empty and has no links.
    """

    def compute() -> DataFrame:
        signatures = build_signatures(
            docs.select(sanitise_text("text").alias("text")), shingle_words, min_percent
        )
        rows = materialize(docs.select(_row_key().alias("key")).select("key.*"))
        duplicate_counts = rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
        distinct_texts = materialize(
            signatures.select("fingerprint", "node", "size").join(
                duplicate_counts, "fingerprint"
            )
        )
        links = _find_all_links(
            signatures.filter(F.size("shared") > 0), min_percent, tile_rows
        )
        weighted_links = _join_pair_attributes(
            links, LookupTable(distinct_texts.select("node", "copies"))
        )
        endpoints = weighted_links.select(
            F.stack(F.lit(2), "a", "y", "b", "x").alias("node", "others")
        )
        degrees = endpoints.groupBy("node").agg(F.sum("others").alias("others"))
        total_links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
        n_links = F.when(F.col("size") > 0, total_links).otherwise(0).alias("n_links")
        counts_by_text = distinct_texts.join(degrees, "node", "left").select(
            "fingerprint", "representative", n_links
        )
        return lookup_join(rows, counts_by_text, "fingerprint").select(
            "doc_id", "representative", "n_links"
        )

    return materialize_and_clean_up(docs.sparkSession, compute)


def _find_all_links(
    signatures: DataFrame, min_percent: int, tile_rows: int
) -> DataFrame:
    """Return each linked pair of texts with prefixes once, as nodes ``a`` and ``b`` with ``similarity``."""
    pairs = _tiled_self_join(_build_prefix_index(signatures), min_percent, tile_rows)
    return materialize(
        _make_pair_verifier(signatures, min_percent)(_candidates(pairs, min_percent))
    )


def _row_key() -> Column:
    return F.struct("doc_id", fingerprint(sanitise_text("text")).alias("fingerprint"))


def _assign_row_groups(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size``, and a ``group`` identifying its component."""
    signatures = build_signatures(
        docs.select(sanitise_text("text").alias("text")), shingle_words, min_percent
    )
    labels = _find_components(signatures.filter(F.size("shared") > 0), min_percent)
    text_components = signatures.join(labels, "node", "left").select(
        "fingerprint", "size", F.coalesce("component", "node").alias("component")
    )
    keys = materialize(docs.select(_row_key().alias("key"))).select(
        "key", "key.fingerprint"
    )
    group = F.struct(
        "component", F.when(F.col("size") == 0, F.col("key")).alias("alone")
    )
    return materialize(
        lookup_join(keys, text_components, "fingerprint").select(
            "key", "size", group.alias("group")
        )
    )


def _find_components(signatures: DataFrame, min_percent: int) -> DataFrame:
    """Return (node, component) rows for texts with prefixes."""
    verify = _make_pair_verifier(signatures, min_percent)
    members = _build_prefix_index(signatures).withColumn("outsider", F.lit(True))
    labels = signatures.select("node", F.col("node").alias("component"))
    for num_leaders in chain(_FIRST_LEADERS, repeat(_MOST_LEADERS)):
        if members.isEmpty():
            return labels
        # Prefer the text with the fewest shingles rarer than the bucket's: it is most likely the original.
        order = [F.desc("outsider"), F.col("size") - F.col("rest"), "node"]
        leaders = LookupTable(
            top_per_group(members, ["bucket"], num_leaders, order).select(
                "bucket", _leader_struct()
            )
        )
        links = verify(_candidates(leaders.join(members, "bucket"), min_percent))
        component_map = LookupTable(
            connected_components(links.select("component_a", "component_b"))
        )
        labels = _relabel_components(labels, component_map, labels)
        remaining = members.join(
            leaders.stored.select("bucket", "leader.node"), ["bucket", "node"], "anti"
        )
        remaining = materialize(
            _relabel_components(remaining.drop("outsider"), component_map, members)
        )
        members = materialize(_filter_unresolved_members(remaining, min_percent))


def _build_prefix_index(signatures: DataFrame) -> DataFrame:
    """Build an inverted index with one row per shingle (``bucket``) in each text's first prefix.

    ``rest`` counts the shingles from this one onwards. It is an upper bound on the overlap of any pair
    whose first common shingle is this one.
    """
    rest = (F.size("shared") - F.col("place")).alias("rest")
    exploded = signatures.select(
        "node", "size", "shared", F.posexplode(_INDEX_ORDER).alias("place", "bucket")
    )
    return exploded.select(
        "bucket", "node", "size", rest, F.col("node").alias("component")
    )


def _leader_struct() -> Column:
    return F.struct("node", "size", "rest", "component").alias("leader")


def _tiled_self_join(members: DataFrame, min_percent: int, tile_rows: int) -> DataFrame:
    """Self-join each bucket in tiles, pairing every member with the leaders before it by (size, node).

    A member is a leader only if it could still meet the threshold against a text of its own size.
    """
    with_counts = lookup_join(
        members, members.groupBy("bucket").count().filter(F.col("count") > 1), "bucket"
    )
    num_tiles = F.ceil(F.col("count") / tile_rows)
    join_keys = ["bucket", "row", "column"]
    salt = deterministic_salt("node", num_tiles)
    all_salts = explode_range(num_tiles)
    is_leader = _meets_threshold(
        F.col("rest"), F.col("size"), F.col("size"), min_percent
    )
    leaders = with_counts.filter(is_leader).select(
        "bucket", salt.alias("row"), all_salts.alias("column"), _leader_struct()
    )
    tiled_members = with_counts.select(
        *members.columns, all_salts.alias("row"), salt.alias("column")
    )
    # Tiles are cheap to shuffle but expensive to compare, so partitions must not be coalesced by size.
    num_partitions = shuffle_partitions(members.sparkSession)
    pairs = leaders.repartition(num_partitions, *join_keys).join(
        tiled_members.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.filter(
        F.struct("leader.size", "leader.node") < F.struct("size", "node")
    )


def _make_pair_verifier(
    signatures: DataFrame, min_percent: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that verifies candidate pairs and adds their ``similarity``.

    It applies the prefix filter under the other orders first, then compares the shingle sets.
    """
    prefixes = LookupTable(
        signatures.select("node", F.struct("size", *_OTHER_ORDERS).alias("text"))
    )
    shingle_sets = LookupTable(
        signatures.select("node", F.struct("size", "shared").alias("text"))
    )
    size = F.col("x.size")
    other_size = F.col("y.size")
    overlap = F.size(F.array_intersect("x.shared", "y.shared"))

    def verify(candidates: DataFrame) -> DataFrame:
        filtered = _join_pair_attributes(materialize(candidates), prefixes).filter(
            _passes_prefix_filter(min_percent)
        )
        with_sets = _join_pair_attributes(
            materialize(filtered.drop("x", "y")), shingle_sets
        )
        links = with_sets.filter(
            _meets_threshold(overlap, size, other_size, min_percent)
        )
        return links.withColumn(
            "similarity", overlap / (size + other_size - overlap)
        ).drop("x", "y")

    return verify


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    return overlap.cast("long") * 100 >= min_percent * (size + other_size - overlap)


def _filter_unresolved_members(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep the members that could still link to another component in their bucket.

    ``outsider`` flags members outside the bucket's largest component. They are chosen as leaders first,
    so a bucket is resolved as soon as each of them has been a leader.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max_by("component", "members").alias("largest"),
        F.min("size").alias("least_size"),
    )
    return (
        lookup_join(members, bucket_stats.filter(F.col("components") > 1), "bucket")
        .filter(
            _meets_threshold(
                F.col("rest"), F.col("size"), F.col("least_size"), min_percent
            )
        )
        .select(
            *members.columns, (F.col("component") != F.col("largest")).alias("outsider")
        )
    )


def _candidates(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return distinct (leader ``a``, member ``b``) pairs that are unconnected and could meet the threshold."""
    can_match = _meets_threshold(
        F.least("rest", "leader.rest"), F.col("size"), F.col("leader.size"), min_percent
    )
    candidates = pairs.filter(
        can_match & (F.col("component") != F.col("leader.component"))
    )
    endpoints = candidates.select(
        "leader.node", "node", "leader.component", "component"
    )
    return endpoints.toDF("a", "b", "component_a", "component_b").distinct()


def _join_pair_attributes(pairs: DataFrame, table: LookupTable) -> DataFrame:
    """Look up both nodes of each pair in ``table`` and add their values as ``x`` and ``y``."""
    return table.join(
        table.join(pairs, "a", names=["a", "x"]), "b", names=["b", "y"], like=pairs
    )


def _passes_prefix_filter(min_percent: int) -> Column:
    """Check that prefix overlap plus the longer suffix meets the threshold under all the other orders."""
    size = F.col("x.size")
    other_size = F.col("y.size")
    suffix_length = F.ceil(F.greatest(size, other_size) * min_percent / 100) - 1
    prefix_overlap = F.least(
        *(F.size(F.array_intersect(f"x.{name}", f"y.{name}")) for name in _OTHER_ORDERS)
    )
    return _meets_threshold(
        prefix_overlap + suffix_length, size, other_size, min_percent
    )


def _relabel_components(
    df: DataFrame, component_map: LookupTable, like: DataFrame
) -> DataFrame:
    joined = component_map.join(
        df, "component", "left", names=["component", "merged"], like=like
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
