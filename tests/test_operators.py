"""Tests for distributed operators against brute-force results, using low limits to exercise every code path."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.accuracy import exact_pagerank
from tests.support import LARGE_SCALE_CONF, assert_same_rows, make_df, collect_tuples
from tillroll.operators import cooccurrence, similarity
from tillroll.operators.asof import asof_join
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.graph import connected_components, pagerank
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.joins import LookupTable, salted_join
from tillroll.operators.ranking import with_running_total
from tillroll.operators.similarity import required_bands, find_similar_sets
from tillroll.session import overridden


def make_membership_df(spark, sets: list[set]):
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    return make_df(spark, rows, "id bigint, item string")


def generate_random_sets(
    seed: int, num_sets: int, num_items: int, sizes: list[int]
) -> list[set]:
    rng = random.Random(seed)
    item_names = ["", *map(str, range(1, num_items))]
    return [set(rng.sample(item_names, rng.choice(sizes))) for _ in range(num_sets)]


def test_running_total_accumulates_across_range_partitions(spark):
    rows = [(n, n * n % 7) for n in range(500)]
    with overridden(spark, LARGE_SCALE_CONF):
        df = make_df(spark, rows, "id int, value bigint")
        result = collect_tuples(
            with_running_total(df, [F.desc("value"), "id"], "value")
        )
    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(value for _, value in rows))
    assert_same_rows(
        result, [(*row, totals[-1], n + 1, totals[n]) for n, row in enumerate(rows)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_balances_skewed_keys_and_preserves_duplicates(spark, how):
    id_col = F.col("id")
    key = (
        F.when(id_col % 3 == 0, 0)
        .when(id_col % 3 == 1, id_col % 1_000)
        .cast("int")
        .alias("key")
    )
    skewed_df = spark.range(0, 90_000, 1, 16).select(key)
    lookup_df = spark.range(500).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    with overridden(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "64"}):
        joined_df = LookupTable(lookup_df, rows_per_task=1_000).join(
            skewed_df, "key", how
        )
        max_partition_rows = max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert Counter(collect_tuples(joined_df)) == Counter(
            collect_tuples(skewed_df.join(lookup_df, "key", how))
        )
    assert max_partition_rows < 10_000


def test_lookup_join_salts_all_hot_keys(spark):
    df = spark.range(0, 1_000_000, 1, 16).select((F.col("id") % 100).alias("key"))
    with overridden(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "64"}):
        joined_df = LookupTable(spark.range(100).toDF("key"), rows_per_task=1_000).join(
            df, "key"
        )
        partitions_per_key = Counter(
            key
            for key, _ in joined_df.select("key", F.spark_partition_id())
            .distinct()
            .collect()
        )
    assert len(partitions_per_key) == 100 and min(partitions_per_key.values()) >= 4


def test_salted_join_prioritises_hottest_keys_from_precomputed_counts(spark):
    id_col = F.col("id")
    df = spark.range(0, 1_600, 1, 16).select((id_col % 2).alias("key"))
    count_col = F.when(id_col == 1, 10**9).otherwise(300_000).alias("count")
    all_counts_df = spark.range(150_000).select(id_col.alias("key"), count_col)
    with overridden(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        for counts_df in (all_counts_df, all_counts_df.filter("key < 50000")):
            joined_df = salted_join(
                df, spark.range(2).toDF("key"), "key", counts=counts_df
            )
            key_partitions = collect_tuples(
                joined_df.select("key", F.spark_partition_id())
            )
            assert Counter(key for key, _ in key_partitions) == {0: 800, 1: 800}
            assert (
                len({partition_id for key, partition_id in key_partitions if key == 1})
                >= 6
            )


def test_asof_join_finds_latest_event_across_days(spark):
    rng = random.Random(1)

    def generate_events(count):
        timestamps = [None, -1, 0, 86_399, 86_400, *range(100_000, 2_000_000, 40_000)]
        return [
            (rng.choice(["hot"] * 5 + [*"abc", None]), rng.choice(timestamps), n)
            for n in range(count)
        ]

    def get_latest_event(key, ts):
        candidates = [
            e[1:]
            for e in events
            if None not in (key, ts, e[1]) and e[0] == key and e[1] <= ts
        ]
        return max(candidates, default=None)

    probes = generate_events(200) * 2
    events = generate_events(60)
    input_dfs = (
        make_df(spark, rows, "key string, at bigint, id int")
        for rows in (probes, events)
    )
    joined_rows = asof_join(*input_dfs, ["key"], "at", "id").collect()
    actual = [(*row[:3], row.match and tuple(row.match)) for row in joined_rows]
    assert_same_rows(
        actual, [(*probe, get_latest_event(*probe[:2])) for probe in probes]
    )


@pytest.mark.parametrize(
    ("min_count", "limits"),
    [
        (3, {}),
        (3, {"baskets_per_shard": 4}),
        (5, {"tile_size": 4, "baskets_per_shard": 6}),
        (1, {"tile_size": 4}),
    ],
)
def test_pair_counts_are_exact(spark, min_count, limits):
    baskets = generate_random_sets(
        2, 70, 30, [1, 2, 3, 3, 4, 9, 20]
    ) + generate_random_sets(3, 2, 30, [30])
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        collect_tuples(
            frequent_pairs(make_membership_df(spark, baskets), min_count, **limits)
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_count
        ],
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Enumerating all item pairs in these four baskets would produce twenty billion rows.
    large_baskets_df = spark.range(400_000).select(
        F.col("id") % 4 - 4, F.floor(F.col("id") / 4).cast("string")
    )
    membership_df = make_membership_df(spark, [{"7", "8"}, {"8", "9", "other"}]).union(
        large_baskets_df
    )
    assert sorted(collect_tuples(frequent_pairs(membership_df, 5))) == [
        ("7", "8", 5, 5, 6),
        ("8", "9", 5, 6, 5),
    ]


def test_large_basket_does_not_weaken_pruning_of_other_items(spark, monkeypatch):
    candidate_counts = []
    count_partners = cooccurrence._count_partners

    def spy_count_partners(stripes_df):
        candidate_counts.append(count_partners(stripes_df).count())
        return count_partners(stripes_df)

    monkeypatch.setattr(cooccurrence, "_count_partners", spy_count_partners)
    baskets = generate_random_sets(7, 300, 60, [2, 5, 9]) + [
        {f"large {n}" for n in range(600)}
    ]
    num_pairs = frequent_pairs(make_membership_df(spark, baskets), 5).count()
    assert num_pairs > 0 and candidate_counts == [num_pairs]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = generate_random_sets(4, 80, 14, [1, 3, 5, 8]) + [set("abcdefg")] * 4
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 4]
    assert_same_rows(
        collect_tuples(frequent_itemsets(make_membership_df(spark, baskets), 4)),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(n, n + 1) for n in range(2_000)]
    star_edges = [(5_000, n) for n in range(5_001, 6_000)]
    edges_df = make_df(
        spark,
        [*chain_edges, *star_edges, (-2, -1), (-1, -2), (-9, -9), (None, 3)],
        "a int, b int",
    )
    components = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert all(component_id in nodes for component_id, nodes in components)
    assert sorted(sorted(nodes) for _, nodes in components) == [
        [-2, -1],
        list(range(2_001)),
        list(range(5_000, 6_000)),
    ]


@pytest.mark.parametrize("edges_per_task", [100_000, 7])
def test_pagerank_matches_exact_solution(spark, edges_per_task):
    rng = random.Random(5)
    random_edges = [
        (a, b, rng.randint(1, 50))
        for a, b in combinations(range(25), 2)
        if rng.random() < 0.2
    ]
    star_edges = [(100, leaf, 5) for leaf in range(101, 160)]
    chain_edges = [(n, n + 1, n) for n in range(200, 230)]
    edges = random_edges + star_edges + chain_edges
    result_df = pagerank(
        make_df(spark, edges, "a int, b int, weight bigint"),
        edges_per_task=edges_per_task,
    )
    rows = result_df.collect()
    assert {row.node: row.score for row in rows} == pytest.approx(
        exact_pagerank(edges), rel=2e-9
    )
    assert {row.node: row.neighbours for row in rows} == Counter(
        n for edge in edges for n in edge[:2]
    )


@pytest.mark.parametrize("limits", [{}, {"tile_size": 2, "items_per_part": 7}])
def test_similar_sets_match_exact_jaccard_including_duplicates(spark, limits):
    sets = generate_random_sets(6, 60, 18, [2, 6, 9, 12])
    sets += [sets[3]] * 3 + [sets[10]]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and 2 * len(a & b) >= len(a | b)
    ]
    pairs_df = find_similar_sets(
        make_membership_df(spark, sets), 0.5, 5, miss_rate=1e-6, **limits
    )
    assert len(expected) > 100
    assert_same_rows(collect_tuples(pairs_df), expected)


def test_recall_is_high_at_similarity_threshold(spark):
    # Each of the 2,000 pairs shares 8 of its 16 distinct items (Jaccard similarity 0.5).
    sets = [
        {f"{pair}/{n}" for n in range(start, start + 12)}
        for pair in range(2_000)
        for start in (0, 4)
    ]
    assert find_similar_sets(make_membership_df(spark, sets), 0.5).count() >= 1_980


def test_unrelated_sets_do_not_affect_similar_pairs(spark):
    sets = [
        {f"{pair}/{n}" for n in range(start, start + 12)}
        for pair in range(100)
        for start in (0, 4)
    ]
    noise_sets = [{f"other {n}"} for n in range(20_000)]
    baseline_df, noisy_df = (
        find_similar_sets(make_membership_df(spark, dataset), 0.5, miss_rate=0.5)
        for dataset in (sets, sets + noise_sets)
    )
    assert 20 < baseline_df.count() < 80
    assert_same_rows(collect_tuples(noisy_df), collect_tuples(baseline_df))


@pytest.mark.parametrize(
    ("step", "tile_size", "most"), [("_verified", 256, 10), ("_candidates", 4, 1_000)]
)
def test_popular_items_do_not_inflate_candidate_count(
    spark, monkeypatch, step, tile_size, most
):
    input_counts = []
    original_step = getattr(similarity, step)

    def spy_step(df, *args):
        input_counts.append(df.count())
        return original_step(df, *args)

    monkeypatch.setattr(similarity, step, spy_step)
    sets = [
        {*"abcdefgh", *(f"{set_id}/{n}" for n in range(8))} for set_id in range(1_000)
    ]
    sets.append(sets[0] | {"one more"})
    pairs_df = find_similar_sets(
        make_membership_df(spark, sets), 0.5, tile_size=tile_size
    )
    assert collect_tuples(pairs_df) == [(0, 1_000, 16, 16 / 17)]
    assert input_counts[0] <= most


@pytest.mark.parametrize("rows", [3, 4, 7])
def test_required_bands_is_minimum_for_target_miss_rate(rows):
    bands = required_bands(rows, 0.5, 0.005)
    assert (1 - 0.5**rows) ** bands <= 0.005 < (1 - 0.5**rows) ** (bands - 1)
