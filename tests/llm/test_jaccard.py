import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    reference_component_ids,
    table,
    tokenize_words,
)
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_tuples
from tillroll.llm import jaccard, shingles
from tillroll.session import overridden


def shingle_set(text, width=5):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width=5, percent=80):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return list(zip(ids, map(len, shingle_sets), reference_component_ids(ids, edges)))


def compute_components(spark, rows, *args):
    return collect_tuples(
        jaccard.components(table(spark, "documents", rows), *args).drop(
            "component_size"
        )
    )


def test_components_match_brute_force_for_clusters_chains_thresholds_and_edge_cases(
    spark,
):
    base = prose(1, 150)
    boilerplate = prose(2, 40)
    long_text = prose(3, 400_000)
    words = [f"w{i}" for i in range(300)]
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 5) for seed in range(90)),
        *(f"{boilerplate} {prose(seed, seed % 12)}" for seed in range(100, 140)),
        # A transitive chain: each text is a near-duplicate of its neighbours only.
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 10)),
        # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
        *(
            " ".join(f"{prefix}{i}" for i in range(n))
            for prefix, n in zip("aabb", (104, 84, 104, 83))
        ),
        *EDGE_CASE_TEXTS * 2,
        *(
            "Two  Words",
            "two\nwords",
            "two words more",
            "Ärger",
            "ärger",
            "a " * 5,
            "a " * 50,
            "a " * 4,
        ),
        long_text,
        apply_random_edits(long_text, 1),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base),
        (None, "lonely"),
        (None, None),
        (0, texts[0]),
        (1, "same id"),
    ]
    with overridden(spark, LARGE_SCALE_CONF):
        assert_same_rows(compute_components(spark, rows), brute_force_components(rows))


@pytest.mark.parametrize("width, percent", [(1, 80), (2, 50)])
def test_components_match_brute_force_for_large_buckets_of_dissimilar_texts(
    spark, width, percent
):
    rng = random.Random(percent)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 14))))
        for i in range(400)
    ]
    assert_same_rows(
        compute_components(spark, rows, width, percent),
        brute_force_components(rows, width, percent),
    )


@pytest.mark.parametrize("tile_rows", [1_024, 8])
def test_similar_pairs_finds_all_matches_between_distinct_texts(spark, tile_rows):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghij", k=rng.randint(0, 12))) for _ in range(150)
    ]
    distinct_docs = [
        (i, shingle_set(text, 1))
        for i, text in enumerate(texts)
        if text and texts.index(text) == i
    ]
    scored_pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(distinct_docs, 2)
    ]
    docs = table(spark, "documents", [*enumerate(texts), (None, "a a"), (0, None)])
    pairs = jaccard.similar_pairs(docs, 1, tile_rows=tile_rows)
    assert_same_rows(
        collect_tuples(pairs), [pair for pair in scored_pairs if pair[2] >= 0.8]
    )


def test_link_counts_include_exact_duplicates_and_report_representative_id(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randint(0, 9))) for _ in range(80)]
    indexed_texts = list(enumerate([*texts, *texts[:30], *EDGE_CASE_TEXTS * 2]))
    rows = [*indexed_texts, indexed_texts[0], (None, texts[1])]
    shingle_sets = [shingle_set(text, 1) for _, text in rows]
    degrees = [
        sum(100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    min_ids = {text or "": doc_id for doc_id, text in reversed(indexed_texts)}
    counts_df = jaccard.link_counts(table(spark, "documents", rows), 1, tile_rows=8)
    assert_same_rows(
        collect_tuples(counts_df),
        [(i, min_ids[text or ""], n) for (i, text), n in zip(rows, degrees)],
    )


def test_empty_table_has_no_link_counts(spark):
    assert jaccard.link_counts(table(spark, "documents", [])).collect() == []


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_candidates = jaccard._candidates

    def spy_candidates(*args):
        pairs = original_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    base = prose(1, 200)
    rows = [(i, apply_random_edits(base, i)) for i in range(1, 2000)] + [(2000, base)]
    assert {component for _, _, component in compute_components(spark, rows)} == {1}
    assert sum(pair_counts) < 2 * len(rows)


def test_shingles_that_bypass_the_shuffle_still_count_as_shared(spark):
    texts = spark.range(2000).select(
        F.concat(F.lit(f"{prose(1, 60)} "), "id").alias("text")
    )
    signatures = shingles.build_signatures(texts, 5, 80, flood_texts=500)
    assert collect_tuples(
        signatures.select("size", F.size("shared"), F.size("shuffled")).distinct()
    ) == [(57, 56, 11)]


def test_deduplicate_keeps_one_full_row_per_group(spark):
    base = prose(1, 200)
    rows = [
        (7, base),
        (3, apply_random_edits(base, 1)),
        (3, apply_random_edits(base, 1)),
        (None, base),
        (4, None),
        (5, ""),
        (5, "x"),
    ]
    docs = table(spark, "documents", rows)
    deduplicated_df = jaccard.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")), [rows[1], *rows[4:]]
    )
