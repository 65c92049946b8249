from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, tokenize_words
from tests.support import LARGE_SCALE_CONF, collect_tuples
from tillroll.llm import mixing
from tillroll.llm.queries import build_mix_config
from tillroll.session import overridden, clone_session

SOURCES = {
    "b": 300,
    "B": 20,
    "a10": 90,
    "a9": 150,
    "é": 5,
    "\U0001f600": 60,
    "\uffff": 80,
    "": 40,
    None: 100,
}
ROWS = (
    [
        (1000 * source_index + i, prose(i, 1 + i * 7 % 40), None, source)
        for source_index, (source, count) in enumerate(SOURCES.items())
        for i in range(count)
    ]
    + [(None, text, None, "b") for text in EDGE_CASE_TEXTS]
    + [(5, None, None, "wordless")]
)


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_sources_meet_redistributed_targets_with_full_and_partial_epochs(spark):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(tokenize_words(text))
    with overridden(spark, LARGE_SCALE_CONF):
        plan = mixing.plan(
            table(spark, "documents", ROWS), **build_mix_config()
        ).collect()
    assert len(plan) == len(ROWS) and all(
        entry.size == len(tokenize_words(entry.row.text)) for entry in plan
    )
    for source, target in brute_force_targets(sizes).items():
        source_plan = [entry for entry in plan if entry.row.source == source]
        assert all(
            (entry.source_size, entry.target) == (sizes[source], pytest.approx(target))
            for entry in source_plan
        )
        assert (
            abs(sum(entry.copies * entry.size for entry in source_plan) - target) <= 20
        )
        assert all(
            0 <= entry.copies - target // sizes[source] <= 1
            for entry in source_plan
            if entry.size
        )
    assert {entry.copies for entry in plan} == {0, 1, 2}


def test_mix_replicates_full_rows_as_planned_regardless_of_partitioning(spark):
    docs = table(spark, "documents", ROWS)
    planned_copies = {
        tuple(entry.row): entry.copies
        for entry in mixing.plan(docs, **build_mix_config()).collect()
    }
    mixed_df = mixing.mix(docs.repartition(7, "text"), **build_mix_config())
    assert mixed_df.columns == docs.columns and Counter(
        collect_tuples(mixed_df)
    ) == +Counter(planned_copies)


@pytest.mark.parametrize("equals", [0, 400])
def test_plan_is_stable_when_input_splits_change(spark, tmp_path, equals):
    # Losing an executor can change the input splits, since split size depends on the number of cores.
    rows = [*ROWS, *((7, "two words", f"variant {i}", "b") for i in range(equals))]
    tagged_df = table(spark, "documents", rows).withColumn(
        "tags", F.create_map("key", "lang")
    )
    tagged_df.write.parquet(f"{tmp_path}/docs")
    session = clone_session(spark, {"spark.sql.files.minPartitionNum": 1})
    docs = session.read.parquet(f"{tmp_path}/docs")
    plan_df = mixing.plan(
        docs, [1], mixing.word_count(), F.col("lang").isNotNull(), 0.2, 1
    )
    expected = collect_tuples(plan_df.select("row.doc_id", "row.lang", "copies"))
    session.conf.set("spark.sql.files.minPartitionNum", 3)
    assert docs.select(F.spark_partition_id()).distinct().count() == 3
    assert Counter(
        collect_tuples(plan_df.select("row.doc_id", "row.lang", "copies"))
    ) == Counter(expected)
    assert (
        not equals
        or 0 < sum(copies for _, variant, copies in expected if variant) < equals
    )


def test_heavily_duplicated_rows_are_capped_at_target(spark):
    rows = [(1, "two words", None, "a")] * 1000 + [(2, prose(1, 200_000), None, "b")]
    docs = table(spark, "documents", rows)
    config = build_mix_config() | {"weights": {"a": 1}, "volume": 2_500 / 202_000}
    assert collect_tuples(mixing.mix(docs, **config).groupBy("doc_id").count()) == [
        (1, 1250)
    ]


def test_document_sampling_is_weighted_by_quality(spark):
    quality_weight = F.lit([4.0, 1.0, 0.0, -1.0, float("nan"), None])[F.col("id") % 6]
    docs = spark.range(120_000).withColumns(
        {"doc_id": F.col("id"), "source": F.lit("a"), "w": quality_weight}
    )
    sample_counts = dict(
        mixing.mix(docs, [1], F.lit(1), F.col("w"), 0.02, 1)
        .groupBy("w")
        .count()
        .collect()
    )
    assert set(sample_counts) == {4.0, 1.0} and sum(sample_counts.values()) == 2400
    # Each document's sampling key is below a threshold t with probability 1 - exp(-t * quality).
    assert (1 - sample_counts[1.0] / 20_000) ** 4 == pytest.approx(
        1 - sample_counts[4.0] / 20_000, abs=0.015
    )
