import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    insulting,
    junk,
    prose,
    table,
)
from tillroll.llm import language_id, quality, toxicity
from tillroll.llm.training import sample_labelled_texts


def train_classifier(spark, classifier, examples, **kwargs):
    docs = table(spark, "documents", enumerate(text for text, _ in examples))
    labels = spark.createDataFrame(list(enumerate(label for _, label in examples)))
    return classifier.train(docs, labels, **kwargs)


def apply_to_texts(spark, column, texts):
    result_df = table(spark, "documents", enumerate(texts)).select("doc_id", column)
    return [value for _, value in sorted(result_df.collect())]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = table(
        spark,
        "documents",
        [(i, prose(i)) for i in range(300)] * 2 + [(None, "x"), (300, "x")],
    )
    labels = spark.createDataFrame(
        [(i, int(i < 40)) for i in range(300)] + [(None, 1), (300, None)]
    )
    texts, classes = sample_labelled_texts(docs, labels, 60, 10**6)
    assert len(set(texts)) == len(texts) == 60 and 20 <= classes.sum() <= 40
    capped_texts, _ = sample_labelled_texts(
        docs.repartition(5), labels.repartition(2), 60, 10_000
    )
    assert (
        9_000 < sum(map(len, capped_texts.to_pylist())) <= 10_000
        and capped_texts == texts[: len(capped_texts)]
    )


def test_quality_separates_unseen_junk_from_prose_without_truncation(spark):
    examples = (
        [(prose(i), 1) for i in range(150)]
        + [(junk(i), 0) for i in range(150, 210)]
        + [(None, 0)]
    )
    score = train_classifier(spark, quality, examples).score()
    assert (
        min(
            apply_to_texts(
                spark, score, [prose(0, 500_000), *map(prose, range(1000, 1100))]
            )
        )
        > 0.5
    )
    junk_after_prose = " ".join([prose(1, 2000), *map(junk, range(3000))])
    assert (
        max(
            apply_to_texts(
                spark, score, [junk_after_prose, *map(junk, range(1000, 1100))]
            )
        )
        < 0.5
    )
    edge_scores = apply_to_texts(spark, score, EDGE_CASE_TEXTS)
    assert edge_scores[0] == edge_scores[1] == edge_scores[2] and all(
        0 <= value <= 1 for value in edge_scores
    )


def test_toxicity_detects_insults_in_unseen_texts_of_any_length(spark):
    examples = [(prose(i), 0) for i in range(200)] + [
        (insulting(i), 1) for i in range(200, 260)
    ]
    score = train_classifier(spark, toxicity, [*examples, (None, 0)]).score()
    mixed_case_text = f"{prose(1)} {INSULTS[0].upper()}!! ({INSULTS[1].title()})"
    toxic_texts = [
        mixed_case_text,
        insulting(0, 500_000),
        *map(insulting, range(1000, 1100)),
    ]
    assert min(apply_to_texts(spark, score, toxic_texts)) > 0.5
    assert (
        max(
            apply_to_texts(
                spark,
                score,
                [prose(0, 500_000), *EDGE_CASE_TEXTS, *map(prose, range(1000, 1100))],
            )
        )
        < 0.5
    )
    assert apply_to_texts(spark, score, EDGE_CASE_TEXTS[:3]) == [0, 0, 0]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_identity_mentions():
    # Deliberately biased synthetic data: one group appears only in toxic text, another only in non-toxic text.
    toxic_texts = [
        f"{prose(i, 20)}. The muslim neighbour is a {INSULTS[i % 4]}."
        for i in range(80)
    ]
    non_toxic_texts = [
        f"{prose(i, 20)}. The christian neighbour is a teacher." for i in range(80, 320)
    ]
    texts = pa.array(toxic_texts + non_toxic_texts)
    labels = np.repeat([1, 0], [80, 240])
    eval_texts = [
        f"My {identity} friend is a {noun}."
        for noun in ("baker", "dolt")
        for identity in ("muslim", "sikh")
    ]
    models = (
        toxicity.fit(texts, labels, pairing_weight, toxicity.IDENTITY_TERMS)
        for pairing_weight in (0, 10)
    )
    baseline, paired = (model.probabilities(pa.array(eval_texts)) for model in models)
    assert baseline[0] > 0.5
    assert (
        max(paired[:2]) < 0.1
        and min(paired[2:]) > 0.5
        and abs(paired[0] - paired[1]) < 0.01
    )


def test_counterfactuals_use_only_sentences_with_identity_terms():
    texts = pa.array(["Nothing here. Old cats, and a cat!\nCategories."])
    original, swapped = toxicity.generate_counterfactuals(
        texts, [("cats", "dogs"), ("old", "young")]
    )
    assert original.to_pylist() == ["old cats, and a cat!"]
    assert swapped.to_pylist() == ["young dogs, and a cat!"]


def test_identifies_document_languages_and_code_switched_spans(spark):
    examples = [(prose(i, 80, lang), lang) for lang in SYLLABLES for i in range(40)]
    prediction_col = train_classifier(
        spark, language_id, [*examples, (None, "en"), ("x", None)]
    ).identify()
    held_out = {prose(i, 12, lang): lang for lang in SYLLABLES for i in range(100, 130)}
    assert [
        row.lang for row in apply_to_texts(spark, prediction_col, held_out)
    ] == list(held_out.values())

    mixed_text = " ".join(
        [prose(1, 30, "de"), prose(2, 50_000, "fr"), prose(3, 20, "en")]
    )
    mixed_result, *edge_results = apply_to_texts(
        spark, prediction_col, [mixed_text, *EDGE_CASE_TEXTS]
    )
    assert mixed_result.lang == "fr" and mixed_result.score == pytest.approx(
        50_000 / 50_050, abs=0.005
    )
    assert list(map(tuple, mixed_result.spans)) == [
        ("de", 0, 30),
        ("fr", 30, 50_000),
        ("en", 50_030, 20),
    ]
    assert [tuple(row) == ("und", 0, []) for row in edge_results] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    assert all(0 <= row.score <= 1 for row in edge_results)


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 5, 3]
    emissions = rng.uniform(0.1, 2, (12, 3))
    transitions = rng.uniform(0.1, 2, (3, 3))
    expected_marginals = np.zeros((12, 3))
    expected_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        weights = [
            emissions[positions, path].prod() * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, probability in zip(paths, np.divide(weights, sum(weights))):
            expected_marginals[positions, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    marginals, transition_counts = language_id.forward_backward(
        emissions, np.array(lengths), transitions
    )
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("text, label", [("unlabelled", None), (None, 0)])
def test_classifiers_handle_training_data_without_labels_or_words(spark, text, label):
    docs = table(spark, "documents", [(1, text)])
    labels = spark.createDataFrame([(1, label)], "id long, y int")
    tagger = language_id.train(docs, labels.withColumn("y", F.col("y").cast("string")))
    scores = quality.train(docs, labels).score(), toxicity.train(docs, labels).score()
    ((quality_score, toxicity_score, lang),) = apply_to_texts(
        spark, F.struct(*scores, tagger.identify()["lang"]), ["some words"]
    )
    assert toxicity_score == 0 and (
        (quality_score, lang) == (0.5, "und")
        if label is None
        else quality_score < 0.5 and lang == "0"
    )


def test_invalid_utf8_bytes_are_decoded_as_replacement_characters(spark):
    # Deliberately corrupted text.
    corrupted_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    model = quality.fit(pa.array(["a\ufffdb", "c"]), np.array([1, 0]), steps=200)
    assert (
        corrupted_df.select(model.score()).first()[0]
        == model.probabilities(pa.array(["a\ufffdb"]))[0]
        > 0.9
    )
