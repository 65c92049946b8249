import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, table, tokenize_words
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_tuples
from tillroll.llm import language_model
from tillroll.llm.log_bilinear import LogBilinear
from tillroll.session import overridden

TRAINING_TEXTS = [
    prose(seed, 300, lang) for lang in SYLLABLES for seed in range(150)
] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(table(spark, "documents", enumerate(TRAINING_TEXTS)))


def score_texts(spark, model, texts, **kwargs):
    docs = table(spark, "documents", enumerate(texts))
    return sorted(language_model.score(docs, model, **kwargs).collect())


def make_random_network(num_classes=7):
    untrained = LogBilinear.untrained(
        np.arange(1, num_classes + 1) / math.comb(num_classes + 1, 2), 2, 3
    )
    return untrained.with_values(
        np.random.default_rng(0).normal(0, 0.5, len(untrained.flattened()))
    )


@pytest.mark.parametrize("head_bytes", [0, 5_000, 2**20])
def test_counts_and_baseline_match_brute_force_for_any_head_size(
    spark, model, head_bytes
):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(999, 500_000), "NEVER seen TH"]),
        *[(None, "th"), (0, "th")] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    with overridden(spark, LARGE_SCALE_CONF):
        scored_df = language_model.score(
            table(spark, "documents", rows), model, head_bytes
        )
    assert_same_rows(collect_tuples(scored_df.drop("score")), expected)
    assert model.total_tokens == counts.total()
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_held_out_text_scores_higher_than_baseline_and_shuffled_text(spark, model):
    words = " ".join(prose(1000, 300, lang) for lang in SYLLABLES).split()
    original, shuffled = score_texts(
        spark, model, [" ".join(words), " ".join(random.Random(0).sample(words, 900))]
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    # Predicting which of the three languages comes next gains up to log10(3) per token.
    assert (
        original.score - original.base_score > 0.35 * 900
        and original.score - shuffled.score > 0.35 * 900
    )


def test_first_token_probabilities_sum_to_one(spark):
    docs = table(spark, "documents", enumerate(["a b a xed", "a yed xed zly b", "a q"]))
    small_model = language_model.train(docs, own_classes=3, ending_classes=2)
    small_model = small_model._replace(network=make_random_network(5))
    texts = ["a", "b", "xed", "yed", "unseened", "zly", "q", "unseen"]
    class_ids = [1, 2, 3, 3, 3, 4, 4, 4]
    eos_log_probs = [
        small_model.network.log_probabilities(np.array([class_id, 0]), np.array([2]))[1]
        for class_id in class_ids
    ]
    for head_bytes in (0, 2**20):
        scored_rows = score_texts(
            spark, small_model, [*texts, ""], head_bytes=head_bytes
        )
        first_token_probs = [
            10**row.score / math.exp(log_prob)
            for row, log_prob in zip(scored_rows, [*eos_log_probs, 0])
        ]
        assert sum(first_token_probs) == pytest.approx(1, abs=1e-5)


def test_context_does_not_cross_document_boundaries():
    network = make_random_network()
    batch_log_probs = network.log_probabilities(
        np.array([3, 4, 5, 1, 2]), np.array([3, 2])
    )
    assert batch_log_probs[3:] == pytest.approx(
        network.log_probabilities(np.array([1, 2]), np.array([2]))
    )


def test_gradients_match_finite_differences_of_noise_contrastive_loss():
    network = make_random_network()
    contexts = np.array([[1, 2], [2, 2], [0, 6]])
    targets = np.array([3, 3, 5])
    noise = np.array([4, 3, 4])

    def loss(values):
        inputs, projection, outputs = (
            param.astype(float) for param in network.with_values(values).parameters
        )
        logits = inputs[contexts].reshape(3, -1) @ projection @ outputs.T - np.log(
            len(noise)
        )
        return (
            np.logaddexp(0, -logits[range(3), targets]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    gradients = np.concatenate(network.gradients(contexts, targets, noise), axis=None)
    values = network.flattened()
    steps = 1e-3 * np.eye(len(gradients), len(values))
    assert gradients == pytest.approx(
        [(loss(values + h) - loss(values - h)) / 2e-3 for h in steps], abs=1e-3
    )
