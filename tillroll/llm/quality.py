"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each word and each of its character n-grams is hashed to a learned embedding. Embeddings are averaged
per word and then per document, and a softmax layer produces the class probabilities.
Case and punctuation are preserved because they are strong signals for separating junk from prose.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillroll.llm.training import Sparse, sample_labelled_texts, softmax
from tillroll.llm.words import (
    TokenizedTexts,
    chunk_texts,
    run_offsets,
    per_text,
    positions_in_runs,
    split,
    hash_subwords,
)

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 18


class QualityModel(NamedTuple):
    """Quality classifier with embeddings premultiplied by the output layer to compute the same logits faster."""

    bucket_logits: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null or wordless texts use only the bias."""
        return per_text(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize(texts)
        logits = words.total(_word_features(words.distinct) @ self.bucket_logits)
        return softmax(logits / np.maximum(words.per_text, 1)[:, None] + self.bias)[
            :, 1
        ]


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 8 * 2**20,
) -> QualityModel:
    """Train on ``labels`` (doc_id, 1 for good or 0 for bad) using a bounded sample from ``sample_labelled_texts``.

    With no training examples, every text scores 0.5.
    """
    return fit(*sample_labelled_texts(docs, labels, max_rows, max_bytes))


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    dim: int = 8,
    steps: int = 20_000,
    rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with ``dim``-dimensional embeddings using single-example SGD and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, dim), np.float32)
    output_weights = rng.normal(0, 1, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if len(texts):
        bags = [
            bag
            for chunk in chunk_texts(texts, 2**18)
            for bag in _build_feature_bags(texts[chunk])
        ]
        for step, example_idx in enumerate(rng.integers(len(bags), size=steps)):
            buckets, bucket_weights = bags[example_idx]
            vectors = embeddings.take(buckets, axis=0)
            doc_embedding = bucket_weights @ vectors
            error = softmax(doc_embedding @ output_weights + bias)
            error[int(labels[example_idx] == 1)] -= 1
            error *= rate * (1 - step / steps)
            embeddings[buckets] = vectors - np.outer(
                bucket_weights, output_weights @ error
            )
            output_weights -= np.outer(doc_embedding, error)
            bias -= 0.1 * error
    return QualityModel(embeddings @ output_weights, bias)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, replacing consecutive repeats with a special token that a bag of words can detect."""
    vocab, word_ids, word_counts = split(texts)
    is_repeat = (word_ids == np.roll(word_ids, 1)) & (
        positions_in_runs(word_counts) > 0
    )
    extended_vocab = pa.concat_arrays([vocab, pa.array(["\t"], vocab.type)])
    return TokenizedTexts(
        extended_vocab, np.where(is_repeat, len(vocab), word_ids), word_counts
    )


def _word_features(words: pa.Array) -> Sparse:
    word_ids, buckets = hash_subwords(words, _NGRAM_SIZES, _BUCKET_BITS)
    return Sparse(
        word_ids,
        buckets,
        (1 / np.bincount(word_ids))[word_ids],
        (len(words), 2**_BUCKET_BITS),
    )


def _build_feature_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their weights in its mean embedding."""
    words = _tokenize(texts)
    features = _word_features(words.distinct)
    buckets_by_word = features.column[np.argsort(features.row, kind="stable")]
    feature_counts = np.bincount(features.row)
    offsets = run_offsets(feature_counts)
    bags = []
    for word_ids in np.split(words.index, run_offsets(words.per_text)[1:-1]):
        counts = feature_counts[word_ids]
        text_buckets = buckets_by_word[
            np.repeat(offsets[word_ids], counts) + positions_in_runs(counts)
        ]
        buckets, inverse = np.unique(text_buckets, return_inverse=True)
        bags.append(
            (
                buckets,
                np.bincount(
                    inverse, np.repeat(1 / (counts * len(word_ids)), counts)
                ).astype(np.float32),
            )
        )
    return bags
