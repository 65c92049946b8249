"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Identity terms are overrepresented in abusive text, so a naive classifier learns to flag the terms
themselves. To reduce this bias, each labelled sentence containing an identity term is paired with a
copy that substitutes another term, and the difference between their logits is penalised.

The model is a logistic regression on hashed words and word stems, ignoring case and punctuation.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillroll.llm.training import Sparse, sample_labelled_texts, minimise, sigmoid
from tillroll.llm.words import hash_to_bucket, chunk_texts, per_text, split, hash_words

# Identity terms, grouped so that terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "mexican",
        "indian",
        "chinese",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "arabs",
        "mexicans",
        "americans",
        "immigrants",
        "refugees",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_BUCKET_BITS = 22
# Feature selection thresholds: log-likelihood ratio against chance, and toxic-to-clean log-count ratio.
_MIN_SURPRISE, _MIN_LEANING = 5.0, 1.0
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_LETTERS = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Weights for the selected hash ``buckets``, which are sorted. All other buckets have zero weight."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic, or 0 if it is null or has no words."""
        return per_text(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = split(texts)
        raw_scores = words.total(
            _select_buckets(_word_features(words.distinct), self.buckets) @ self.weights
        )
        return sigmoid(raw_scores * _length_scale(words.per_text) + self.bias) * (
            words.per_text > 0
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 12 * 2**20,
    pairing_weight: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, 1 if toxic else 0), using a bounded sample from ``sample_labelled_texts``.

    ``pairing_weight`` scales the counterfactual penalty. With no toxic examples, every text scores 0.
    """
    return fit(
        *sample_labelled_texts(docs, labels, max_rows, max_bytes),
        pairing_weight,
        identity_terms,
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    pairing_weight: float,
    identity_terms: Sequence[Sequence[str]],
    l2_weight: float = 0.05,
) -> ToxicityModel:
    """Minimise log loss + ``pairing_weight`` * squared logit differences + ``l2_weight`` * squared weights."""
    toxic = labels == 1
    if not toxic.any():
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -np.inf)
    buckets, log_count_ratio = _find_discriminative_buckets(texts, toxic)
    features = _build_feature_matrix(texts, buckets)
    original, swapped = (
        _build_feature_matrix(sentences, buckets)
        for sentences in generate_counterfactuals(texts, identity_terms)
    )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1] * log_count_ratio
        bias = parameters[-1]
        error = sigmoid(features @ weights + bias) - toxic
        logit_diff = original @ weights - swapped @ weights
        pairing_grad = (
            original.transposed() @ logit_diff - swapped.transposed() @ logit_diff
        )
        weight_grad = features.transposed() @ error + 2 * pairing_weight * pairing_grad
        return np.append(
            weight_grad * log_count_ratio + 2 * l2_weight * parameters[:-1], error.sum()
        )

    parameters = minimise(gradient, len(buckets) + 1, steps=500, rate=0.2)
    return ToxicityModel(buckets, parameters[:-1] * log_count_ratio, parameters[-1])


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased sentences that contain identity terms, and copies with those terms swapped."""
    substitutes = {
        term: sorted(set(terms) - {term}) for terms in identity_terms for term in terms
    }
    rng = np.random.default_rng(0)
    identity_sentences = [
        sentence
        for text in texts
        for sentence in _SENTENCE_END.split(text.as_py().lower())
        if not substitutes.keys().isdisjoint(_LETTERS.findall(sentence))
    ]

    def swap_term(match: re.Match) -> str:
        return (
            rng.choice(substitutes[match[0]]) if substitutes.get(match[0]) else match[0]
        )

    swapped = [_LETTERS.sub(swap_term, sentence) for sentence in identity_sentences]
    return pa.array(identity_sentences, pa.string()), pa.array(swapped, pa.string())


def _length_scale(word_counts: np.ndarray) -> np.ndarray:
    """Return the length normalisation factor. Score noise grows with the square root of the word count."""
    return 4 / np.sqrt(word_counts + 50)


def _word_features(words: pa.Array) -> Sparse:
    """Build hashed features per word, with one entry for each alphanumeric token and each of its stems."""
    tokens = split(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")
    )
    word_ids = tokens.owners()
    lengths = pc.utf8_length(tokens.distinct).to_numpy()[tokens.index]
    rows = [word_ids]
    hashes = [~hash_words(tokens.distinct)[tokens.index]]
    for size in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.distinct, 0, size).dictionary_encode()
        rows.append(word_ids[lengths >= size])
        hashes.append(
            hash_words(stems.dictionary)[
                stems.indices.to_numpy()[tokens.index[lengths >= size]]
            ]
        )
    columns = hash_to_bucket(np.concatenate(hashes), _BUCKET_BITS)
    return Sparse(np.concatenate(rows), columns, 1.0, (len(words), 2**_BUCKET_BITS))


def _select_buckets(features: Sparse, buckets: np.ndarray) -> Sparse:
    is_selected = np.isin(features.column, buckets, kind="table")
    columns = np.searchsorted(buckets, features.column[is_selected])
    return Sparse(
        features.row[is_selected], columns, 1.0, (features.shape[0], len(buckets))
    )


def _extract_features(texts: pa.Array) -> tuple[Sparse, np.ndarray]:
    """Return a (text, bucket) entry for each feature of each word, and the word count per text."""
    words = split(texts)
    features = _word_features(words.distinct.take(words.index))
    shape = len(texts), features.shape[1]
    return (
        Sparse(words.owners()[features.row], features.column, 1.0, shape),
        words.per_text,
    )


def _build_feature_matrix(texts: pa.Array, buckets: np.ndarray) -> Sparse:
    """Build the length-normalised feature matrix, with one row per text and one column per bucket."""
    entries = []
    for chunk in chunk_texts(texts, 2**19):
        features, word_counts = _extract_features(texts[chunk])
        features = _select_buckets(features, buckets)
        entries.append(
            (
                features.row + chunk.start,
                features.column,
                _length_scale(word_counts)[features.row],
            )
        )
    return Sparse(*map(np.concatenate, zip(*entries)), (len(texts), len(buckets)))


def _find_discriminative_buckets(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are significantly more frequent in toxic texts, and their log-count ratios.

    Scaling weights by this ratio (Wang and Manning, 2012) lets the model learn rare insults from few examples.
    """
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for chunk in chunk_texts(texts, 2**19):
        features, _ = _extract_features(texts[chunk])
        pairs = np.sort(features.row.astype(np.int64) << _BUCKET_BITS | features.column)
        text_ids, columns = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], 2**_BUCKET_BITS
        )
        np.add.at(counts, (toxic[chunk][text_ids].astype(int), columns), 1)
    toxic_share = (counts[1].sum() + 1) / (counts.sum() + 2)
    buckets = np.flatnonzero(counts[1])
    clean_counts, toxic_counts = counts[:, buckets]
    total_counts = clean_counts + toxic_counts
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_counts / (total_counts * toxic_share)
    )
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total_counts * (1 - toxic_share))
    )
    log_count_ratio = np.log(
        (toxic_counts / toxic_share + 2) / (clean_counts / (1 - toxic_share) + 2)
    )
    is_discriminative = (log_likelihood_ratio >= _MIN_SURPRISE) & (
        log_count_ratio >= _MIN_LEANING
    )
    return (
        buckets[is_discriminative].astype(np.int32),
        log_count_ratio[is_discriminative],
    )
