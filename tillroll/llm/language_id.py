"""Word-level language identification with a linear-chain conditional random field.

A word's features are the word itself, its affixes and other character n-grams, and the languages
whose lexicon contains it. Learned transition weights model switches between languages, and
forward-backward gives each word a probability for each language (Lafferty et al., 2001).

Labels are only available per document, so code-switched training text is synthesised by shuffling
segments of documents in different languages.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillroll.llm.training import Sparse, sample_labelled_texts, minimise, softmax
from tillroll.llm.words import (
    TokenizedTexts,
    as_lists,
    run_offsets,
    per_text,
    positions_in_runs,
    split,
    hash_subwords,
    sum_runs,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_BUCKET_BITS = 17
_MEAN_RUN_WORDS = 16
_SEQUENCE_WORDS = 64
_RESULT = "struct<lang:string,score:double,spans:array<struct<lang:string,first_word:bigint,words:bigint>>>"


class LanguageTagger(NamedTuple):
    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct with the full text's dominant ``lang``, its ``score`` and monolingual ``spans``.

        The score is the expected fraction of words in that language, counting only words that contain
        a letter. Ties go to the language that sorts first. Span word offsets are zero-based. A text that
        is null or has no letters is ``und``, with a score of 0 and no spans.
        """
        return per_text(self.tag, _RESULT, text)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        words = _lowercase_words(texts)
        emissions = softmax(
            _extract_features(words.distinct, self.lexicons) @ self.weights
        )
        marginals, _ = forward_backward(
            emissions[words.index], words.per_text, np.exp(self.transitions)
        )
        has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        num_scored_words = words.total(has_letter) * (self.languages != [UNDETERMINED])
        expected_counts = sum_runs(
            marginals * has_letter[words.index, None], words.per_text
        )
        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        dominant_language = names.take(
            np.where(
                num_scored_words > 0,
                expected_counts.argmax(axis=1),
                len(self.languages),
            )
        )
        score = np.minimum(
            expected_counts.max(axis=1) / np.maximum(num_scored_words, 1),
            num_scored_words > 0,
        )
        labels = marginals.argmax(axis=1)[num_scored_words[words.owners()] > 0]
        spans = _labels_to_spans(labels, words.per_text * (num_scored_words > 0), names)
        return pa.StructArray.from_arrays(
            [dominant_language, pa.array(score), spans], ["lang", "score", "spans"]
        )


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 2_000, max_bytes: int = 2**20
) -> LanguageTagger:
    """Train a tagger from ``labels`` (doc_id, language) on a bounded sample from ``sample_labelled_texts``.

    Allow about 100 kB per language. With no training examples, every text is tagged ``und``.
    """
    return fit(*sample_labelled_texts(docs, labels, max_rows, max_bytes))


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = 40,
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> LanguageTagger:
    """Fit the CRF on synthetic code-switched text by maximising the L2-regularised conditional likelihood."""
    languages, text_labels = np.unique(labels, return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    num_languages = len(languages)
    words = _lowercase_words(texts)
    word_ids, targets = _shuffle_segments(
        words.index, text_labels[words.owners()], seed
    )

    # Build the lexicons from a held-out split, or they would appear to cover every word during training.
    split_at = len(word_ids) // 3
    lexicons = [
        words.distinct.take(
            np.unique(word_ids[:split_at][targets[:split_at] == language_id])
        )
        for language_id in range(num_languages)
    ]
    train_vocab, word_ids = np.unique(word_ids[split_at:], return_inverse=True)
    targets = targets[split_at:]
    features = _extract_features(words.distinct.take(train_vocab), lexicons)
    occurrence_matrix = Sparse(
        word_ids, np.arange(len(word_ids)), 1.0, (len(train_vocab), len(word_ids))
    )
    sequence_lengths = np.bincount(np.arange(len(word_ids)) // _SEQUENCE_WORDS)
    successor_indices = np.flatnonzero(positions_in_runs(sequence_lengths))
    observed_transitions = np.bincount(
        targets[successor_indices - 1] * num_languages + targets[successor_indices],
        minlength=num_languages**2,
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, transitions = np.split(
            parameters.reshape(-1, num_languages), [-num_languages]
        )
        error, expected_transitions = forward_backward(
            softmax(features @ weights)[word_ids], sequence_lengths, np.exp(transitions)
        )
        error[np.arange(len(targets)), targets] -= 1
        gradient = np.append(
            features.transposed() @ (occurrence_matrix @ error),
            expected_transitions.ravel() - observed_transitions,
        )
        return gradient + 2 * l2_penalty * parameters

    parameters = minimise(
        compute_gradient,
        (features.shape[1] + num_languages) * num_languages,
        steps,
        rate=0.2,
    )
    weights, transitions = np.split(
        parameters.reshape(-1, num_languages), [-num_languages]
    )
    return LanguageTagger(
        languages, lexicons, weights.astype(np.float32), transitions.copy()
    )


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    ``emissions`` holds the concatenated sequences. Emission and transition potentials must already be
    exponentiated. Sequences are batched by time step, longest first, so each step is one matrix product.
    """
    position = positions_in_runs(lengths)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = np.bincount(position)
    starts = run_offsets(batch_sizes)
    packed_index = starts[position] + np.repeat(rank, lengths)
    steps = list(
        zip(starts[:-2].tolist(), starts[1:-1].tolist(), batch_sizes[1:].tolist())
    )
    ones = np.ones((len(transitions), 1))

    # Both passes include the current word's emission and are normalised to sum to 1 at each word.
    forward = np.empty_like(emissions)
    forward[packed_index] = emissions
    backward = forward.copy()
    beta = np.ones_like(emissions)
    for prev_start, start, size in steps:
        current = forward[start : start + size]
        current *= forward[prev_start : prev_start + size] @ transitions
        current /= current @ ones
    for prev_start, start, size in reversed(steps):
        current = backward[start : start + size]
        current /= current @ ones
        beta[prev_start : prev_start + size] = current @ transitions.T
        backward[prev_start : prev_start + size] *= beta[prev_start : prev_start + size]

    marginals = forward * beta
    totals = marginals @ ones
    successor_indices = np.flatnonzero(position)
    expected_transitions = (
        (forward / totals)[packed_index[successor_indices - 1]].T
        @ backward[packed_index[successor_indices]]
        * transitions
    )
    return (marginals / totals)[packed_index], expected_transitions


def _lowercase_words(texts: pa.Array) -> TokenizedTexts:
    words = split(texts)
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def _extract_features(words: pa.Array, lexicons: list[pa.Array]) -> Sparse:
    """Build a sparse feature matrix: hashed subword columns, then one indicator column per lexicon."""
    entries = [hash_subwords(words, _NGRAM_SIZES, _BUCKET_BITS)]
    for column, lexicon in enumerate(lexicons, 2**_BUCKET_BITS):
        matched_rows = np.flatnonzero(
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
        )
        entries.append((matched_rows, np.full(len(matched_rows), column)))
    return Sparse(
        *map(np.concatenate, zip(*entries)),
        1.0,
        (len(words), 2**_BUCKET_BITS + len(lexicons)),
    )


def _shuffle_segments(
    word_ids: np.ndarray, targets: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the words and their language labels into random-length segments and shuffle the segments."""
    rng = np.random.default_rng(seed)
    segment_ids = np.cumsum(rng.random(len(word_ids)) < 1 / _MEAN_RUN_WORDS)
    order = np.argsort(rng.permutation(len(word_ids) + 1)[segment_ids], kind="stable")
    return word_ids[order], targets[order]


def _labels_to_spans(
    labels: np.ndarray, counts: np.ndarray, names: pa.Array
) -> pa.ListArray:
    position = positions_in_runs(counts)
    is_span_start = (position == 0) | (labels != np.roll(labels, 1))
    span_starts = np.flatnonzero(is_span_start)
    fields = (
        names.take(labels[span_starts]),
        position[span_starts],
        np.diff(span_starts, append=len(labels)),
    )
    spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "words"])
    return as_lists(spans, sum_runs(is_span_start, counts))
