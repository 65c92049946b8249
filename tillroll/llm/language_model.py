"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Texts are lower-cased (ASCII only) and tokenized into words followed by one end token. The embeddings
of the context tokens are mapped linearly to a predicted vector, and its dot products with all output
embeddings are passed through a softmax.

A softmax over millions of words is too expensive, so the output is factored by class. The most frequent
tokens each get a singleton class, and other words are grouped by suffix. Within a suffix class, a word's
probability is proportional to its count in the whole training corpus, and unseen words share the
probability mass of the words seen once. The probabilities of all tokens at a position sum to 1.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.log_bilinear import LogBilinear
from tillroll.llm.training import uniform
from tillroll.llm.vocabulary import select_top_words
from tillroll.llm.words import (
    TokenizedTexts,
    as_lists,
    chunk_texts,
    run_offsets,
    sanitise_text,
    split,
    sum_runs,
)
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize_and_clean_up, materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token. It is class 0.
END_TOKEN = ""
# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

_SUFFIX_LENGTH = 2
_NUM_PARAMETER_SLICES = 64


class TokenClasses(NamedTuple):
    """Maps words to class ids: ``tokens`` first, then ``endings`` (suffixes), then one fallback class."""

    tokens: pa.Array
    endings: pa.Array

    def of(self, words: pa.Array) -> np.ndarray:
        suffix_index = pc.index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), self.endings
        )
        suffix_class = pc.add(
            suffix_index.fill_null(len(self.endings)), len(self.tokens)
        )
        return pc.coalesce(pc.index_in(words, self.tokens), suffix_class).to_numpy()


class LanguageModel(NamedTuple):
    """A trained language model.

    ``counts`` has one (word, count) row per distinct training token. ``unseen`` holds each class's
    pseudo-count for unseen words.
    """

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    classes: TokenClasses
    class_counts: np.ndarray
    unseen: np.ndarray
    network: LogBilinear


def train(
    docs: DataFrame,
    own_classes: int = 128,
    ending_classes: int = 192,
    context_size: int = 4,
    embedding_dim: int = 16,
    num_rounds: int = 3,
) -> LanguageModel:
    """Train a model on every token of ``docs``. Null texts are treated as empty; duplicate rows all count.

    The documents are split into ``num_rounds`` shards, one per round. In each round, every task runs
    stochastic gradient descent on its partition of the shard, and the tasks' parameters are averaged.
    """
    texts = docs.select(sanitise_text("text").alias("text"))
    by_word = texts.mapInArrow(_count_tokens, "word string, count long").groupBy("word")
    counts = materialize_and_clean_up(
        docs.sparkSession, lambda: by_word.agg(F.sum("count").alias("count"))
    )
    classes, seen, unseen, vocab_size = _build_token_classes(
        counts, own_classes, ending_classes
    )
    class_counts = np.maximum(seen + unseen, 1)
    network = LogBilinear.untrained(
        class_counts / class_counts.sum(), context_size, embedding_dim
    )
    for shard in range(num_rounds):
        network = _train_and_average(
            texts.filter(F.floor(uniform("text") * num_rounds) == shard),
            classes,
            network,
        )
    return LanguageModel(
        counts, int(seen.sum()), vocab_size, classes, class_counts, unseen, network
    )


def score(
    docs: DataFrame, model: LanguageModel, head_bytes: int = 8 * 2**20
) -> DataFrame:
    """Score each row of ``docs``, including duplicates and null ids. A null or empty text is one end token.

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many occur in the training corpus.
    - ``base_score``: the text's log10 probability under a unigram model with additive smoothing of 0.1.
    - ``score``: its log10 probability under the model.

    The most frequent words, up to ``head_bytes``, are looked up in memory and the rest through a join.
    This does not affect the result.
    """

    def compute() -> DataFrame:
        head_vocab = (
            select_top_words(model.counts, head_bytes).toArrow().combine_chunks()
        )
        scored = _score_with_head_vocabulary(docs, model, head_vocab)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_words = scored.select("row", F.inline("rare"))
        corrections = lookup_join(rare_words, model.counts, "word").select(
            "row",
            F.lit(1).alias("n_known"),
            F.log10(1 + F.col("count") / SMOOTHING).alias("base_score"),
            F.log10(F.col("count") / F.col("unseen")).alias("score"),
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "base_score", "score")
        )
        partial_scores = scored.drop("rare").unionByName(
            corrections, allowMissingColumns=True
        )
        return (
            partial_scores.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *sums)
            .drop("row")
        )

    return materialize_and_clean_up(docs.sparkSession, compute)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocab, token_ids, counts = split(pc.ascii_lower(texts))
    vocab_with_end = pa.concat_arrays([vocab, pa.array([END_TOKEN], vocab.type)])
    return TokenizedTexts(
        vocab_with_end,
        np.insert(token_ids, run_offsets(counts)[1:], len(vocab)),
        counts + 1,
    )


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk], _tokenize(batch["text"][chunk])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in _iter_token_chunks(batches):
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.index)}
        )


def _build_token_classes(
    counts: DataFrame, num_singleton_classes: int, num_suffix_classes: int
) -> tuple[TokenClasses, np.ndarray, np.ndarray, int]:
    """Return the classes, their counts, their pseudo-counts for unseen words, and the vocabulary size."""
    top_tokens = counts.orderBy(
        F.col("word") != END_TOKEN, F.desc("count"), "word"
    ).take(num_singleton_classes)
    tokens = {END_TOKEN: 0} | dict(top_tokens)
    aggregates = (
        F.sum("count").alias("seen"),
        F.count_if(F.col("count") == 1),
        F.count("*"),
    )
    by_suffix = (
        counts.filter(~F.col("word").isin(list(tokens)))
        .rollup(F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(*aggregates)
        .orderBy(F.desc("seen"), F.asc_nulls_first("ending"))
    )
    total, *suffix_rows = by_suffix.take(num_suffix_classes) or [(None, 0, 0, 0)]
    suffix_counts = np.array([row[1:3] for row in suffix_rows], np.int64).reshape(-1, 2)
    seen, seen_once = np.vstack(
        [suffix_counts, total[1:3] - suffix_counts.sum(axis=0)]
    ).T
    classes = TokenClasses(
        pa.array(list(tokens)),
        pa.array([row.ending for row in suffix_rows], pa.string()),
    )
    unseen = np.append(np.zeros(len(tokens), np.int64), seen_once + 1)
    return (
        classes,
        np.append(list(tokens.values()), seen),
        unseen,
        len(top_tokens) + total[3],
    )


def _train_and_average(
    texts: DataFrame, classes: TokenClasses, initial_network: LogBilinear
) -> LogBilinear:
    """Train on each partition, then average the parameters slice by slice, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, num_tokens = initial_network.copy(), 0
        for _, tokens in _iter_token_chunks(batches):
            network.learn(classes.of(tokens.distinct)[tokens.index], tokens.per_text)
            num_tokens += len(tokens.index)
        if num_tokens:
            slices = np.array_split(
                np.append(network.flattened(), 1) * num_tokens, _NUM_PARAMETER_SLICES
            )
            yield pa.record_batch(
                {"slice": np.arange(len(slices)), "values": pa.array(slices)}
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, values in zip(batch["slice"].to_pylist(), batch["values"]):
                sums[key] = sums.get(key, 0) + values.values.to_numpy()
        if sums:
            yield pa.record_batch(
                {"slice": list(sums), "values": pa.array(sums.values())}
            )

    schema = "slice long, values array<double>"
    summed = (
        texts.mapInArrow(train_partition, schema)
        .repartition("slice")
        .mapInArrow(sum_slices, schema)
        .toArrow()
    )
    totals = pc.list_flatten(summed.sort_by("slice")["values"]).to_numpy()
    return (
        initial_network.with_values(totals[:-1] / totals[-1])
        if len(totals)
        else initial_network
    )


def _score_with_head_vocabulary(
    docs: DataFrame, model: LanguageModel, head_vocab: pa.Table
) -> DataFrame:
    """Score each text, treating words outside ``head_vocab`` as unseen and listing them in ``rare``."""
    classes, network = model.classes, model.network
    # A token in a singleton class has probability 1 within that class.
    unseen = np.where(model.unseen > 0, model.unseen, model.class_counts)
    unseen_log_probs = np.log10(unseen / model.class_counts)
    log_total = math.log10(model.total_tokens + SMOOTHING * (model.distinct_tokens + 1))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in _iter_token_chunks(batches):
            class_ids = classes.of(tokens.distinct)
            count = (
                head_vocab["count"]
                .take(pc.index_in(tokens.distinct, head_vocab["word"]))
                .fill_null(0)
                .to_numpy()
            )
            in_class_log_probs = unseen_log_probs[class_ids] + np.log10(
                np.where(count > 0, count / unseen[class_ids], 1)
            )
            class_log_probs = network.log_probabilities(
                class_ids[tokens.index], tokens.per_text
            ) / math.log(10)
            is_rare = (count == 0)[tokens.index]
            rare_ids = tokens.index[is_rare]
            fields = tokens.distinct.take(rare_ids), unseen[class_ids[rare_ids]]
            rare_words = pa.StructArray.from_arrays(fields, ["word", "unseen"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.per_text,
                    "n_known": tokens.total(count > 0),
                    "base_score": tokens.total(np.log10(count + SMOOTHING) - log_total),
                    "score": sum_runs(class_log_probs, tokens.per_text)
                    + tokens.total(in_class_log_probs),
                    "rare": as_lists(rare_words, sum_runs(is_rare, tokens.per_text)),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    ).mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word: string, unseen: long>>",
    )
