"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary lookup.

The tokenizer is a ``tokenizers`` JSON file and must discard whitespace, as BPE with end-of-word
markers does. A text's token ids are then the concatenation of its words' ids, so each distinct word
in the corpus is tokenized only once. The file is read on the driver and shipped with the tasks.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.vocabulary import select_top_words, lookup_word_indices
from tillroll.llm.words import (
    TokenizedTexts,
    as_lists,
    chunk_texts,
    list_lengths,
    sanitise_text,
    slice_by_size,
    split,
    sum_runs,
)
from tillroll.operators.joins import ROWS_PER_TASK, salted_join, deterministic_salt
from tillroll.scratch import materialize, workspace

_KEY = "key struct<doc_id: long, text_hash: long>"
# Number of words or token ids that a task processes per chunk.
_CHUNK_LENGTH = 500_000
# Sentinel: marks a rare word in a list of head indices, or the end of a word in a list of token ids.
_GAP = -1


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    audit: bool = False,
    head_bytes: int = 12 * 2**20,
    waves: int = 3,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one (doc_id, ``ids``) row per row of ``docs``, including duplicates and null doc ids.

    The token ids cover the full text, without added special tokens, truncation or padding. Null or
    whitespace-only text yields an empty list. With ``audit``, the same tasks also add the
    ``decoded`` text and ``ids_sha256``, the digest of the space-separated decimal ids.

    The most frequent words (the head), up to ``head_bytes``, are joined map-side. The remaining
    rare words are shuffled by word and reassembled by position, in ``waves`` sequential batches of
    documents to reduce peak disk usage. A shuffled word or duplicate row that occurs more than
    ``rows_per_task`` times is salted across tasks. These tuning parameters do not affect the result.
    """
    tokenizer = _load(tokenizer_path)
    # Rows with the same key are duplicates, so they can share their rare-word token ids.
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = docs.select(key.alias("key"), sanitise_text("text").alias("text"))
    word_counts = (
        texts.select(F.explode(_split_text("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    with workspace(docs.sparkSession) as persist_result:
        word_table = materialize(
            word_counts.withColumn("ids", _make_word_encoder(tokenizer)("word"))
        )
        top_words = select_top_words(word_table, head_bytes).select("word", "ids")
        head_words, head_ids = (
            column.combine_chunks() for column in top_words.toArrow().columns
        )
        # A word that is too long for the head can still be frequent enough to skew the join.
        hot_words = materialize(
            word_table.filter(F.col("count") > rows_per_task).join(
                top_words, "word", "anti"
            )
        )
        join_ids = partial(
            salted_join,
            table=word_table,
            on="word",
            counts=hot_words,
            rows_per_task=rows_per_task,
        )
        doc_batches = (
            texts.filter(deterministic_salt("key", F.lit(waves)) == batch_id)
            for batch_id in range(waves)
        )
        encoded_batches = [
            materialize(_encode_rare_words(batch, head_words, join_ids))
            for batch in doc_batches
        ]
        rare_ids = persist_result(reduce(DataFrame.union, encoded_batches))
    audit_columns = (
        {"ids_sha256": _hash_lists, "decoded": _make_piece_lookup(tokenizer)}
        if audit
        else {}
    )
    indexed = _to_head_indices(texts, head_words)
    with_rare_ids = salted_join(
        indexed, rare_ids, "key", "left", like=texts, rows_per_task=rows_per_task
    )
    return _expand_to_token_ids(with_rare_ids, head_ids, audit_columns)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode a list of token ids into space-separated tokens, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null list yields an empty string.
    """
    decode_batch = _make_piece_lookup(_load(tokenizer_path))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                decode_batch(id_lists[chunk])
                for chunk in slice_by_size(list_lengths(id_lists), _CHUNK_LENGTH)
            )

    return decoded(ids)


def _make_piece_lookup(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes a batch of token id lists into space-separated tokens.

    The vocabulary size depends on the tokenizer file, not the corpus, so it is shipped with the
    tasks. This avoids a shuffle and preserves the order of the ids.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    vocab_ids = pa.array(vocabulary.values(), pa.int32())
    vocab_tokens = pa.array(list(vocabulary))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        tokens = vocab_tokens.take(pc.index_in(id_lists.flatten(), vocab_ids))
        token_counts = sum_runs(np.asarray(tokens.is_valid()), list_lengths(id_lists))
        return pc.binary_join(as_lists(tokens.drop_null(), token_counts), " ")

    return decode_batch


def _hash_lists(id_lists: pa.Array) -> pa.Array:
    serialized = pc.binary_join(
        as_lists(id_lists.flatten().cast(pa.string()), list_lengths(id_lists)), " "
    )
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in serialized],
        pa.string(),
    )


def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoding = tokenizer.encode("one  two\nthree", add_special_tokens=False)
    pretokenized_encoding = tokenizer.encode(
        ["one", "two", "three"], is_pretokenized=True, add_special_tokens=False
    )
    if text_encoding.ids != pretokenized_encoding.ids or tokenizer.decoder is not None:
        raise ValueError(
            f"Expected a tokenizer that drops white space and has no decoder: {path}"
        )
    return tokenizer


def _split_text(text: str) -> Column:
    """Split the ``text`` column into words on ASCII whitespace.

    Whitespace is normalised first because splitting on a literal space is several times faster than
    on a regex. Empty words produce no token ids.
    """
    normalised = F.col(text)
    for whitespace in "\t\n\v\f\r":
        normalised = F.replace(normalised, F.lit(whitespace), F.lit(" "))
    return F.split(normalised, " ")


def _make_word_encoder(tokenizer: Tokenizer):
    def encode_chunk(words: pa.Array) -> pa.Array:
        encoding = tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )
        return as_lists(np.array(encoding.ids, np.int32), token_counts)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(words[chunk]) for chunk in chunk_texts(words, 2**14)]
        )

    return encode_words


def _lookup_head_indices(
    batches: Iterator[pa.RecordBatch], head_words: pa.Array
) -> Iterator[tuple[pa.Array, TokenizedTexts, np.ndarray]]:
    """Yield the keys, words and ``head_words`` indices (``_GAP`` if absent) for each chunk of texts."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], 2**22):
            words = split(batch["text"][chunk])
            yield batch["key"][chunk], words, lookup_word_indices(
                head_words, words.distinct
            )[words.index]


def _encode_rare_words(
    texts: DataFrame, head_words: pa.Array, join_ids: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each text's token ids for words not in ``head_words``, in order, with ``_GAP`` after each word."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, words, indices in _lookup_head_indices(batches, head_words):
            is_rare = indices == _GAP
            rare_words = as_lists(
                words.distinct.take(words.index[is_rare]),
                sum_runs(is_rare, words.per_text),
            )
            yield pa.record_batch({"key": keys, "words": rare_words})

    ids_with_position = F.struct("position", F.array_append("ids", _GAP).alias("ids"))
    return (
        texts.mapInArrow(extract_rare_words, f"{_KEY}, words array<string>")
        .select("key", F.posexplode("words").alias("position", "word"))
        .transform(join_ids)
        .groupBy("key")
        .agg(
            F.flatten(F.sort_array(F.collect_set(ids_with_position))["ids"]).alias(
                "rare_ids"
            )
        )
    )


def _to_head_indices(texts: DataFrame, head_words: pa.Array) -> DataFrame:
    """Replace each word with its index in ``head_words``, or ``_GAP``, to shuffle less data in the next join."""

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, words, indices in _lookup_head_indices(batches, head_words):
            yield pa.record_batch(
                {"key": keys, "numbers": as_lists(indices, words.per_text)}
            )

    return texts.mapInArrow(index_words, f"{_KEY}, numbers array<int>")


def _expand_to_token_ids(
    indexed: DataFrame, head_ids: pa.ListArray, audit_columns: dict[str, Callable]
) -> DataFrame:
    """Expand head indices to token ids, replacing each ``_GAP`` with the next rare word's token ids."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for chunk in slice_by_size(
                list_lengths(input_batch["numbers"]), _CHUNK_LENGTH
            ):
                batch = input_batch[chunk]
                flat = batch["rare_ids"].flatten().to_numpy()
                rare_ids = as_lists(
                    flat[flat != _GAP],
                    np.diff(np.flatnonzero(flat == _GAP), prepend=-1) - 1,
                )
                indices = batch["numbers"].flatten().to_numpy().copy()
                indices[indices == _GAP] = len(head_ids) + np.arange(len(rare_ids))
                by_word = pa.concat_arrays(
                    [head_ids.cast(rare_ids.type), rare_ids]
                ).take(indices)
                ids = as_lists(
                    by_word.flatten(),
                    sum_runs(list_lengths(by_word), list_lengths(batch["numbers"])),
                )
                audit_values = {
                    name: compute(ids) for name, compute in audit_columns.items()
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **audit_values}
                )

    input_df = indexed.select("key.doc_id", "numbers", "rare_ids")
    schema_fields = [
        "doc_id long",
        "ids array<int>",
        *(f"{name} string" for name in audit_columns),
    ]
    return input_df.mapInArrow(expand, ", ".join(schema_fields))
