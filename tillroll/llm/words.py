"""Vectorised word tokenization and character n-gram hashing, using flat arrays within a task.

Words are delimited by spaces and the ASCII control characters from tab to carriage return.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target bytes of text that a task processes at a time. Longer texts are never split.
_CHUNK_BYTES = 2**21
# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. Word i is ``distinct[index[i]]``."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return run_ids(self.per_text)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        return sum_runs(values[self.index], self.per_text)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of sanitised texts in an Arrow UDF that returns ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitise_text(text))


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` that hold about ``chunk_bytes`` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of rows whose ``sizes`` sum to about ``target_size``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def split(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    index = encoded.indices.to_numpy()
    token_mask = is_word[index]
    counts = sum_runs(token_mask, list_lengths(tokens))
    return TokenizedTexts(
        encoded.dictionary.filter(is_word),
        (np.cumsum(is_word) - 1)[index[token_mask]],
        counts,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def hash_subwords(
    words: pa.Array, ngram_sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hash buckets for each word and its character n-grams.

    Words are padded with spaces first, so prefixes and suffixes get their own n-grams.
    """
    padded = (
        " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
        if len(words)
        else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    char_word_ids = run_ids(pc.utf8_length(words).to_numpy() + 2)
    word_ids = [np.arange(len(words), dtype=np.int32)]
    buckets = [hash_to_bucket(hash_words(words), bits)]
    rolling_hashes = np.ones(len(code_points) + 1, np.uint64)
    for size in range(1, max(ngram_sizes) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * _GOLDEN_RATIO_64 + code_points[size - 1 :]
        )
        if size in ngram_sizes:
            within_word = (
                char_word_ids[: len(rolling_hashes)] == char_word_ids[size - 1 :]
            )
            word_ids.append(char_word_ids[size - 1 :][within_word])
            buckets.append(hash_to_bucket(rolling_hashes[within_word], bits))
    return np.concatenate(word_ids), np.concatenate(buckets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    return (hashes ^ (hashes >> np.uint64(31))) * _GOLDEN_RATIO_64


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (mix_hashes(hashes) >> np.uint64(64 - bits)).astype(np.int32)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of lengths ``counts``, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths ``counts``."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths ``counts``."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each run of ``values`` using a 64-bit accumulator."""
    sums = np.zeros((len(counts), *values.shape[1:]), np.result_type(values, np.int64))
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, run_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)
