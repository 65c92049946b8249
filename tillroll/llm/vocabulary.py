"""Select and look up the most frequent words in a vocabulary table.

A few words make up most of any text, so a shuffle join on words would be both large and skewed.
Operators therefore split the join: a size-limited set of top words is broadcast to the tasks that
hold the text, and only the remaining words are shuffled.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES_PER_ENTRY = 16
_MAX_WORD_LENGTH = 1024


def select_top_words(table: DataFrame, max_bytes: int) -> DataFrame:
    """Return the top rows by ``count`` that fit in ``max_bytes``, each costing its ``word`` plus 16 bytes.

    Words with equal counts are included or excluded together, which avoids sorting the words.
    """
    word_bytes = F.octet_length("word")
    eligible = table.filter(word_bytes <= _MAX_WORD_LENGTH)
    bytes_by_count = eligible.groupBy("count").agg(F.sum(word_bytes + _BYTES_PER_ENTRY))
    top_groups = bytes_by_count.orderBy(F.desc("count")).take(
        max_bytes // _BYTES_PER_ENTRY
    )
    num_selected = sum(
        total <= max_bytes for total in accumulate(group[1] for group in top_groups)
    )
    return (
        eligible.filter(F.col("count") >= top_groups[num_selected - 1][0])
        if num_selected
        else table.limit(0)
    )


def lookup_word_indices(top_words: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return each distinct word's index in ``top_words``, or -1 if it is missing.

    The hash table is built on ``distinct_words`` because it is the smaller side.
    """
    indices = np.full(len(distinct_words) + 1, -1, np.int32)
    indices[pc.index_in(top_words, distinct_words).fill_null(-1).to_numpy()] = (
        np.arange(len(top_words))
    )
    return indices[:-1]
