"""Prepare a text corpus for language model training: scan, score, deduplicate, mix and encode.

Documents are rows with ``doc_id`` and ``text``; embeddings are rows with ``vec_id`` and ``embedding``.
Operators select only the columns they need, so extra input columns never collide with internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
