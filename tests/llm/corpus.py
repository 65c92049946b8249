"""Small test corpora. All texts, insults and labels are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
}
SYLLABLES = {
    "en": "th ing er and sh wh ed ly ou ea".split(),
    "de": "sch ung ein ü ach keit pf ie ver ß".split(),
    "fr": "eau é oi que ment ç aux ai è ré".split(),
}
INSULTS = ["nitwit", "dolt", "buffoon", "lout"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 34 !?",
    "ÄB\u00a0c\x1cd\x85e \U0001f600 İ ΑΣ e\u0301 \x00",
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = "key row size score count word words ids node group rank copies turn quality length cell".split()


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int) -> str:
    words = prose(seed).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [word for word in words[:8] for _ in range(10)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def insulting(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), max(words // 30, 2)):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)
    return df.withColumns(
        {
            column: F.lit("mine")
            for column in CONFLICTING_COLUMN_NAMES
            if column not in df.columns
        }
    )


def write_corpus_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def reference_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest id in each row's connected component. ``edges`` are pairs of row indices."""
    labels = list(range(len(ids)))
    for a, b in edges:
        old, new = labels[a], labels[b]
        if old != new:
            labels = [new if label == old else label for label in labels]
    members = {
        label: [i for i, g in zip(ids, labels) if g == label and i is not None]
        for label in set(labels)
    }
    return [min(members[label], default=None) for label in labels]
