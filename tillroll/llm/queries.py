"""Corpus jobs that run with production settings on the Parquet tables in a data directory.

- ``documents``: doc_id, text, lang, source
- ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
- ``embeddings``: vec_id, embedding, label

Jobs that train a model hold out one fold for evaluation, assigned by the CRC-32 of doc_id.
Documents with a null id belong to no fold: they are excluded from training, and their
``held_out`` is null.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    jaccard,
    language_id,
    language_model,
    licenses,
    mixing,
    neighbours,
    quality,
    semantic_dedup,
    toxicity,
)
from tillroll.session import configure
from tillroll.sources.tables import table_path

THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"

# (number of folds, held-out fold) for each model.
_QUALITY_FOLD = (3, 1)
_TOXICITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (3, 1)
_MODEL_FOLD = (10, 0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and how restrictive they are."""
    return licenses.scan(read(spark, data_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.components(read(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, scored by distance."""
    vectors = read(spark, data_dir, "embeddings")
    results = neighbours.search(
        neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )
    return results.withColumnRenamed("distance", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus language model and a unigram baseline."""
    docs = read(spark, data_dir, "documents")
    model = language_model.train(docs.filter(~_is_held_out(*_MODEL_FOLD)))
    return language_model.score(docs, model).select(
        "doc_id",
        _is_held_out(*_MODEL_FOLD),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = train_toxicity_model(spark, data_dir).score()
    return _predict_labels(read(spark, data_dir, "documents"), score, _TOXICITY_FOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    plan_df = mixing.plan(read(spark, data_dir, "documents"), **build_mix_config())
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "row.doc_id", "size", "source_size", "target", sampled_size, "row.source"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return compute_encoding_digests(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and its word spans in each language."""
    docs = read(spark, data_dir, "documents")
    tagger = language_id.train(
        docs, docs.filter(~_is_held_out(*_LANGUAGE_FOLD)).select("doc_id", "lang")
    )
    tagged_df = docs.select(
        "doc_id", _is_held_out(*_LANGUAGE_FOLD), tagger.identify().alias("found")
    )
    return tagged_df.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep per cluster."""
    return semantic_dedup.near_duplicates(read(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose."""
    score = train_quality_model(spark, data_dir).score()
    return _predict_labels(read(spark, data_dir, "documents"), score, _QUALITY_FOLD)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, table))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(*_QUALITY_FOLD))
    return quality.train(
        read(spark, data_dir, "documents"), labels.select("doc_id", "quality")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(*_TOXICITY_FOLD))
    return toxicity.train(
        read(spark, data_dir, "documents"), labels.select("doc_id", "toxic")
    )


def build_mix_config() -> dict:
    """Return the mix settings: cyclic source weights of 3, 1, 2, a 150% word budget and at most two epochs."""
    return {
        "weights": (3, 1, 2),
        "size": mixing.word_count(),
        "quality": mixing.letter_share(),
        "volume": 1.5,
        "max_epochs": 2,
    }


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def compute_encoding_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode ``docs``, returning SHA-256 digests for auditing a tokenised corpus."""
    return bpe.encode(docs, tokenizer_path(tokenizer_dir), audit=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold).alias(
        "held_out"
    )


def _predict_labels(
    docs: DataFrame, score: Column, fold_spec: tuple[int, int]
) -> DataFrame:
    scored_df = docs.select("doc_id", _is_held_out(*fold_spec), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
