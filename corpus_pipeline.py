"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last return rows of ``docs``. ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables, which are used to train the two classifiers.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, jaccard, mixing, queries
from tillroll.scratch import materialize_and_clean_up
from tillroll.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts. Null text is scored as an empty string."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score() >= queries.THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the toxicity classifier flags. Rows without words are kept."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score() < queries.THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are not grouped."""
    return jaccard.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target size. Drop rows without words."""
    return mixing.mix(docs, **queries.build_mix_config())


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count and digests of its token ids and decoded text, keeping duplicates."""
    return queries.compute_encoding_digests(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared scratch directory."""
    return _apply_stages(spark, sf_dir, STAGES)


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the same mix as ``run``, but as (doc_id, ``ids``) training rows instead of digests."""
    return bpe.encode(
        _apply_stages(spark, sf_dir, STAGES[:-1]), queries.tokenizer_path()
    )


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--ids", action="store_true", help="write the token ids and not their digests"
    )
    args = parser.parse_args()
    job = token_ids if args.ids else run
    job(build_session("tillroll corpus pipeline"), args.data).write.parquet(args.output)
