import hashlib
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_fold,
    insulting,
    junk,
    prose,
    table,
    write_corpus_tables,
)
from tests.llm.test_bpe import TOKENIZER
from tillroll.llm import quality, queries

PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.license_scan: "doc_id bigint, licenses array<string>, terms string",
    queries.near_duplicate_texts: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.quality_scores: PREDICTION_SCHEMA,
}


@pytest.fixture(scope="module")
def nothing_dir(tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus and return its directory and texts.

    IDs below 200 are clean, followed by low-quality, toxic, near-duplicate and exact-duplicate texts.
    """
    clean_texts = [prose(i, 120) for i in range(200)]
    duplicates = [
        *(apply_random_edits(clean_texts[i], i) for i in range(20)),
        *clean_texts[:20],
    ]
    texts = [
        *clean_texts,
        *map(junk, range(200, 260)),
        *map(insulting, range(260, 320)),
        *duplicates,
    ]
    documents = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    labels = [(i, int(not 200 <= i < 260), int(i >= 260)) for i in range(320)]
    return (
        write_corpus_tables(
            tmp_path_factory.mktemp("planted"), documents=documents, labels=labels
        ),
        texts,
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, nothing_dir, query):
    result_df = query(spark, nothing_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).startswith(EXPECTED_SCHEMAS[query])
        and not result_df.collect()
    )


@pytest.mark.parametrize(
    "query, truth, agreement, folds, held",
    [
        (queries.quality_scores, "labels", "predicted = quality", 3, 1),
        (queries.toxicity_scores, "labels", "predicted = toxic", 5, 0),
        (queries.document_languages, "documents", "lang_pred = lang", 3, 1),
    ],
)
def test_accuracy_on_held_out_fold(
    spark, sample_dir, query, truth, agreement, folds, held
):
    joined_df = query(spark, sample_dir).join(
        queries.read(spark, sample_dir, truth), "doc_id", "left"
    )
    rows = joined_df.select(
        "doc_id", "held_out", F.expr(agreement).alias("right")
    ).collect()
    assert len(rows) == queries.read(spark, sample_dir, "documents").count()
    assert all(row.held_out == (assign_fold(row.doc_id, folds) == held) for row in rows)
    assert (
        np.mean([row.right for row in rows if row.held_out and row.right is not None])
        > 0.96
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        (i, insulting(i), "en" if assign_fold(i, 3) == 1 else None) for i in range(60)
    ]
    labels = [
        (
            i,
            0 if assign_fold(i, 3) == 1 else None,
            1 if assign_fold(i, 5) == 0 else None,
        )
        for i in range(60)
    ]
    data_dir = write_corpus_tables(tmp_path, documents=documents, labels=labels)
    assert {row.score for row in queries.quality_scores(spark, data_dir).collect()} == {
        0.5
    }
    assert {
        row.score for row in queries.toxicity_scores(spark, data_dir).collect()
    } == {0.0}
    assert {
        row.lang_pred for row in queries.document_languages(spark, data_dir).collect()
    } == {"und"}


def test_pipeline_mixes_and_tokenizes_only_clean_documents(spark, planted):
    data_dir, texts = planted
    rows = corpus_pipeline.run(spark, data_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert (
        max(doc_counts) < 200
        and max(doc_counts.values()) == 2
        and len(rows) == pytest.approx(300, abs=2)
    )
    # Two of the three sources have targets above one epoch, so all their clean documents are sampled.
    assert {i for i in range(200) if i % 3 != 1} <= set(doc_counts)
    for row in rows:
        ids = TOKENIZER.encode(texts[row.doc_id], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )


def test_pipeline_returns_token_ids_for_sampled_documents(spark, planted):
    data_dir, texts = planted
    rows = corpus_pipeline.token_ids(spark, data_dir).collect()
    assert (
        len(rows) == pytest.approx(300, abs=2) and max(row.doc_id for row in rows) < 200
    )
    assert all(
        row.ids == TOKENIZER.encode(texts[row.doc_id], add_special_tokens=False).ids
        for row in rows
    )


def test_pipeline_runs_on_empty_tables(spark, nothing_dir):
    assert corpus_pipeline.run(spark, nothing_dir).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, planted, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (9, prose(2, 100_000)),
        (9, prose(2, 100_000)),
    ]
    docs_df = table(spark, "documents", rows)
    result_df = stage(spark, docs_df, planted[0])
    doc_counts = Counter(row.doc_id for row in result_df.collect())
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert doc_counts[None] >= 1 and doc_counts[9] == {
        "near_duplicates": 1,
        "mixing": 3,
    }.get(name, 2)
    assert name == "quality" or doc_counts[0] == doc_counts[1] == (name != "mixing")


def test_pickled_task_runs_without_package_installed(tmp_path):
    model = quality.fit(pa.array(["good", "bad"]), np.array([1, 0]), steps=100)
    task = cloudpickle.dumps(lambda: model.probabilities(pa.array(["good"]))[0] > 0.5)
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)())"
    process = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=task,
        capture_output=True,
        cwd=tmp_path,
    )
    assert process.stdout.strip() == b"True", process.stderr
