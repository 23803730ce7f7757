"""Tests for the quality classifier: features, training sample limits and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import pairwise_auc
from tests.llm.corpus import (
    to_ragged_texts,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    make_df,
    extract_words,
)
from wardlight.llm.classifier import (
    SubwordClassifier,
    TrainingConfig,
    _HashedFeatures,
    _sample_training_examples,
)
from wardlight.llm.jobs import quality_scores, read_training_labels
from wardlight.sources.tables import read_table

SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 14, steps=2000)


def make_synthetic_text(seed: int) -> str:
    """Return clean text for even seeds and spam for odd seeds (symbol-heavy or one repeated word)."""
    text = make_random_text(seed, 60)
    return (
        text,
        text.replace(" ", "$$$ "),
        text,
        f"{make_random_text(seed, 1)} " * 60,
    )[seed % 4]


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((i, make_synthetic_text(i)) for i in range(100, 180)),
            *make_edge_case_rows(),
        ],
    )
    valid_labels = [(i, 1 - i % 2) for i in range(100, 180)]
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (21, 0),
        (21, 1),
        (None, 1),
        (4, None),
        (5, 7),
        (999, 0),
    ]
    return SubwordClassifier.fit(
        docs_df,
        make_labels_df(spark, valid_labels + edge_case_labels),
        SMALL_TRAINING_CONFIG,
    )


def test_features_include_words_char_ngrams_and_bigrams():
    features = _HashedFeatures(to_ragged_texts(["a", "éèe", "a a a", None]), 1 << 20)
    assert [len(buckets) for buckets, _ in features.bags()] == [3, 8, 4, 0]
    weights = np.random.default_rng(0).normal(size=1 << 20)
    expected_means = [
        weights[buckets] @ (counts / counts.sum())
        for buckets, counts in features.bags()
    ]
    assert features.means(weights) == pytest.approx(expected_means, abs=1e-6)


def test_classifies_unseen_texts_correctly(spark, model):
    scored_df = model.score(
        make_documents_df(spark, [(i, make_synthetic_text(i)) for i in range(200, 260)])
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0) for row in scored_df.collect()
    )


def test_edge_case_scores_are_valid_and_unchanged_after_save_and_load(
    spark, model, folder
):
    model.save(folder)
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scored_df = model.score(docs_df).withColumn("before", F.col("score"))
    rows = SubwordClassifier.load(folder).score(scored_df.repartition(2)).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score == row.before <= 1 for row in rows)
    assert {row.score for row in rows if not extract_words(row.text)} == {0.5}


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = SubwordClassifier.fit(
        make_documents_df(spark, []), make_labels_df(spark, []), SMALL_TRAINING_CONFIG
    )
    assert (
        untrained_model.score(make_documents_df(spark, [(1, "word")])).first().score
        == 0.5
    )
    assert untrained_model.score(make_documents_df(spark, [])).collect() == []


def test_training_sample_respects_row_and_byte_limits_without_truncation(spark):
    docs_df = make_documents_df(
        spark, [(0, "x" * 9000), *((i, "y" * 400) for i in range(1, 50))]
    )
    labels_df = make_labels_df(spark, [(i, 1) for i in range(50)])
    assert (
        len(
            _sample_training_examples(
                docs_df, labels_df, TrainingConfig(max_examples=7)
            )
        )
        == 7
    )
    assert (
        _sample_training_examples(docs_df, labels_df, TrainingConfig(max_bytes=5000))[
            "text"
        ].to_pylist()
        == ["y" * 400] * 10
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    scores = quality_scores(spark, medium_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(
        read_table(spark, medium_dir, "labels").toPandas()
    )
    assert set(holdout.doc_id).isdisjoint(
        read_training_labels(spark, medium_dir).toPandas().doc_id
    )
    assert (holdout.predicted == holdout.quality).mean() >= 0.97
    assert (
        pairwise_auc(holdout.score.to_numpy(), (holdout.quality == 1).to_numpy())
        >= 0.98
    )
