"""Tests for the quality classifier's held-out accuracy and its invariance to irrelevant input changes."""

import zlib

import numpy as np
import pytest

from spate.llm import queries, recipe
from spate.llm.quality_classifier import Ftrl, filter_by_score, score, train
from spate.llm.training import sample_labelled_docs
from tests.llm import corpus
from tests.support.compare import assert_rows


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_predictions_match_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        (doc_id, quality)
        for doc_id, quality in corpus.read_input_rows(medium_dir, "labels")
        if held_out(doc_id)
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[doc_id].predicted == label
                    for doc_id, quality in labels
                    if quality == label
                ]
            )
            >= 0.95
        )


def test_training_ignores_held_out_labels_metadata_columns_and_partitioning(
    spark, small_dir
):
    docs = corpus.read_input_rows(small_dir, "documents")
    labels = corpus.read_input_rows(small_dir, "labels")
    flipped_labels = [
        (doc_id, 1 - quality if held_out(doc_id) else quality)
        for doc_id, quality in labels
    ] + [(None, 1), (9000, None)]
    perturbed_docs = [
        (doc_id, text, None, "other", 0) for doc_id, text, *_ in docs[::-1] + docs[:9]
    ]
    weights = recipe.train_quality_model(
        corpus.create_corpus_df(spark, docs),
        corpus.create_corpus_df(spark, labels, "labels"),
    )
    retrained_weights = recipe.train_quality_model(
        corpus.create_corpus_df(spark, perturbed_docs).repartition(3),
        corpus.create_corpus_df(spark, flipped_labels, "labels"),
    )
    assert 0 < np.count_nonzero(weights) < 0.05 * len(weights)
    assert retrained_weights == pytest.approx(weights, abs=1e-9)


def test_scores_edge_cases_and_leaves_accepted_rows_unchanged(spark):
    texts = [
        (
            corpus.generate_text(seed, 80).upper()
            if seed % 2
            else corpus.generate_text(seed, 80)
        )
        for seed in range(60)
    ]
    docs_df = corpus.create_corpus_df(
        spark, corpus.documents(texts) + corpus.edge_case_documents()
    )
    weights = train(
        docs_df,
        corpus.create_corpus_df(
            spark,
            [(doc_id, 1 - doc_id % 2) for doc_id in (*range(40), 9000, 9006)],
            "labels",
        ),
    )
    scores = score(docs_df, weights).collect()
    assert len(scores) == docs_df.count() and all(0 < row.score < 1 for row in scores)
    assert_rows(
        filter_by_score(docs_df, weights).filter("doc_id < 60"),
        docs_df.filter("doc_id < 60 AND doc_id % 2 = 0"),
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = corpus.create_corpus_df(spark, corpus.edge_case_documents())
    assert {
        row.score
        for row in score(
            docs_df, train(docs_df, corpus.create_corpus_df(spark, [], "labels"))
        ).collect()
    } == {0.5}


def test_single_ftrl_update_matches_manual_calculation():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    z = np.zeros(2)
    n = np.zeros(2)
    optimizer.learn(z, n, np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert optimizer.weights(z, n) == pytest.approx([(0.5 - 0.1) / (1 + 0.5 + 0.5), 0])


def test_training_sample_respects_max_rows(spark):
    docs_df = corpus.create_corpus_df(spark, corpus.documents(["a"] * 500))
    labels_df = corpus.create_corpus_df(
        spark, [(doc_id, 1) for doc_id in range(5000)], "labels"
    )
    assert (
        sample_labelled_docs(docs_df, labels_df, "quality", max_rows=25).count() == 25
    )
