"""Test the quality classifier's held-out accuracy and training data selection."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.corpus import sample_labelled_docs
from playmart.llm.quality_classifier import (
    FtrlParams,
    NgramHasher,
    QualityModel,
    score_quality,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import (
    write_corpus_dir,
    documents,
    make_edge_case_rows,
    read_table_rows,
)


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def scores(spark, sample_dir) -> dict:
    return {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }


def test_held_out_accuracy(scores, sample_dir):
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.7)
        for doc_id, row in scores.items()
    )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, scores[doc_id].predicted)
        for doc_id, label in labels
        if is_held_out(doc_id)
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def test_held_out_labels_do_not_leak_into_scores(spark, scores, sample_dir, tmp_path):
    labels = [
        (doc_id, label ^ is_held_out(doc_id))
        for doc_id, label in read_table_rows(sample_dir, "labels", "doc_id", "quality")
    ]
    data_dir = write_corpus_dir(
        tmp_path,
        read_table_rows(sample_dir, "documents", "doc_id", "text")[::-1],
        labels,
    )
    retrained_scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}
    )


def test_unregularised_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0, l2=0)
    z, n, weights, squared_gradient_sum = np.zeros((4, 6))
    for _ in range(200):
        x, label = rng.normal(size=6), rng.integers(2)
        ftrl.update(z, n, np.arange(6), x, label)
        gradient = (1 / (1 + np.exp(-weights @ x)) - label) * x
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert ftrl.weights(z, n) == pytest.approx(weights)


def test_rows_are_scored_independently(spark):
    model = QualityModel(
        NgramHasher(order=3, bits=10), np.random.default_rng(0).normal(size=1024)
    )

    def score_text(text: str | None) -> float:
        x = model.hashing.features([(text or "").encode()])
        assert (x.values**2).sum() == pytest.approx(2 if (text or "").strip() else 1)
        return round(1 / (1 + np.exp(-model.weights[x.columns] @ x.values)), 9)

    scored = score_quality(
        documents(spark, make_edge_case_rows()).coalesce(1), model
    ).collect()
    assert Counter((doc_id, round(score, 9)) for doc_id, score in scored) == Counter(
        (doc_id, score_text(text)) for doc_id, text in make_edge_case_rows()
    )


def test_sample_respects_limit_and_handles_null_and_conflicting_labels(spark):
    docs = documents(
        spark, [(1, None), (2, "b"), (2, "a"), (3, "c"), (None, "d"), (4, "e")]
    )
    label_rows = [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 1),
    ]
    labels = make_df(spark, label_rows, "doc_id bigint, quality int")
    assert set(row_multiset(sample_labelled_docs(docs, labels, 9))) == {
        (1, 0, ""),
        (2, 1, "a"),
        (4, 0, "e"),
    }
    assert sample_labelled_docs(docs, labels, 2).count() == 2


def test_scores_default_to_one_half_without_labels(
    spark, mixed_rows, mixed_dir, no_documents
):
    assert row_multiset(queries.quality_scores(spark, mixed_dir), "score") == {
        (0.5,): len(mixed_rows)
    }
    assert queries.quality_scores(spark, no_documents).collect() == []
