"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each shard
trains from the same broadcast state, and Spark averages the deltas after every epoch. The L1 term
leaves most weights at exactly zero. Scoring is one sparse dot product per text.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from playmart.llm.batches import (
    BATCH_BYTES,
    TextBuffer,
    run_start_mask,
    map_batches,
    splitmix64,
    slice_by_size,
)
from playmart.llm.corpus import select_id_and_text, sample_labelled_docs
from playmart.operators.sizing import repartition_small_input
from playmart.session import add_library_to_worker_path
from playmart.warehouse import Snapshots

_FEATURE_BATCH_BYTES = BATCH_BYTES // 4

# Byte classes for word-shape features: uppercase, digit, punctuation, or 0 for anything else.
_BYTE_SHAPES = np.zeros(256, np.uint64)
for _shape, _members in enumerate(
    (string.ascii_uppercase, string.digits, string.punctuation), 1
):
    _BYTE_SHAPES[list(_members.encode())] = _shape


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes word n-grams of up to `order` words into ``2 ** bits`` feature columns.

    Every n-gram is counted once by its text and once by its word shapes: the class of each word's
    first and last character, and whether it repeats the previous word. Shapes generalise to words
    not seen in training. Column 0 is the intercept.
    """

    order: int = 2
    bits: int = 18

    def features(self, texts: list[bytes]) -> SparseRows:
        """Return the square roots of each text's relative n-gram frequencies, which have unit L2 norm."""
        words = [text.split() for text in texts]
        row_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint64),
            [len(text_words) for text_words in words],
        )
        encoded = pa.array(words, pa.list_(pa.binary())).flatten().dictionary_encode()
        word_ids, (data, offsets) = encoded.indices.to_numpy(), TextBuffer.of(
            encoded.dictionary
        )
        word_hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        shapes = (
            8 * _BYTE_SHAPES[data[offsets[:-1]]]
            + 2 * _BYTE_SHAPES[data[offsets[1:] - 1]]
        )
        flat_indices = []
        for tokens in (
            word_hashes[word_ids],
            shapes[word_ids] + (run_start_mask(word_ids) | run_start_mask(row_ids)),
        ):
            hashes = np.ones(len(tokens), np.uint64)
            for n in range(self.order):
                hashes = splitmix64(hashes[: len(tokens[n:])] + tokens[n:])
                same_row = row_ids[n:] == row_ids[: len(hashes)]
                flat_indices.append(
                    (
                        row_ids[n:] << self.bits
                        | np.maximum(hashes >> (64 - self.bits), 1)
                    )[same_row]
                )
        intercepts = np.arange(len(texts), dtype=np.uint64) << self.bits
        flat_indices, counts = np.unique(
            np.concatenate([intercepts, *flat_indices]).view(np.int64),
            return_counts=True,
        )
        rows = flat_indices >> self.bits
        columns = flat_indices & (2**self.bits - 1)
        totals = np.maximum(np.bincount(rows, counts) - 1, 1)
        return SparseRows(
            rows, columns, np.where(columns == 0, 1, np.sqrt(counts / totals[rows]))
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: the learning rate ``alpha / (beta + sqrt(n))`` and regularisation."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        columns: np.ndarray,
        x: np.ndarray,
        label: int,
    ) -> None:
        """Update `z` and `n` in place from one training example."""
        n_old = n[columns]
        weights = self.weights(z[columns], n_old)
        gradient = (_sigmoid((weights * x).sum()) - label) * x
        n[columns] = n_new = n_old + gradient**2
        z[columns] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
        )


class QualityModel(NamedTuple):
    hashing: NgramHasher
    weights: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    examples_per_shard: int = 2_500,
    epochs: int = 4,
    hasher: NgramHasher = NgramHasher(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Fit on at most `max_examples` labelled documents (see :func:`sample_labelled_docs`).

    Text is the only model input. The data broadcast and collected is bounded by the number of
    features. With no examples, all weights are 0 and every score is 0.5.
    """
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    snapshots = Snapshots(spark)
    sample = snapshots.save(
        sample_labelled_docs(docs, labels, max_examples), examples="count(*)"
    )
    n_shards = math.ceil(snapshots.measures["examples"] / examples_per_shard)
    state = np.zeros((2, 2**hasher.bits))
    for epoch in range(epochs if n_shards else 0):
        shuffled = sample.withColumn("turn", xxhash64("doc_id", lit(epoch)))
        state += _train_epoch(shuffled, n_shards, state, hasher, ftrl)
    return QualityModel(hasher, ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text has quality 1.

    Null, empty or blank text is scored by the intercept alone. Rows are scored independently,
    regardless of id or duplicates. Empty input returns no rows, and other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        hasher, weights = model_bc.value
        x = hasher.features(batch["text"].cast(pa.binary()).to_pylist())
        return [
            batch["doc_id"],
            _sigmoid(np.bincount(x.rows, weights[x.columns] * x.values)),
        ]

    return map_batches(
        repartition_small_input(select_id_and_text(docs)),
        score_batch,
        "doc_id bigint, score double",
        _FEATURE_BATCH_BYTES,
    )


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    hasher: NgramHasher,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Train each shard on its examples, ordered by ``turn``, and return the mean state delta."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, (z, n) = shard.sort_by("turn"), state_bc.value.copy()
        texts = shard["text"].cast(pa.binary()).to_pylist()
        labels = shard["label"].to_pylist()
        for batch_slice in slice_by_size(
            np.array([len(text) + 1 for text in texts]), _FEATURE_BATCH_BYTES
        ):
            x = hasher.features(texts[batch_slice])
            bounds = pairwise([*np.flatnonzero(run_start_mask(x.rows)), len(x.rows)])
            for (start, end), label in zip(bounds, labels[batch_slice]):
                ftrl.update(z, n, x.columns[start:end], x.values[start:end], label)
        dz, dn = np.array([z, n]) - state_bc.value
        updated_idx = np.flatnonzero(dz)
        return pa.table(
            {"feature": updated_idx, "dz": dz[updated_idx], "dn": dn[updated_idx]}
        )

    shards = examples.withColumn("shard", pmod("turn", lit(n_shards)).cast("int"))
    shard_deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, dz double, dn double"
    )
    sums = shard_deltas.groupBy("feature").sum("dz", "dn").toArrow()
    state_bc.unpersist()
    mean_delta = np.zeros_like(state)
    mean_delta[:, sums["feature"].to_numpy()] = [
        column.to_numpy() / n_shards for column in sums.columns[1:]
    ]
    return mean_delta


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
