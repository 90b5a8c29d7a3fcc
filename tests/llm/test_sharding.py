"""Test that shuffling into shards preserves all rows and is balanced, uniform and deterministic."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

from playmart.llm import queries
from playmart.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import row_multiset
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_edge_case_rows

ROWS = [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(1000)]


def assert_balanced_and_contiguous(sharded, n_shards: int) -> None:
    slot_counts = row_multiset(sharded, "shard", "slot")
    sizes = [sum(shard == n for shard, _ in slot_counts) for n in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert slot_counts == Counter(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


def test_assigns_one_slot_per_row(spark, mixed_rows, mixed_dir):
    sharded = queries.shuffled_shards(spark, mixed_dir)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in mixed_rows]
    assert row_multiset(sharded.drop("shard", "slot")) == Counter(
        (doc_id, len(data) + 1, crc32(data), "rows", None) for doc_id, data in texts
    )
    assert_balanced_and_contiguous(sharded, 16)


def test_more_shards_and_buckets_than_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    with patch("playmart.llm.sharding._BUCKETS_PER_SECTION", 16):
        sharded = shuffle_into_shards(
            docs.withColumn("slot", docs.doc_id), 40, bucket_bytes=1000
        )
    assert sharded.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
        "bucket",
    ]
    assert row_multiset(sharded, *docs.columns) == row_multiset(docs)
    assert_balanced_and_contiguous(sharded, 40)


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs = documents(spark, ROWS + [(None, None)] * 500)
    sharded = shuffle_into_shards(docs, 7, bucket_bytes=10_000)
    assert row_multiset(sharded, *docs.columns) == row_multiset(docs)
    assert max(row_multiset(sharded, "bucket").values()) < 120
    assert_balanced_and_contiguous(sharded, 7)


def test_shuffle_depends_on_seed_not_input_order(spark):
    def get_shuffled_ids(docs, seed):
        sharded = shuffle_into_shards(docs, 7, seed=seed, bucket_bytes=10_000)
        return [
            doc_id
            for _, _, doc_id in sorted(row_multiset(sharded, "shard", "slot", "doc_id"))
        ]

    baseline_ids = get_shuffled_ids(documents(spark, ROWS), 1)
    other_seed_ids = get_shuffled_ids(documents(spark, ROWS), -2)
    assert baseline_ids == get_shuffled_ids(
        documents(spark, ROWS[::-1]).repartition(5), 1
    )
    positions = [range(1000), np.argsort(baseline_ids), np.argsort(other_seed_ids)]
    assert np.abs(np.corrcoef(positions) - np.eye(3)).max() < 0.12


def test_shards_non_document_rows_by_custom_key(spark):
    sequences = spark.range(300).selectExpr(
        "id AS sequence_id", "binary(string(id % 3)) AS ids"
    )
    sharded = shuffle_into_shards(sequences, 7, key=["sequence_id"], bucket_bytes=5000)
    assert row_multiset(sharded, *sequences.columns) == row_multiset(sequences)
    assert_balanced_and_contiguous(sharded, 7)


def test_bucket_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(fisher_yates(4, 0, bucket)) for bucket in range(12_000)
    )
    assert len(permutation_counts) == 24
    # A chi-square statistic with 23 degrees of freedom exceeds 50 with probability about 0.001.
    assert sum((count - 500) ** 2 / 500 for count in permutation_counts.values()) < 50


def test_files_read_in_bucket_order_preserve_slot_order(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 4, bucket_bytes=5000)
    files = Path(tmp_path, "shards", "shard=2").glob("bucket=*/*.parquet")
    sorted_files = sorted(
        files, key=lambda file: int(file.parent.name.removeprefix("bucket="))
    )
    assert [
        slot
        for file in sorted_files
        for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(250))


def test_empty_table(spark, no_documents):
    assert queries.shuffled_shards(spark, no_documents).collect() == []
