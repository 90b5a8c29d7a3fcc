"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playmart.llm import queries
from playmart.llm.simhash import (
    find_near_duplicate_edges,
    find_pairs_within_radius,
    drop_near_duplicates,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    write_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def all_close(values, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def random_walk(seed: int, steps: int, bits) -> list[int]:
    """Generate distinct signed fingerprints, each by flipping 1-4 of the given bits in an earlier one."""
    rng = random.Random(seed)
    values = [random.Random(seed).getrandbits(64)]
    for _ in range(steps):
        values.append(
            rng.choice(values)
            ^ sum(1 << b for b in rng.sample(bits, rng.randint(1, 4)))
        )
    return sorted({value - (value >> 63 << 64) for value in values})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 8])
def test_pairs_within_hamming_radius_match_brute_force(radius):
    values = random_walk(radius, 300, range(64))
    starts = np.where(np.arange(len(values)) < 70, 0, 70)
    pairs = [
        pair
        for batch in find_pairs_within_radius(np.array(values), starts, 0, radius)
        for pair in zip(*batch)
    ]
    expected = all_close(values[:70], radius) + all_close(values[70:], radius)
    assert sorted((values[b], values[a]) for a, b in pairs) == expected


@pytest.mark.parametrize("bucket_size", [8192, 150])
def test_skewed_buckets_and_small_arrow_batches_preserve_components(spark, bucket_size):
    values = random_walk(1, 500, range(50, 64)) + random_walk(2, 300, range(64))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        edges = find_near_duplicate_edges(
            make_df(spark, zip(values), "fingerprint bigint"), 2, bucket_size
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert find_connected_components(values, edges) == find_connected_components(
        values, all_close(values, 2)
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    values = random_walk(3, 600, range(0, 64, 9))
    edges = find_near_duplicate_edges(
        make_df(spark, zip(values), "fingerprint bigint"), 1, bucket_size=8
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, all_close(values, 1)
    )


def test_simhash_groups_match_brute_force(spark, mixed_rows, tmp_path, no_broadcasts):
    rows = mixed_rows + [
        (1000 + n, f"{generate_text(0, 900)} {generate_text(n, n % 25)}")
        for n in range(60)
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(fingerprints, all_close(set(fingerprints), 2))
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = Counter(
        (row[0], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    )
    assert (
        row_multiset(queries.simhash_groups(spark, write_corpus_dir(tmp_path, rows)))
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows()
    duplicates = [
        (2, ""),
        rows[2],
        (None, None),
        (2**62, generate_text(9, 60)),
        (None, generate_text(10, 80)),
    ]
    expected = Counter(
        (*row, *CONFLICTING_COLUMNS) for row in set(rows) - set(duplicates)
    )
    assert row_multiset(drop_near_duplicates(documents(spark, rows))) == expected


def test_empty_table(spark, no_documents):
    assert queries.simhash_groups(spark, no_documents).collect() == []
