"""Test substring deduplication against a brute-force index of all sliding byte windows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.suffix_dedup import cut_repeats, find_duplicate_spans
from playmart.llm.suffixes import group_suffixes_by_prefix
from tests.helpers import row_multiset
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows, width: int) -> list[tuple]:
    """Return the document ID, size in bytes, removed spans and retained bytes for each row."""
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1]):
        for i in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[i : i + width], rank)
    result = []
    for doc_id, rank, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if min_rank_by_window[text[i : i + width]] < rank:
                removal_mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, removed in zip(text, removal_mask) if not removed),
            )
        )
    return result


def collect_repeats(spans_df) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept)
        for r in spans_df.collect()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abababab", b"a"]), max_size=60),
    st.integers(1, 20),
)
def test_suffix_groups_match_sorted_duplicate_windows(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffixes, groups = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), starts, depth
    )
    counts = Counter(data[i : i + depth] for i in starts)
    duplicates = sorted(window for window, count in counts.items() if count > 1)
    assert len(set(suffixes)) == len(suffixes)
    assert [(data[i : i + depth], group) for i, group in zip(suffixes, groups)] == [
        (window, group)
        for group, window in enumerate(duplicates)
        for _ in range(counts[window])
    ]


def test_repeated_passages_match_brute_force(spark, mixed_rows, mixed_dir):
    expected = Counter(
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force_dedup(mixed_rows, 50)
    )
    assert row_multiset(queries.repeated_passages(spark, mixed_dir)) == expected


@pytest.mark.parametrize(
    "block_bytes, fan_out", [(1 << 20, 4096), (20_000, 4096), (6_000, 4)]
)
def test_skewed_input_matches_brute_force_across_block_sizes_and_fan_outs(
    spark, block_bytes, fan_out
):
    passage = generate_text(1, 30)
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {passage} {generate_text(-n, 9)} {passage[: n % 90]}",
        )
        for n in range(20, 170)
    ]
    rows += [(n, "ab" * (n - 170)) for n in range(190, 215)] + [
        (19, "z" * 55),
        (0, "zab" * 900),
        *make_edge_case_rows(),
    ]
    rows += [(30, passage)] * 60
    spans_df = find_duplicate_spans(
        documents(spark, rows), block_bytes=block_bytes, fan_out=fan_out
    )
    assert collect_repeats(spans_df) == Counter(brute_force_dedup(rows, 50))


@pytest.mark.parametrize("threshold", [1, 7, 16])
def test_custom_thresholds_match_brute_force(spark, threshold):
    rng = random.Random(threshold)
    rows = [
        (rng.randrange(40), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(60)
    ]
    assert collect_repeats(
        find_duplicate_spans(documents(spark, rows), threshold)
    ) == Counter(brute_force_dedup(rows, threshold))


def test_span_removal_preserves_columns_and_utf8_boundaries(spark):
    # In UTF-8, "é" and "è" share their first byte; "é" and "©" share their last byte.
    rows = [
        (1, "éshared passageé"),
        (2, "a©shared passageèb"),
        (3, None),
        (4, "shared passage"),
    ]
    deduped_df = cut_repeats(documents(spark, rows), threshold=10)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert row_multiset(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in [rows[0], (2, "ab"), (3, None), (4, "")]
    )


def test_plan_has_single_scan_and_no_hash_partitioning(spark, mixed_dir):
    result_df = queries.repeated_passages(spark, mixed_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and "hashpartitioning" not in final_plan


def test_empty_table(spark, no_documents):
    assert queries.repeated_passages(spark, no_documents).collect() == []
