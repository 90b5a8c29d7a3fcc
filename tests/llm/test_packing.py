"""Test token pieces against the tokenizers library, and bin packing against its bounds and the exact optimum."""

import math
import os
import random
import struct
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import documents, make_edge_case_rows


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in [*candidates, (*loads, first)]
    )


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_sequence_lengths(placements, capacity: int) -> list[int]:
    """Assert that sequences are contiguous and within capacity, and return their sorted lengths."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id] and offset + length <= capacity
        loads[sequence_id] += length
    return sorted(loads.values())


def count_sequences(packed, capacity: int) -> int:
    return len(
        validate_sequence_lengths(
            packed.select("sequence_id", "offset", "length").collect(), capacity
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 23), max_size=8), st.integers(23, 36))
def test_best_fit_matches_reference_and_lower_bound_is_valid(lengths, capacity):
    array = np.array(lengths, np.int64)
    loads = validate_sequence_lengths(
        zip(*best_fit_decreasing(array, capacity), lengths), capacity
    )
    assert loads == reference_best_fit(lengths, capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bin_count_lower_bound(array, capacity)
        <= optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 20), 100) == 10
    assert bin_count_lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_pieces_match_reference_for_sample_and_edge_case_rows(
    spark, mixed_rows, mixed_dir
):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    for doc_id, text in mixed_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, (a, b) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            expected.append(
                (doc_id, piece, a, b - a, crc32(struct.pack(f"<{b - a}I", *ids[a:b])))
            )
    packed = queries.packed_pieces(spark, mixed_dir)
    assert row_multiset(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert count_sequences(packed, 1024) == len(
        reference_best_fit([piece[3] for piece in expected], 1024)
    )


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    pieces = make_df(
        spark,
        [(n, rng.randint(20, 80)) for n in range(3000)],
        "item bigint, length int",
    )
    baseline, with_exchanges = (
        pack(pieces, 100, partition_size=100, exchanges=n) for n in (0, 3)
    )
    assert row_multiset(with_exchanges, "item", "length") == row_multiset(pieces)
    assert count_sequences(with_exchanges, 100) < count_sequences(baseline, 100)
    assert with_exchanges.filter("gap > 0").count() < baseline.filter("gap > 0").count()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_df(spark, [(5,), (length,)], "length int"), 10)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    packed = pack(queries.checked_pieces(documents(spark, make_edge_case_rows())), 1024)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )


def test_empty_table(spark, no_documents):
    assert queries.packed_pieces(spark, no_documents).collect() == []
