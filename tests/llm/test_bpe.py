"""Test BPE tokenization against the regex, tiktoken and tokenizers libraries."""

import base64
import os
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import bpe, queries
from playmart.llm.batches import TextBuffer
from playmart.llm.pretokens import PATTERN, find_piece_starts
from playmart.llm.vocabulary import Vocabulary
from tests.helpers import row_multiset
from tests.llm.corpora import documents, make_edge_case_rows

FRAGMENTS = [
    *" \n\t'stmdlrevA1.é٣  \x1c\x85😀𝒜中",
    "  ",
    "'ll",
    "'re",
    "the",
    "x" * 30,
    "=" * 40,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


def make_texts(texts) -> TextBuffer:
    return TextBuffer.of(pa.array(texts, pa.binary()))


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def by_ranks(folder):
    content = (folder / "byte_bpe_50k.tiktoken").read_text()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary.from_ranks(content), reference.encode_ordinary


@pytest.fixture(scope="module")
def by_merges(folder):
    content = (folder / "byte_bpe_50k.json").read_text()
    reference = Tokenizer.from_str(content)
    return (
        Vocabulary.from_json(content),
        lambda text: reference.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_pretoken_boundaries_match_regex(texts):
    data = "".join(texts).encode()
    actual = [
        data[a:b].decode()
        for a, b in pairwise([*find_piece_starts(make_texts(texts)), len(data)])
    ]
    assert actual == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=3, max_size=6).map("".join), st.integers(32, 45))
def test_merged_chunk_boundaries_match_unchunked_text(text, chunk_bytes):
    data, overlap = text.encode(), 32
    chunk_starts = range(0, max(len(data) - overlap, 1), chunk_bytes)
    chunks = [
        find_piece_starts(make_texts([data[start : start + chunk_bytes + overlap]]))
        for start in chunk_starts
    ]
    assert (
        bpe.merge_chunk_boundaries(chunks, chunk_bytes, overlap).tolist()
        == find_piece_starts(make_texts([data])).tolist()
    )


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizers(by_ranks, by_merges, texts):
    for vocabulary, reference_encode in (by_ranks, by_merges):
        ids, offsets = vocabulary.encode(
            make_texts(texts), find_piece_starts(make_texts(texts))
        )
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            reference_encode(text) for text in texts
        ]


def test_unicode_character_classes_match_tiktoken(by_ranks):
    vocabulary, reference_encode = by_ranks
    text = "".join(
        f"{c}'s 1{c}1  {c} "
        for c in map(chr, [*range(0x3400), *range(0xE000, 0x20000, 7)])
    )
    assert vocabulary.encode(make_texts([text]), find_piece_starts(make_texts([text])))[
        0
    ].tolist() == reference_encode(text)


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json((folder / "word_bpe_49k.json").read_text())


def test_small_chunks_produce_same_token_ids(spark, by_ranks):
    vocabulary, reference_encode = by_ranks
    rows = [
        *make_edge_case_rows(),
        (20, "a<|endoftext|>b" + " " * 300 + "it's 😀" * 40),
    ]
    encoded = bpe.encode(documents(spark, rows), vocabulary, chunk_bytes=97, overlap=32)
    assert Counter((row.doc_id, *row.ids) for row in encoded.collect()) == Counter(
        (doc_id, *reference_encode(text or "")) for doc_id, text in rows
    )


def test_round_trip_digests(spark, by_ranks, mixed_rows, mixed_dir):
    def build_expected_row(doc_id, text):
        ids = by_ranks[1](text)
        joined_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in mixed_rows
    )
    assert row_multiset(queries.token_round_trip(spark, mixed_dir)) == expected


def test_decode_returns_raw_bytes_and_skips_invalid_ids(spark, by_ranks):
    vocabulary, reference_encode = by_ranks
    rows = [
        (1, reference_encode("😀")[:1]),
        (2, None),
        (3, [*reference_encode("ok"), None, -5, 10**6]),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), vocabulary
    )
    assert row_multiset(decoded, "doc_id", "decoded") == {
        (1, "😀".encode()[:3]): 1,
        (2, b""): 1,
        (3, b"ok"): 1,
    }


def test_empty_table(spark, no_documents):
    assert queries.token_round_trip(spark, no_documents).collect() == []
