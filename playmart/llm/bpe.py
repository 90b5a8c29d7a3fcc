"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk starts at an
arbitrary byte, so its first piece boundaries may be wrong. Adjacent chunks agree from their first
shared boundary onwards, so their boundaries are merged at that point and the resulting pieces are
encoded. A text that fits in one chunk is encoded directly and skips the chunk shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, octet_length

from playmart.llm.batches import TextBuffer, map_batches, lengths_to_offsets
from playmart.llm.corpus import select_id_and_text
from playmart.llm.pretokens import CONTEXT_BYTES, find_piece_starts
from playmart.llm.vocabulary import Vocabulary
from playmart.operators.sizing import repartition_small_input

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_bytes: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching tiktoken without special tokens.

    The token ids do not depend on `chunk_bytes` or `overlap`. Null or empty text yields no tokens.
    Duplicate rows and null document ids are preserved, empty input returns no rows, and other columns
    are ignored.
    """
    if not 2 * CONTEXT_BYTES <= overlap <= chunk_bytes:
        raise ValueError(
            f"the overlap must be from {2 * CONTEXT_BYTES} bytes up to one chunk"
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_short_texts(batch: pa.RecordBatch) -> list:
        texts = TextBuffer.of(batch["text"])
        return [
            batch["doc_id"],
            _to_list_array(
                *broadcast_vocab.value.encode(texts, find_piece_starts(texts))
            ),
        ]

    def encode_long_texts(batch: pa.RecordBatch) -> list:
        texts = TextBuffer.of(batch["text"])
        starts = [
            offset
            + merge_chunk_boundaries(
                [chunk.values.to_numpy() for chunk in chunks], chunk_bytes, overlap
            )
            for offset, chunks in zip(texts.offsets, batch["starts"])
        ]
        return [
            batch["doc_id"],
            _to_list_array(
                *broadcast_vocab.value.encode(texts, np.concatenate(starts))
            ),
            batch["copies"],
        ]

    texts = select_id_and_text(docs)
    is_long = octet_length("text") > chunk_bytes + overlap
    encoded_short = map_batches(
        repartition_small_input(texts.filter(~is_long)),
        encode_short_texts,
        _ENCODED_SCHEMA,
    )
    pretokenised = _pretokenise_chunks(texts.filter(is_long), chunk_bytes, overlap)
    encoded_long = map_batches(
        pretokenised, encode_long_texts, f"{_ENCODED_SCHEMA}, copies bigint"
    )
    return encoded_short.union(
        encoded_long.selectExpr(
            "doc_id", "ids", "explode(sequence(1, copies)) AS copy"
        ).drop("copy")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded``, the concatenated raw bytes of the tokens.

    The bytes are valid UTF-8 only if the ids cover whole characters. Null lists, null token ids and
    out-of-vocabulary ids decode to empty bytes.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> list:
        token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        return [
            *batch.columns,
            broadcast_vocab.value.decode(
                ids, lengths_to_offsets(token_counts)
            ).to_arrow(),
        ]

    return map_batches(
        encoded.select("doc_id", "ids"),
        decode_batch,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def merge_chunk_boundaries(
    starts_by_chunk: Sequence[np.ndarray], chunk_bytes: int, overlap: int
) -> np.ndarray:
    """Merge chunk-relative piece start offsets into start offsets for the whole text.

    If adjacent chunks share no boundary, a single piece spans their overlap. They are then merged at
    the midpoint of the overlap, where both chunks agree.
    """
    absolute_starts = [
        starts.astype(np.int64) + chunk_index * chunk_bytes
        for chunk_index, starts in enumerate(starts_by_chunk)
    ]
    merge_points = [0]
    for chunk_index, (previous, current) in enumerate(pairwise(absolute_starts), 1):
        chunk_start = chunk_index * chunk_bytes
        midpoint = chunk_start + overlap // 2
        merge_points.append(
            np.intersect1d(
                previous[previous >= chunk_start], current[current < midpoint]
            ).min(initial=midpoint)
        )
    starts_with_bounds = zip(absolute_starts, pairwise([*merge_points, np.inf]))
    return np.concatenate(
        [
            starts[(low <= starts) & (starts < high)]
            for starts, (low, high) in starts_with_bounds
        ]
    )


def _pretokenise_chunks(texts: DataFrame, chunk_bytes: int, overlap: int) -> DataFrame:
    """Return each distinct row with its occurrence count (``copies``) and per-chunk piece ``starts``."""
    last_chunk_expr = f"int((length(text) - {overlap} - 1) div {chunk_bytes})"
    chunks = (
        texts.selectExpr("doc_id", "sha2(text, 256) AS digest", "binary(text) AS text")
        .selectExpr(
            "doc_id",
            "digest",
            f"""posexplode(transform(
                sequence(0, {last_chunk_expr}), n -> substring(text, n * {chunk_bytes} + 1, {chunk_bytes + overlap})
            )) AS (number, chunk)""",
        )
        .groupBy("doc_id", "digest", "number", "chunk")
        .agg(count("*").alias("copies"))
    )
    chunk_schema = "doc_id bigint, digest string, number int, chunk binary, copies bigint, starts array<int>"
    chunks_by_doc = (
        map_batches(chunks, _pretokenise, chunk_schema)
        .groupBy("doc_id", "digest", "copies")
        .agg(expr("sort_array(collect_list(struct(number, chunk, starts))) AS chunks"))
    )
    trim_overlap_expr = f"substring(c.chunk, if(c.number = 0, 1, {overlap + 1}))"
    text_expr = (
        f"binary(array_join(transform(chunks, c -> string({trim_overlap_expr})), ''))"
    )
    return chunks_by_doc.selectExpr(
        "doc_id", "copies", f"{text_expr} AS text", "chunks.starts AS starts"
    )


def _pretokenise(batch: pa.RecordBatch) -> list:
    chunks = TextBuffer.of(batch["chunk"])
    starts = find_piece_starts(chunks)
    list_offsets = np.searchsorted(starts, chunks.offsets)
    return [
        *batch.columns,
        _to_list_array(
            starts - np.repeat(chunks.offsets[:-1], np.diff(list_offsets)), list_offsets
        ),
    ]


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32, copy=False)
    )
