"""Byte-level BPE vocabularies and the encoding of pre-tokenized pieces."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from playmart.llm.batches import TextBuffer, lengths_to_offsets
from playmart.warehouse.files import GuardedFileSystem

_NO_MERGE_PRIORITY = np.iinfo(np.int32).max
_LONG_PIECE_THRESHOLD = 48


def load_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Vocabulary:
    """Read a ``.tiktoken`` rank file or a ``tokenizers`` JSON file from any storage Spark can read.

    `folder` defaults to the local directory in the TOKENIZER_DIR environment variable.
    """
    path = f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    content = GuardedFileSystem(spark, path).read_text(path)
    return (
        Vocabulary.from_json(content)
        if name.endswith(".json")
        else Vocabulary.from_ranks(content)
    )


class Vocabulary:
    """A BPE vocabulary. `merges` maps token pairs to priorities, and the lowest value is applied first.

    With `whole_pieces`, a piece that is already in the vocabulary is encoded directly, skipping merges.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple[bytes, bytes], int],
        whole_pieces: bool,
    ) -> None:
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._whole_pieces = whole_pieces
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = pd.Index(
            [ids[a] * len(self.tokens) + ids[b] for a, b in merges], dtype=np.int64
        )
        self._priorities = np.array([*merges.values(), _NO_MERGE_PRIORITY], np.int32)
        self._merged = np.zeros(max(merges.values(), default=0) + 1, np.int32)
        self._merged[self._priorities[:-1]] = [ids[a + b] for a, b in merges]

    @classmethod
    def from_ranks(cls, content: str) -> Vocabulary:
        """Parse lines of base64 token and rank. A pair's merge priority is the rank of its concatenation."""
        lines = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        merges = {(a, b): ranks[a + b] for a, b in splits if a in ranks and b in ranks}
        return cls(ranks, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, content: str) -> Vocabulary:
        """Parse a plain byte-level BPE in ``tokenizers`` format. Special tokens are treated as ordinary text."""
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or not all(token["special"] for token in spec["added_tokens"])
        ):
            raise ValueError(
                "only byte-level BPE without normalisation or added words is supported"
            )
        # This format maps printable bytes to their Latin-1 characters and the rest to U+0100 onwards.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
        )
        token_bytes = {
            token: token.translate(codepoint_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            {
                (token_bytes[a], token_bytes[b]): priority
                for priority, (a, b) in enumerate(pairs)
            },
            whole_pieces=model.get("ignore_merges", False),
        )

    def encode(
        self, texts: TextBuffer, piece_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts split at `piece_starts`, returning the token ids and each text's offset into them."""
        if not len(piece_starts):
            return np.zeros(0, np.int32), np.zeros_like(texts.offsets)
        pieces = (
            TextBuffer(texts.data, np.append(piece_starts, len(texts.data)))
            .to_arrow()
            .dictionary_encode()
        )
        piece_indices, id_matrices = zip(*self._encode_distinct(pieces.dictionary))
        byte_lengths = np.concatenate(
            [np.full(len(ids), 4 * ids.shape[1]) for ids in id_matrices]
        )
        encoded_distinct = TextBuffer(
            np.concatenate([ids.ravel() for ids in id_matrices]).view(np.uint8),
            lengths_to_offsets(byte_lengths),
        )
        encoded = TextBuffer.of(
            encoded_distinct.to_arrow()
            .take(np.argsort(np.concatenate(piece_indices)))
            .take(pieces.indices)
        )
        return (
            encoded.data.view(np.int32),
            encoded.offsets[np.searchsorted(piece_starts, texts.offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBuffer:
        """Decode token ids into the bytes of each text. Unknown ids decode to empty bytes."""
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        decoded = TextBuffer.of(self.tokens.take(masked_ids).fill_null(b""))
        return TextBuffer(decoded.data, decoded.offsets[offsets])

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield piece indices and a matrix of their token ids, in batches of equal token count.

        Pieces with the same current token count form a matrix. Applying one merge per row removes a
        column, so the pieces that are one byte shorter can be appended. This repeats down to width 1.
        """
        data, offsets = TextBuffer.of(pieces)
        lengths = np.diff(offsets)
        if self._whole_pieces:
            whole_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
            lengths[whole_ids >= 0] = 0
            yield np.flatnonzero(whole_ids >= 0), whole_ids[whole_ids >= 0, None]
        for piece_idx in np.flatnonzero(lengths > _LONG_PIECE_THRESHOLD):
            ids = self._merge_long(
                self._byte_ids[data[offsets[piece_idx] : offsets[piece_idx + 1]]]
            )
            yield np.array([piece_idx]), np.array([ids], np.int32)

        piece_indices = np.zeros(0, np.int64)
        ids = np.zeros((0, _LONG_PIECE_THRESHOLD), np.int32)
        for width in range(_LONG_PIECE_THRESHOLD, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            ids = np.concatenate(
                [
                    ids,
                    self._byte_ids[data[offsets[new_indices, None] + np.arange(width)]],
                ]
            )
            if width == 1:
                break
            priorities = self._priority(ids[:, :-1], ids[:, 1:])
            rows = np.arange(len(ids))
            merge_positions = priorities.argmin(axis=1)
            best_priorities = priorities[rows, merge_positions]
            done = best_priorities == _NO_MERGE_PRIORITY
            yield piece_indices[done], ids[done]
            ids = np.where(
                np.arange(width - 1) < merge_positions[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[rows, merge_positions] = self._merged.take(best_priorities, mode="clip")
            piece_indices = piece_indices[~done]
            ids = ids[~done]
        yield piece_indices, ids

    def _priority(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        return self._priorities[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    @cached_property
    def _priority_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._priorities.tolist()))

    def _merge_long(self, byte_ids: np.ndarray) -> Sequence[int]:
        """Apply BPE merges to a long piece using a heap and a linked list, in O(n log n) instead of O(n^2)."""
        vocab_size = len(self.tokens)
        n = len(byte_ids)
        priority_by_pair = self._priority_by_pair
        # Marks tokens removed by a merge and the ends of the list. It never matches a merge pair.
        sentinel = -vocab_size * vocab_size
        ids = [*byte_ids.tolist(), sentinel]
        prev_pos = list(range(-1, n))
        next_pos = [*range(1, n + 1), n]

        def get_merge_key(left: int) -> int | None:
            """Pack priority and position into one heap key, so that ties go to the leftmost merge."""
            priority = priority_by_pair.get(
                ids[left] * vocab_size + ids[next_pos[left]]
            )
            return None if priority is None else priority * n + left

        heap = sorted(key for key in map(get_merge_key, range(n)) if key is not None)
        while heap:
            key = heapq.heappop(heap)
            priority, left = divmod(key, n)
            if get_merge_key(left) == key:
                right = next_pos[left]
                ids[left], ids[right] = self._merged.item(priority), sentinel
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for neighbour_key in (
                    get_merge_key(prev_pos[left]),
                    get_merge_key(left),
                ):
                    if neighbour_key is not None:
                        heapq.heappush(heap, neighbour_key)
        return [token for token in ids if token != sentinel]
