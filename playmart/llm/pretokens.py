"""Vectorised pre-token boundary detection for GPT-2 style tokenizers.

Under :data:`PATTERN`, whether a pre-token starts at a character depends only on the four characters
before it and the one after it. Comparing shifted arrays therefore finds the same matches as a
regex engine, at a fraction of the cost.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.batches import TextBuffer, concat_ranges

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes on either side that can affect a boundary: four characters of up to four bytes each.
CONTEXT_BYTES = 16

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def find_piece_starts(texts: TextBuffer) -> np.ndarray:
    """Return the byte offsets in ``texts.data`` at which a match of :data:`PATTERN` starts."""
    data, classes = texts.data, _classify_bytes(texts)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_start = is_text_boundary.copy()
    # Each run of one character class is a pre-token, including an optional leading space.
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    # The last whitespace character before non-whitespace starts a new pre-token.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    for _ in range(2):
        last_space -= data[last_space] & 0xC0 == 0x80
    is_start[last_space] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return np.flatnonzero(is_start[:-1])


def _classify_bytes(texts: TextBuffer) -> np.ndarray:
    """Return the character class of each byte. Truncated UTF-8 sequences are classed as ``_OTHER``."""
    data, lookup = texts.data, _character_classes()
    classes = np.frombuffer(
        bytearray(data).translate(lookup[:128].tobytes() + bytes(128)), np.uint8
    )
    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_idx] >= 0xE0).astype(np.int64) + (data[lead_idx] >= 0xF0)
    is_complete = lead_idx + sizes <= texts.offsets[texts.holding(lead_idx) + 1]
    lead_idx = lead_idx[is_complete]
    sizes = sizes[is_complete]
    code_points = data[lead_idx] & (0x7F >> sizes)
    for offset in (1, 2, 3):
        has_more = sizes > offset
        code_points[has_more] = (
            code_points[has_more] << 6 | data[lead_idx[has_more] + offset] & 0x3F
        )
    classes[concat_ranges(lead_idx, sizes)] = np.repeat(
        lookup.take(code_points, mode="clip"), sizes
    )
    return classes


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using Arrow, as Python's Unicode tables lag behind the tokenizer libraries'."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
    characters = TextBuffer(encoded, offsets).to_arrow().cast(pa.large_string())
    lookup = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    lookup[code_points[np.array(pc.utf8_is_alpha(characters))]] = _LETTER
    lookup[code_points[np.array(pc.utf8_is_numeric(characters))]] = _NUMBER
    lookup[_WHITE_SPACE] = _SPACE
    return lookup
