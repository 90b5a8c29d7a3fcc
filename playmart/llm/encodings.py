"""Decode one layer of URL, Unicode, base64 or compressed encoding while tracking source offsets.

Unicode decoding covers string-literal and HTML escapes, full-width forms, and UTF-16.
Decoded bytes are stored as Latin-1 text, one character per byte, so the same patterns work on every layer.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import sys
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from html.entities import html5
from typing import NamedTuple

# Named HTML entities for ASCII characters, such as "quot;".
_ENTITIES = {
    name: char
    for name, char in html5.items()
    if name.endswith(";") and char.isascii() and len(char) == 1
}

_URL_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    r"\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(?P<quoted>[\\/\"']))"
    r"|%u([0-9A-Fa-f]{4})"
    rf"|&(?P<entity>{'|'.join(_ENTITIES)})"
    r"|&#(?:[xX]([0-9A-Fa-f]{1,6})|(?P<decimal>[0-9]{1,7}));"
    r"|[！-～]"
)
_UNICODE_HINT = re.compile(r"[\\%&！-～]")
_FULL_WIDTH_SHIFT = 0xFF01 - ord("!")

# ASCII text encoded as UTF-16. Starting at its first character, it looks the same in either byte order.
_UTF_16 = re.compile(r"(?:[\t\n\r -~]\x00){11,}+[ -~]?")

# Standard or URL-safe alphabet. Long runs may wrap across lines, as in MIME messages and PEM files.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_LINE_BREAK = re.compile(r"\r?\n")

# Magic bytes that mark the start of a compressed stream.
_COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 << 20),
}
_CONTROL_CHARACTER = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f]")
_MEANINGFUL = re.compile(rf"[ -~]{{12}}|{_UTF_16.pattern}|{_COMPRESSED.pattern}")
_READ_BYTES = 4096


class DecodedSegment(NamedTuple):
    """A decoded segment of text. `source` maps a decoded span back to its span in the encoded input."""

    encoding: str
    text: str
    source: Callable[[int, int], tuple[int, int]]


def decodings(
    text: str, get_remaining_budget: Callable[[], int]
) -> Iterator[DecodedSegment]:
    """Yield every segment obtained by decoding one layer of encoding in `text`.

    Decompression stops as soon as its output exceeds ``get_remaining_budget()`` characters.
    """
    yield from _unescape_lines(
        "url", text, _URL_ESCAPE, lambda escape: chr(int(escape[0][1:], 16))
    )
    if _UNICODE_HINT.search(text):
        yield from _unescape_lines("unicode", text, _UNICODE_ESCAPE, _decode_escape)
    for run in _BASE64.finditer(text):
        if not (run[0].isalpha() and run[0][1:].islower()):
            yield from _decode_base64(
                _replace_escapes("base64", text, *run.span(), _LINE_BREAK, lambda _: "")
            )
    if _CONTROL_CHARACTER.search(text):
        yield from map(_decode_utf_16, _UTF_16.finditer(text))
        for signature in _COMPRESSED.finditer(text):
            yield from _decompress(
                signature.lastgroup, text, signature.start(), get_remaining_budget()
            )


def _decode_escape(escape: re.Match) -> str:
    if escape.lastindex is None:
        return chr(ord(escape[0]) - _FULL_WIDTH_SHIFT)
    if escape.lastgroup in ("quoted", "entity"):
        return escape["quoted"] or _ENTITIES[escape["entity"]]
    return chr(
        min(
            int(escape[escape.lastindex], 10 if escape["decimal"] else 16),
            sys.maxunicode,
        )
    )


def _unescape_lines(
    encoding: str, text: str, pattern: re.Pattern, unescape: Callable[[re.Match], str]
) -> Iterator[DecodedSegment]:
    end = 0
    while escape := pattern.search(text, end):
        start = text.rfind("\n", 0, escape.start()) + 1
        end = text.find("\n", escape.end())
        end = len(text) if end < 0 else end
        yield _replace_escapes(encoding, text, start, end, pattern, unescape)


def _replace_escapes(
    encoding: str,
    text: str,
    start: int,
    end: int,
    pattern: re.Pattern,
    unescape: Callable[[re.Match], str],
) -> DecodedSegment:
    """Replace the escapes in ``text[start:end]``, recording the decoded and source offsets after each."""
    parts = []
    decoded_offsets = [0]
    source_offsets = [start]
    for escape in pattern.finditer(text, start, end):
        parts.append(text[source_offsets[-1] : escape.start()] + unescape(escape))
        decoded_offsets.append(decoded_offsets[-1] + len(parts[-1]))
        source_offsets.append(escape.end())

    def to_source_offset(offset: int) -> int:
        index = bisect_right(decoded_offsets, offset) - 1
        return source_offsets[index] + offset - decoded_offsets[index]

    return DecodedSegment(
        encoding,
        "".join(parts) + text[source_offsets[-1] : end],
        lambda a, b: (to_source_offset(a), to_source_offset(b)),
    )


def _decode_utf_16(run: re.Match) -> DecodedSegment:
    start, end = run.span()
    return DecodedSegment(
        "utf-16", run[0][::2], lambda a, b: (start + 2 * a, min(start + 2 * b, end))
    )


def _decode_base64(run: DecodedSegment) -> Iterator[DecodedSegment]:
    """Decode a base64 run at all four alignments, since it may be prefixed by part of a name or path."""
    unpadded = run.text.rstrip("=")

    def to_source_span(alignment: int, start: int, end: int) -> tuple[int, int]:
        encoded_start = alignment + 4 * start // 3
        encoded_end = alignment + (4 * end + 2) // 3
        return run.source(
            encoded_start,
            len(run.text) if encoded_end == len(unpadded) else encoded_end,
        )

    for alignment in range(4):
        aligned = unpadded[alignment:]
        payload = aligned[:-1] if len(aligned) % 4 == 1 else aligned
        text = base64.urlsafe_b64decode(payload + "==").decode("latin-1")
        if _MEANINGFUL.search(text):
            yield DecodedSegment("base64", text, partial(to_source_span, alignment))


def _decompress(
    encoding: str, text: str, start: int, budget: int
) -> Iterator[DecodedSegment]:
    """Decompress the stream at `start` until it ends, fails or exceeds `budget` bytes of output.

    Every decoded span maps back to the whole compressed stream.
    """
    decompressor = _DECOMPRESSORS[encoding]()
    content = bytearray()
    end = start
    while end < len(text) and not decompressor.eof and len(content) <= budget:
        chunk = text[end : end + _READ_BYTES].encode("latin-1", "replace")
        try:
            content += decompressor.decompress(chunk, budget + 1 - len(content))
        except (zlib.error, lzma.LZMAError, OSError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    if content:
        span = (start, end if decompressor.eof else len(text))
        yield DecodedSegment(encoding, content.decode("latin-1"), lambda *_: span)
