"""Detect secrets, including those inside nested layers of encoding.

A worklist starts with the original text. Each layer is scanned, and every decodable segment is queued
as a new layer until none remain. A layer already seen at the same source span is skipped, which breaks
cycles and avoids decoding the same escapes in every possible order. Each layer maps its offsets back
to its parent, so findings are reported at their position in the original text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from playmart.llm.batches import map_batches
from playmart.llm.corpus import select_id_and_text
from playmart.llm.encodings import DecodedSegment, decodings
from playmart.operators.sizing import repartition_small_input
from playmart.session import add_library_to_worker_path


class Detector(NamedTuple):
    """Detects leftmost non-overlapping matches whose `value` group has at least `min_length` characters."""

    kind: str
    pattern: re.Pattern
    min_length: int
    value: int = 0


DETECTORS = (
    Detector(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        min_length=8,
        value=2,
    ),
    Detector("access", re.compile("AKIA[A-Z0-9]+"), min_length=16),
    Detector("hex", re.compile("[0-9a-f]{32,}"), min_length=32),
)

UNDECODED = "undecoded"
MAX_DECODED_SIZE = 16 << 20

# Decoded output up to this multiple of the text length does not count against `max_decoded`.
_FREE_LAYERS = 16


class Secret(NamedTuple):
    """A secret's code point span (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...] = ()


def find_secrets(
    text: str,
    detectors: Sequence[Detector] = DETECTORS,
    max_decoded: int = MAX_DECODED_SIZE,
) -> list[Secret]:
    """Return the secrets in `text` sorted by start, then plaintext first, then in detector order.

    A secret found only after decoding has the kind ``encoded_<kind>``. Once the decoded layers exceed
    `max_decoded` characters, as with a decompression bomb, spans that need further decoding are
    reported as :data:`UNDECODED` rather than treated as clean.
    """
    findings: dict[tuple[str, int, int], Secret] = {}
    seen: set[tuple[int, int, str]] = set()
    budget = max_decoded + _FREE_LAYERS * len(text)
    worklist: deque[tuple[str, tuple[DecodedSegment, ...]]] = deque([(text, ())])
    while worklist:
        content, path = worklist.popleft()
        for kind, start, end in _find_matches(content, detectors):
            secret = _build_secret(
                f"encoded_{kind}" if path else kind, start, end, path
            )
            findings.setdefault((kind, secret.start, secret.end), secret)
        for layer in decodings(content, lambda: budget):
            layer_span = _build_secret(UNDECODED, 0, len(layer.text), (*path, layer))
            if (layer_span.start, layer_span.end, layer.text) in seen:
                continue
            if len(layer.text) > budget:
                budget = 0
                findings.setdefault(layer_span[:3], layer_span)
            else:
                budget -= len(layer.text)
                seen.add((layer_span.start, layer_span.end, layer.text))
                worklist.append((layer.text, (*path, layer)))
    return sorted(findings.values(), key=lambda secret: secret.start)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_decoded: int = MAX_DECODED_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` that :func:`find_secrets` detects in its full text.

    Null or empty text has no secrets. Rows are scanned independently, regardless of id or duplicates.
    Empty input returns no rows, and other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [
                find_secrets(text, detectors, max_decoded)
                for text in batch["text"].to_pylist()
            ],
        ]

    texts = repartition_small_input(select_id_and_text(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    secret_type = "struct<kind string, start bigint, end bigint, layers array<string>>"
    return map_batches(
        texts, scan_batch, f"doc_id bigint, secrets array<{secret_type}>"
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_decoded: int = MAX_DECODED_SIZE,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with `mask`, keeping all rows and columns of `docs`.

    Overlapping secrets are replaced by a single mask. Null text stays null.
    """
    add_library_to_worker_path(docs.sparkSession)

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for secret in find_secrets(text, detectors, max_decoded):
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], mask]
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (text and redact_text(text) for text in map(pa.StringScalar.as_py, texts)),
            pa.string(),
        )

    return repartition_small_input(docs).withColumn(
        "text", redact(make_valid_utf8("text"))
    )


def _find_matches(
    text: str, detectors: Sequence[Detector]
) -> Iterator[tuple[str, int, int]]:
    for detector in detectors:
        for match in detector.pattern.finditer(text):
            if len(match[detector.value]) >= detector.min_length:
                yield detector.kind, *match.span()


def _build_secret(
    kind: str, start: int, end: int, path: Sequence[DecodedSegment]
) -> Secret:
    for layer in reversed(path):
        start, end = layer.source(start, end)
    return Secret(kind, start, end, tuple(layer.encoding for layer in path))
