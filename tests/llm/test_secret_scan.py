"""Test detection and redaction of plaintext and encoded secrets. All credentials here are fake."""

import base64
import bz2
import gzip
import html
import json
import lzma
import re
import zlib
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.encodings import DecodedSegment
from playmart.llm.secret_scan import UNDECODED, Secret, find_secrets, redact_secrets
from tests.helpers import row_multiset
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    write_corpus_dir,
    documents,
    make_edge_case_rows,
)

SECRET = "password=Madeup12Value"
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = [
    lambda text: "".join(f"%{ord(character):02X}" for character in text),
    lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    lambda text: "".join(f"&#{ord(character)};" for character in text),
    lambda text: "".join(f"%u{ord(character):04X}" for character in text),
    lambda text: encode_base64(text.encode()),
    lambda text: encode_base64(text.encode("utf-16-le")),
    lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("="),
    lambda text: base64.encodebytes(text.encode()).decode().strip(),
    *(
        lambda text, codec=codec: encode_base64(codec.compress(text.encode()))
        for codec in (gzip, zlib, bz2, lzma)
    ),
]


def reference_scan(text: str) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda span: span[1],
    )
    joined_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
    return (
        *map(len, spans_by_kind.values()),
        sha256(joined_spans.encode()).hexdigest(),
        joined_spans,
    )


def test_plaintext_secrets(spark, mixed_rows, tmp_path):
    texts = [
        f"😀 é API_KEY' :  \"{ACCESS_KEY_ID}\" token={'ab12' * 8} {'f' * 31}",
        "token=secret: 12345678 passwd=1234567 ſecret=12345678 toKen=12345678",
        f"AKIA{'1' * 32} AKIA12345678901 apikey\t=12345678",
    ]
    rows = mixed_rows + list(enumerate(texts, 50))
    expected = Counter((doc_id, *reference_scan(text or "")) for doc_id, text in rows)
    assert (
        row_multiset(queries.secret_spans(spark, write_corpus_dir(tmp_path, rows)))
        == expected
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.sampled_from(ENCODERS), min_size=1, max_size=4))
def test_decodes_nested_encodings_and_maps_spans_to_source(encoders):
    encoded = SECRET
    for encode in encoders:
        encoded = encode(encoded)
    findings = find_secrets(f"é😀 see ({encoded}) and so on")
    assert {secret.kind for secret in findings} == {"encoded_assign"}
    assert min(secret.start for secret in findings) == 8
    assert (
        8 + 0.85 * len(encoded)
        <= max(secret.end for secret in findings)
        <= 8 + len(encoded)
    )


def test_spans_are_exact_when_offsets_can_be_mapped():
    assert find_secrets("a%20b?token%253D12345678&c") == [
        Secret("encoded_assign", 6, 24, ("url", "url"))
    ]
    assert find_secrets("x ｔｏｋｅｎ=12345678") == [
        Secret("encoded_assign", 2, 16, ("unicode",))
    ]
    blob = encode_base64(f"hello {SECRET} and more".encode())
    spans = [secret[1:3] for secret in find_secrets(f"{blob} host/{blob}")]
    # Decoded bytes 6 to 28 map to base64 characters 8 to 38.
    assert spans == [(8, 38), (len(blob) + 14, len(blob) + 44)]


@pytest.mark.parametrize(
    "wrappers",
    [[html.escape], [json.dumps], [json.dumps] * 3, [json.dumps, *[html.escape] * 2]],
)
def test_detects_assignment_with_escaped_quotes(wrappers):
    text = '{"token": "Madeup12Value", "page": 2}'
    for escape in wrappers:
        text = escape(text)
    spans = [secret[:3] for secret in find_secrets(text)]
    assert spans == [
        ("encoded_assign", text.index("token"), text.index("Value") + len("Value"))
    ]


@pytest.mark.parametrize("order, start", [("utf-16-le", 0), ("utf-16-be", 1)])
def test_decodes_utf16_in_either_byte_order(order, start):
    utf16_bytes = ACCESS_KEY_ID.encode(order)
    assert find_secrets(utf16_bytes.decode()) == [
        Secret("encoded_access", start, len(utf16_bytes), ("utf-16",))
    ]
    assert find_secrets(encode_base64(gzip.compress(utf16_bytes)))[0].layers == (
        "base64",
        "gzip",
        "utf-16",
    )


def test_escapes_in_clean_text_do_not_cause_false_positives():
    assert (
        find_secrets(
            r"Tom &amp; Ann said &quot;100%&quot; \"twice\" in C:\\users &unknown; a\/b"
        )
        == []
    )


def test_plaintext_secret_next_to_escape_is_reported_once():
    assert find_secrets(f"%20 {ACCESS_KEY_ID}") == [Secret("access", 4, 24)]


def test_scan_terminates_on_decoding_cycle():
    def decode_identity(text, max_size):
        yield DecodedSegment("loop", text, lambda start, end: (start, end))

    with patch("playmart.llm.secret_scan.decodings", decode_identity):
        assert find_secrets(SECRET) == [Secret("assign", 0, len(SECRET))]


@pytest.mark.parametrize("kind", [gzip, bz2, lzma])
def test_decompression_bomb_is_reported_as_undecoded(kind):
    text = encode_base64(kind.compress(bytes(5_000_000)))
    assert [secret.kind for secret in find_secrets(text, max_decoded=100_000)] == [
        UNDECODED
    ]


def test_detects_secret_in_truncated_gzip_stream():
    # Deliberately corrupted: the trailing checksum and length are missing.
    assert find_secrets(encode_base64(gzip.compress(SECRET.encode())[:-8]))[
        0
    ].layers == ("base64", "gzip")


def test_redaction_only_modifies_secrets(spark):
    text_with_secrets = (
        f"é {SECRET}, token: '{'ab12' * 8}' {encode_base64(SECRET.encode())}."
    )
    redacted = redact_secrets(
        documents(spark, [*make_edge_case_rows(), (50, text_with_secrets)])
    )
    expected_rows = [
        *make_edge_case_rows(),
        (50, "é [REDACTED], [REDACTED]' [REDACTED]."),
    ]
    assert row_multiset(redacted) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_empty_table(spark, no_documents):
    assert queries.secret_spans(spark, no_documents).collect() == []
