"""Test the five-stage pipeline end to end on a sample corpus with injected test cases."""

import os
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm.corpus import read_table
from tests.llm.corpora import (
    write_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def test_packed_tokens_reflect_every_stage(spark, sample_dir, tmp_path):
    sample = read_table_rows(sample_dir, "documents", "doc_id", "text")
    clean_text = generate_text(21, 3000)
    shared_passage = generate_text(22, 60)
    injected_docs = {
        5000: clean_text,
        5001: f"{generate_text(27, 30)} " * 6,
        5002: generate_text(23, 200).replace(" ", "&&& "),
        5003: clean_text,
        5004: f"{clean_text} end",
        5005: f"{generate_text(24, 90)} [{shared_passage}]",
        5006: f"{generate_text(25, 90)} ({shared_passage})",
        # This credential is fake.
        5007: f"{generate_text(26, 90)} token=Madeup12Value",
    }
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    packed = corpus_pipeline.run(
        spark, write_corpus_dir(tmp_path, [*sample, *injected_docs.items()], labels)
    )

    ids_by_doc = defaultdict(list)
    for piece in sorted(packed.filter("doc_id >= 5000").collect()):
        ids_by_doc[piece.doc_id] += struct.unpack(f"<{piece.length}I", piece.ids)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == {
        5000: clean_text,
        5005: injected_docs[5005],
        5006: f"{generate_text(25, 90)} ()",
        5007: f"{generate_text(26, 90)} [REDACTED]",
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_keep_n_chars_accurate(spark, data_root, stage):
    data_dir = str(data_root / "sf0.001")
    edge_cases = documents(spark, make_edge_case_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = read_table(spark, data_dir, "documents").unionByName(
        edge_cases, allowMissingColumns=True
    )
    result = stage(spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert len(rows) > 170
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_empty_table(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).collect() == []
