"""Test that results are unchanged when tasks fail midway and each attempt sees a different row order."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, struct

from playmart.llm import bpe
from playmart.llm.license_scan import scan_licenses
from playmart.llm.packing import pack
from playmart.llm.quality_classifier import score_quality, train_classifier
from playmart.llm.quality_rules import apply_rules, learn_rules
from playmart.llm.queries import SEQUENCE_TOKENS, checked_pieces
from playmart.llm.secret_scan import scan_secrets
from playmart.llm.sharding import shuffle_into_shards
from playmart.llm.simhash import near_duplicate_groups
from playmart.llm.suffix_dedup import find_duplicate_spans
from playmart.llm.vector_search import find_top_k_inner_products
from playmart.llm.vocabulary import load_vocabulary
from playmart.warehouse import materialize
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text


def inject_task_failure(df):
    def shuffle_and_fail_first_attempt(batches):
        task_context = TaskContext.get()
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            permutation = np.random.default_rng(
                task_context.taskAttemptId()
            ).permutation(table.num_rows)
            for batch in table.take(permutation).to_batches(7):
                yield batch
                if task_context.attemptNumber() == 0:
                    raise OSError("executor lost")

    return df.mapInArrow(shuffle_and_fail_first_attempt, df.schema)


def make_labels(docs):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    return make_df(docs.sparkSession, labels, "doc_id bigint, quality int")


def neighbours(docs):
    embedding = (
        "transform(sequence(1, 6), axis -> pmod(hash(text, axis), 9) - 4) AS embedding"
    )
    vectors = docs.selectExpr("doc_id AS vec_id", embedding)
    return find_top_k_inner_products(
        vectors, vectors, k=3, block_rows=32, bucket_rows=8
    )


def pieces_and_layouts(docs):
    """Return pieces and sequence layouts as separate rows, since equal-length pieces may swap positions."""
    packed = materialize(pack(checked_pieces(docs), SEQUENCE_TOKENS))
    layouts = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list((offset, length))) AS layout")
    )
    return packed.unionByName(layouts, allowMissingColumns=True).drop(
        "sequence_id", "offset", "ids"
    )


OPERATORS = {
    "classifier": lambda docs: score_quality(
        docs, train_classifier(docs, make_labels(docs))
    ),
    "near duplicates": near_duplicate_groups,
    "licences": scan_licenses,
    "tokens": lambda docs: bpe.encode(
        docs, load_vocabulary(docs.sparkSession, "byte_bpe_50k.tiktoken")
    ),
    "repeats": lambda docs: find_duplicate_spans(docs, block_bytes=20_000),
    "neighbours": neighbours,
    "rules": lambda docs: apply_rules(docs, learn_rules(docs, make_labels(docs))),
    "shards": lambda docs: shuffle_into_shards(docs, 3, bucket_bytes=50_000),
    "packing": pieces_and_layouts,
    "secrets": scan_secrets,
}


@pytest.fixture(scope="module")
def docs(spark):
    # This credential is fake.
    footer = f"{generate_text(99, 30)} All rights reserved. token=Madeup12Value"
    texts = [
        f"{generate_text(n % 50, 40 + n % 50 * 5)} {footer * (n % 2)}"
        for n in range(60)
    ]
    rows = [
        (n, text if n % 3 else text.replace(" ", "&& ")) for n, text in enumerate(texts)
    ]
    return materialize(
        make_df(
            spark,
            [*rows, *[rows[7]] * 30, (None, footer), (60, None)],
            DOCUMENTS_SCHEMA,
        ).repartition(3)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(docs, name):
    row_as_string = struct("*").cast("string")
    expected = row_multiset(OPERATORS[name](docs).select(row_as_string))
    assert len(expected) >= 60
    assert (
        row_multiset(OPERATORS[name](inject_task_failure(docs)).select(row_as_string))
        == expected
    )
