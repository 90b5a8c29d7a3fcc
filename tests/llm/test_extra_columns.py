"""Test that operators returning full rows pass through extra columns of any type and size."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, struct

from playmart.llm.corpus import estimate_row_bytes
from playmart.llm.packing import pack
from playmart.llm.parcels import by_block
from playmart.llm.quality_rules import filter_by_rules
from playmart.llm.secret_scan import redact_secrets
from playmart.llm.sharding import shuffle_into_shards
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.suffix_dedup import cut_repeats
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, generate_text

EXTRA_COLUMNS = {
    "crawled": "timestamp_micros(1600000000123456 + doc_id)",
    "wall clock": "timestamp_ntz'2020-03-29 02:30:00'",
    "day": "date'0001-01-01'",
    "age": "interval '3 04' day to hour",
    "price": "12345678901234567890.123456BD",
    "meta.visits": "array(named_struct('at', timestamp_seconds(doc_id), 'by', NULL), NULL)",
    "headers": "map('etag', X'FF00', 'none', NULL)",
    "json": """parse_json('{"a": [1, null]}')""",
    "nothing": "NULL",
}

OPERATORS = {
    "rules": lambda docs: filter_by_rules(docs, []),
    "near duplicates": drop_near_duplicates,
    "repeats": cut_repeats,
    "secrets": redact_secrets,
    "shards": lambda docs: shuffle_into_shards(docs, 3).drop("shard", "slot", "bucket"),
    "packing": lambda docs: pack(docs.selectExpr("*", "3 AS length"), 8).drop(
        "length", "sequence_id", "offset", "gap"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clean_rows_pass_through_unchanged(spark, name):
    extra_columns = {
        column: expr(f"if(doc_id = 0, NULL, {value})")
        for column, value in EXTRA_COLUMNS.items()
    }
    docs = documents(spark, [(n, generate_text(n, 40)) for n in range(6)]).withColumns(
        extra_columns
    )
    result = OPERATORS[name](docs)
    row_as_string = struct("*").cast("string")
    assert result.dtypes == docs.dtypes
    assert row_multiset(result.select(row_as_string)) == row_multiset(
        docs.select(row_as_string)
    )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 4000)",
        "array_repeat(1D, 1000)",
        "array(NULL, named_struct('a.b', binary(repeat('x', 8000))))",
        "map(repeat('k', 4000), array(repeat('v', 4000)))",
        "to_variant_object(array(repeat('x', 8000)))",
    ],
)
def test_row_size_estimate_includes_nested_values(spark, value):
    df = spark.range(0, 2, numPartitions=1).selectExpr(
        f"if(id = 0, NULL, {value}) AS `odd.name`"
    )
    (null_size,), (populated_size,) = df.select(estimate_row_bytes(df)).collect()
    assert 0 < null_size < 50 and 8000 < populated_size < 8100


@pytest.fixture
def with_pages(spark):
    """Return 2 MB of documents, with almost all bytes in the `html` column rather than `text`."""
    return make_df(
        spark, [(n, f"text {n}") for n in range(200)], DOCUMENTS_SCHEMA
    ).selectExpr("*", "space(10000) AS html")


def test_bucket_size_accounts_for_wide_columns(with_pages):
    assert (
        max(
            row_multiset(
                shuffle_into_shards(with_pages, 2, bucket_bytes=100_000), "bucket"
            ).values()
        )
        < 25
    )


def test_block_size_accounts_for_wide_columns(with_pages):
    with patch("playmart.llm.suffix_dedup.by_block", wraps=by_block) as by_block_spy:
        cut_repeats(with_pages, block_bytes=100_000)
    assert max(row_multiset(by_block_spy.call_args.args[0], "block").values()) < 20
