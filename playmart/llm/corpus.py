"""Corpus table loading and row-level helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

MAX_DOC_ID = 2**63 - 1

_WORD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key_columns() -> list[Column]:
    """Return ``seniority`` and ``digest``, a non-null composite key shared only by duplicate rows.

    ``seniority`` is the document id, or ``MAX_DOC_ID`` if it is null. ``digest`` is a hash of the text.
    """
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("seniority"),
        xxhash64(text_or_empty()).alias("digest"),
    ]


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size across all columns: one 8-byte word per value plus its payload."""
    return _estimate_value_bytes(F.struct("*"), df.schema)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            size = word_bytes + octet_length(value)
        case VariantType():
            size = word_bytes + octet_length(to_json(value))
        case ArrayType(elementType=NumericType()):
            size = word_bytes * (1 + array_size(value))
        case ArrayType(elementType=element_type):
            size = aggregate(
                value,
                word_bytes,
                lambda acc, element: acc + _estimate_value_bytes(element, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            size = _estimate_value_bytes(
                map_keys(value), ArrayType(key_type)
            ) + _estimate_value_bytes(map_values(value), ArrayType(value_type))
        case StructType():
            size = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                word_bytes,
            )
        case _:
            return word_bytes
    return coalesce(size, word_bytes)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for up to `max_examples` labelled documents.

    `labels` has ``doc_id`` and ``quality``. Sampling uses a hash of the id, so it is independent of
    row order. Null ids and labels are ignored. Multiple labels for an id are resolved by majority
    vote, with ties going to 1. Multiple texts are resolved by taking the lexicographic minimum.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        expr("int(avg(int(quality)) >= 0.5) AS label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once per row even if `body` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns.

    Using ``inline`` stops the optimizer from duplicating it in downstream filters and projections.
    """
    return inline(array(struct))
