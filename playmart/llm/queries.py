"""Queries that run each corpus operator with production settings on the full tables in a data directory.

Texts, spans and token ids are reported as digests, so that results stay small enough to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from playmart.llm import bpe
from playmart.llm.corpus import read_table, text_or_empty
from playmart.llm.license_scan import scan_licenses
from playmart.llm.license_templates import BASE_PHRASES
from playmart.llm.packing import tokenise_and_split, pack
from playmart.llm.quality_classifier import score_quality, train_classifier
from playmart.llm.quality_rules import apply_rules, learn_rules
from playmart.llm.secret_scan import DETECTORS, scan_secrets
from playmart.llm.sharding import write_shards
from playmart.llm.simhash import near_duplicate_groups
from playmart.llm.suffix_dedup import find_duplicate_spans
from playmart.llm.vector_search import find_top_k_inner_products
from playmart.llm.vocabulary import load_vocabulary
from playmart.warehouse.scratch import scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the labels of the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.7D) AS predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and near-duplicate group (Hamming radius 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, licence labels and highest match coverage."""

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match.label.isin([phrase.label for phrase in BASE_PHRASES]),
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    vocabulary = load_vocabulary(spark, "byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in earlier documents."""
    return find_duplicate_spans(
        read_table(spark, data_dir, "documents"), threshold=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for every 50th vector, quantising in steps of 1/256."""
    quantise_expr = (
        "if(abs(double(x)) < double('infinity'), floor(256 * double(x)), NULL)"
    )
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantise_expr}) AS embedding"
    )
    return find_top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the base and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    results = apply_rules(
        docs, learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as 16 shuffled shards with equal row counts, and list their contents."""
    written = write_shards(
        read_table(spark, data_dir, "documents"), scratch_path(spark), n_shards=16
    )
    return written.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's placement."""
    pieces = checked_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def checked_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces that fit a sequence, each with a checksum of its token ids."""
    vocabulary = load_vocabulary(docs.sparkSession, "byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenise_and_split(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus all spans, encoded or not."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    kinds = [detector.kind for detector in DETECTORS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
