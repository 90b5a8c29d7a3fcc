"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
written to shared storage before the next stage starts, so executor loss never recomputes a completed
stage. All stages except the last preserve their input columns. See the docstring of each stage's
operator for how it handles nulls, duplicate rows, empty text and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from playmart.llm.corpus import read_table
from playmart.llm.packing import pack
from playmart.llm.quality_rules import filter_by_rules, learn_rules
from playmart.llm.queries import SEQUENCE_TOKENS, checked_pieces
from playmart.llm.secret_scan import redact_secrets
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.suffix_dedup import cut_repeats
from playmart.warehouse import Snapshots, scratch_scope


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the base quality rules and rules learned from labelled data in `sf_dir`.

    Null and empty texts fail the base rules.
    """
    rules = learn_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_rules(docs, rules)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per cluster linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in a document with a smaller id. No rows are dropped."""
    return _refresh_char_count(cut_repeats(docs, threshold=50))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets. No rows are dropped."""
    return _refresh_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack(checked_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the latest stage's Parquet files are kept."""
    docs = read_table(spark, sf_dir, "documents")
    snapshots = Snapshots(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = snapshots.save(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
