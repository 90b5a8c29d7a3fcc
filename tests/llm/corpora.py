"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row carried digest seniority block kept n_words label fingerprint keeper item draw size".split()

_SYLLABLES = "ka lo mi nu ré sta ver ßo ñi tho ble an ur ei pf".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty, blank and very long texts, duplicate texts and rows, and an ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "İKK ΣΑΣ   \x1c 😀😀 中文 \x00 é"),
        (7, generate_text(7, 30_000)),
        (8, "z" * 40_000),
        (-9, generate_text(9, 60)),
        (2**62, generate_text(9, 60)),
        (10, generate_text(10, 80)),
        (10, generate_text(10, 80)),
        (11, generate_text(11, 70)),
        (11, generate_text(12, 70)),
        (None, generate_text(10, 80)),
        (None, generate_text(13, 50)),
        (None, None),
    ]


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def write_corpus_dir(data_dir: Path, rows, labels=()) -> str:
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
