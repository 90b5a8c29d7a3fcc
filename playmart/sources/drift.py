"""Schema drift detection: compare the keys and value types in raw JSON with what a load expects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.operators.relational import count_per_key
from playmart.sources.mapping import top_level_key
from playmart.sources.records import parse_json_objects

_JSON_TYPE = """CASE left(schema_of_variant(value), 4)
    WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
    WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END"""


def profile_json_keys(lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Count lines and files per top-level key and JSON type, flagging keys mapped by `json_paths`.

    This exposes misspelt or new keys, which would otherwise silently load as null.
    """
    entries = parse_json_objects(lines).selectExpr(
        "file_path",
        "explode(CAST(record AS map<string, variant>)) AS (json_key, value)",
    )
    key_types = entries.selectExpr(
        "json_key", f"{_JSON_TYPE} AS json_type", "file_path"
    )
    return (
        count_per_key(key_types, key_types.columns, "lines")
        .groupBy("json_key", "json_type")
        .agg(expr("sum(lines) AS line_count"), expr("count(*) AS file_count"))
        .withColumn(
            "mapped",
            col("json_key").isin(*filter(None, map(top_level_key, json_paths))),
        )
    )
