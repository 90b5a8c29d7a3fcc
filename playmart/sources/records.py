"""Strict parsing of JSON lines into typed rows.

Spark's JSON source silently loses data: it reads a quoted number as null and ignores anything
after the first object on a line. This module parses each line once, with every value as a string,
then either casts it or rejects it with a reason. Only blank lines are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, try_parse_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playmart.functions.evaluation import prevent_inlining
from playmart.operators.rules import (
    REJECTION_COLUMN,
    ValidationRule,
    build_field_rules,
    first_violation_sql,
)
from playmart.operators.sizing import repartition_small_input
from playmart.schema import Field, TableSpec
from playmart.sources.mapping import validate_mapping, get_leaf_key, top_level_key

_NOT_BLANK = r"line RLIKE r'[^ \t\r\n]'"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_SENTINEL_KEY = "playmart_line_seal"


def _wrap_with_sentinel(prefix: str = "[", suffix: str = "]") -> Column:
    """Wrap the line in a JSON array whose second element is a sentinel holding the line's hash.

    JSON parsers stop after one value. Finding the sentinel in second position proves that exactly
    one value preceded it. A line cannot forge the sentinel, as it would have to contain its own hash.
    """
    return expr(
        f"""concat('{prefix}', line, ',{{"{_SENTINEL_KEY}":', xxhash64(line), '}}{suffix}')"""
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Keep lines that are exactly one JSON object and add it as the variant column ``record``."""
    parsed_df = repartition_small_input(lines).withColumn(
        "sealed", prevent_inlining(try_parse_json(_wrap_with_sentinel()))
    )
    is_single_value = (
        f"try_variant_get(sealed, '$[1].{_SENTINEL_KEY}', 'bigint') = xxhash64(line)"
    )
    is_object = r"line RLIKE r'\A[ \t\r\n]*\{'"
    return parsed_df.filter(f"{is_single_value} AND {is_object}").selectExpr(
        *lines.columns, "variant_get(sealed, '$[0]') AS record"
    )


def parse_lines(
    lines: DataFrame, spec: TableSpec, json_paths: Sequence[str]
) -> DataFrame:
    """Parse each non-blank line into the columns of `spec`, lineage columns and ``refusal``.

    Missing keys and JSON nulls become null, and unmapped keys are ignored. Numeric columns accept
    quoted or unquoted numbers and treat an empty string as null. String columns accept any scalar.
    A line is rejected as ``malformed`` unless it is exactly one JSON object; otherwise, the first
    column that fails with ``bad_value`` or ``too_long`` determines the rejection. The ``refusal``
    struct includes the raw line, its file path and its line number.
    """
    validate_mapping(json_paths, spec)
    value_exprs, rules = [], []
    for i, field in enumerate(spec.fields):
        value_expr, cast_failed = _conversion_sql(field, f"text{i}", f"exact[{i}]")
        value_exprs.append(f"{value_expr} AS {field.name}")
        rules += [
            ValidationRule(field.name, "bad_value", cast_failed),
            *build_field_rules(field, field.name),
        ]
    text_df = _with_text_values(
        repartition_small_input(lines).filter(_NOT_BLANK), json_paths
    )
    typed_df = _with_exact_values(text_df, spec, json_paths).selectExpr(
        "*", *value_exprs
    )
    malformed_struct = (
        "named_struct('column_name', string(NULL), 'reason', 'malformed')"
    )
    violation_array = (
        f"array(if(is_object, {first_violation_sql(rules)}, {malformed_struct}))"
    )
    rejection_struct = "struct(f.column_name, f.reason, file_path, line_no, line)"
    # The lambda also keeps validation out of the generated method that casts the values. Otherwise
    # that method would exceed the JVM's JIT compilation size limit and run several times slower.
    rejection_expr = f"explode(transform({violation_array}, f -> if(f IS NULL, NULL, {rejection_struct}))) AS {REJECTION_COLUMN}"
    return typed_df.selectExpr(*spec.columns, "file_path", "line_no", rejection_expr)


def _with_text_values(lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and one string column per JSON path (``text0``, ``text1`` and so on)."""
    keys = [_SENTINEL_KEY, *dict.fromkeys(filter(None, map(top_level_key, json_paths)))]
    record_schema = StructType([StructField(key, StringType()) for key in keys])
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(record_schema))
        .add("unreadable", StringType())
    )
    # Keys can contain any character or differ only in case, so rename them by position.
    positional_fields = ", ".join(f"key{i}: string" for i in range(len(keys)))
    parsed_col = from_json(
        _wrap_with_sentinel(f'{{"{_SENTINEL_KEY}":[', "]}"),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    ).cast(f"struct<records: array<struct<{positional_fields}>>, unreadable: string>")

    def extract_text_sql(path: str) -> str:
        if key := top_level_key(path):
            return f"get(parsed.records, 0).key{keys.index(key)}"
        nested_value = f"get_json_object(line, {_quote_sql_string(path)})"
        is_null = f"is_variant_null(variant_get(try_parse_json(line), {_quote_sql_string(path)}))"
        return f"if({nested_value} = 'null' AND {is_null}, NULL, {nested_value})"

    is_object = (
        "parsed.unreadable IS NULL AND get(parsed.records, 0) IS NOT NULL"
        " AND get(parsed.records, 1).key0 <=> string(xxhash64(line))"
    )
    return lines.withColumn("parsed", parsed_col).selectExpr(
        *lines.columns,
        f"{is_object} AS is_object",
        *(f"{extract_text_sql(path)} AS text{i}" for i, path in enumerate(json_paths)),
    )


def _with_exact_values(
    text_df: DataFrame, spec: TableSpec, json_paths: Sequence[str]
) -> DataFrame:
    """Add ``exact``, holding each path's original quoting and number format, to ambiguous lines.

    Parsed as strings, the array [1] and the title "[1]" are indistinguishable, and 10.10 becomes
    10.1. Only the few lines with such values are reparsed as a variant, which preserves types.
    A number's original literal is recovered from the text after its key in the raw line.
    """
    value_prefixes = [
        f"left(text{i}, 9)"
        for i, field in enumerate(spec.fields)
        if field.type == "string"
    ]
    is_ambiguous = rf"concat_ws('\n', '', array({', '.join(value_prefixes)})) RLIKE r'\n([\[{{]|-?[0-9]+\.)'"
    literal_pattern = r'"\Q{}\E"\s*:\s*(-?[0-9][-+.0-9eE]*)'
    path_structs = (
        f"({_quote_sql_string(p)} AS path, {_quote_sql_string(literal_pattern.format(get_leaf_key(p)))} AS number)"
        for p in json_paths
    )
    extracted_values = f"""zip_with(
        array_repeat(try_parse_json(line), {len(json_paths)}), array({", ".join(path_structs)}),
        (tree, s) -> (variant_get(tree, s.path) AS v, regexp_extract_all(line, s.number) AS spellings))"""
    original_literal = "get(filter(f.spellings, n -> try_cast(n AS double) = try_cast(f.v AS double)), 0)"
    decimal_fallback = "if(schema_of_variant(f.v) <> 'DOUBLE', regexp_replace(string(f.v), '^[^.]+$', '$0.0'), NULL)"
    exact_expr = f"""transform({extracted_values}, f -> (
        schema_of_variant(f.v) <=> 'STRING' AS is_quoted,
        if(schema_of_variant(f.v) RLIKE '^(DECIMAL|DOUBLE)', coalesce({original_literal}, {decimal_fallback}), NULL) AS spelling))"""
    return text_df.selectExpr("*", f"if({is_ambiguous}, {exact_expr}, NULL) AS exact")


def _conversion_sql(field: Field, text_expr: str, exact_expr: str) -> tuple[str, str]:
    """Return SQL expressions for the field's typed value and its conversion failure condition."""
    if field.type == "string":
        is_nested = (
            f"{exact_expr}.is_quoted <=> false AND left({text_expr}, 1) IN ('[', '{{')"
        )
        return f"coalesce({exact_expr}.spelling, {text_expr})", is_nested
    pattern = _NUMBER_PATTERN if field.type == "double" else _INTEGER_PATTERN
    value_expr = f"if({text_expr} RLIKE r'{pattern}', try_cast({text_expr} AS {field.type}), NULL)"
    cast_failed = f"{field.name} IS NULL AND {text_expr} <> ''"
    if field.type == "double":
        cast_failed += f" OR abs({field.name}) = double('inf')"
    return value_expr, cast_failed
