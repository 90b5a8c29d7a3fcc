"""Exact string similarity join for a maximum edit distance of two.

If a string is split into four segments, two edits leave at least two of them unchanged (the pigeonhole
filter of Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are therefore bucketed by pairs of
segments and only compared within a bucket.

Buckets become oversized when many strings share half their characters, such as numbered episode
titles. These buckets are not compared pairwise. Instead, the half that may differ (the remainder,
``rest``) is stripped of its common prefix and suffix and split again, until the buckets are small or
only two characters remain. This produces no false negatives.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, levenshtein, reverse

from playmart.functions.evaluation import prevent_inlining
from playmart.operators.joins import skew_join
from playmart.operators.relational import union_all
from playmart.session import get_shuffle_partitions
from playmart.warehouse import materialize

_NUM_SEGMENTS = 4

# A layout specifies two editable segments and the length change of each. The layouts for the two
# halves also cover strings with one edited segment or none.
_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_HALVES = [(0, 1), (2, 3)]
_UNCHANGED_LAYOUTS = [(*pair, 0, 0) for pair in _SEGMENT_PAIRS]
_EDITED_LAYOUTS = [
    *(
        (*pair, *deltas)
        for pair in _SEGMENT_PAIRS
        for deltas in product((-1, 0, 1), repeat=2)
    ),
    *(
        (*half, *deltas)
        for half in _HALVES
        for deltas in ((-2, 0), (2, 0), (0, -2), (0, 2))
    ),
]

# Two strings can always be aligned so that edits occur only at mismatches. A segment where a probe
# matches every target in a bucket is therefore unedited, unless characters are appended to the string.
# The probe is already paired with those targets in the bucket for one half, so this bucket can be skipped.
_IS_REDUNDANT_BUCKET = f"""
    i div 2 <> j div 2
    AND (segment_i <=> only_i OR (segment_j <=> only_j AND NOT (j = {_NUM_SEGMENTS - 1} AND gain_j > 0)))"""


def find_nearest_within_two_edits(
    probes: DataFrame, targets: DataFrame, max_bucket_size: int = 200
) -> DataFrame:
    """Return each probe's nearest target within a Levenshtein distance of 2, if there is one.

    Both inputs have non-null ``id`` and ``text`` columns. The result has the ``probe`` and
    ``target`` IDs and their ``distance`` in code points. Ties are broken by the smallest target ID.

    Args:
        max_bucket_size: Maximum number of targets a bucket can hold without being split again.
    """
    initial_exprs = ["id", "text", "0L AS bucket", "text AS rest"]
    state_cols = ["id", "text", "bucket", "rest"]
    targets = (
        targets.groupBy("text").agg(expr("min(id) AS id")).selectExpr(*initial_exprs)
    )
    probes = materialize(probes.selectExpr(*initial_exprs))
    targets = materialize(targets)
    matches = []
    while True:
        probes = _assign_buckets(probes, _EDITED_LAYOUTS)
        targets = _assign_buckets(targets, _UNCHANGED_LAYOUTS)
        oversized = materialize(_find_oversized_buckets(targets, max_bucket_size))
        if oversized.isEmpty():
            matches.append(_compare_within_buckets(probes, targets))
            break
        matches.append(
            _compare_within_buckets(
                probes,
                skew_join(targets, oversized, "bucket", "left_anti", spread_by="id"),
            )
        )
        probes = skew_join(probes, oversized, "bucket", "inner", spread_by="id")
        probes = materialize(
            probes.filter(f"NOT ({_IS_REDUNDANT_BUCKET})").select(state_cols).distinct()
        )
        probed_buckets = probes.select("bucket").distinct()
        targets = materialize(
            skew_join(
                targets, probed_buckets, "bucket", "inner", spread_by="id"
            ).select(state_cols)
        )
        probes, targets = _strip_common_affixes(probes, targets)
        matches.append(
            _compare_short_remainders(
                probes.filter("NOT can_cut"), targets.filter("NOT can_cut")
            )
        )
        probes = probes.filter("can_cut")
        targets = targets.filter("can_cut")
    nearest = (
        union_all(matches)
        .groupBy("probe")
        .agg(expr("min((distance, target)) AS nearest"))
    )
    return nearest.select("probe", "nearest.target", "nearest.distance")


def _assign_buckets(
    texts: DataFrame, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Return one row per string and layout, with its remainder and a bucket hashed from the unedited segments.

    Segment boundaries are those of the target, whose length is derived from the layout's length changes.
    """
    exploded = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "id"
    ).selectExpr(
        "*", f"inline(array({', '.join(map(str, layouts))})) AS (i, j, gain_i, gain_j)"
    )
    bounds = exploded.selectExpr(
        "*",
        "length(rest) - gain_i - gain_j AS n",
        f"int(n * i div {_NUM_SEGMENTS}) AS from_i",
        f"int(n * (i + 1) div {_NUM_SEGMENTS}) + gain_i AS to_i",
        f"int(n * j div {_NUM_SEGMENTS}) + gain_i AS from_j",
        f"int(n * (j + 1) div {_NUM_SEGMENTS}) + gain_i + gain_j AS to_j",
    )

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    unedited_sql = f"{substring_sql('0', 'from_i')}, {substring_sql('to_i', 'from_j')}, substring(rest, to_j + 1)"
    return bounds.filter("n >= 0 AND from_i <= to_i AND from_j <= to_j").selectExpr(
        "id",
        "text",
        "i",
        "j",
        "gain_j",
        f"xxhash64(bucket, n, i, j, {unedited_sql}) AS bucket",
        f"xxhash64({substring_sql('from_i', 'to_i - gain_i')}) AS segment_i",
        f"xxhash64({substring_sql('from_j', 'to_j - gain_j')}) AS segment_j",
        f"{substring_sql('from_i', 'to_i')} || {substring_sql('from_j', 'to_j')} AS rest",
    )


def _find_oversized_buckets(targets: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return buckets with more than `max_bucket_size` targets, and any editable segment their targets all share."""
    common_segment_cols = [
        expr(
            f"if(min(segment_{side}) = max(segment_{side}), min(segment_{side}), NULL) AS only_{side}"
        )
        for side in "ij"
    ]
    return (
        targets.groupBy("bucket")
        .agg(expr("count(*) AS size"), *common_segment_cols)
        .filter(f"size > {max_bucket_size}")
    )


def _strip_common_affixes(
    probes: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip the prefix (``head``) and suffix (``tail``) common to each bucket's targets.

    If a probe matches an affix exactly, only that affix is removed. Otherwise the probe's affix may be
    up to two characters longer or shorter, and every variant that stays within two edits is kept.
    ``can_cut`` flags remainders that can be split further.
    """

    def common_prefix_sql(a: str, b: str) -> str:
        return f"left({a}, size(filter(sequence(1, length({a})), n -> left({a}, n) = left({b}, n))))"

    def affix_lengths_sql(affix: str, is_exact_sql: str) -> str:
        length_range_sql = (
            f"sequence(greatest(length({affix}) - 2, 0), length({affix}) + 2)"
        )
        return (
            f"explode(if({is_exact_sql}, array(length({affix})), {length_range_sql}))"
        )

    bucket_bounds = targets.groupBy("bucket").agg(
        *(f(c) for c in ("rest", reverse("rest")) for f in (F.min, F.max))
    )
    affixes = materialize(
        bucket_bounds.toDF("bucket", "a", "b", "y", "z").selectExpr(
            "bucket",
            f"{common_prefix_sql('a', 'b')} AS head",
            f"reverse({common_prefix_sql('y', 'z')}) AS tail",
            "length(a) - length(head) - length(tail) AS width",
        )
    )
    probes, targets = (
        skew_join(df, affixes, "bucket", "inner", spread_by="id")
        for df in (probes, targets)
    )
    output_exprs = ["id", "text", "bucket", "width > 2 AS can_cut"]
    affix_distance_sql = (
        "levenshtein(left(rest, front), head) + levenshtein(right(body, back), tail)"
    )
    stripped_probes = (
        probes.selectExpr(
            "*", f"{affix_lengths_sql('head', 'startswith(rest, head)')} AS front"
        )
        .selectExpr("*", "substring(rest, front + 1) AS body")
        .selectExpr("*", f"{affix_lengths_sql('tail', 'endswith(body, tail)')} AS back")
        .filter(
            f"front + back <= length(rest) AND {affix_distance_sql} + abs(length(body) - back - width) <= 2"
        )
        .selectExpr(*output_exprs, "left(body, length(body) - back) AS rest")
    )
    return materialize(stripped_probes.distinct()), targets.selectExpr(
        *output_exprs, "substr(rest, length(head) + 1, width) AS rest"
    )


def _compare_within_buckets(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the probe-target pairs in each bucket that are within two edits.

    Comparing the short remainders first filters out most non-matches. The full strings must still be
    verified, because a character may have moved from one editable segment to the other.
    """
    probe_side = probes.selectExpr("bucket", "id AS probe", "text", "rest")
    target_side = targets.selectExpr(
        "bucket", "id AS target", "text AS target_text", "rest AS target_rest"
    )
    distance = prevent_inlining(levenshtein("text", "target_text", 2))
    return (
        skew_join(probe_side, target_side, "bucket", "inner", spread_by="probe")
        .filter("levenshtein(rest, target_rest, 2) >= 0")
        .select("probe", "target", "text", "target_text")
        .distinct()
        .select("probe", "target", distance.alias("distance"))
        .filter("distance >= 0")
    )


def _compare_short_remainders(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find matches in oversized buckets whose targets differ by at most two characters.

    The distance to such a target depends only on which of those characters the probe also has, so
    only the target with the smallest ID is kept for each wildcard pattern.
    """

    def expand_wildcards(
        texts: DataFrame, first_chars_sql: str, second_chars_sql: str
    ) -> DataFrame:
        return (
            texts.selectExpr(
                "*", f"explode(array_union(array(''), {first_chars_sql})) AS first"
            )
            .selectExpr(
                "*", f"explode(array_union(array(''), {second_chars_sql})) AS second"
            )
            .selectExpr(
                "id", "text", "rest", "xxhash64(bucket, first, second) AS bucket"
            )
        )

    target_patterns = expand_wildcards(
        targets, "array(substring(rest, 1, 1))", "array(substring(rest, 2, 1))"
    )
    min_targets = target_patterns.groupBy("bucket").agg(
        expr("min((id, text, rest)) AS target")
    )
    chars_sql = "split(rest, '')"
    return _compare_within_buckets(
        expand_wildcards(probes, chars_sql, chars_sql),
        min_targets.select("bucket", "target.*"),
    )
