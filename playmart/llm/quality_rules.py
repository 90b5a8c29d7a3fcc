"""Quality rules as a learned decision list.

Uses sequential covering, following Cohen's "Fast Effective Rule Induction" (1995): grow a conjunction
of thresholds on two thirds of the labelled examples, prune it on the other third, remove the examples
it covers, and repeat while rules meet the minimum precision. The list becomes one ``CASE WHEN`` over
the statistics of :mod:`text_stats`, so applying it to a corpus needs no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when, xxhash64

from playmart.llm.corpus import expand_struct, sample_labelled_docs, text_or_empty
from playmart.llm.text_stats import RATIOS, ratio_columns, compute_text_counts
from playmart.operators.sizing import repartition_small_input

FEATURES = ("n_words", *RATIOS)
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """Rejects documents that match all conditions. The counts are of the training examples it covers."""

    conditions: tuple[Condition, ...]
    n_bad: int
    n_good: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules to reject documents with ``quality`` 0 that pass the base rules.

    At most `max_examples` labelled documents are used (see :func:`sample_labelled_docs`), and only
    their statistics are collected to the driver. Returns no rules unless both labels are present.
    """
    sample = _with_statistics(
        sample_labelled_docs(docs, labels, max_examples), col("doc_id"), col("label")
    )
    rows = sorted(
        sample.filter("NOT base_failed")
        .select(xxhash64("doc_id"), "label", *FEATURES)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return learn_covering_rules(
        examples,
        np.array([row.label == 0 for row in rows], bool),
        min_precision,
        min_support,
    )


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    The base rules reject text with fewer than ten words (including null or empty text) or with over
    20% of its words in repeated windows. ``rejected_by`` is "base", the first matching learned rule,
    or null. Rows are evaluated independently, regardless of id or duplicates. Empty input returns no
    rows, and other columns are ignored.
    """
    return _with_rule_results(docs, rules, col("doc_id"))


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with all their columns unchanged."""
    return (
        _with_rule_results(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )


def decision_list(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` over the statistics columns that names the first rule to reject a row."""
    rejected_by = when(col("base_failed"), "base")
    for rule in rules:
        rejected_by = rejected_by.when(expr(str(rule)), str(rule))
    return rejected_by


def learn_covering_rules(
    examples: Examples, is_bad: np.ndarray, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn rules that cover the bad examples. `examples` must be in random order.

    The number of bad examples a rule newly covers must be at least `min_support` and at least 0.1% of
    all examples, to avoid fitting label noise. The rule must reach `min_precision` both on all
    remaining examples and on the pruning set.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(is_bad), bool)
    required_support = max(min_support, len(is_bad) // 1000)
    while (remaining & is_bad).sum() >= required_support and (
        remaining & ~is_bad
    ).any():
        prune_mask = np.zeros_like(remaining)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _prune_rule(
            list(_grow_rule(examples, is_bad, remaining & ~prune_mask)),
            examples,
            is_bad,
            prune_mask,
        )
        covered = remaining & _match_all_conditions(conditions, examples)
        rule = Rule(
            tuple(conditions),
            int((covered & is_bad).sum()),
            int((covered & ~is_bad).sum()),
        )
        is_precise = all(
            is_bad[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if not (conditions and is_precise and rule.n_bad >= required_support):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> Iterator[Condition]:
    """Greedily yield the condition with the highest FOIL gain until no good example is covered."""
    while (covered & ~is_bad).any():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_splits(
                feature, values[covered], is_bad[covered]
            )
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 1e-9:
            return
        yield condition
        covered = covered & condition.holds(examples)


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(gain, margin, condition)`` for the best split in each direction. Margins break ties."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_points = np.flatnonzero(values[:-1] < values[1:])
    if not len(split_points) or not cumulative_bad[-1]:
        return
    counts_below = (cumulative_bad[split_points], split_points + 1)
    counts_above = (cumulative_bad[-1] - counts_below[0], len(values) - counts_below[1])
    for above, (n_bad, n_total) in ((False, counts_below), (True, counts_above)):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_total / is_bad.mean())
        low, high = values[split_points[gains.argmax()] :][:2].tolist()
        margin = (high - low) / (values[-1] - values[0])
        yield gains.max(), margin, Condition(
            feature, above, _pick_round_threshold(low, high)
        )


def _pick_round_threshold(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in candidates if abs(x - midpoint) <= (high - low) / 4 and x < high),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of `conditions` that maximises accuracy on the pruning set."""

    def score_prefix(length: int) -> int:
        covered = prune_mask & _match_all_conditions(conditions[:length], examples)
        return (covered & is_bad).sum() - (covered & ~is_bad).sum()

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]


def _match_all_conditions(
    conditions: Sequence[Condition], examples: Examples
) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples) for condition in conditions]
    )


def _with_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    counts = docs.select(
        *passthrough_cols, expand_struct(compute_text_counts(text_or_empty()))
    )
    return counts.withColumns({**ratio_columns(), "base_failed": expr(BASE_FAILED)})


def _with_rule_results(
    docs: DataFrame, rules: Sequence[Rule], passthrough_col: Column
) -> DataFrame:
    results = _with_statistics(
        repartition_small_input(docs), passthrough_col
    ).withColumn("rejected_by", decision_list(rules))
    return results.withColumn("kept", isnull("rejected_by"))
