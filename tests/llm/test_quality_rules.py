"""Test text statistics against a pure-Python reference, and learned rules against held-out labels."""

import re
from collections import Counter

import numpy as np

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.quality_rules import (
    Condition,
    Rule,
    apply_rules,
    learn_covering_rules,
    filter_by_rules,
    learn_rules,
)
from tests.helpers import row_multiset
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    write_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_statistics(spark, mixed_rows, tmp_path):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f",
        "#a\n \n#a\n#a\r\n \n<|>",
        "ab c d e f a bc d e f",
    ]
    rows = mixed_rows + list(enumerate(texts, 50))
    result = queries.quality_verdicts(spark, write_corpus_dir(tmp_path, rows))
    expected_counts = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert row_multiset(result.drop("rejected_by")) == Counter(
        (*row, not row[-1]) for row in expected_counts
    )


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_covering_rules(
        features,
        true_labels ^ (rng.random(6000) < 0.03),
        min_precision=0.8,
        min_support=3,
    )
    rejected = np.any(
        [
            np.all([c.holds(features) for c in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == true_labels).mean() > 0.99
    assert len(rules) <= 4


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 3000))))
    for is_bad in (rng.random(3000) < 0.1, np.ones(3000, bool), np.zeros(3000, bool)):
        assert (
            learn_covering_rules(features, is_bad, min_precision=0.8, min_support=3)
            == []
        )


def test_rules_generalise_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.where("doc_id % 3 > 0"))
    predictions = (
        apply_rules(docs, rules)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .where("NOT base_failed")
    )
    confusion_matrix = row_multiset(predictions, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (Condition("symbol_share", True, 0.1), Condition("n_words", False, 30.0)),
            1,
            0,
        ),
        Rule((Condition("non_letter_share", True, 0.2),), 1, 0),
    ]
    rows = [(n, generate_text(n, n).replace(" ", "### ")) for n in (5, 20, 40)] + [
        (1, generate_text(1, 40))
    ]
    result = apply_rules(documents(spark, rows), rules)
    assert dict(row_multiset(result, "doc_id", "rejected_by").keys()) == {
        1: None,
        5: "base",
        20: "symbol_share > 0.1 AND n_words <= 30.0",
        40: "non_letter_share > 0.2",
    }
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_filter_returns_passing_rows_unchanged(spark):
    expected = Counter(
        (*row, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        if not reference_counts(row[1] or "")[-1]
    )
    assert (
        row_multiset(filter_by_rules(documents(spark, make_edge_case_rows()), []))
        == expected
    )


def test_empty_table(spark, no_documents):
    assert queries.quality_verdicts(spark, no_documents).collect() == []
