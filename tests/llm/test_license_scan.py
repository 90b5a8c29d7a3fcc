"""Test base phrase matching against a brute-force scan, and detection of license notice variants."""

import re
from collections import Counter

from playmart.llm import queries
from playmart.llm.license_scan import scan_licenses
from playmart.llm.license_templates import NOTICES
from tests.helpers import row_multiset
from tests.llm.corpora import write_corpus_dir, documents, generate_text

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}


def reference_scan(text: str) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def scan_label_coverage(spark, texts) -> list[dict]:
    scanned = sorted(scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    return [{match.label: match.coverage for match in row.matches} for row in scanned]


def test_base_phrases(spark, mixed_rows, tmp_path):
    texts = [
        "CC BY cc-by CC_BY by cc cc",
        "rights reserved all rights",
        "ALL\nRights... reserved.General Public License",
        "all rights reserved écc by general public licenseé",
        "general general public public license",
        "cc by " * 5000,
    ]
    rows = mixed_rows + list(enumerate(texts, 50))
    result = queries.license_labels(spark, write_corpus_dir(tmp_path, rows))
    assert row_multiset(result.drop("labels", "score")) == Counter(
        (doc_id, *reference_scan(text or "")) for doc_id, text in rows
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_detects_every_notice_standalone_and_embedded(spark):
    texts = [
        text
        for n in NOTICES
        for text in (
            n.text,
            f"{generate_text(1, 40)} {n.text.upper()} {generate_text(2, 40)}",
        )
    ]
    for index, coverage_by_label in enumerate(scan_label_coverage(spark, texts)):
        assert NOTICES[index // 2].label in coverage_by_label


def test_tolerates_rewording_but_requires_key_phrases_and_word_order(spark):
    grant = (
        "Permission is hereby granted, {}, to every person obtaining one copy of this great software and "
        "associated documentation files (the Software), to deal in the Software without restriction"
    )
    reworded, missing_key_phrase, reordered, other_version, truncated, clean = (
        scan_label_coverage(
            spark,
            [
                grant.format("free of charge"),
                grant.format("for a fee"),
                " ".join(reversed(grant.format("free of charge").split())),
                "Licensed under the GNU General Public License, version 2.",
                "Apache License, Version 2.0",
                generate_text(3, 500) + " the license is free and public",
            ],
        )
    )
    assert 0.6 < reworded["mit"] < 1
    assert missing_key_phrase == reordered == clean == {}
    assert set(other_version) == {"gpl", "gpl-2.0"}
    assert set(truncated) == {"apache-2.0"}


def test_empty_table(spark, no_documents):
    assert queries.license_labels(spark, no_documents).collect() == []
