"""Licence scanning with a positional index of rare words, in built-in expressions only.

The index holds, for each template, its words of the highest inverse document frequency and their
positions. Each such word in a text votes for the place at which the template would start. Where most
of a template's rare words agree on a place, its key phrases are verified there. All of this happens
within the row, so a scan shuffles nothing and no source or group of copies can be hot.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_intersect,
    array_remove,
    concat_ws,
    contains,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from playmart.llm.corpus import expand_struct, select_id_and_text, let
from playmart.llm.license_templates import TEMPLATES, Template
from playmart.operators.sizing import repartition_small_input

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A vote is one number: the template in its high bits, and below them a start that may be negative.
_TEMPLATE_STRIDE = 2**33
_START_BIAS = 2**31

_INDEX_ENTRIES_TYPE = """array<struct<
    label string, length int, slack int, quorum int, phrases array<string>,
    weights array<struct<word string, share double>>
>>"""


def compute_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """The smoothed IDF over all rows of each word of the templates, which bound the result's size."""
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    # No word is empty, so the empty string can count the rows.
    present = array_append(array_intersect(_words_column(), lit(vocabulary)), "")
    words = repartition_small_input(select_id_and_text(docs)).select(
        explode(present).alias("word")
    )
    rows_with = dict(words.groupBy("word").count().collect())
    n_rows = rows_with.get("", 0)
    return {
        word: 1 + math.log((1 + n_rows) / (1 + rows_with.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    idf: Mapping[str, float] | None = None,
    rare_words: int = 8,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Per row ``doc_id``, ``n_words`` and its ``matches``, each with ``label``, ``start``, ``coverage``.

    Words are runs of ASCII letters, digits and other than ASCII characters, with A-Z in lower case,
    and count from 0. A template is indexed by the rarer half of its words, `rare_words` at most. The
    coverage is the IDF-weighted share of its words that stand at the place. A plain phrase is found at
    every place where it stands. `idf` defaults to the :func:`inverse_frequencies` of `docs`.

    A null or empty text has no words and no matches. Every row is scanned alone, whatever its id and
    however often it occurs. An empty table gives no rows, and other columns are ignored.
    """
    index = _TemplateIndex(templates, idf or compute_idf(docs, templates), rare_words)

    def scanned(words: Column) -> Column:
        places = let(index.votes(words), index.agreed_places)
        matches = transform(places, lambda place: index.verified(words, place))
        return struct(
            size(words).cast("bigint").alias("n_words"),
            F.filter(matches, lambda match: match.coverage >= min_coverage).alias(
                "matches"
            ),
        )

    return repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", expand_struct(let(_words_column(), scanned))
    )


class _TemplateIndex:
    """The postings of the templates' rare words and what verifies each template, as constants."""

    def __init__(
        self, templates: Sequence[Template], idf: Mapping[str, float], rare_words: int
    ) -> None:
        postings, entries = defaultdict(list), []
        for number, template in enumerate(templates):
            words = _split_words(template.text)
            by_rarity = sorted(
                range(len(words)), key=lambda at: (-idf[words[at]], -len(words[at]))
            )
            rare = by_rarity[: min(rare_words, math.ceil(len(words) / 2))]
            for position in rare:
                postings[words[position]].append(
                    number * _TEMPLATE_STRIDE + _START_BIAS - position
                )
            weights = {word: idf[word] for word in words}
            entries.append(
                {
                    "label": template.label,
                    "length": len(words),
                    "slack": 2 + len(words) // 8 if template.key_phrases else 0,
                    "quorum": math.ceil(len(rare) / 2),
                    "phrases": [
                        f" {' '.join(_split_words(p))} "
                        for p in template.key_phrases or [template.text]
                    ],
                    "weights": [
                        {"word": w, "share": x / sum(weights.values())}
                        for w, x in weights.items()
                    ],
                }
            )
        self._rare_words = list(postings)
        self._postings = from_json(
            lit(json.dumps(postings)), "map<string, array<bigint>>"
        )
        self._entries = from_json(lit(json.dumps(entries)), _INDEX_ENTRIES_TYPE)

    def votes(self, words: Column) -> Column:
        """For every posting of every rare word in a text, the template and start that it implies."""

        def votes_of(word: Column, position: Column) -> Column:
            shifted = transform(
                self._postings[word], lambda posting: posting + position
            )
            return when(word.isin(self._rare_words), shifted)

        return sort_array(flatten(F.filter(transform(words, votes_of), isnotnull)))

    def agreed_places(self, votes: Column) -> Column:
        """The first vote of each cluster in which a quorum lies within the template's slack."""

        def has_quorum(vote: Column, n: Column) -> Column:
            entry = self._entry(vote)
            return get(votes, n + entry.quorum - 1) - vote <= entry.slack

        def firsts(places: Column) -> Column:
            return F.filter(
                places,
                lambda at, n: (n == 0)
                | (at - get(places, n - 1) > self._entry(at).slack),
            )

        return let(F.filter(votes, has_quorum), firsts)

    def verified(self, words: Column, place: Column) -> Column:
        """The match at a place, or null if a key phrase is missing there."""
        entry = self._entry(place)
        start = place % _TEMPLATE_STRIDE - _START_BIAS
        first = greatest(start - entry.slack, lit(0))
        length = start + entry.length + 2 * entry.slack - first

        def match(nearby: Column) -> Column:
            passage = concat_ws(" ", lit(""), nearby, lit(""))
            found = F.filter(
                entry.weights, lambda weight: array_contains(nearby, weight.word)
            )
            coverage = aggregate(
                found, lit(0.0), lambda total, weight: total + weight.share
            )
            return when(
                forall(entry.phrases, lambda phrase: contains(passage, phrase)),
                struct(
                    entry.label.alias("label"),
                    greatest(start, lit(0)).alias("start"),
                    F.round(coverage, 6).alias("coverage"),
                ),
            )

        return let(F.slice(words, (first + 1).cast("int"), length.cast("int")), match)

    def _entry(self, vote: Column) -> Column:
        return get(self._entries, floor(vote / _TEMPLATE_STRIDE).cast("int"))


def _words_column() -> Column:
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(split(lowered, _SEPARATORS), "")


def _split_words(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATORS, text.translate(_LOWER_CASE)) if word]
