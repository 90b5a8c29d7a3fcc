"""Statistics of a whole text that quality rules are written in, as built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.llm.corpus import let

WINDOW_WORDS = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Ratios that do not grow with the length of a text, as the count above and the count below the line.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def compute_text_counts(text: Column) -> Column:
    """A struct of counts for a text that is not null. Words are separated by ASCII white space.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words;
    - ``n_symbols`` of ``#*$%&|<>``, ``n_capitals``, and ``n_non_letters`` within words;
    - ``n_lines`` that hold a word, and ``n_dup_lines`` of them that equal an earlier one;
    - ``n_repeat_words``, the words in windows of five that occur more than once.
    """

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def counts(parts: Column, words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(text) - size(parts) + 1,
            "n_symbols": matches("([#*$%&|<>])"),
            "n_capitals": matches(r"(\p{Lu})"),
            "n_non_letters": matches(rf"([^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}])"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    worded_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        split(text, f"[{_WHITESPACE_CHARS}]"),
        lambda parts: let(
            array_remove(parts, ""),
            lambda words: let(worded_lines, lambda lines: counts(parts, words, lines)),
        ),
    )


def ratio_columns() -> dict[str, Column]:
    """The :data:`RATIOS` of the columns that :func:`text_counts` gives. A share of nothing is 0."""
    return {
        name: col(above) / greatest(below, lit(1))
        for name, (above, below) in RATIOS.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no window, which their hashes prove. The others sort their windows' words."""
    n_windows = size(words) - WINDOW_WORDS + 1
    places = sequence(lit(0), n_windows - 1)

    def window(place: Column) -> list[Column]:
        return [get(words, place + step) for step in range(WINDOW_WORDS)]

    def spelled(place: Column) -> Column:
        return struct(
            concat_ws(" ", *window(place)).alias("words"), place.alias("place")
        )

    def repeated_places(ordered: Column) -> Column:
        def has_equal(this: Column, n: Column) -> Column:
            return (this.words == get(ordered, n - 1).words) | (
                this.words == get(ordered, n + 1).words
            )

        return sort_array(F.filter(ordered, has_equal).place)

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, n: least(get(starts, n + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(fresh, lit(0), lambda total, more: total + more)

    hashes = transform(places, lambda place: xxhash64(*window(place)))
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(transform(places, spelled)), repeated_places), covered)
        )
    )
