"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.llm.expressions import (
    ngram_hashes,
    let,
    positions,
    split_lines,
    split_words,
    strip_whitespace,
)
from fleetmetrics.llm.frames import with_struct_fields

_REPEAT_WINDOW = 3


def _count_characters(text: Column, members: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{members}]+", ""))


def _count_repeat_words(words: Column) -> Column:
    """Sorting the windows by hash brings equal ones together, in time n log n for any text."""

    def covered(windows: Column) -> Column:
        equal_to_next = F.filter(
            positions(F.size(windows) - 1),
            lambda at: windows[at].hash == windows[at + 1].hash,
        )
        members = F.transform(
            equal_to_next,
            lambda at: F.array(
                *(
                    windows[at + twin]["start"] + n
                    for twin in (0, 1)
                    for n in range(_REPEAT_WINDOW)
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(members)))

    numbered = F.transform(
        ngram_hashes(words, _REPEAT_WINDOW),
        lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
    )
    return let(F.sort_array(numbered), covered)


def with_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds these counts, all 0 for a null or blank text. Words are split at ASCII white space.

    - ``n_words``, and ``word_chars``, the characters in them;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_non_letters`` and ``n_capitals`` among those;
    - ``n_lines`` that have a word, and ``n_dup_lines``, those equal to an earlier one;
    - ``n_repeat_words``, which lie in a run of three words that occurs more than once.
    """

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def record(characters: Column) -> Column:
            values = {
                "n_words": F.size(words),
                "word_chars": F.length(characters),
                "n_symbols": _count_characters(characters, "#*$%&|<>"),
                "n_non_letters": F.length(
                    F.regexp_replace(characters, r"[\p{L}\p{M}]+", "")
                ),
                "n_capitals": _count_characters(characters, r"\p{Lu}"),
                "n_lines": F.size(lines),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _count_repeat_words(words),
            }
            return F.struct(
                *(value.cast("long").alias(name) for name, value in values.items())
            )

        return let(F.array_join(words, ""), record)

    text = F.col(text_col)
    filled_lines = F.filter(
        split_lines(text), lambda line: strip_whitespace(line) != ""
    )
    parts = F.struct(split_words(text).alias("words"), filled_lines.alias("lines"))
    return with_struct_fields(docs, let(parts, counts))
