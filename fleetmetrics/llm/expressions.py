"""Column expressions for text, word arrays and position arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text_col: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(text_col).cast("string"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On pure ASCII, lower() gives the same result many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_lines(text: Column) -> Column:
    """Split text into lines. Null or empty text yields one empty line."""
    return F.split(or_empty(text), "\n")


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words. Null text yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ngram_hashes(words: Column, size: int) -> Column:
    """Return the 64-bit hash of each n-gram of ``size`` words, in order."""
    return F.transform(
        positions(F.size(words) - size + 1),
        lambda start: F.xxhash64(
            words[start], *(words[start + offset] for offset in range(1, size))
        ),
    )


def run_boundaries(indices: Column) -> Column:
    """Return the sorted start and exclusive end boundaries of each run of consecutive indices.

    For example, the set {2, 3, 7} yields [2, 4, 7, 8].
    """
    next_indices = F.transform(indices, lambda index: index + 1)
    return F.sort_array(
        F.concat(
            F.array_except(indices, next_indices), F.array_except(next_indices, indices)
        )
    )


def boundaries_to_runs(boundaries: Column) -> Column:
    """Pair run boundaries into structs of ``start`` and exclusive ``end``."""
    return let(
        boundaries,
        lambda bounds: F.transform(
            positions(F.shiftright(F.size(bounds), 1)),
            lambda i: F.struct(
                bounds[2 * i].alias("start"), bounds[2 * i + 1].alias("end")
            ),
        ),
    )
