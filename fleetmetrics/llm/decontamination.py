"""Detects benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash in each sliding
window as a fingerprint. Texts that share a full window select the same k-gram from it, so a join on
fingerprints finds every such passage. Each hit is expanded into the surrounding candidate passages,
which are then verified by exact match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.llm.expressions import (
    ngram_hashes,
    let,
    lower_ascii,
    positions,
    run_boundaries,
    boundaries_to_runs,
    split_words,
)
from fleetmetrics.llm.frames import join_by_key, row_key, temp_column_name
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.storage.scratch import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# A hash's low bits are replaced with its window offset, so the minimum also encodes its position.
_OFFSET_MASK = 0xFF
# Broadcasting this many fingerprints uses about 150 MB per executor.
_MAX_BROADCAST_FINGERPRINTS = 2_000_000


class _WinnowingScheme(NamedTuple):
    """Winnowing scheme that uses ``gram``-word hashes to detect all shared ``span``-word passages."""

    span: int
    gram: int

    @property
    def width(self) -> int:
        return self.span - self.gram + 1

    def lowest(self, hashes: Column, start: Column) -> Column:
        """Return the leftmost minimum hash in a window, with its offset in the low bits."""
        packed_hashes = [
            hashes[start + offset].bitwiseAND(~_OFFSET_MASK).bitwiseOR(offset)
            for offset in range(self.width)
        ]
        return F.least(*packed_hashes) if self.width > 1 else packed_hashes[0]


def _select_scheme(size: int, window: int, gram: int) -> _WinnowingScheme:
    """Select a scheme by passage size. Items shorter than the window use one of two denser ones."""
    if size == window:
        return _WinnowingScheme(window, min(gram, window))
    return _WinnowingScheme(4, 3) if size >= 4 else _WinnowingScheme(1, 1)


def _tokenize(text: Column) -> Column:
    return split_words(lower_ascii(text), _WORD_PATTERN)


def _item_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``passage`` per ``item_id``, with its ``size`` in words."""
    size = F.least(F.size("words"), F.lit(window))
    return (
        benchmark.select(
            "item_id", evaluate_once(_tokenize(F.col("text"))).alias("words")
        )
        .filter(size > 0)
        .withColumn("start", F.explode(positions(F.size("words") - size + 1)))
        .select(
            "item_id",
            F.array_join(F.slice("words", F.col("start") + 1, size), " ").alias(
                "passage"
            ),
            size.alias("size"),
        )
        .distinct()
    )


def _index_benchmark(benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Build two lookups: ``passage`` to ``size`` and ``owners``, and ``owners`` to ``item_ids``.

    ``owners`` is a 128-bit hash of a set of items. Both tables have unique keys, so joins do not
    fan out even if thousands of items start with the same instructions.
    """
    item_passages = materialize(_item_passages(benchmark, window))
    item_set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "item_id")) for salt in range(2))
    )
    passages = materialize(
        item_passages.groupBy("passage", "size").agg(item_set_hash.alias("owners"))
    )
    item_lists = (
        join_lookup_table(item_passages, passages.drop("size"), ["passage"], "inner")
        .groupBy("owners")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return passages, materialize(item_lists)


def _passage_fingerprints(passages: DataFrame, scheme: _WinnowingScheme) -> DataFrame:
    """Return the distinct passage fingerprints. A text containing a passage has its fingerprint."""
    hashes = let(
        F.split("passage", " "), lambda words: ngram_hashes(words, scheme.gram)
    )
    min_hash = let(hashes, lambda bound_hashes: scheme.lowest(bound_hashes, F.lit(0)))
    return passages.select(
        min_hash.bitwiseAND(~_OFFSET_MASK).alias("fingerprint")
    ).distinct()


def _winnow(
    tokenized: DataFrame, scheme: _WinnowingScheme, max_passage_size: int
) -> DataFrame:
    """Return each ``fingerprint`` with the ``start`` of the first window that selects it.

    ``place`` is its word offset in that window; ``context`` has the words of all candidate passages.
    """
    hashes, start = F.col("hashes"), F.col("start")
    fingerprint = F.col("fingerprint")
    offset = F.col("place")
    # A window selects a new k-gram if its minimum just entered or the previous minimum just left.
    previous_hash = F.get(hashes, start - 1).bitwiseAND(~_OFFSET_MASK)
    is_new = (
        (start == 0) | (offset == scheme.width - 1) | (previous_hash <= fingerprint)
    )
    return (
        tokenized.withColumn(
            "hashes", evaluate_once(ngram_hashes(F.col("words"), scheme.gram))
        )
        .withColumn("start", F.explode(positions(F.size(hashes) - scheme.width + 1)))
        .withColumn("lowest", evaluate_once(scheme.lowest(hashes, start)))
        .withColumn("fingerprint", F.col("lowest").bitwiseAND(~_OFFSET_MASK))
        .withColumn("place", F.col("lowest").bitwiseAND(_OFFSET_MASK).cast("int"))
        .filter(is_new)
        .withColumn("context", F.slice("words", start + 1, offset + max_passage_size))
        .select("row_key", "n_words", "fingerprint", "start", "place", "context")
    )


def _expand_hits_to_passages(hits: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return every ``passage`` of the given sizes whose first window could have selected a hit."""
    shift = F.col("shift")
    passages = [
        F.array_join(F.slice("context", shift + 1, size), " ") for size in sizes
    ]
    return hits.withColumn("shift", F.explode(positions(F.col("place") + 1))).select(
        "row_key",
        "n_words",
        (F.col("start") + shift).alias("start"),
        F.explode(F.array(*passages)).alias("passage"),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 5,
    max_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_fingerprints: int = _MAX_BROADCAST_FINGERPRINTS,
) -> DataFrame:
    """Return one row per distinct document with a passage from ``benchmark`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation, and null text has no words. The output columns are
    ``row_key``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (their ranges, by word
    index), ``item_ids`` and ``contaminated`` (at least ``max_percent`` of the words match). Item
    ids are deduplicated; an item with a null id counts towards matches but is not listed.

    The benchmark's fingerprints are counted and, if there are at most ``broadcast_fingerprints``,
    broadcast so that only hits are shuffled. Larger sets use a shuffle join, with the same result.
    """
    if gram < 1 or not 1 <= window <= _OFFSET_MASK:
        raise ValueError(
            f"gram must be positive and window between 1 and {_OFFSET_MASK}"
        )
    passages, item_lists = _index_benchmark(benchmark, window)
    sizes_by_scheme = {_select_scheme(window, window, gram): [window]}
    for (size,) in (
        passages.select("size").filter(F.col("size") < window).distinct().collect()
    ):
        sizes_by_scheme.setdefault(_select_scheme(size, window, gram), []).append(size)

    tokenized = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        evaluate_once(_tokenize(F.col(text_col))).alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))

    def find_candidates(scheme: _WinnowingScheme, sizes: list[int]) -> DataFrame:
        scheme_passages = passages.filter(F.col("size").isin(sizes))
        fingerprints = materialize(_passage_fingerprints(scheme_passages, scheme))
        if fingerprints.count() <= broadcast_fingerprints:
            fingerprints = F.broadcast(fingerprints)
        return _expand_hits_to_passages(
            _winnow(tokenized, scheme, max(sizes)).join(
                fingerprints, "fingerprint", "semi"
            ),
            sizes,
        )

    candidates = reduce(
        DataFrame.union, (find_candidates(*entry) for entry in sizes_by_scheme.items())
    )
    matches_by_item_set = (
        join_lookup_table(candidates, passages, ["passage"], "inner")
        .groupBy("row_key", "n_words", "owners")
        .agg(F.collect_set(F.struct("start", "size")).alias("places"))
    )
    matched_positions = F.transform(
        "places", lambda span: F.sequence(span.start, span.start + span.size - 1)
    )
    n_hit = F.size("hit").cast("long")
    return (
        join_lookup_table(matches_by_item_set, item_lists, ["owners"], "inner")
        .groupBy("row_key", "n_words")
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn(
            "hit", evaluate_once(F.array_distinct(F.flatten(matched_positions)))
        )
        .select(
            "row_key",
            "n_words",
            n_hit.alias("n_hit"),
            boundaries_to_runs(run_boundaries(F.col("hit"))).alias("spans"),
            "item_ids",
            (100 * n_hit >= max_percent * F.col("n_words")).alias("contaminated"),
        )
    )


def contamination_report(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id and `find_overlaps` columns for every row, with zeros if it has no overlap."""
    word_counts = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        F.size(split_words(F.col(text_col), _WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    joined, overlap_col = join_by_key(word_counts, F.col("row_key"), overlaps)
    defaults = {
        "n_hit": 0,
        "spans": F.array(),
        "item_ids": F.array(),
        "contaminated": False,
    }
    return joined.select(
        F.col("row_key.id").alias(id_col),
        "n_words",
        *(
            F.coalesce(F.col(overlap_col)[name], F.lit(default)).alias(name)
            for name, default in defaults.items()
        ),
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the rows that `find_overlaps` flagged as contaminated, leaving the rest unchanged."""
    key_col = temp_column_name()
    contaminated = materialize(
        overlaps.filter("contaminated").select(F.col("row_key").alias(key_col))
    )
    return docs.join(contaminated, row_key(id_col, text_col) == F.col(key_col), "anti")
