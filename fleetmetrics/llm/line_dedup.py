"""Remove lines that appear in an earlier document, such as menus and licence footers.

Duplicate detection shuffles line hashes rather than text. The hashes are range-partitioned, sorted
by document and position, and compared with their first occurrence in a streaming pass. The result
is a small bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.llm.expressions import (
    let,
    lower_ascii,
    run_boundaries,
    boundaries_to_runs,
    split_lines,
    strip_whitespace,
)
from fleetmetrics.llm.frames import join_by_key, row_key
from fleetmetrics.storage.scratch import materialize

# Use 128 bits, since 64-bit hashes would collide in a corpus with a trillion lines.
_HASH_COLUMNS = ("hash_high", "hash_low")


def _line_hashes(
    docs: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of hashes for each line that is long enough to deduplicate."""
    keyed = docs.select(
        row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    return (
        keyed.select(
            "row_key",
            F.posexplode(split_lines(F.col("text"))).alias("position", "line"),
        )
        .withColumn("line", strip_whitespace(F.col("line")))
        .filter(F.length("line") >= min_length)
        .withColumn("key", evaluate_once(lower_ascii(F.col("line"))))
        .select(
            *(
                F.xxhash64(F.lit(salt), "key").alias(name)
                for salt, name in enumerate(_HASH_COLUMNS)
            ),
            "row_key.*",
            "position",
        )
    )


def _mark_first_document(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Set ``first`` on the lines of the earliest document in each ``partition_cols`` group."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_last("id"), "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first = F.col("id").eqNullSafe(F.first("id").over(window))
    return lines.repartitionByRange(*partition_cols).withColumn("first", is_first)


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``row_key`` and a ``flips`` bitmap for each document that has lines to drop.

    ``flips`` is run-length encoded: it lists the zero-based line numbers where the state toggles
    between keep and drop, starting from keep. For example, [2, 4] drops the third and fourth lines.

    Comparison ignores ASCII case and leading or trailing whitespace. A line of at least
    ``min_length`` characters is kept only in the lowest-id document that contains it, which retains
    all its occurrences. Rows that share an id count as one document, and null ids sort last.
    """
    # Materialize so that sampling the range bounds does not hash every text a second time.
    lines = materialize(_line_hashes(docs, min_length, id_col, text_col))
    # Deduplicate within shards before the global pass to limit skew from very common lines.
    n_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = lines.withColumn("shard", F.pmod(F.hash("id"), F.lit(n_shards)))
    shard_flags = _mark_first_document(sharded, *_HASH_COLUMNS, "shard").drop("shard")
    global_flags = _mark_first_document(shard_flags.filter("first"), *_HASH_COLUMNS)
    return (
        shard_flags.unionByName(global_flags)
        .filter("NOT first")
        .groupBy(F.struct("id", "text_hash").alias("row_key"))
        .agg(F.collect_set("position").alias("dropped"))
        .select("row_key", run_boundaries(F.col("dropped")).alias("flips"))
    )


def _kept_lines(lines: Column, flips: Column) -> Column:
    runs = boundaries_to_runs(
        F.concat(F.array(F.lit(0)), flips, F.array(F.size(lines)))
    )
    return F.flatten(
        F.transform(
            runs,
            lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]),
        )
    )


def _remaining_text(text: Column, flips: Column) -> Column:
    deduped = let(
        split_lines(text), lambda lines: F.array_join(_kept_lines(lines, flips), "\n")
    )
    return F.when(flips.isNotNull() & text.isNotNull(), deduped).otherwise(text)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Filter each text's lines by its bitmap.

    Rows are kept even if all their lines are dropped, and null texts stay null.
    """
    joined, bitmap_col = join_by_key(docs, row_key(id_col, text_col), bitmaps)
    remaining = _remaining_text(F.col(text_col), F.col(bitmap_col)["flips"])
    return joined.withColumn(text_col, remaining).drop(bitmap_col)


def removal_report(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, deduplicated text, original ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line.
    """
    joined, bitmap_col = join_by_key(docs, row_key(id_col, text_col), bitmaps)
    text = F.col(text_col)
    flips = F.col(bitmap_col)["flips"]
    n_dropped = F.aggregate(
        boundaries_to_runs(flips), F.lit(0), lambda acc, run: acc + run.end - run.start
    )
    return joined.select(
        id_col,
        _remaining_text(text, flips).alias(text_col),
        F.size(split_lines(text)).cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents using `build_keep_bitmaps` and `apply_bitmaps`."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, id_col, text_col), id_col, text_col
    )
