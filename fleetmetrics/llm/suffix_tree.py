"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root holds the smoothed unigram distribution. The other nodes are frequent contexts whose
next-word distribution diverges from that of their suffix. Each word is scored using the longest
such context that precedes it.

Counts are exact and cover all training texts. The tree grows with the corpus, so it is stored as a
table of n-grams, each with the weight that one occurrence adds to a text's score. Only the head
(the most frequent n-grams) is sent to every executor; the tail is joined. Bloom filters drop most
n-grams that are not in the table before the shuffles, and do not affect the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, islice, product
from operator import itemgetter
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.batches import (
    with_arrow_columns,
    sizes_to_offsets,
    pack,
    iter_slices,
    unpack,
)
from fleetmetrics.llm.expressions import sanitize_utf8
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.session import changed_settings, task_count
from fleetmetrics.storage.scratch import interim_tables, materialize

# End-of-text token, also used as the first word's context. It cannot collide, as no word is empty.
END_TOKEN = ""
_ROOT_PSEUDO_COUNT = 0.5
_MIN_MASS = 1e-12
_COUNTING_SLICE_BYTES = 8 * 2**20
_TOKENS_PER_BUCKET = 2**19
_KEYS_PER_BUCKET = 2**18
_SCORED_TOKENS_PER_BUCKET = 2**23
_BUCKETS_PER_TASK = 4
_RECORDS_PER_RUN = 2**20
# An undersized Bloom filter only passes more false positives on to the exact steps.
_MOST_FILTER_BLOCKS = 2**21
# Tail n-grams are joined in this many parts, so only one part's shuffle is on disk at a time.
_JOIN_PARTS = 4
_MATERIALIZE_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class _Codebook:
    """Encodes common words as short uppercase codes, which cannot collide with lowercased tokens."""

    def __init__(self, words: pa.Array) -> None:
        codes = (
            code for size in count(1) for code in product(ascii_uppercase, repeat=size)
        )
        self.words = words
        self._codes = pa.array(map("".join, islice(codes, len(words))), pa.string())

    def shorten(self, tokens: pa.Array) -> pa.Array:
        """Replace each token with its code, leaving tokens without a code unchanged."""
        tokens = tokens.cast(pa.string())
        return pc.coalesce(self._codes.take(pc.index_in(tokens, self.words)), tokens)


@dataclass(frozen=True)
class LanguageModel:
    """A trained suffix tree and its vocabulary of ``token`` and ``count`` rows."""

    tree: DataFrame
    """One row per word or frequent n-gram, with its ``key``, ``length``, ``count``, log10 ``weight``
    and whether it is ``retained`` as a context. Keys are space-separated encoded tokens."""
    codebook: _Codebook
    head_count: float
    """The minimum count for an n-gram to be sent to every executor."""
    vocabulary: DataFrame
    train_tokens: int
    root_mass: float
    """The sum of the root's smoothed counts, including one pseudocount for all unknown words."""


def _materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with shuffle cleanup enabled, so shuffle files do not accumulate."""
    with changed_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased words, appending a space to produce a final `END_TOKEN`."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(padded)))


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by its first, middle and last eight bytes, or in full if over 24 bytes."""
    data, offsets = unpack(words)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    sizes = np.diff(offsets)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)[
        np.minimum(sizes, 8)
    ]
    hashes = sizes.astype(np.uint64) << 56
    last_start = np.maximum(sizes - 8, 0)
    for start in (0, last_start >> 1, last_start):
        hashes += windows[offsets[:-1] + start] & masks
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> 32
    if len(long_indices := np.flatnonzero(sizes > 24)):
        long_words = words.take(long_indices).to_numpy(zero_copy_only=False)
        hashes[long_indices] = pd.util.hash_array(long_words, categorize=False)
    return hashes


def _combine_hashes(word_hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes, given as one array per word position, into n-gram hashes."""
    return reduce(lambda acc, x: acc * np.uint64(0x9E3779B97F4A7C15) + x, word_hashes)


class _Ngrams:
    """The n-grams ending at each token in a batch of texts.

    Indexing before the first token wraps around to the last, which is an `END_TOKEN`.
    """

    def __init__(self, texts: pa.Array, codebook: _Codebook) -> None:
        tokens = _tokenize(texts)
        encoded = tokens.values.dictionary_encode()
        self.offsets = tokens.offsets.to_numpy()
        self.words = codebook.shorten(encoded.dictionary)
        self.numbers = encoded.indices.to_numpy()
        self._hashes = _hash_words(self.words)[self.numbers]

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of n-grams that start no earlier than the `END_TOKEN` before their text."""
        starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        return np.arange(len(starts)) - starts + 2 >= length

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of each n-gram."""
        return _combine_hashes(
            np.roll(self._hashes, lag) for lag in reversed(range(length))
        )

    def distinct(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the n-grams at ``ends``, returning one end position and a count for each."""
        ngram_ids = self.numbers[ends].astype(np.int64)
        for lag in range(1, length):
            ngram_ids, _ = pd.factorize(
                ngram_ids * len(self.words) + self.numbers[ends - lag]
            )
        counts = np.bincount(ngram_ids)
        distinct_ends = np.empty(len(counts), np.int64)
        distinct_ends[ngram_ids] = ends
        return distinct_ends, counts

    def keys(self, ends: np.ndarray, length: int) -> pa.Array:
        """Return the keys of the n-grams ending at the given token positions."""
        words = (
            self.words.take(self.numbers[ends - lag]) for lag in reversed(range(length))
        )
        return pc.binary_join_element_wise(*words, " ")


def _bloom_probes(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a 64-bit Bloom filter block and a mask of its three bits in that block."""
    bits = reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> shift & 63) for shift in (14, 20, 26)),
    )
    return (hashes >> 32).view(np.int64) * n_blocks >> 32, bits.view(np.int64)


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a Bloom filter on the ``key`` column of a materialized table and return its blocks."""
    n_blocks = min(ngrams.count() // 2 + 1, _MOST_FILTER_BLOCKS)

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["key"], " ")
            hashes, offsets = _hash_words(words.values), words.offsets.to_numpy()
            for length in np.unique(lengths := np.diff(offsets)):
                starts = offsets[:-1][lengths == length]
                ngram_hashes = _combine_hashes(
                    hashes[starts + i] for i in range(length)
                )
                yield pa.record_batch(
                    [*_bloom_probes(ngram_hashes, n_blocks)], ["block", "bits"]
                )

    probes = ngrams.select("key").mapInArrow(compute_probes, "block long, bits long")
    spark = ngrams.sparkSession
    with changed_settings(spark, _MATERIALIZE_CONF), interim_tables(spark) as store:
        nonempty = store(
            probes.groupBy("block").agg(F.bit_or("bits").alias("bits"))
        ).toArrow()
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonempty["block"].to_numpy()] = nonempty["bits"].to_numpy()
    return blocks


def _might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices, bits = _bloom_probes(hashes, len(blocks))
    return blocks[indices] & bits == bits


def _bucket_count(spark: SparkSession, size: int, size_per_bucket: int) -> int:
    """Choose a bucket count that bounds the bucket size and gives each core several buckets.

    Each task emits one packed row per bucket. If the bucket count scaled with the shuffle partition
    count, as the task count does, those rows would grow quadratically in number and be nearly empty.
    """
    return _BUCKETS_PER_TASK * task_count(
        spark, size, _BUCKETS_PER_TASK * size_per_bucket
    )


def _partition_by_hash(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort hashes by bucket, the non-empty buckets, and their offsets."""
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
    sizes = np.bincount(buckets)
    nonempty = np.flatnonzero(sizes)
    return (
        np.argsort(buckets, kind="stable"),
        nonempty.astype(np.int32),
        sizes_to_offsets(sizes[nonempty]),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``, pre-aggregating within tasks before the shuffle."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"], _COUNTING_SLICE_BYTES):
                counts = pc.value_counts(_tokenize(batch["text"][part]).values)
                yield pa.record_batch(counts.flatten(), ["token", "count"])

    partial_counts = texts.mapInArrow(pre_aggregate, "token string, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _count_ngrams(
    texts: DataFrame,
    codebook: _Codebook,
    bloom_filter: np.ndarray,
    length: int,
    min_count: int,
    n_buckets: int,
) -> DataFrame:
    """Return the ``key`` and ``count`` of n-grams of ``length`` seen at least ``min_count`` times.

    The prefix and suffix of a frequent n-gram are also frequent, so both are in ``bloom_filter``.
    Most candidates occur once, so they are packed into one row per hash bucket and slice of texts
    before the shuffle.
    """

    def pack_candidates(ngrams: _Ngrams) -> pa.RecordBatch:
        maybe_frequent = _might_contain(bloom_filter, ngrams.hashes(length - 1))
        ends = np.flatnonzero(
            ngrams.fits(length) & maybe_frequent & np.roll(maybe_frequent, 1)
        )
        ends, counts = ngrams.distinct(ends, length)
        order, buckets, offsets = _partition_by_hash(
            ngrams.hashes(length)[ends], n_buckets
        )
        keys = pa.ListArray.from_arrays(offsets, ngrams.keys(ends[order], length))
        counts = pa.ListArray.from_arrays(
            keys.offsets, pa.array(counts[order], pa.int32())
        )
        return pa.record_batch(
            {"bucket": buckets, "keys": pc.binary_join(keys, "\n"), "n": counts}
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"], _COUNTING_SLICE_BYTES):
                yield pack_candidates(_Ngrams(batch["text"][part], codebook))

    def count_frequent(bucket):
        keys = pc.list_flatten(pc.split_pattern(bucket["keys"], "\n"))
        unpacked = pa.table({"key": keys, "n": pc.list_flatten(bucket["n"])})
        totals = unpacked.group_by("key", use_threads=False).aggregate([("n", "sum")])
        totals = totals.filter(pc.greater_equal(totals["n_sum"], min_count))
        return pa.table({"key": totals["key"], "count": totals["n_sum"]})

    partial_counts = texts.mapInArrow(
        pre_aggregate, "bucket int, keys string, n array<int>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        count_frequent, "key string, count long"
    )


def _root_probability(root_mass: float) -> Column:
    """Return a word's smoothed unigram probability. Unknown words have a null ``count``."""
    return (F.coalesce("count", F.lit(0)) + _ROOT_PSEUDO_COUNT) / root_mass


def _smooth(
    counts: DataFrame, prev_level: DataFrame, length: int, prior: float
) -> DataFrame:
    """Add each n-gram's ``context``, the context's ``total``, and the last word's probabilities.

    ``inherited`` is the backoff probability given the context's suffix. ``own`` is the count-based
    estimate, smoothed with ``prior`` pseudo-observations from the backoff distribution.
    """
    with_join_keys = counts.withColumns(
        {
            "context": F.substring_index("key", " ", length - 1),
            "suffix": F.substring_index("key", " ", 1 - length),
        }
    )
    suffixes = prev_level.selectExpr("key AS suffix", "probability AS inherited")
    contexts = prev_level.selectExpr("key AS context", "count AS total")
    joined = join_lookup_table(
        join_lookup_table(with_join_keys, suffixes, ["suffix"]).drop("suffix"),
        contexts,
        ["context"],
    )
    probability = (F.col("count") + prior * F.col("inherited")) / (
        F.col("total") + prior
    )
    return joined.withColumn("own", probability)


def _retained_contexts(smoothed: DataFrame) -> DataFrame:
    """Select each ``context`` to retain, with its ``escape`` (backoff) factor for unlisted words.

    A context is retained if the likelihood gain, measured by Kullback-Leibler divergence from its
    suffix, exceeds the Bayesian information criterion penalty for its parameters.
    """
    own, inherited, total = map(F.col, ("own", "inherited", "total"))
    remaining_mass = F.greatest(1 - F.sum(own), F.lit(_MIN_MASS))
    escape = remaining_mass / F.greatest(1 - F.sum(inherited), F.lit(_MIN_MASS))
    divergence = F.sum(own * F.log(own / inherited)) + remaining_mass * F.log(escape)
    passes_bic = 2 * total * divergence > F.count("*") * F.log(total)
    contexts = smoothed.groupBy("context", total).agg(
        escape.alias("escape"), passes_bic.alias("keep")
    )
    return contexts.where("keep").select("context", "escape")


def _predictions(smoothed: DataFrame, retained: DataFrame, length: int) -> DataFrame:
    """Compute the ``probability`` of each n-gram's last word and its log10 ``gain`` over backoff."""
    return join_lookup_table(smoothed, retained, ["context"]).selectExpr(
        "key",
        f"{length} AS length",
        "count",
        "if(escape IS NULL, inherited, own) AS probability",
        "coalesce(log10(own / (inherited * escape)), 0) AS gain",
    )


def _build_level(
    counts: DataFrame,
    prev_level: DataFrame,
    length: int,
    prior: float,
    keep: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Materialize one level's predictions and retained contexts, then drop intermediate tables."""
    with interim_tables(counts.sparkSession) as store:
        smoothed = store(_smooth(store(counts), prev_level, length, prior))
        retained = keep(_retained_contexts(smoothed))
        return keep(_predictions(smoothed, retained, length)), retained


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_share: float = 1e-6,
    min_count: int = 5,
    prior: float = 20.0,
    text_col: str = "text",
) -> LanguageModel:
    """Train a suffix tree on all texts, in one pass for the vocabulary and one per context length.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with `END_TOKEN`. Nulls are
    treated as empty texts, and duplicate rows are counted each time. Contexts have up to
    ``max_depth`` words. An n-gram is frequent if it occurs at least ``min_count`` times, regardless
    of corpus size; words that are rare after a context share the remaining probability mass.
    N-grams whose count is at least ``min_share`` of all tokens are scored without a join, which
    does not affect the scores.
    """
    if min_share <= 0 or prior <= 0:
        raise ValueError("min_share and prior must be positive")
    texts = docs.select(sanitize_utf8(text_col).alias("text"))
    vocabulary = _materialize(_count_words(texts))
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    root_mass = n_tokens + _ROOT_PSEUDO_COUNT * (n_distinct + 1)
    head_count = max(min_count, min_share * n_tokens)
    n_buckets = _bucket_count(docs.sparkSession, n_tokens, _TOKENS_PER_BUCKET)

    head_words = vocabulary.where(F.col("count") >= head_count).toArrow()
    head_words = head_words.sort_by([("count", "descending"), ("token", "ascending")])
    codebook = _Codebook(head_words["token"].combine_chunks())
    encoded = with_arrow_columns(
        vocabulary,
        lambda tokens: [codebook.shorten(tokens)],
        "key string",
        F.col("token"),
    )
    with changed_settings(docs.sparkSession, _MATERIALIZE_CONF), interim_tables(
        docs.sparkSession
    ) as store:
        words = store(encoded.select("key", F.lit(1).alias("length"), "count"))
        levels = [
            words.withColumns(
                {"probability": _root_probability(root_mass), "gain": F.lit(0.0)}
            )
        ]
        escapes = words.selectExpr("key", "1D AS escape").limit(0)
        prev_level = levels[0].where(F.col("count") >= min_count)
        for length in range(2, max_depth + 2):
            bloom_filter = _build_bloom_filter(prev_level)
            counts = _count_ngrams(
                texts, codebook, bloom_filter, length, min_count, n_buckets
            )
            prev_level, retained = _build_level(
                counts, prev_level, length, prior, store
            )
            levels.append(prev_level)
            escapes = escapes.union(retained)

        # A context's escape factor applies at every occurrence; a listed word's gain cancels it out.
        tree = join_lookup_table(
            reduce(DataFrame.union, levels), escapes, ["key"]
        ).selectExpr(
            "key",
            "length",
            "count",
            "gain + coalesce(log10(escape), 0) AS weight",
            "escape IS NOT NULL AS retained",
        )
        return LanguageModel(
            _materialize(tree), codebook, head_count, vocabulary, n_tokens, root_mass
        )


def _lines_by_text(keys: pa.Array, text_ids: np.ndarray, n_texts: int) -> pa.Array:
    """Return one newline-delimited string of keys per text, or null if the text has no keys."""
    sizes = np.bincount(text_ids, minlength=n_texts)
    key_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), keys, mask=pa.array(sizes == 0)
    )
    return pc.binary_join(key_lists, "\n")


def _score_in_head(
    ngrams: _Ngrams,
    head_words: pa.RecordBatch,
    head_ngrams: pa.RecordBatch,
    bloom_filter: np.ndarray,
    max_length: int,
) -> tuple:
    """Return each text's token count, head word count, head root score, head lift and tail keys.

    Tail keys come as one array of words, followed by longer n-grams partitioned by byte length.
    """
    sizes = np.diff(ngrams.offsets)
    n_texts = len(sizes)
    text_ids = np.repeat(np.arange(len(sizes)), sizes)

    def sum_by_text(
        values: pa.Array, indices: np.ndarray, key_text_ids: np.ndarray
    ) -> np.ndarray:
        # Unmatched keys have index -1, which selects the appended zero.
        return np.bincount(
            key_text_ids, np.append(values.to_numpy(), 0)[indices], n_texts
        )

    indices = (
        pc.index_in(ngrams.words, head_words["key"])
        .fill_null(-1)
        .to_numpy()[ngrams.numbers]
    )
    root_score, lift = (
        sum_by_text(head_words[name], indices, text_ids)
        for name in ("at_root", "weight")
    )
    unmatched = np.flatnonzero(indices < 0)
    n_in_head = sizes - np.bincount(text_ids[unmatched], minlength=n_texts)
    tail_keys = [
        _lines_by_text(ngrams.keys(unmatched, 1), text_ids[unmatched], n_texts)
    ]

    keys, key_text_ids = [ngrams.words[:0]], [text_ids[:0]]
    for length in range(2, max_length + 1):
        is_candidate = ngrams.fits(length) & _might_contain(
            bloom_filter, ngrams.hashes(length)
        )
        keys.append(ngrams.keys(np.flatnonzero(is_candidate), length))
        key_text_ids.append(text_ids[is_candidate])
    keys, key_text_ids = pa.concat_arrays(keys), np.concatenate(key_text_ids)
    indices = pc.index_in(keys, head_ngrams["key"]).fill_null(-1).to_numpy()
    unmatched = np.flatnonzero(indices < 0)
    unmatched = unmatched[np.argsort(key_text_ids[unmatched], kind="stable")]
    parts = pc.binary_length(keys).to_numpy()[unmatched] % _JOIN_PARTS
    for part in range(_JOIN_PARTS):
        selected = unmatched[parts == part]
        tail_keys.append(
            _lines_by_text(keys.take(selected), key_text_ids[selected], n_texts)
        )
    return (
        sizes,
        n_in_head,
        root_score,
        lift + sum_by_text(head_ngrams["weight"], indices, key_text_ids),
        *tail_keys,
    )


def _pack_buckets(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``key`` on newlines and pack all columns into one row per hash bucket and slice."""
    for batch in batches:
        for part in iter_slices(batch["key"], _COUNTING_SLICE_BYTES):
            key_lists = pc.split_pattern(batch["key"][part], "\n")
            order, buckets, offsets = _partition_by_hash(
                _hash_words(key_lists.values), n_buckets
            )
            keys = pa.ListArray.from_arrays(offsets, key_lists.values.take(order))
            values = np.column_stack(
                [column[part].to_numpy() for column in batch.columns[1:]]
            )
            values = values[pc.list_parent_indices(key_lists).to_numpy()[order]]
            packed = pack(values.reshape(-1).view(np.uint8), offsets * values[0].nbytes)
            columns = [buckets, pc.binary_join(keys, "\n"), packed.cast(pa.binary())]
            yield pa.record_batch(columns, ["bucket", "keys", "values"])


def _unpack_buckets(
    packed_rows: Iterable[dict], target_bytes: float
) -> Iterator[tuple[pa.Array, bytes]]:
    """Yield the keys and values of packed rows in chunks of about ``target_bytes``."""
    packed_rows = iter(packed_rows)
    for first in packed_rows:
        buffer, size = [first], len(first["keys"]) + len(first["values"])
        while size < target_bytes and (row := next(packed_rows, None)):
            buffer.append(row)
            size += len(row["keys"]) + len(row["values"])
        keys = pc.split_pattern(pa.array([row["keys"] for row in buffer]), "\n").values
        yield keys, b"".join(row["values"] for row in buffer)


def _merge_partial_sums(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Aggregate ``sums`` by ``row``, buffering a bounded number of records at a time."""
    for first in chunks:
        buffer, size = [first], len(first)
        while size < _RECORDS_PER_RUN and (chunk := next(chunks, None)) is not None:
            buffer.append(chunk)
            size += len(chunk)
        records = np.concatenate(buffer)
        group_ids, row_ids = pd.factorize(records["row"])
        totals = np.empty(len(row_ids), records.dtype)
        totals["row"] = row_ids
        totals["sums"] = np.column_stack(
            [np.bincount(group_ids, col) for col in records["sums"].T]
        )
        if len(totals):
            yield totals


def _lookup_and_sum_by_row(
    probe_df: DataFrame, lookup_df: DataFrame, n_buckets: int, n_row_buckets: int = 1
) -> DataFrame:
    """Look up the newline-delimited keys in ``key`` and sum the matched doubles for each ``row``.

    Keys are packed and shuffled into ``n_buckets``, and partial sums into ``n_row_buckets``. Only
    one bucket of the lookup table is held in memory while the probe side is streamed, so memory
    usage does not depend on key skew.
    """
    value_cols = lookup_df.columns[1:]
    record_dtype = np.dtype([("row", "<i8"), ("sums", "<f8", (len(value_cols),))])

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        loaded_bucket = None
        for (bucket, is_probe), group in groupby(
            packed_rows, itemgetter("bucket", "wanted")
        ):
            if not is_probe:
                ((lookup_keys, values),) = _unpack_buckets(group, float("inf"))
                loaded_bucket = bucket
                values = np.frombuffer(values).reshape(-1, len(value_cols))
            elif loaded_bucket == bucket:
                for keys, row_ids in _unpack_buckets(group, _COUNTING_SLICE_BYTES):
                    indices = pc.index_in(keys, lookup_keys).fill_null(-1).to_numpy()
                    matches = np.empty(np.count_nonzero(indices >= 0), record_dtype)
                    matches["row"] = np.frombuffer(row_ids, np.int64)[indices >= 0]
                    matches["sums"] = values[indices[indices >= 0]]
                    yield matches

    def join_and_bucket_by_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _merge_partial_sums(join_buckets(batches)):
            order, buckets, offsets = _partition_by_hash(
                pd.util.hash_array(records["row"].copy()), n_row_buckets
            )
            packed = pack(
                records[order].view(np.uint8), offsets * record_dtype.itemsize
            )
            yield pa.record_batch(
                [buckets, packed.cast(pa.binary())], ["bucket", "records"]
            )

    def sum_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch["records"].to_pylist())
        for records in _merge_partial_sums(
            np.frombuffer(chunk, record_dtype) for chunk in chunks
        ):
            yield pa.record_batch(
                [records["row"], *records["sums"].T], ["row", *value_cols]
            )

    def pack_join_side(df: DataFrame) -> DataFrame:
        schema = "bucket int, keys string, values binary"
        packed_df = df.mapInArrow(partial(_pack_buckets, n_buckets=n_buckets), schema)
        return packed_df.withColumn("wanted", F.lit(df is probe_df))

    return (
        pack_join_side(lookup_df)
        .union(pack_join_side(probe_df))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "wanted")
        .mapInArrow(join_and_bucket_by_row, "bucket int, records binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            sum_by_row,
            ", ".join(["row long", *(f"{name} double" for name in value_cols)]),
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts the tokens seen in training. ``base_score`` is the text's log10 probability
    under the root alone, and ``score`` under the full tree. A null or empty text contains only
    `END_TOKEN`. Rows are scored independently, so ids may be null or duplicated.
    """
    is_word = ~F.col("key").contains(" ")
    root_score = (
        F.when(is_word, F.log10(_root_probability(model.root_mass)))
        .otherwise(0.0)
        .alias("at_root")
    )
    tree = model.tree.where("length = 1 OR weight != 0")
    codebook = model.codebook
    in_head = F.col("count") >= model.head_count
    head_df = tree.where(in_head).select(
        "key", root_score, "weight", is_word.alias("is_word")
    )
    head = pa.record_batch(
        [col.combine_chunks() for col in head_df.toArrow()], head_df.columns
    )
    head_words = head.filter(head["is_word"])
    head_ngrams = head.filter(pc.invert(head["is_word"]))
    bloom_filter = _build_bloom_filter(tree.where("length > 1"))
    max_length, n_keys = tree.selectExpr("coalesce(max(length), 1)", "count(*)").first()
    tail_df = tree.where(~in_head)
    join_part = F.octet_length("key") % _JOIN_PARTS
    known = F.lit(1.0).alias("known")
    lookups = {
        "rare_words": tail_df.where(is_word).select("key", "weight", root_score, known)
    }
    for part in range(_JOIN_PARTS):
        part_df = tail_df.where(~is_word & (join_part == part))
        lookups[f"rare_{part}"] = part_df.select("key", "weight")
    tail_fields = ", ".join(f"{name} string" for name in lookups)
    scored = with_arrow_columns(
        docs.select(F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")),
        lambda texts: _score_in_head(
            _Ngrams(texts, codebook), head_words, head_ngrams, bloom_filter, max_length
        ),
        f"n_tokens long, n_in_head long, head_score double, lift double, {tail_fields}",
        F.col("text"),
    )
    # Generated row ids are nondeterministic, so materialize them before using them as a join key.
    rows = _materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    (n_scored,) = rows.selectExpr("coalesce(sum(n_tokens), 0)").first()
    n_buckets = _bucket_count(docs.sparkSession, n_keys, _KEYS_PER_BUCKET)
    n_row_buckets = _bucket_count(
        docs.sparkSession, n_scored, _SCORED_TOKENS_PER_BUCKET
    )

    def score_tail(column: str) -> DataFrame:
        probe_df = rows.select(F.col(column).alias("key"), "row").where(
            "key IS NOT NULL"
        )
        return _materialize(
            _lookup_and_sum_by_row(probe_df, lookups[column], n_buckets, n_row_buckets)
        )

    partial_totals = [score_tail(column) for column in lookups]
    tail_totals = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_totals,
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "at_root", "known")))
    )
    n_known = F.col("n_in_head") + F.zeroifnull("known").cast("long")
    unknown_score = (F.col("n_tokens") - n_known) * F.log10(
        F.lit(_ROOT_PSEUDO_COUNT / model.root_mass)
    )
    base_score = F.col("head_score") + F.zeroifnull("at_root") + unknown_score
    return rows.join(tail_totals, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift") + F.zeroifnull("weight")).alias("score"),
    )
