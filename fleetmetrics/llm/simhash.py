"""Groups near-duplicate documents whose SimHash fingerprints differ in a few bits.

A fingerprint is embedded as 32 coordinates, the bit counts of its two-bit segments. Flipping a bit
moves one coordinate by one, so the Manhattan distance of two embeddings is a lower bound on the
Hamming distance of their fingerprints. The range join buckets points into unit grids over subsets
of the axes, chosen so that points within range share a cell in at least one grid. Candidate pairs
in each cell are filtered by Manhattan distance, then verified by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetmetrics.llm.batches import with_arrow_columns, iter_slices
from fleetmetrics.llm.expressions import sanitize_utf8
from fleetmetrics.llm.frames import row_key, temp_column_name
from fleetmetrics.operators.graphs import connected_components
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.storage.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_MEMBER_BATCH_SIZE = 2**15
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
_NUM_SEGMENTS = 32


def _compute_simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(n_shingles, start + _SHINGLE_BATCH_SIZE)
        shingles = map(
            b" ".join, zip(*(words[start + i : stop + i] for i in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def with_fingerprints(
    docs: DataFrame, shingle: int = 3, text_col: str = "text"
) -> DataFrame:
    """Adds a 64-bit SimHash ``fingerprint``: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle`` words is a single shingle. Null text or text with no words has fingerprint zero.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[_compute_simhash(text or b"", shingle) for text in encoded]]

    return with_arrow_columns(
        docs, compute_fingerprints, "fingerprint long", sanitize_utf8(text_col)
    )


def segment_counts(fingerprint: Column) -> Column:
    """Embeds a fingerprint by replacing each segment with its bit count in unary (00, 01, 11).

    The Manhattan distance of two embeddings is then the number of bits in which they differ.
    """
    low = fingerprint.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(max_distance: int, shared_groups: int) -> list[int]:
    """Returns one signed bitmask per grid, selecting that grid's axes from the embedding.

    Axes are assigned round-robin to ``max_distance + shared_groups`` groups. Points within range
    differ in at most ``max_distance`` groups, so there is one grid for each combination of
    ``shared_groups`` groups.
    """
    n_groups = max_distance + shared_groups
    group_masks = [
        sum(3 << 2 * axis for axis in range(g, _NUM_SEGMENTS, n_groups))
        for g in range(n_groups)
    ]
    masks = [sum(subset) for subset in combinations(group_masks, shared_groups)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_tiles(
    points: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Builds ``members`` lists (tiles) so that any two points in a cell share at least one tile.

    To handle skew, large cells are hash-partitioned into blocks of about ``block_size`` points.
    Each pair of blocks forms a tile, so list and task sizes do not grow with the cell size.
    """
    embedding = segment_counts(F.col("fingerprint"))
    cell_keys = [
        F.xxhash64(F.lit(mask), F.col("embedding").bitwiseAND(mask)) for mask in masks
    ]
    cell_assignments = points.withColumn("embedding", embedding).select(
        "fingerprint", F.explode(F.array(*cell_keys)).alias("cell")
    )
    candidate_cells = materialize(
        cell_assignments.groupBy("cell")
        .count()
        .filter("count > 1")
        .select("cell", F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    return (
        join_lookup_table(cell_assignments, candidate_cells, ["cell"], "inner")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("cell", F.least("own", "other"), F.greatest("own", "other"))
        .agg(
            F.collect_list(F.struct("fingerprint", embedding.alias("embedding"))).alias(
                "members"
            )
        )
        .select("members")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merges the union-find sets of each (left, right) pair. ``roots`` holds each member's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        roots[np.maximum(*root_pairs)] = np.minimum(*root_pairs)
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _spanning_edges(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Returns a spanning forest of each tile's in-range pairs, with at most one edge per member."""
    fingerprints, embeddings = (field.to_numpy() for field in tiles.flatten().flatten())
    sizes = pc.list_value_length(tiles).to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))

    def filter_by_distance(
        codes: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        differing_bits = (codes[indices] ^ codes[indices + offset]).view(np.uint64)
        return indices[np.bitwise_count(differing_bits) <= max_distance]

    for offset in range(1, sizes.max()):
        left = left[left + offset < tile_ends[left]]
        verified = filter_by_distance(
            fingerprints, filter_by_distance(embeddings, left, offset), offset
        )
        roots = _union_sets(roots, verified, verified + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"source": fingerprints[non_roots], "target": fingerprints[roots[non_roots]]}
    )


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shared_groups: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Adds ``group``, a representative fingerprint of each row's connected component.

    The input should be a materialized table with a ``fingerprint`` column. Fingerprints are
    connected if they differ in at most ``max_distance`` bits. The other parameters affect only
    performance. At distance 3, ``shared_groups`` of 3 gives 20 grids, in each of which two
    unrelated points collide with probability 1 in 6 million; 5 gives 56 grids and 1 in 300 million.
    """
    if max_distance < 0 or shared_groups < 1 or block_size < 1:
        raise ValueError(
            "max_distance must not be negative, and the sizes must be positive"
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["members"]
            for tile_slice in iter_slices(tiles, _MEMBER_BATCH_SIZE):
                yield _spanning_edges(tiles[tile_slice], max_distance)

    points = fingerprints.select("fingerprint").distinct()
    tiles = _build_candidate_tiles(
        points, _grid_masks(max_distance, shared_groups), block_size
    )
    components = connected_components(
        tiles.mapInArrow(generate_edges, "source long, target long")
    )
    groups = materialize(
        components.selectExpr("node AS fingerprint", "component AS group")
    )
    grouped = join_lookup_table(fingerprints.drop("group"), groups, ["fingerprint"])
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    fingerprints = materialize(with_fingerprints(keyed_docs, shingle).drop("text"))
    return fingerprint_groups(fingerprints, max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Returns each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Texts without words form one group. Rows with a null id are grouped like any other, and
    ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_duplicate_groups(docs, shingle, max_distance, id_col, text_col)
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("row_key.id").alias("component_id"))
    )
    return join_lookup_table(grouped, component_ids, ["group"]).select(
        F.col("row_key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keeps exactly one unmodified row per near-duplicate group, by smallest id (nulls last)."""
    sort_key = F.struct(F.col("row_key.id").isNull(), "row_key")
    key_col = temp_column_name()
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle, max_distance, id_col, text_col)
        .groupBy("group")
        .agg(F.min(sort_key)["row_key"].alias(key_col))
    )
    # The join reuses the dropDuplicates shuffle, but only if the join key types match exactly.
    join_key = row_key(id_col, text_col).cast(canonical_keys.schema[key_col].dataType)
    distinct_docs = docs.withColumn(key_col, join_key).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys.select(key_col), key_col).drop(key_col)
