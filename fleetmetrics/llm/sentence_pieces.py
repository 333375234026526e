"""Samples and decodes SentencePiece segmentations (subword regularisation; Kudo, 2018).

The pieces that match a text form a lattice. Forward filtering sums the weight of all paths to each
position, and backward sampling then draws one path exactly in proportion to its weight. No piece
spans two words, so the forward pass runs once per distinct word and each occurrence is sampled
independently. A word too long for one lattice, such as a genome, is processed in windows, which
does not change the sampled result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetmetrics.llm.batches import (
    with_arrow_columns,
    sizes_to_offsets,
    pack,
    iter_slices,
    unpack,
)
from fleetmetrics.llm.expressions import sanitize_utf8

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Low enough that byte fallback is sampled only for characters that no piece covers.
_BYTE_LOG_WEIGHT = -1e4
# Probabilities are quantised to integers so that a sample cannot depend on the rest of its batch.
_CDF_BITS = 30
# A lattice uses about 80x the memory of its words, so long texts are processed in slices.
_SLICE_BYTES = 2**20
_WINDOW_BYTES = 2**15


@dataclass(frozen=True)
class PieceModel:
    """An array-backed SentencePiece vocabulary whose size is fixed by the model file."""

    surfaces: pa.Array
    """The surface form of each piece, as bytes."""
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    """The fallback piece id for each byte."""
    trie: pd.Index
    """Entry n - 1 is ``256 * parent + byte`` for node n of a trie of the pieces; 0 is the root."""
    node_pieces: np.ndarray
    """The id of the piece ending at each trie node, or -1 if there is none."""
    prefix: bytes
    """The dummy prefix that the model prepends to every text."""


def load_piece_model(path: str) -> PieceModel:
    """Loads a ``.model`` file, which must have byte fallback so that encoding is lossless.

    A unigram model's scores are log probabilities. A BPE model's are merge ranks, which are
    converted to probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    pieces = range(processor.get_piece_size())
    byte_pieces = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    if not all(processor.is_byte(piece) for piece in byte_pieces.tolist()):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_pieces = [
        piece for piece in pieces if not any(check(piece) for check in special_checks)
    ]

    surfaces = {piece: bytes([byte]) for byte, piece in enumerate(byte_pieces.tolist())}
    nodes: dict[int, int] = {}
    piece_by_node = {}
    for piece in normal_pieces:
        surfaces[piece] = (
            processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
        )
        node = 0
        for byte in surfaces[piece]:
            node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
        piece_by_node[node] = piece

    scores = np.array([processor.get_score(piece) for piece in pieces])
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(normal_pieces) + 1)
        scores[normal_pieces] = np.log(zipf / zipf.sum())
    return PieceModel(
        surfaces=pa.array(
            [surfaces.get(piece, b"") for piece in pieces], pa.large_binary()
        ),
        log_probabilities=scores,
        byte_pieces=byte_pieces,
        trie=pd.Index(list(nodes)),
        node_pieces=np.array(
            [piece_by_node.get(node, -1) for node in range(len(nodes) + 1)]
        ),
        prefix=b" " if processor.normalize("a").startswith(_SPACE_MARK) else b"",
    )


class _Lattice(NamedTuple):
    """The lattices for a batch of words, with one node after each byte, numbered by depth.

    A sentinel node after the last one represents the start of every word.
    """

    last_nodes: np.ndarray
    """The node at which each word ends."""
    layers: np.ndarray
    """The offsets of the nodes at each depth."""
    edge_offsets: np.ndarray
    """The offsets of each node's incoming edges."""
    sources: np.ndarray
    pieces: np.ndarray


class _WordOccurrences(NamedTuple):
    """The last node, end byte offset in the batch and per-row RNG key of each word occurrence."""

    nodes: np.ndarray
    places: np.ndarray
    keys: np.ndarray


def _match_pieces(
    model: PieceModel, data: np.ndarray, depths: np.ndarray
) -> list[tuple]:
    """Returns (length, last byte indices, piece ids) for matches within words, longest first."""
    matches = [(1, np.arange(len(data)), model.byte_pieces[data])]
    has_next_byte = np.append(depths[1:] > 0, False)
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    length = 1
    while len(ends):
        nodes = model.trie.get_indexer(256 * nodes + data[ends]) + 1
        pieces = model.node_pieces[nodes]
        complete = np.flatnonzero(pieces >= 0)
        matches.append((length, ends[complete], pieces[complete]))
        active = np.flatnonzero((nodes > 0) & has_next_byte[ends])
        ends = ends[active] + 1
        nodes = nodes[active]
        length = length + 1
    return matches[::-1]


def _build_lattice(model: PieceModel, words: pa.Array) -> _Lattice:
    data, offsets = unpack(words)
    depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    depth_order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    nodes = np.empty(len(data), np.int32)
    nodes[depth_order] = np.arange(len(data))

    matches = _match_pieces(model, data, depths)
    in_degrees = np.zeros(len(data), np.int32)
    for _, ends, _ in matches:
        in_degrees[ends] += 1
    edge_offsets = sizes_to_offsets(in_degrees[depth_order])
    sources, pieces = np.empty((2, edge_offsets[-1]), np.int32)
    next_slots = edge_offsets[nodes]
    for length, ends, matched_pieces in matches:
        slots = next_slots[ends]
        sources[slots] = np.where(
            depths[ends] < length, len(data), nodes[ends - length]
        )
        pieces[slots] = matched_pieces
        next_slots[ends] = slots + 1
    layers = sizes_to_offsets(np.bincount(depths))
    return _Lattice(nodes[offsets[1:] - 1], layers, edge_offsets, sources, pieces)


def _forward_filter(lattice: _Lattice, weights: np.ndarray) -> np.ndarray:
    """Computes each node's log total path weight from the edge log weights, layer by layer."""
    sources = lattice.sources
    offsets = lattice.edge_offsets
    forward = np.zeros(len(offsets))
    for first, stop in pairwise(lattice.layers.tolist()):
        edges = slice(offsets[first], offsets[stop])
        path_scores = forward.take(sources[edges]) + weights[edges]
        forward[first:stop] = np.logaddexp.reduceat(
            path_scores, offsets[first:stop] - edges.start
        )
    return forward


def _extend_forward_filter(
    lattice: _Lattice, weights: np.ndarray, prefix_scores: np.ndarray
) -> list[float]:
    """Resumes a single word's forward pass from the log weights of its start and first nodes."""
    forward = prefix_scores.tolist()
    starts = (lattice.sources + 1) % len(lattice.edge_offsets)
    edges = list(zip(starts.tolist(), weights.tolist(), strict=True))
    for first, stop in pairwise(
        lattice.edge_offsets[len(prefix_scores) - 1 :].tolist()
    ):
        path_scores = [forward[start] + weight for start, weight in edges[first:stop]]
        max_score = max(path_scores)
        forward.append(
            max_score
            + math.log(sum([math.exp(score - max_score) for score in path_scores]))
        )
    return forward


def _build_edge_cdf(
    lattice: _Lattice, weights: np.ndarray, forward: np.ndarray
) -> np.ndarray:
    """Builds an integer CDF over the edges, weighting each by all paths that end with it."""
    log_normalizers = forward[:-1].repeat(np.diff(lattice.edge_offsets))
    probabilities = np.exp(forward[lattice.sources] + weights - log_normalizers)
    return sizes_to_offsets((probabilities * 2**_CDF_BITS).astype(np.int64))


def _random_bits(counters: np.ndarray) -> np.ndarray:
    """Returns 32 pseudorandom bits per counter using SplitMix64, based on that counter alone."""
    mixed = counters.view(np.uint64) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed >> 32).view(np.int64)


def _word_offsets(
    model: PieceModel, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Returns word offsets, splitting at text boundaries and at byte pairs found in no piece."""
    parents, node_bytes = np.divmod(model.trie.to_numpy(), 256)
    is_split_pair = np.ones(256 * 256, bool)
    is_split_pair[(256 * node_bytes[parents - 1] + node_bytes)[parents > 0]] = False
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_split_pair[256 * data[:-1].astype(np.uint16) + data[1:]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _sample_edges(
    lattice: _Lattice, cdf: np.ndarray, nodes: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Selects one incoming edge per node by inverse CDF sampling."""
    edges = lattice.edge_offsets[nodes]
    lower = cdf[edges]
    upper = cdf[lattice.edge_offsets[nodes + 1]]
    samples = lower + ((upper - lower) * random_bits >> 32)
    pending = np.flatnonzero(samples >= cdf[edges + 1])
    while len(pending):
        edges[pending] += 1
        pending = pending[samples[pending] >= cdf[edges[pending] + 1]]
    return edges


def _sample_backward(
    lattice: _Lattice,
    cdf: np.ndarray,
    piece_lengths: np.ndarray,
    occurrences: _WordOccurrences,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs backward sampling on all words at once, yielding piece start offsets and ids per step.

    The RNG is keyed by row and position.
    """
    nodes, positions, keys = occurrences
    while len(nodes):
        edges = _sample_edges(lattice, cdf, nodes, _random_bits(keys + positions))
        nodes = lattice.sources[edges]
        pieces = lattice.pieces[edges]
        positions = positions - piece_lengths[pieces]
        yield positions, pieces
        (active,) = (nodes < lattice.layers[-1]).nonzero()
        nodes = nodes[active]
        positions = positions[active]
        keys = keys[active]


def _sample_in_windows(
    model: PieceModel, word: np.ndarray, log_weights: np.ndarray, key: np.int64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Samples one long word, yielding piece start offsets and ids per window, last window first.

    Only one score per byte is retained between the forward and backward passes. Windows overlap by
    the maximum piece length, so every edge is fully contained in some window.
    """
    piece_lengths = pc.binary_length(model.surfaces).to_numpy()
    windows = [
        (
            max(0, start - piece_lengths.max()),
            start,
            min(len(word), start + _WINDOW_BYTES),
        )
        for start in range(0, len(word), _WINDOW_BYTES)
    ]

    def build_weighted_lattice(
        overlap_start: int, stop: int
    ) -> tuple[_Lattice, np.ndarray]:
        lattice = _build_lattice(model, pack(word, np.array([overlap_start, stop])))
        return lattice, log_weights[lattice.pieces]

    forward = np.zeros(len(word) + 1)
    for overlap_start, start, stop in windows:
        prefix_scores = forward[overlap_start : start + 1]
        forward[overlap_start : stop + 1] = _extend_forward_filter(
            *build_weighted_lattice(overlap_start, stop), prefix_scores
        )

    position = len(word)
    for overlap_start, start, stop in reversed(windows):
        lattice, weights = build_weighted_lattice(overlap_start, stop)
        cdf = _build_edge_cdf(
            lattice, weights, np.roll(forward[overlap_start : stop + 1], -1)
        )
        ends = np.arange(start + 1, stop + 1)
        edges = _sample_edges(
            lattice, cdf, ends - overlap_start - 1, _random_bits(key + ends)
        )
        pieces = lattice.pieces[edges]
        starts = ends - piece_lengths[pieces]
        path_indices = []
        while position > start:
            path_indices.append(position - start - 1)
            position = starts.item(path_indices[-1])
        yield starts[path_indices], pieces[path_indices]


def _sample_piece_ids(
    model: PieceModel, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    prefixed = pa.array(
        [text and model.prefix + text for text in encoded], pa.large_binary()
    )
    data, text_offsets = unpack(prefixed)
    if not len(data):
        return pa.array(
            [None if text is None else [] for text in encoded], pa.list_(pa.int32())
        )
    word_offsets = _word_offsets(model, data, text_offsets)
    keys = (seeds - text_offsets[:-1]).repeat(
        np.diff(word_offsets.searchsorted(text_offsets))
    )
    log_weights = alpha * model.log_probabilities
    log_weights[model.byte_pieces] = _BYTE_LOG_WEIGHT * (1 + alpha)
    piece_lengths = pc.binary_length(model.surfaces).to_numpy()

    sampled_ids = np.full(len(data), -1, np.int32)
    fits_in_window = np.diff(word_offsets) <= _WINDOW_BYTES
    for word_index in np.flatnonzero(~fits_in_window):
        start, stop = word_offsets[word_index : word_index + 2]
        key = keys[word_index] + start
        for positions, pieces in _sample_in_windows(
            model, data[start:stop], log_weights, key
        ):
            sampled_ids[start + positions] = pieces
    words = pack(data, word_offsets).filter(fits_in_window)
    word_ends = word_offsets[1:][fits_in_window]
    keys = keys[fits_in_window]
    for word_slice in iter_slices(words, _SLICE_BYTES):
        encoded_words = words[word_slice].dictionary_encode()
        lattice = _build_lattice(model, encoded_words.dictionary)
        weights = log_weights[lattice.pieces]
        cdf = _build_edge_cdf(lattice, weights, _forward_filter(lattice, weights))
        last_nodes = lattice.last_nodes[encoded_words.indices.to_numpy()]
        occurrences = _WordOccurrences(
            last_nodes, word_ends[word_slice], keys[word_slice]
        )
        for positions, pieces in _sample_backward(
            lattice, cdf, piece_lengths, occurrences
        ):
            sampled_ids[positions] = pieces
    starts = np.flatnonzero(sampled_ids >= 0)
    return pa.ListArray.from_arrays(
        starts.searchsorted(text_offsets), sampled_ids[starts], mask=texts.is_null()
    )


def _decode_piece_ids(model: PieceModel, piece_ids: pa.ListArray) -> list[str | None]:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    surfaces = model.surfaces.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(model.surfaces)))
    )
    data, offsets = unpack(surfaces.fill_null("\N{REPLACEMENT CHARACTER}".encode()))
    sizes = pc.list_value_length(piece_ids)
    joined = pack(data, offsets[sizes_to_offsets(sizes.fill_null(0).to_numpy())])
    return [
        (
            None
            if size is None
            else text.removeprefix(model.prefix).decode(errors="replace")
        )
        for text, size in zip(joined.to_pylist(), sizes.to_pylist(), strict=True)
    ]


def encode(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Adds sampled ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the text round-trips).

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 is uniform,
    and large values approach the most likely segmentation. Sampling depends only on ``seed``, the
    row's id (which may be null) and its text, so it is deterministic across retries, repartitioning
    and duplicate rows; pass a different seed for each epoch. Text is not normalised, since that is
    irreversible. Empty text has no pieces, and null text has null ``piece_ids``.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> tuple:
        piece_ids = _sample_piece_ids(model, texts, seeds.to_numpy(), alpha)
        pairs = zip(_decode_piece_ids(model, piece_ids), texts.to_pylist(), strict=True)
        n_pieces = pc.list_value_length(piece_ids).fill_null(0)
        return piece_ids, n_pieces, [decoded == text for decoded, text in pairs]

    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col(id_col).cast("string"))
    schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    return with_arrow_columns(
        docs,
        encode_batch,
        schema,
        sanitize_utf8(text_col),
        row_seed,
        slice_size=_SLICE_BYTES,
    )


def decode(
    rows: DataFrame,
    model: PieceModel,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decodes each row's piece ids into ``text_col``. A null list decodes to null.

    Control pieces decode to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """

    def decode_batch(piece_ids: pa.Array) -> list[list[str | None]]:
        return [_decode_piece_ids(model, piece_ids)]

    return with_arrow_columns(
        rows, decode_batch, f"`{text_col}` string", F.col(ids_col).cast("array<long>")
    )
