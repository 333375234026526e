"""Count byte-level BPE tokens with finite-state transducers, without producing the tokens.

A tokenizer is compiled into two deterministic transducers. The first marks word boundaries. The
second consumes bytes and boundary markers, and each transition outputs the number of tokens it
finalizes. Neither processes a text sequentially: each chunk is summarized independently as a state
map, from entry state to exit state and token count, and a parallel prefix scan composes the maps.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetmetrics.llm.batches import (
    with_arrow_columns,
    sizes_to_offsets,
    cache_per_worker,
    prefix_scan,
    segment_sums,
    unpack,
)
from fleetmetrics.llm.expressions import sanitize_utf8
from fleetmetrics.llm.word_cuts import WordBoundaryTransducer

# Sentinel symbol that follows the last byte of a word.
_END_OF_WORD = 256
_CHUNK_SIZE = 64
_BLOCK_SIZE = 16
_SIZE_SLOT = _END_OF_WORD // _BLOCK_SIZE + 1
_STATE_BITS = 32
_UNKNOWN = -1


@dataclass(frozen=True)
class ByteBpe:
    """The ordered merge rules and special tokens of a byte-level BPE tokenizer."""

    merges: list[tuple[bytes, bytes]]
    special_strings: list[str]


def load_byte_bpe(path: str) -> ByteBpe:
    """Load a ``tokenizers`` JSON file, rejecting options that would change the token counts."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as is and remaps the others to U+0100 onwards.
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_bytes = {256 + i: byte for i, byte in enumerate(remapped)}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        tuple(part.translate(to_bytes).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return ByteBpe(merges, [token["content"] for token in added_tokens])


class CountingTransducer:
    """A deterministic transducer that maps bytes and end-of-word markers to token counts.

    A state represents the pending bytes whose tokenization could still change. There are too many
    states to enumerate, so transitions are compiled lazily and cached. The cache is cleared when
    it exceeds ``max_states``.
    """

    def __init__(
        self, merges: list[tuple[bytes, bytes]], max_states: int = 250_000
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._unfinished = {
            token[:size] for token in tokens for size in range(len(token))
        } | {b""}
        self._max_states = max_states
        self._forget()

    def _forget(self) -> None:
        # A state is the offset of a row holding pointers to transition blocks and its pending byte
        # count. A transition packs a token count and the next state into one integer. The first
        # block stays zero, meaning "not compiled".
        self._table, self._used = np.zeros(2**16, np.int64), _BLOCK_SIZE
        self._pending: dict[int, bytes] = {}
        self._states: dict[bytes, int] = {}
        self._first_sizes = {b"": 0}

    def _first_size(self, text: bytes) -> int:
        """Return the length of the first token of ``text``."""
        if (size := self._first_sizes.get(text)) is None:
            parts = [text[i : i + 1] for i in range(len(text))]
            get_rank, no_merge = self._ranks.get, sys.maxsize
            ranks = [get_rank(pair, no_merge) for pair in pairwise(parts)]
            while ranks and (min_rank := min(ranks)) < no_merge:
                i = ranks.index(min_rank)
                parts[i] += parts.pop(i + 1)
                del ranks[i]
                if i < len(ranks):
                    ranks[i] = get_rank((parts[i], parts[i + 1]), no_merge)
                if i:
                    ranks[i - 1] = get_rank((parts[i - 1], parts[i]), no_merge)
            size = self._first_sizes[text] = len(parts[0])
        return size

    def _final_size(self, pending: bytes) -> int:
        """Return the length of the first token if no further bytes can change it, otherwise 0.

        For any continuation, some token starts where the rest of ``pending`` is a proper token
        prefix, and the bytes before that position are tokenized independently.
        """
        size = 0
        for boundary in range(len(pending) + 1):
            if pending[boundary:] in self._unfinished:
                first_size = self._first_size(pending[:boundary])
                if not first_size or size not in (0, first_size):
                    return 0
                size = first_size
        return size

    def _allocate(self, size: int) -> int:
        if self._used + size > len(self._table):
            self._table = np.pad(self._table, (0, len(self._table)))
        self._used += size
        return self._used - size

    def _state_of(self, pending: bytes) -> int:
        if (state := self._states.get(pending)) is None:
            state = self._states[pending] = self._allocate(_SIZE_SLOT + 1)
            self._table[state + _SIZE_SLOT] = len(pending)
            self._pending[state] = pending
        return state

    def _compile(self, state: int, symbol: int) -> None:
        pending = self._pending[state]
        get_token_size = self._first_size
        if symbol != _END_OF_WORD:
            pending = pending + bytes((symbol,))
            get_token_size = self._final_size
        n_emitted = 0
        while size := get_token_size(pending):
            pending, n_emitted = pending[size:], n_emitted + 1
        transition = n_emitted << _STATE_BITS | self._state_of(pending)
        slot = state + symbol // _BLOCK_SIZE
        self._table[slot] = block = self._table[slot] or self._allocate(_BLOCK_SIZE)
        self._table[block + symbol % _BLOCK_SIZE] = transition

    def _read(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process chunks in lockstep from ``states``, returning exit states and token counts."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in chunks.T.copy():
            slots = states + symbols // _BLOCK_SIZE
            offsets = symbols & (_BLOCK_SIZE - 1)
            transitions = self._table.take(self._table.take(slots) + offsets)
            if len(misses := np.flatnonzero(transitions == 0)):
                for key in set(
                    zip(states[misses].tolist(), symbols[misses].tolist(), strict=True)
                ):
                    self._compile(*key)
                transitions[misses] = self._table[
                    self._table[slots[misses]] + offsets[misses]
                ]
            states = transitions & (2**_STATE_BITS - 1)
            counts += transitions >> _STATE_BITS
        return states, counts

    def _state_maps(self, chunks: np.ndarray, text: bytes) -> np.ndarray:
        """Compute the exit state and token count for each chunk and entry state.

        ``text`` must end with the chunks. The state at any position is a suffix of the preceding
        text, so it is identified by its length. Each map covers the empty state and every possible
        exit state of the previous chunk. After a word boundary there is only one such state; within
        long words, every observed length is evaluated on all of their chunks at once.
        """
        starts = len(text) - chunks.size + _CHUNK_SIZE * np.arange(len(chunks))
        inside_word = np.append(False, (chunks != _END_OF_WORD).all(axis=1))
        maps = np.full((len(chunks) + 1, starts[0] + 1, 2), _UNKNOWN)
        required = np.zeros(maps.shape[:2], bool)
        required[:, 0] = required[0, -1] = True
        while (missing := (required & (maps[..., 0] == _UNKNOWN))[:-1]).any():
            rows, sizes = missing.nonzero()
            spans = (
                np.column_stack([starts[rows] - sizes, starts[rows]]).clip(0).tolist()
            )
            entry_states = np.array(
                [self._state_of(text[start:end]) for start, end in spans]
            )
            exit_states, counts = self._read(chunks[rows], entry_states)
            exit_sizes = self._table[exit_states + _SIZE_SLOT]
            padding = (0, max(0, exit_sizes.max() + 1 - required.shape[1]))
            maps = np.pad(maps, ((0, 0), padding, (0, 0)), constant_values=_UNKNOWN)
            maps[rows, sizes] = np.column_stack([exit_sizes, counts])
            required = np.pad(required, ((0, 0), padding))
            required[rows + 1, exit_sizes] = True
            required[inside_word] = required[inside_word].any(axis=0)
        return maps[:-1]

    def _running_counts(self, chunks: np.ndarray) -> np.ndarray:
        """Return the cumulative token count before each chunk of symbols and after the last."""
        totals = np.zeros(len(chunks) + 1, np.int64)
        pending = b""
        batch_size = max(1, self._max_states // _CHUNK_SIZE)
        for start in range(0, len(chunks), batch_size):
            if len(self._states) > self._max_states:
                self._forget()
            batch = slice(start, start + batch_size)
            text = pending + chunks[batch].astype(np.uint8).tobytes()
            composed = prefix_scan(
                self._state_maps(chunks[batch], text), _compose_state_maps
            )
            exit_sizes, counts = composed[:, len(pending)].T
            totals[1:][batch] = totals[start] + counts
            pending = text[len(text) - exit_sizes[-1] :]
        return totals

    def count(
        self, data: np.ndarray, word_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in each text, given the offsets of all words and texts in ``data``."""
        # Pad each text's last chunk with extra end-of-word markers, which emit no tokens.
        sizes = np.diff(text_offsets + word_offsets.searchsorted(text_offsets))
        padding = -sizes % _CHUNK_SIZE
        boundaries = np.concatenate(
            [word_offsets[1:], text_offsets[1:].repeat(padding)]
        )
        chunks = np.insert(data.astype(np.uint16), boundaries, _END_OF_WORD).reshape(
            -1, _CHUNK_SIZE
        )
        return np.diff(
            self._running_counts(chunks)[
                sizes_to_offsets((sizes + padding) // _CHUNK_SIZE)
            ]
        )


def _compose_state_maps(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Compose the state maps of consecutive chunks, applying ``first`` followed by ``then``."""
    composed = np.take_along_axis(then, first[..., :1], axis=1)
    composed[..., 1] += first[..., 1]
    return composed


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the exact token count excluding any tokens the tokenizer would insert.

    A special token within a text counts as one token. Null and empty texts have zero tokens.
    """
    special_pattern = "|".join(
        map(re.escape, sorted(tokenizer.special_strings, key=len, reverse=True))
    )
    get_transducers = cache_per_worker(
        docs.sparkSession,
        lambda: (WordBoundaryTransducer(), CountingTransducer(tokenizer.merges)),
    )

    def count_ordinary_tokens(texts: pa.Array) -> np.ndarray:
        pre_tokenizer, counter = get_transducers()
        data, text_offsets = unpack(texts)
        return counter.count(
            data, pre_tokenizer.word_offsets(data, text_offsets), text_offsets
        )

    def count_all_tokens(texts: pa.Array) -> list[np.ndarray]:
        if not special_pattern:
            return [count_ordinary_tokens(texts)]
        parts = pc.split_pattern_regex(texts.fill_null(""), special_pattern)
        return [
            segment_sums(
                count_ordinary_tokens(parts.values) + 1, parts.offsets.to_numpy()
            )
            - 1
        ]

    return with_arrow_columns(
        docs, count_all_tokens, "n_tokens long", sanitize_utf8(text_col)
    )
