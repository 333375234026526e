"""Finite-state transducer for byte-level BPE pre-tokenization, run as a parallel prefix scan.

A word is an English contraction ('s, 't, 're, 've, 'm, 'll, 'd); a run of letters, numbers or other
symbols with an optional leading space; or a run of whitespace, excluding its last character if
more text follows.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fleetmetrics.llm.batches import prefix_scan

# Character classes, each named by a representative: "s" also covers t, m and d, "r" covers v, "a"
# covers all other letters, and tab covers all whitespace except the space character.
_CHAR_CLASSES = "asrel0!' \t"
_SPECIAL_CHAR_CLASSES = {"s": "s", "t": "s", "m": "s", "d": "s", "r": "r", "v": "r"} | {
    c: c for c in "el' "
}
_UNCLASSIFIED = 255
# States, each named by the pattern of the current partial word. The empty state is between words.
_STATES = ("", "a", "0", "!", " ", "\t", "'", "'r", "'l")
_CONTRACTIONS = ("'s", "'re", "'ll")
_CUT_HERE, _CUT_ONE_BACK = 1, 2


def _transition(state: str, char: str) -> tuple[str, int]:
    """Return the next state and the word boundary flags emitted for character class ``char``."""
    new_word_state = "a" if char.isalpha() else char
    run_state = "!" if char == "'" else new_word_state
    if state + char in _CONTRACTIONS:
        return "", 0
    if state == "'":
        return (state + char, 0) if state + char in _STATES else _transition("!", char)
    if state in ("'r", "'l"):
        next_state, flags = _transition("a", char)
        return next_state, flags | _CUT_ONE_BACK
    if state.isspace():
        if char.isspace():
            return char, 0
        return (
            (run_state, _CUT_ONE_BACK)
            if state == " "
            else (new_word_state, _CUT_ONE_BACK | _CUT_HERE)
        )
    return (state, 0) if state == run_state else (new_word_state, _CUT_HERE)


def _transition_at_text_start(state: str, char: str) -> tuple[str, int]:
    """Apply `_transition` to the first character of a text, which also ends the previous text."""
    next_state, flags = _transition("", char)
    return next_state, flags | (_CUT_ONE_BACK if state in ("'r", "'l") else 0)


def _classify_char(char: str) -> str:
    """Classify a character with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    matches = (
        kind for kind in "a0!" if len(pre_tokenizer.pre_tokenize_str(kind + char)) == 1
    )
    return _SPECIAL_CHAR_CLASSES.get(char) or next(matches, "\t")


def _gather_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]``, several times faster than advanced indexing."""
    return table.take(rows * table.shape[1] + columns)


class WordBoundaryTransducer:
    """Compiled transducer with precomputed state maps covering every possible chunk of text."""

    def __init__(self) -> None:
        transitions = [
            [transition_fn(state, char) for state in _STATES]
            for transition_fn in (_transition, _transition_at_text_start)
            for char in _CHAR_CLASSES
        ]
        symbol_maps = [
            tuple(_STATES.index(next_state) for next_state, _ in row)
            for row in transitions
        ]
        state_maps = list(dict.fromkeys(symbol_maps))
        for first in state_maps:
            extended_maps = dict.fromkeys(
                tuple(second[state] for state in first) for second in symbol_maps
            )
            state_maps += [
                state_map for state_map in extended_maps if state_map not in state_maps
            ]
        map_ids = {state_map: map_id for map_id, state_map in enumerate(state_maps)}
        composed = [
            [map_ids[tuple(second[s] for s in first)] for second in state_maps]
            for first in state_maps
        ]

        self._symbol_maps = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.uint16
        )
        self._composed = np.array(composed, np.uint16)
        # Boundary flags, indexed by the preceding text's state map (row) and the symbol (column).
        self._cuts = np.array(
            [
                [row[prefix_map[0]][1] for row in transitions]
                for prefix_map in state_maps
            ],
            np.uint8,
        )
        self._classes = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)

    def _classes_of(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNCLASSIFIED]
        ).tolist():
            self._classes[code_point] = _CHAR_CLASSES.index(
                _classify_char(chr(code_point))
            )
        return self._classes.take(code_points)

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each word in concatenated UTF-8 texts, plus the end offset."""
        # Append a one-character sentinel text to terminate the last real text.
        data = np.append(data, np.uint8(0))
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        symbols = self._classes_of(data.tobytes().decode())
        symbols[np.unique(char_offsets.searchsorted(text_offsets))] += len(
            _CHAR_CLASSES
        )
        prefix_maps = prefix_scan(
            self._symbol_maps.take(symbols[:-1]), partial(_gather_2d, self._composed)
        )
        flags = _gather_2d(self._cuts, prefix_maps, symbols[1:])
        is_boundary = np.append(True, flags & _CUT_HERE > 0)
        is_boundary[:-1] |= flags & _CUT_ONE_BACK > 0
        return char_offsets[is_boundary]
