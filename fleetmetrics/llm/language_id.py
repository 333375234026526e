"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton greedily splits a text, in one pass, into the longest phrases that occur in a
language's sample. The phrase count, weighted by the cost of encoding an offset into that sample,
estimates the cross entropy. The language with the lowest weighted count is predicted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.llm.batches import with_arrow_columns, unpack
from fleetmetrics.llm.frames import temp_column_name

UNDETERMINED = "und"
# An automaton uses up to 24 bytes per sample byte, and every executor holds all automata.
MAX_TOTAL_SAMPLE_BYTES = 16 * 2**20
_PASSAGE_WORDS = 32
_LANE_BYTES = 1000
# Every automaton reserves one symbol for end of text and one for bytes missing from its sample.
_END, _UNSEEN, _RESERVED = 0, 1, 2


@dataclass(frozen=True)
class LanguageAutomaton:
    """The suffix automaton of one language's sample."""

    name: str
    sample_bytes: int
    arcs: np.ndarray
    """``256 * state + byte`` for each transition; state 0 is the empty phrase."""
    targets: np.ndarray


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise_text(text: Column) -> Column:
    """Return lowercase words surrounded by single spaces, or null if the text has no letters."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.when(_has_letter(text), F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def _leading_passages(text: str, sample_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield distinct ``(hash, passage)`` pairs in hash order until ``sample_bytes`` is reached."""
    words = text.encode().split()
    starts = range(0, len(words), _PASSAGE_WORDS)
    passages = {b" ".join(words[start : start + _PASSAGE_WORDS]) for start in starts}
    remaining_bytes = sample_bytes
    for rank, passage in sorted((zlib.crc32(passage), passage) for passage in passages):
        if remaining_bytes <= 0:
            return
        yield rank, passage[:sample_bytes]
        remaining_bytes -= len(passage)


def _candidate_passages(sampled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Return one row per candidate sample ``passage``, with its ``rank`` and language ``name``."""

    def extract_passages(texts: pa.Array) -> list[list[list[tuple[int, bytes]]]]:
        return [
            [list(_leading_passages(text, sample_bytes)) for text in texts.to_pylist()]
        ]

    schema = "offers array<struct<rank: long, passage: binary>>"
    candidates = with_arrow_columns(
        sampled_docs, extract_passages, schema, _normalise_text(F.col("text"))
    )
    return candidates.select("name", F.inline("offers"))


def _choose_sample(candidates: pa.Table, sample_bytes: int) -> bytes:
    """Concatenate distinct passages in hash order, so duplicates and row order have no effect."""
    ranked = set(
        zip(
            candidates["rank"].to_pylist(),
            candidates["passage"].to_pylist(),
            strict=True,
        )
    )
    return b" ".join([b"", *(passage for _, passage in sorted(ranked)), b""])[
        :sample_bytes
    ]


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the transitions that accept exactly the sample's substrings (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths = [-1], [0]

    def add_state(arcs: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(arcs)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    current = 0
    for byte in sample:
        suffix = current
        current = add_state({}, 0, max_lengths[current] + 1)
        while suffix >= 0 and byte not in transitions[suffix]:
            transitions[suffix][byte] = current
            suffix = suffix_links[suffix]
        if suffix < 0:
            continue
        suffix_links[current] = target = transitions[suffix][byte]
        if max_lengths[target] > max_lengths[suffix] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[suffix] + 1
            )
            suffix_links[current] = suffix_links[target] = clone
            while suffix >= 0 and transitions[suffix][byte] == target:
                transitions[suffix][byte] = clone
                suffix = suffix_links[suffix]
    return transitions


def fit_language_automata(
    labelled: DataFrame,
    sample_docs: int = 500,
    sample_bytes: int = 2**16,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[LanguageAutomaton]:
    """Build one automaton per language, most common language first.

    Training size is bounded: about ``sample_docs`` documents per language are sampled by hash, and
    ``sample_bytes`` of their passages are kept. Each document sends less than twice that to its
    language's task, regardless of length. Rows with a null language or no letters are ignored.
    """
    text = F.col(text_col)
    valid_docs = labelled.filter(
        F.col(lang_col).isNotNull() & _has_letter(text)
    ).select(
        F.col(lang_col).cast("string").alias("name"),
        F.xxhash64(id_col, text).alias("draw"),
        text.alias("text"),
    )
    max_languages = MAX_TOTAL_SAMPLE_BYTES // sample_bytes
    language_stats = valid_docs.groupBy("name").agg(
        F.approx_count_distinct("draw").alias("n_docs"), F.min("draw").alias("lowest")
    )
    counts = language_stats.orderBy(F.desc("n_docs"), "name").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(f"over {max_languages} languages need a smaller sample_bytes")

    def build_automaton(group: pa.Table) -> pa.Table:
        sample = _choose_sample(group, sample_bytes)
        transitions = _build_suffix_automaton(sample)
        arcs = [
            256 * state + byte for state, row in enumerate(transitions) for byte in row
        ]
        targets = [target for row in transitions for target in row.values()]
        columns = (group["name"][0].as_py(), len(sample), arcs, targets)
        return pa.table(
            [[value] for value in columns], ["name", "size", "arcs", "targets"]
        )

    # Always include the document with the lowest hash so that every language has a sample.
    is_sampled = (F.pmod("draw", "n_docs") < sample_docs) | (
        F.col("draw") == F.col("lowest")
    )
    sizes = F.broadcast(
        valid_docs.sparkSession.createDataFrame(counts, language_stats.schema)
    )
    automata_table = (
        _candidate_passages(
            valid_docs.join(sizes, "name").filter(is_sampled), sample_bytes
        )
        .distinct()
        .groupBy("name")
        .applyInArrow(
            build_automaton,
            "name string, size long, arcs array<long>, targets array<long>",
        )
        .toArrow()
    )
    languages = {}
    for name, size, *arrays in zip(*automata_table.columns, strict=True):
        arcs, targets = (array.values.to_numpy() for array in arrays)
        min_dtype = np.min_scalar_type(256 * targets.max() + 255)
        languages[name.as_py()] = LanguageAutomaton(
            name.as_py(),
            size.as_py(),
            arcs.astype(min_dtype),
            targets.astype(min_dtype),
        )
    return [languages[row["name"]] for row in counts]


def _build_transition_table(
    language: LanguageAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a dense transition table in which a byte that cannot extend a phrase starts a new one.

    Returns the byte-to-symbol mapping and a table whose entry ``state + symbol`` is twice the next
    state, plus one if a phrase starts. State 0 is the boundary between phrases.
    """
    states, arc_bytes = np.divmod(language.arcs.astype(np.int64), 256)
    alphabet = np.flatnonzero(np.bincount(arc_bytes))
    width = _RESERVED + len(alphabet)
    symbols = np.full(256, _UNSEEN, np.uint8)
    symbols[0], symbols[alphabet] = _END, np.arange(_RESERVED, width)
    entries = 2 * width * language.targets.astype(np.int64)

    restart_row = np.zeros(width, np.min_scalar_type(-entries.max() - 2))
    restart_row[_UNSEEN] = 1
    restart_row[symbols[arc_bytes[states == 0]]] = entries[states == 0] + 1
    table = np.tile(restart_row, int(language.targets.max()) + 1)
    table[width * states + symbols[arc_bytes]] = entries + (states == 0)
    return symbols, table


def _parse_in_lanes(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the table entry that a sequential parse would select at each symbol.

    Fixed-size lanes are parsed speculatively from state 0 in one vectorised pass. Each lane is then
    reparsed from the previous lane's actual end state until it converges with the speculative
    parse, usually within a phrase or two.
    """
    steps = symbols.reshape(-1, _LANE_BYTES).T.copy()
    speculative = np.empty(steps.shape, table.dtype)
    entries = np.zeros(steps.shape[1], table.dtype)
    for step, row in enumerate(steps):
        speculative[step] = entries = table.take((entries >> 1) + row)

    parsed, transitions, inputs = map(
        memoryview, (speculative.T.ravel(), table, symbols)
    )
    pos, end = 0, len(symbols)
    for lane_start in range(_LANE_BYTES, end, _LANE_BYTES):
        pos = max(pos, lane_start)
        while pos < end and parsed[pos] != (
            entry := transitions[(parsed[pos - 1] >> 1) + inputs[pos]]
        ):
            parsed[pos] = entry
            pos += 1
    return np.asarray(parsed)


def count_phrases(
    languages: Sequence[LanguageAutomaton], texts: pa.Array
) -> np.ndarray:
    """Return phrase counts with one row per normalised text and one column per language."""
    data, offsets = unpack(texts)
    terminated = np.insert(data, offsets[1:], 0)
    padded = np.pad(terminated, (0, -len(terminated) % _LANE_BYTES))
    starts = offsets[:-1] + np.arange(len(texts))
    counts = np.empty((len(texts), len(languages)), np.int64)
    for column, language in enumerate(languages):
        # Tables are expanded one at a time, so memory does not grow with the number of languages.
        symbols, table = _build_transition_table(language)
        counts[:, column] = np.add.reduceat(
            _parse_in_lanes(table, symbols[padded]) & 1, starts
        )
    return counts


def identify_languages(
    docs: DataFrame, languages: Sequence[LanguageAutomaton], text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using the full text as the only feature.

    The score is the predicted language's share of the total weight, where each additional phrase
    halves a language's weight. Ties resolve to the first language listed and score at most 0.5.
    If the text is null or has no letters, or ``languages`` is empty, the result is ``und`` with a
    score of 0.
    """
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    names = np.array([language.name for language in languages], object)
    # A phrase is encoded as a sample offset or a literal byte, so smaller samples need fewer bits.
    phrase_bits = np.array(
        [math.log2(language.sample_bytes + 256) for language in languages]
    )

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        costs = count_phrases(languages, texts) * (phrase_bits / phrase_bits.max())
        scores = 1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        return (
            np.where(is_valid, names[costs.argmin(axis=1)], UNDETERMINED),
            scores * is_valid,
        )

    return with_arrow_columns(
        docs,
        predict,
        "lang_pred string, score double",
        _normalise_text(F.col(text_col)),
    )


def filter_by_language_score(
    docs: DataFrame,
    languages: Sequence[LanguageAutomaton],
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores above ``min_score``.

    If ``languages`` is empty, only texts without letters are dropped.
    """
    if not languages:
        return docs.filter(_has_letter(F.col(text_col)))
    row_col = temp_column_name()
    packed = docs.select(F.struct("*").alias(row_col))
    predictions = identify_languages(packed, languages, f"{row_col}.{text_col}")
    return predictions.filter(F.col("score") > min_score).select(f"{row_col}.*")
