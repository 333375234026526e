"""Detects secrets in text using known patterns and a statistical randomness test.

Among billions of ordinary strings, many pass any test by chance. To control false positives, a
first pass scores every distinct candidate in the corpus and computes an evidence threshold per
encoding and length bucket, and a second pass reports the strings that meet it. Only candidate
digests and scores are shuffled, never the strings themselves.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.llm.batches import with_arrow_columns
from fleetmetrics.llm.expressions import sanitize_utf8
from fleetmetrics.llm.randomness import log2_e_value, infer_encoding

_SECRET_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
# Known secret formats: a credential assignment, a cloud access key and a long hex string. Each
# entry is a regex whose capture group is the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        rf"""{_SECRET_KEYWORD_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Evidence is binned so that a family of any size aggregates to a small histogram. Thresholds are
# always above the lowest bin and never above the highest.
_BINS_PER_BIT = 16
_MAX_EVIDENCE_BITS = 128


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


class _ScoredCandidate(NamedTuple):
    """A scored candidate secret. ``family`` is its encoding and power-of-two length bucket."""

    row: int
    span: _Span
    token: str
    family: str
    evidence: float


def _search(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yields (row index, match) pairs, prefiltering texts with Arrow's faster regex engine."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _match_to_span(kind: str, match: re.Match) -> _Span:
    return _Span(kind, *match.span(), value_start=match.start(1))


def _find_candidates(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[int, re.Match]]:
    """Yields each maximal base64, base64url or alphanumeric run, deduplicated by span.

    In URLs, paths and names, these encodings' symbols can also be delimiters around a key.
    """
    combined_pattern, *patterns = (
        rf"([A-Za-z0-9{symbols}]{{{min_length},}})={{0,2}}"
        for symbols in ("+/_-", "+/", "_-", "")
    )
    regexes = [re.compile(pattern) for pattern in patterns]
    for row, run in _search(texts, combined_pattern):
        matches = (
            match
            for regex in regexes
            for match in regex.finditer(run.string, *run.span())
        )
        for match in {match.span(): match for match in matches}.values():
            yield row, match


def _score_candidates(texts: pa.Array, min_length: int) -> Iterator[_ScoredCandidate]:
    for row, match in _find_candidates(texts, min_length):
        encoding = infer_encoding(token := match[1])
        bits = min(max(log2_e_value(token, encoding), 0), _MAX_EVIDENCE_BITS)
        yield _ScoredCandidate(
            row,
            _match_to_span(encoding.name, match),
            token,
            family=f"{encoding.name}/{len(token).bit_length()}",
            evidence=math.floor(bits * _BINS_PER_BIT) / _BINS_PER_BIT,
        )


def _build_evidence_histogram(
    docs: DataFrame, min_length: int, text_col: str
) -> DataFrame:
    """Returns the ``count`` of distinct candidates by ``family`` and ``evidence``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_candidates = {
                (
                    hashlib.blake2b(token.encode(), digest_size=16).digest(),
                    family,
                    evidence,
                )
                for _, _, token, family, evidence in _score_candidates(
                    batch["text"], min_length
                )
            }
            if distinct_candidates:
                columns = list(map(list, zip(*distinct_candidates, strict=True)))
                yield pa.record_batch(columns, ["digest", "family", "evidence"])

    texts = docs.select(sanitize_utf8(text_col).alias("text"))
    scored = texts.mapInArrow(
        score_batches, "digest binary, family string, evidence double"
    )
    return scored.distinct().groupBy("family", "evidence").count()


def discovery_thresholds(histogram: DataFrame, rate: float) -> dict[str, float]:
    """Returns the evidence threshold per family that limits the false discovery rate to ``rate``.

    Each input row holds the ``count`` of candidates for one ``family`` and ``evidence`` (in bits).
    Families with no accepted candidates are omitted. Uses the Benjamini-Hochberg procedure for
    e-values (Wang and Ramdas, 2022), which is valid under arbitrary dependence between candidates.
    """
    family_window = Window.partitionBy("family")
    n_accepted = F.sum("count").over(family_window.orderBy(F.desc("evidence")))
    thresholds = (
        histogram.groupBy("family", "evidence")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "needed", F.log2(F.sum("count").over(family_window) / (rate * n_accepted))
        )
        .filter("evidence >= needed")
        .groupBy("family")
        .agg(F.min("evidence"))
    )
    return dict(thresholds.collect())


def _sort_and_deduplicate_spans(spans: list[_Span]) -> Iterator[_Span]:
    """Sorts spans, dropping random strings contained in a pattern match or a longer span."""
    max_end = 0
    sorted_spans = sorted(
        spans,
        key=lambda s: (s.start, -math.inf if s.kind in SECRET_PATTERNS else -s.end),
    )
    for span in sorted_spans:
        if span.kind in SECRET_PATTERNS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Adds ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end``, in characters.

    A finding spans the full match, so an assignment includes the variable name. The secret itself
    begins at ``value_start``; mask from there to keep the name readable.

    Every secret matching `SECRET_PATTERNS` is reported. In addition, each run of ``min_length`` or
    more characters from an encoding's alphabet is tested for randomness, including runs inside
    URLs, paths and names. ``false_discovery_rate`` is controlled per encoding and length bucket
    across ``docs``, counting duplicate strings once. These findings use the encoding as their kind
    and are dropped if contained in another finding. A symbol may be part of a key or a delimiter,
    so findings can overlap and include an adjacent word. Findings are sorted by start, then in
    `SECRET_PATTERNS` order. Null or empty text has no findings.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError("min_length must be 2 or more, and the rate between 0 and 1")
    thresholds = discovery_thresholds(
        _build_evidence_histogram(docs, min_length, text_col), false_discovery_rate
    )

    def scan_batch(texts: pa.Array) -> list[list[list[_Span]]]:
        findings: list[list[_Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_secret_length) in SECRET_PATTERNS.items():
            for row, match in _search(texts, pattern):
                if len(match[1]) >= min_secret_length:
                    findings[row].append(_match_to_span(kind, match))
        for row, span, _, family, evidence in _score_candidates(texts, min_length):
            if evidence >= thresholds.get(family, math.inf):
                findings[row].append(span)
        return [[list(_sort_and_deduplicate_spans(spans)) for spans in findings]]

    schema = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return with_arrow_columns(docs, scan_batch, schema, sanitize_utf8(text_col))
