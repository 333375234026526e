import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from fleetmetrics.llm.corpus import read_corpus_table
from fleetmetrics.llm.quality_rules import (
    allowed_rejections,
    apply_cutoffs,
    calibrate,
    evaluate_quality,
)
from fleetmetrics.llm.quality_signals import with_signals
from fleetmetrics.llm.queries import quality_verdicts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_executed_plan,
    make_random_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signal_counts_match_python_reference(spark):
    rng = random.Random(9)
    parts = ["a", "A", "b#", "é", "<😀>", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        make_random_text(1, 150_000, vocabulary=60),
        "same line\n" * 60_000,
    ]
    signals = with_signals(make_documents_df(spark, enumerate(texts)))
    assert collect_by_doc_id(signals, *COUNT_COLUMNS) == dict(
        enumerate(map(counts_of, texts))
    )
    assert "Python" not in get_executed_plan(signals)


def test_binomial_bounds_are_exact(spark):
    def compute_exact_bound(n):
        pmf = (
            math.comb(n, k) * Fraction(19 ** (n - k), 20**n) for k in range(n // 10 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in accumulate(pmf)) - 1

    sizes = [1, 89, 90, 129, 130, 500, 2000]
    df = spark.createDataFrame([(n,) for n in [*sizes, 1_000_000]], "doc_id long")
    actual = collect_by_doc_id(
        df.withColumn("k", allowed_rejections(F.col("doc_id"), 0.05, 0.01)), "k"
    )
    assert abs(actual.pop(1_000_000) - (50_000 - 2.326 * math.sqrt(47_500))) < 3
    assert actual == {n: compute_exact_bound(n) for n in sizes} and (
        actual[89],
        actual[90],
    ) == (-1, 0)


def test_cutoffs_retain_high_quality_documents_per_stratum(spark):
    """Good code has as many symbols as bad prose, so a single global cutoff would reject it."""
    rng = random.Random(4)
    profiles = [("prose", 1, 0, 50)] * 6 + [("prose", 0, 150, 300)] * 5
    profiles += [("code", 1, 100, 400), ("code", 0, 600, 900)]
    defaults = dict.fromkeys(
        ("n_non_letters", "n_capitals", "n_dup_lines", "n_repeat_words"), 0
    )
    defaults |= {"n_words": 200, "word_chars": 1000, "n_lines": 5}
    rows = [
        {
            "doc_id": doc_id,
            "source": source,
            "quality": label,
            "n_symbols": rng.randint(low, high),
        }
        for doc_id, (source, label, low, high) in enumerate(
            rng.choices(profiles, k=20_000)
        )
    ]
    signals = spark.createDataFrame(
        pa.Table.from_pylist([row | defaults for row in rows])
    )
    cutoffs = calibrate(signals, signals.filter("doc_id % 2 = 0"))
    holdout_df = apply_cutoffs(signals.filter("doc_id % 2 = 1"), cutoffs)
    retention_df = holdout_df.groupBy("source", "quality").agg(
        F.avg(F.col("kept").cast("int"))
    )
    retention_rates = {
        (source, label): rate for source, label, rate in retention_df.collect()
    }
    assert 0.95 <= retention_rates.pop(("code", 1)) < 1
    assert retention_rates == {("prose", 1): 1, ("prose", 0): 0, ("code", 0): 0}
    slack_by_stratum = {
        row["stratum"]: row["slack"] for row in collect_records(cutoffs.strata)
    }
    assert slack_by_stratum["prose"] == 0 < slack_by_stratum["code"]

    unlabelled_df = apply_cutoffs(signals.withColumn("source", F.lit("new")), cutoffs)
    assert unlabelled_df.filter("NOT kept").count() == 0


def test_filters_low_quality_samples_with_few_false_rejections(
    spark, corpus_dir, sample_texts
):
    actual = collect_by_doc_id(
        quality_verdicts(spark, corpus_dir), *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        doc_id: counts_of(text) for doc_id, text in sample_texts.items()
    }
    for n_words, *_, n_repeat_words, failed, kept in actual.values():
        assert failed == (n_words < 50 or 2 * n_repeat_words > n_words) and not (
            failed and kept
        )
    labels = collect_by_doc_id(
        read_corpus_table(spark, corpus_dir, "labels"), "quality"
    )
    outcomes = Counter(
        (label, actual[doc_id][6])
        for doc_id, label in labels.items()
        if not actual[doc_id][5]
    )
    assert outcomes[1, False] <= 0.05 * outcomes[1, True]
    assert outcomes[0, False] > outcomes[0, True]


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, make_random_text(1, 60)),
        (1, make_random_text(1, 60)),
        (None, make_random_text(2, 60)),
        (3, None),
        (4, ""),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    docs = with_conflicting_columns(docs, "kept", "n_words", "quality", "stratum")
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (None, 1), (3, None), (99, 0)], LABELS_SCHEMA
    )
    for label_subset in (labels, labels.limit(0)):
        actual = Counter(
            (row["doc_id"], row["kept"])
            for row in collect_records(evaluate_quality(docs, label_subset))
        )
        assert actual == {(1, True): 2, (None, True): 1, (3, False): 1, (4, False): 1}
    assert evaluate_quality(docs.limit(0), labels).count() == 0
