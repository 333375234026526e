import random
import string
from collections import Counter

from fleetmetrics.llm.line_dedup import (
    drop_repeated_lines,
    build_keep_bitmaps,
    removal_report,
)
from fleetmetrics.session import changed_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    lower_ascii,
    get_executed_plan,
    collect_records,
    with_conflicting_columns,
)

FOOTER = "All rights reserved"


def brute_force_dedup(texts):
    first_doc_ids, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        keys = (lower_ascii(line.strip(string.whitespace)) for line in lines)
        kept_lines = [
            line
            for line, key in zip(lines, keys, strict=True)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results[doc_id] = (
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return results


def outcome(spark, texts):
    docs = make_documents_df(spark, texts)
    return collect_by_doc_id(
        removal_report(docs, build_keep_bitmaps(docs)), "text", "n_lines", "n_dropped"
    )


def test_keeps_duplicate_lines_only_in_first_document(spark):
    texts = {
        2: f"{FOOTER}\nshort\n{FOOTER}",
        5: f"short\n\t ALL RIGHTS RESERVED \r\n{FOOTER}\nits own long line",
        10: FOOTER,
    }
    assert outcome(spark, texts) == {
        2: (texts[2], 3, 0),
        5: ("short\nits own long line", 4, 2),
        10: ("", 1, 1),
    }
    bitmaps = collect_records(build_keep_bitmaps(make_documents_df(spark, texts)))
    assert {row["row_key"]["id"]: row["flips"] for row in bitmaps} == {
        5: [1, 3],
        10: [0, 1],
    }


def test_matches_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(3)
    pool = (
        [f"line number {n}" for n in range(300)] + [FOOTER] * 150 + EDGE_CASE_TEXTS[1:]
    )
    pool += ["ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé", "😀" * 9, "😀" * 10]
    texts = {
        n: "\n".join(rng.choices(pool, k=rng.randrange(12))) for n in range(-50, 400)
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=1000))
    assert outcome(spark, texts) == brute_force_dedup(texts)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, shuffle_settings):
        assert outcome(spark, texts) == brute_force_dedup(texts)


def test_deduplicates_very_long_document(spark):
    lines = [f"line number {n}" for n in range(200_000)]
    texts = {1: "\n".join(lines[::2]), 2: "\n".join(lines)}
    assert outcome(spark, texts) == brute_force_dedup(texts)


def test_hashes_are_range_partitioned_without_python_udfs(spark):
    plan = get_executed_plan(drop_repeated_lines(make_documents_df(spark, {1: FOOTER})))
    assert (
        "rangepartitioning(hash_high" in plan
        and "Python" not in plan
        and "InArrow" not in plan
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (2, f"a\n{FOOTER}"),
        (2, f"{FOOTER}\nb"),
        (None, FOOTER),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_lines", "flips", "row_key", "id"
    )
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = Counter(
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    )
    assert actual == {(1, FOOTER): 2, (2, "a"): 1, (2, "b"): 1, (None, ""): 1}
    report = collect_records(removal_report(docs, build_keep_bitmaps(docs)))
    assert Counter(
        (row["doc_id"], row["n_lines"], row["n_dropped"]) for row in report
    ) == {
        (1, 1, 0): 2,
        (2, 2, 1): 2,
        (None, 1, 1): 1,
    }
    assert drop_repeated_lines(make_documents_df(spark, [])).count() == 0
