import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetmetrics.llm.queries import simhash_components
from fleetmetrics.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    near_duplicate_groups,
    segment_counts,
    with_fingerprints,
)
from fleetmetrics.session import changed_settings
from fleetmetrics.storage.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    lower_ascii,
    get_executed_plan,
    make_random_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, value in fingerprints.items():
                is_near = (value ^ fingerprints[doc_id]).bit_count() <= max_distance
                if is_near and other_id not in component_ids:
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def signed(value):
    return value - (value >> 63 << 64)


def test_components_match_brute_force_on_sample_with_near_duplicates(
    spark, sample_texts, tmp_path
):
    texts = sample_texts | {
        -doc_id: f"{sample_texts[doc_id]} edited" for doc_id in range(1, 200)
    }
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    assert collect_by_doc_id(
        simhash_components(spark, str(tmp_path)), "fingerprint", "component_id"
    ) == {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }


def test_fingerprints_match_reference_on_edge_case_and_long_texts(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "a tie of four", make_random_text(1, 200_000)])
    )
    actual = collect_by_doc_id(
        with_fingerprints(make_documents_df(spark, texts)), "fingerprint"
    )
    assert actual == {
        doc_id: signed(reference_fingerprint(text)) for doc_id, text in texts.items()
    }


def test_embedding_keeps_only_popcount_per_segment(spark):
    df = spark.createDataFrame([(0b11_10_01_00,), (-1,), (-(2**63),)], "doc_id long")
    embeddings = collect_by_doc_id(
        df.withColumn("counts", segment_counts(F.col("doc_id"))), "counts"
    )
    assert embeddings == {0b11_10_01_00: 0b11_01_01_00, -1: -1, -(2**63): 2**62}


@pytest.mark.parametrize(
    ("max_distance", "shared_groups", "block_size"), [(3, 3, 8), (2, 1, 1024)]
)
def test_grid_join_matches_brute_force_components(
    spark, max_distance, shared_groups, block_size
):
    rng = random.Random(5)

    def flip_random_bits(value, count, bits=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bits), count))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([0, 1, 2, 3, 3, 3, 4]))
        )
    fingerprints += [flip_random_bits(2**64 - 1, 5, bits=24) for _ in range(300)]
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    groups = collect_by_doc_id(
        fingerprint_groups(df, max_distance, shared_groups, block_size), "group"
    )
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(groups.items(), reverse=True)
    }
    actual = {doc_id: min_id_by_group[group] for doc_id, group in groups.items()}
    assert actual == reference_components(dict(enumerate(fingerprints)), max_distance)


def test_deduplication_shuffles_texts_once(spark):
    docs = materialize(make_documents_df(spark, {1: "some words"}))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(drop_near_duplicates(docs))
    plan_above_scan = plan[: plan.index("FileScan parquet [doc_id")]
    assert plan_above_scan.count("Exchange") == 1


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    first = make_random_text(1, 40)
    second = make_random_text(2, 40)
    rows = [(4, first), (4, first), (None, first), (9, first.upper()), (None, second)]
    rows += [(None, second.upper()), (7, None), (6, " ")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id", "row_key"
    )
    actual = Counter(
        (r["doc_id"], r["component_id"])
        for r in collect_records(near_duplicate_groups(docs))
    )
    assert actual == {
        (4, 4): 2,
        (None, 4): 1,
        (9, 4): 1,
        (None, None): 2,
        (7, 6): 1,
        (6, 6): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc_id(deduplicated_df, "fingerprint") == {
        4: "own",
        None: "own",
        6: "own",
    }
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
