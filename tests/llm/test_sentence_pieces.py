import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetmetrics.llm import sentence_pieces
from fleetmetrics.llm.corpus import PIECE_MODEL, tokenizer_path
from fleetmetrics.llm.queries import sampled_pieces
from fleetmetrics.llm.sentence_pieces import decode, encode
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
    collect_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:length]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


def test_sentencepiece_decodes_encoded_sample_corpus(
    spark, corpus_dir, sample_texts, library
):
    encoded = collect_by_doc_id(
        sampled_pieces(spark, corpus_dir), "piece_ids", "n_pieces", "lossless"
    )
    assert {
        doc_id: library.decode(ids) for doc_id, (ids, _, _) in encoded.items()
    } == sample_texts
    assert all(
        lossless and count == len(ids) for ids, count, lossless in encoded.values()
    )


def test_edge_case_and_long_texts_round_trip(spark, piece_model, library):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(1, 500_000),
                "a" * 20_000,
                " " * 5_000,
                "𠮷" * 3_000,
            ]
        )
    )
    encoded_df = encode(make_documents_df(spark, texts), piece_model)
    decoded = collect_by_doc_id(
        decode(encoded_df.drop("text"), piece_model), "text", "piece_ids", "lossless"
    )
    assert {doc_id: row[0] for doc_id, row in decoded.items()} == texts
    assert all(library.decode(ids) == text for text, ids, _ in decoded.values() if text)
    assert [decoded[0], decoded[1]] == [(None, None, True), ("", [], True)]


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_sampled_segmentations_follow_exact_distribution(
    spark, piece_model, library, alpha
):
    n_samples = 40_000
    docs = spark.range(n_samples).select(
        F.col("id").alias("doc_id"), F.lit("thinner").alias("text")
    )
    observed = Counter(
        map(
            tuple,
            collect_by_doc_id(encode(docs, piece_model, alpha), "piece_ids").values(),
        )
    )
    weights = {
        path: math.exp(alpha * piece_model.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(library, "▁thinner")
    }
    assert set(observed) <= set(weights) and len(observed) > 20
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


def test_large_alpha_selects_most_likely_segmentation(spark, piece_model, library):
    paths = enumerate_segmentations(library, "▁unthinkably")
    best_path = max(
        paths, key=lambda path: piece_model.log_probabilities[list(path)].sum()
    )
    encoded_df = encode(
        make_documents_df(spark, {1: "unthinkably"}), piece_model, alpha=1000
    )
    assert collect_by_doc_id(encoded_df, "piece_ids") == {1: list(best_path)}


def test_byte_fallback_applies_only_to_unknown_characters(spark, piece_model, library):
    encoded_df = encode(
        make_documents_df(spark, dict.fromkeys(range(200), "été\n𠮷")),
        piece_model,
        alpha=0,
    )
    byte_piece_counts = {
        sum(map(library.is_byte, ids))
        for ids in collect_by_doc_id(encoded_df, "piece_ids").values()
    }
    assert byte_piece_counts == {len("\n𠮷".encode())}


def test_sampling_depends_only_on_seed_and_row(spark, piece_model, sample_texts):
    text = max(sample_texts.values(), key=len)
    isolated_df = make_documents_df(spark, {-1: text, -2: text})
    baseline = collect_by_doc_id(encode(isolated_df, piece_model), "piece_ids")
    corpus_df = make_documents_df(spark, sample_texts | {-1: text}).repartition(5)
    assert (
        collect_by_doc_id(encode(corpus_df, piece_model), "piece_ids")[-1]
        == baseline[-1]
        != baseline[-2]
    )
    assert (
        collect_by_doc_id(encode(isolated_df, piece_model, seed=1), "piece_ids")[-1]
        != baseline[-1]
    )


def test_sampling_is_independent_of_slice_size(piece_model, monkeypatch):
    args = (
        piece_model,
        pa.array([make_random_text(1, 3000), None, "a" * 500, "b"]),
        np.arange(4),
        0.2,
    )
    expected = sentence_pieces._sample_piece_ids(*args)
    monkeypatch.setattr(sentence_pieces, "_SLICE_BYTES", 200)
    assert sentence_pieces._sample_piece_ids(*args) == expected


@pytest.mark.parametrize("window_bytes", [5, 64, 1000])
def test_sampling_is_independent_of_window_size(piece_model, monkeypatch, window_bytes):
    genome = "".join(random.Random(1).choices("acgt", k=1500))
    texts = [
        f"before {genome} after",
        None,
        " " * 300,
        "",
        "𠮷" * 50,
        "представляет" * 20,
        "b",
    ]
    args = (piece_model, pa.array(texts), np.arange(len(texts)) << 40, 0.2)
    expected = sentence_pieces._sample_piece_ids(*args)
    monkeypatch.setattr(sentence_pieces, "_WINDOW_BYTES", window_bytes)
    assert sentence_pieces._sample_piece_ids(*args) == expected


def test_memory_growth_per_byte_is_bounded_for_long_words(piece_model, monkeypatch):
    def measure_peak_bytes(length):
        tracemalloc.start()
        try:
            sentence_pieces._sample_piece_ids(
                piece_model, pa.array(["a" * length]), np.arange(1), 0.2
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(sentence_pieces, "_WINDOW_BYTES", 4096)
    assert measure_peak_bytes(60_000) - measure_peak_bytes(20_000) < 40 * 40_000


def test_invalid_ids_decode_to_replacement_characters(spark, piece_model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids = [library.bos_id(), word_id, None, -5, 10**9, invalid_byte_id]
    encoded_df = spark.createDataFrame([(1, ids)], "doc_id long, piece_ids array<long>")
    assert collect_by_doc_id(decode(encoded_df, piece_model), "text") == {
        1: "word" + 4 * "\N{REPLACEMENT CHARACTER}"
    }


def test_handles_null_ids_conflicting_columns_and_empty_input(spark, piece_model):
    docs = make_documents_df(
        spark, [(None, "the same words"), (None, "the same words")]
    )
    first, second = collect_records(
        encode(with_conflicting_columns(docs, "piece_ids", "_0"), piece_model)
    )
    assert first == second and first["lossless"] and first["_0"] == "own"
    assert encode(make_documents_df(spark, []), piece_model).count() == 0
