import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetmetrics.llm.batches import unpack
from fleetmetrics.llm.corpus import BYTE_BPE, tokenizer_path
from fleetmetrics.llm.queries import token_totals
from fleetmetrics.llm.token_counts import (
    CountingTransducer,
    count_tokens,
    load_byte_bpe,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
    collect_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_byte_bpe(tokenizer_path(BYTE_BPE))


def reference_token_counts(texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    return [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def compute_token_counts(spark, tokenizer, texts):
    counts_by_id = collect_by_doc_id(
        count_tokens(make_documents_df(spark, enumerate(texts)), tokenizer), "n_tokens"
    )
    return [counts_by_id[doc_id] for doc_id in range(len(texts))]


def test_counts_match_reference_on_sample_corpus(spark, corpus_dir, sample_texts):
    expected = zip(
        sample_texts.items(), reference_token_counts(sample_texts.values()), strict=True
    )
    assert collect_by_doc_id(
        token_totals(spark, corpus_dir), "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (len(text.encode()), count, count > 512)
        for (doc_id, text), count in expected
    }


def test_counts_match_reference_on_contractions_whitespace_and_special_tokens(
    spark, tokenizer
):
    rng = random.Random(10)
    parts = [
        *"''''stmdrvellS   \n\t7!é",
        "the",
        "<|endoftext|>",
        "<|",
        "\xa0",
        "\x1c",
        "²",
        "😀",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(20_000)
    ] + EDGE_CASE_TEXTS
    assert compute_token_counts(spark, tokenizer, texts) == reference_token_counts(
        texts
    )


def test_counts_match_reference_on_concatenated_tokens_and_random_unicode(
    spark, tokenizer
):
    rng = random.Random(11)
    tokens = [
        b"".join(pair).decode(errors="ignore").strip() for pair in tokenizer.merges
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    texts = ["".join(rng.choices(tokens, k=6)) for _ in range(3000)]
    texts += [
        "".join(f" {chr(n)}'s" for n in rng.choices(code_points, k=9))
        for _ in range(900)
    ]
    assert compute_token_counts(spark, tokenizer, texts) == reference_token_counts(
        texts
    )


def test_counts_match_reference_on_long_texts_and_words(spark, tokenizer):
    units = ("a", "-", " ", "0", "ab", "ÃÂ", "\n")
    runs = [prefix + unit * 200_001 for unit in units for prefix in ("", "x ")]
    texts = [make_random_text(1, 450_000), *runs]
    assert compute_token_counts(spark, tokenizer, texts) == reference_token_counts(
        texts
    )


def count_tokens_per_word(transducer, words):
    data, offsets = unpack(pa.array(words))
    return transducer.count(data, offsets, offsets).tolist()


def test_later_byte_can_invalidate_merge_chain():
    transducer = CountingTransducer(
        [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    )
    assert count_tokens_per_word(
        transducer, ["abcde"[:length] for length in range(1, 6)]
    ) == [1, 1, 2, 2, 3]


def test_handles_chunks_whose_start_states_never_converge():
    transducer = CountingTransducer([(b"a", b"b"), (b"ab", b"c"), (b"abc", b"abc")])
    assert count_tokens_per_word(
        transducer, ["abc" * n for n in (999, 1000, 1001)]
    ) == [500, 500, 501]


def test_transition_cache_eviction_preserves_counts(tokenizer):
    words = ["unbelievably", "tokenization" * 30, "believable", "x"] * 2
    bounded_transducer = CountingTransducer(tokenizer.merges, max_states=5)
    assert count_tokens_per_word(bounded_transducer, words) == reference_token_counts(
        words
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_byte_bpe(tokenizer_path("word_bpe_49k.json"))


def test_handles_nulls_conflicting_columns_and_empty_input(spark, tokenizer):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "two words")] * 2), "N_TOKENS"
    )
    assert [
        row["n_tokens"] for row in collect_records(count_tokens(docs, tokenizer))
    ] == [2, 2]
    assert compute_token_counts(spark, tokenizer, []) == [] and compute_token_counts(
        spark, tokenizer, [None]
    ) == [0]
