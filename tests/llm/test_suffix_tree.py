import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from fleetmetrics import session
from fleetmetrics.llm import suffix_tree
from fleetmetrics.llm.queries import language_model_scores
from fleetmetrics.llm.suffix_tree import END_TOKEN, score_texts, train_suffix_tree
from fleetmetrics.session import changed_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    lower_ascii,
    make_random_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)

UNKNOWN_TOKEN = "never-seen"


def tokenize_text(text):
    return (*split_words(lower_ascii(text)), END_TOKEN)


class ReferenceSuffixTree:
    """Pure-Python reference model that stores a full distribution for each retained context."""

    def __init__(self, texts, depth=3, min_count=5, prior=20.0):
        next_token_counts = defaultdict(Counter)
        for text in texts:
            tokens = (END_TOKEN, *tokenize_text(text))
            for i in range(1, len(tokens)):
                for length in range(min(depth, i) + 1):
                    next_token_counts[tokens[i - length : i]][tokens[i]] += 1
        unigram_counts = next_token_counts.pop(())
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        self.nodes = {
            (): {
                token: (unigram_counts[token] + 0.5) / smoothed_total
                for token in (*unigram_counts, UNKNOWN_TOKEN)
            }
        }
        for context in sorted(next_token_counts, key=len):
            parent_probs, total = (
                self.state(context[1:]),
                next_token_counts[context].total(),
            )
            frequent_probs = {
                token: (count + prior * parent_probs[token]) / (total + prior)
                for token, count in next_token_counts[context].items()
                if count >= min_count
            }
            backoff_weight = (1 - sum(frequent_probs.values())) / (
                1 - sum(parent_probs[token] for token in frequent_probs)
            )
            probs = {
                token: frequent_probs.get(token, backoff_weight * prob)
                for token, prob in parent_probs.items()
            }
            kl_divergence = sum(
                probs[token] * math.log(probs[token] / parent_probs[token])
                for token in probs
            )
            if 2 * total * kl_divergence > len(frequent_probs) * math.log(total):
                self.nodes[context] = probs

    def state(self, history):
        return self.nodes.get(history) or self.state(history[1:])

    def score(self, text):
        mapped_tokens = [
            token if token in self.nodes[()] else UNKNOWN_TOKEN
            for token in tokenize_text(text)
        ]
        tokens = (END_TOKEN, *mapped_tokens)
        positions = range(1, len(tokens))
        return sum(
            math.log10(self.state(tokens[max(i - 3, 0) : i])[tokens[i]])
            for i in positions
        )


def patterned(seed):
    """Generate text in which some words depend on up to three words of context."""
    rng = random.Random(seed)
    phrases = [
        "a b c d",
        "X b c e",
        "b c",
        "f",
        "f",
        "g h",
        f"rare{rng.randrange(400)}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(14)))


def get_retention_flags(model):
    """Return the ``retained`` flag of each frequent context, grouped by context length."""
    rows = collect_records(model.tree.filter("count >= 5"))
    return [
        [row["retained"] for row in rows if row["length"] == length]
        for length in (1, 2, 3)
    ]


@pytest.fixture(scope="module")
def training():
    return [patterned(seed) for seed in range(500)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, training):
    return train_suffix_tree(make_documents_df(spark, enumerate(training)))


def test_scores_match_reference_model(spark, training, model):
    reference = ReferenceSuffixTree(training)
    flags_by_length = get_retention_flags(model)
    retained_counts = [sum(flags) for flags in flags_by_length]
    assert retained_counts == [
        sum(len(node) == length for node in reference.nodes) for length in (1, 2, 3)
    ]
    assert all(retained_counts) and not any(all(flags) for flags in flags_by_length)

    long_text = " ".join(patterned(seed) for seed in range(10_000))
    texts = dict(
        enumerate(
            [*map(patterned, range(450, 600)), *EDGE_CASE_TEXTS, "d c b a", long_text]
        )
    )
    scores = collect_by_doc_id(
        score_texts(make_documents_df(spark, texts), model), "score"
    )
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in texts.items()}
    )


@pytest.mark.parametrize(("min_share", "full_filters"), [(0.02, False), (1.0, True)])
def test_long_tail_sequences_are_fully_counted(
    spark, training, monkeypatch, min_share, full_filters
):
    if full_filters:
        monkeypatch.setattr(suffix_tree, "_MOST_FILTER_BLOCKS", 1)
    texts = dict(enumerate([*training, *["a seldom heard phrase"] * 5]))
    docs = make_documents_df(spark, texts)
    reference = ReferenceSuffixTree(texts.values())
    scores = collect_by_doc_id(
        score_texts(docs, train_suffix_tree(docs, min_share=min_share)), "score"
    )
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in texts.items()}
    )


def test_independent_words_retain_almost_no_context(spark):
    docs = make_documents_df(
        spark, {seed: make_random_text(seed, 3000, vocabulary=8) for seed in range(10)}
    )
    flags_by_length = get_retention_flags(train_suffix_tree(docs))
    assert sum(sum(flags) for flags in flags_by_length) <= 2 < len(flags_by_length[-1])


def test_sample_base_scores_are_exact_and_held_out_scores_improve(
    spark, corpus_dir, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    tokens = {doc_id: tokenize_text(text) for doc_id, text in sample_texts.items()}
    unigram_counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = unigram_counts.total()
    smoothed_total = total + 0.5 * (len(unigram_counts) + 1)
    rows = collect_records(language_model_scores(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(tokens)
    for row in rows:
        train_counts = [unigram_counts[token] for token in tokens[row["doc_id"]]]
        assert (
            row["held_out"] == (row["doc_id"] in held_out_ids)
            and row["train_tokens"] == total
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(train_counts),
            sum(map(bool, train_counts)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in train_counts)
        )
        assert row["score"] < 0
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_codebook_is_bounded_and_vocabulary_is_complete(spark):
    docs = make_documents_df(
        spark, {1: "the " * 5000 + make_random_text(1, 20_000, vocabulary=500)}
    )
    bounded_model = train_suffix_tree(docs, min_share=0.01)
    assert (
        bounded_model.codebook.words.to_pylist() == ["the"]
        and bounded_model.vocabulary.count() == 502
    )
    assert collect_by_doc_id(score_texts(docs, bounded_model), "n_known") == {1: 25_001}


def test_training_leaves_only_the_model_on_disk(spark, tmp_path):
    with (
        changed_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        model = train_suffix_tree(
            make_documents_df(spark, {1: "a b " * 10}), max_depth=1
        )
    assert model.tree.count() == 5 and model.vocabulary.count() == 3
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 2


def test_packed_key_lookup_matches_exactly_and_sums_every_occurrence(spark):
    known_key, unmatched_key = ("x" * 9 + middle + "x" * 30 for middle in "ab")
    weight_rows = [("", 1.0), ("é b", 2.0), (known_key, 4.0)]
    query_rows = [
        ("", 1),
        (f"é b\n{unmatched_key}\né b\n{known_key}", 2**40),
        ("unknown", 3),
    ]
    sums_df = suffix_tree._lookup_and_sum_by_row(
        spark.createDataFrame(query_rows, "key string, row long"),
        spark.createDataFrame(weight_rows, "key string, weight double"),
        n_buckets=3,
    )
    assert dict(sums_df.collect()) == {1: 1.0, 2**40: 8.0}


def test_packed_row_count_does_not_scale_with_shuffle_partitions(spark, monkeypatch):
    texts = {seed: make_random_text(seed, 40, vocabulary=300) for seed in range(200)}
    docs = make_documents_df(spark, texts)
    reference = ReferenceSuffixTree(texts.values(), depth=1)
    captured_dfs = []
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(session, "is_local", lambda _: False)
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        model = train_suffix_tree(docs, max_depth=1, min_share=1.0)
        scores = collect_by_doc_id(score_texts(docs, model), "score")
        packed_row_counts = [
            df.count() for df in captured_dfs if "bucket" in df.columns
        ]
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in texts.items()}
    )
    assert 0 < max(packed_row_counts) <= 256


def test_handles_null_ids_conflicting_columns_and_empty_input(spark, model):
    docs = make_documents_df(spark, [(None, "a b rare1 new"), (None, "a b rare1 new")])
    first, second = collect_records(
        score_texts(with_conflicting_columns(docs, "score", "row", "id"), model)
    )
    assert first == second and first["n_tokens"] == len(tokenize_text("a b rare1 new"))
    assert score_texts(make_documents_df(spark, []), model).count() == 0

    empty_model = train_suffix_tree(make_documents_df(spark, []))
    scored_df = score_texts(make_documents_df(spark, {1: "any words"}), empty_model)
    assert collect_by_doc_id(scored_df, "n_tokens", "n_known", "score") == {
        1: (3, 0, 0.0)
    }
