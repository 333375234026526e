"""All credentials in this file are fake test data."""

import base64
import hashlib
import math
import random
import re
import string
from operator import itemgetter
from pathlib import Path

import pytest

from fleetmetrics.llm import randomness
from fleetmetrics.llm.queries import secret_spans
from fleetmetrics.llm.secret_scan import (
    SECRET_PATTERNS,
    discovery_thresholds,
    find_secrets,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
    collect_records,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRET_STRINGS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "maximum_number_of_open_connections",
    "usr/local/share/applications/defaults",
    string.ascii_lowercase + string.digits,
    "Ab1" * 20,
    "-" * 80,
]


def make_fake_key(seed, alphabet=string.ascii_letters + string.digits, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_pattern_matches(text):
    """Find all regex matches first, then filter out those below the minimum length."""
    text = text or ""
    matches = [
        ("assign", match, match[2]) for match in re.finditer(ASSIGNMENT_PATTERN, text)
    ]
    matches += [
        ("access", match, match[0]) for match in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    matches += [("hex", match, match[0]) for match in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    spans = [
        (kind, *match.span())
        for kind, match, value in matches
        if len(value) >= min_lengths[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def run_scan(spark, texts):
    secrets_by_id = collect_by_doc_id(
        find_secrets(make_documents_df(spark, enumerate(texts))), "secrets"
    )
    return [
        list(map(itemgetter("kind", "start", "end"), secrets_by_id[doc_id]))
        for doc_id in range(len(texts))
    ]


def test_known_patterns_match_reference_regex_search(spark):
    rng = random.Random(7)
    parts = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    parts += [
        "abc",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "01234567",
        "😀",
        "\n",
        "secret=",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)] + EDGE_CASE_TEXTS
    actual = [
        [span for span in spans if span[0] in SECRET_PATTERNS]
        for spans in run_scan(spark, texts)
    ]
    assert actual == [reference_pattern_matches(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(SECRET_PATTERNS)


def test_assignment_span_includes_name_and_can_contain_another_match(spark):
    docs = make_documents_df(spark, {1: f"é API_KEY = '{'0a' * 12}', token: short"})
    assert collect_by_doc_id(find_secrets(docs), "secrets")[1] == [
        {"kind": "assign", "start": 2, "end": 37, "value_start": 13},
        {"kind": "hex", "start": 13, "end": 37, "value_start": 13},
    ]


def test_secret_spans_match_reference_on_sample_corpus(spark, corpus_dir, sample_texts):
    rows = collect_records(secret_spans(spark, corpus_dir))
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = reference_pattern_matches(sample_texts[row["doc_id"]])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in SECRET_PATTERNS
        )
        assert set(formatted_spans) <= set(row["spans"].split(",")) and bool(
            formatted_spans
        ) == bool(row["spans"])


def test_detects_random_keys_and_ignores_non_secrets(spark):
    keys = [make_fake_key(seed) for seed in range(200)]
    keys += [
        base64.b64encode(random.Random(seed).randbytes(32)).decode()
        for seed in range(200)
    ]
    keys += [make_fake_key(seed, "0123456789ABCDEF", 32) for seed in range(200)]
    detections = run_scan(spark, [f"é😀 {key}, and more" for key in keys])
    spans = [[span[1:] for span in spans] for spans in detections]
    assert (
        sum(
            offsets == [(3, 3 + len(key))]
            for offsets, key in zip(spans, keys, strict=True)
        )
        >= 590
    )
    assert not any(run_scan(spark, [*NON_SECRET_STRINGS, " ".join(NON_SECRET_STRINGS)]))


def test_detects_keys_in_urls_and_paths(spark):
    base62_key = make_fake_key(1)
    left = make_fake_key(2, length=19)
    right = make_fake_key(3, length=19)
    cases = [
        ("https://example.com/api/web-hooks/", base62_key, "?x=1"),
        ("é my_bucket/", base62_key, ""),
        ("https://example.com/reset/", f"{left}-_{right}", "/confirm"),
        ("backup-", f"{left}+/{right}==", " and more"),
        ("https://example.com/" + "services/incoming/" * 6, base62_key, "/messages"),
    ]
    *detections, non_secret_spans = run_scan(
        spark, [*map("".join, cases), f"my_bucket/web-hooks/{NON_SECRET_STRINGS[2]}"]
    )
    for (prefix, key, _), spans in zip(cases, detections, strict=True):
        key_start, key_end = len(prefix), len(prefix + key)
        ((_, start, end),) = (
            span for span in spans if span[1] <= key_start and key_end <= span[2]
        )
        assert start >= key_start - len("bucket/") and end == key_end
        assert all(span[1] < key_end and key_start < span[2] for span in spans)
    assert non_secret_spans == []


def test_detects_key_at_end_of_long_text(spark):
    text = f"{make_random_text(1, 600_000)} {make_fake_key(1)}"
    assert run_scan(spark, [text]) == [[("base62", len(text) - 40, len(text))]]


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_combined_p_value_is_calibrated_on_random_strings(encoding):
    keys = [make_fake_key(seed, encoding.alphabet) for seed in range(1000)]
    p_values = [randomness.combined_p_value(key, encoding) for key in keys]
    assert 0.02 < sum(p < 0.05 for p in p_values) / len(keys) < 0.12
    assert 0.4 < sum(p < 0.5 for p in p_values) / len(keys) < 0.6


def test_stdlib_identifiers_have_mean_e_value_below_one():
    sources = (
        path.read_text("latin-1") for path in Path(random.__file__).parent.glob("*.py")
    )
    identifiers = set(re.findall(r"(?a)(?:def|class) (\w{20,})", "".join(sources)))
    log2_e_values = [
        randomness.log2_e_value(name, randomness.infer_encoding(name))
        for name in identifiers
    ]
    assert len(identifiers) > 100 and sum(
        2**evidence for evidence in log2_e_values
    ) < len(identifiers)


def test_randomness_tests_detect_bias_runs_and_serial_correlation():
    assert randomness.uniformity_test("a" * 60 + "b" * 40, "ab") == pytest.approx(
        0.0455, abs=1e-4
    )
    assert randomness.uniformity_test("aaaabc", "abc") == pytest.approx(math.exp(-1.5))
    assert randomness.uniformity_test("aaaaabcd", "abcd") == pytest.approx(
        0.1116, abs=1e-4
    )
    assert randomness.runs_test([1, -1] * 20) < 1e-6
    assert randomness.runs_test([1, 1, -1, -1] * 9) > 0.5
    assert randomness.serial_correlation_test([1] * 20 + [-1] * 20) < 1e-6


def compute_thresholds(spark, families):
    rows = [
        (family, bits, 1) for family, evidence in families.items() for bits in evidence
    ]
    candidates_df = spark.createDataFrame(
        rows, "family string, evidence double, count long"
    )
    return discovery_thresholds(candidates_df, rate=0.05)


def test_more_candidates_require_stronger_evidence(spark):
    families = {"alone": [5.0], "outnumbered": [5.0, 0.0], "helped": [5.0, 0.0, 9.0]}
    assert compute_thresholds(spark, families) == {"alone": 5.0, "helped": 5.0}
    assert compute_thresholds(spark, {}) == {}


def test_thresholds_match_full_candidate_ranking(spark):
    rng = random.Random(3)
    families = {
        str(upper_bound): [rng.randrange(upper_bound) / 4 for _ in range(300)]
        for upper_bound in range(20, 60)
    }
    expected = {}
    for family, evidence in families.items():
        for rank, bits in enumerate(sorted(evidence, reverse=True), start=1):
            if 2**bits >= len(evidence) / (0.05 * rank):
                expected[family] = bits
    assert compute_thresholds(spark, families) == expected and 0 < len(expected) < len(
        families
    )


def compute_evidence_bits(key):
    return randomness.log2_e_value(key, randomness.infer_encoding(key))


def test_non_secrets_raise_threshold_only_for_their_family(spark):
    def find_borderline_key(**key_options):
        keys = (make_fake_key(seed, **key_options) for seed in range(10_000))
        return next(key for key in keys if 6 < compute_evidence_bits(key) < 15)

    keys = [
        make_fake_key(1, length=24),
        make_fake_key(1),
        make_fake_key(1, "0123456789ABCDEF", 24),
    ]
    keys += [find_borderline_key(length=24), find_borderline_key()]
    keys += [find_borderline_key(alphabet="0123456789ABCDEF", length=24)]
    identifiers = [f"NumberOfOpenConnections{i}" for i in range(2000)]
    assert [len(spans) for spans in run_scan(spark, keys)] == [1] * 6
    span_counts = [len(spans) for spans in run_scan(spark, keys + identifiers)]
    assert span_counts == [1, 1, 1, 0, 1, 1] + [0] * len(identifiers)


def test_duplicate_candidates_are_counted_once(spark):
    keys = (make_fake_key(seed, length=20) for seed in range(1000))
    key = next(key for key in keys if 6 < compute_evidence_bits(key) < 10)
    actual = run_scan(spark, [key, *["NumberOfOpenConnections"] * 5000])
    assert actual == [[("base62", 0, 20)]] + [[]] * 5000


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_minimum_length_keys_can_reach_detection_threshold(encoding):
    log2_e_values = [
        compute_evidence_bits(make_fake_key(seed, encoding.alphabet, 20))
        for seed in range(1000)
    ]
    assert sum(evidence >= math.log2(1 / 0.05) for evidence in log2_e_values) > 850
    assert sum(evidence >= math.log2(1000 / 0.05) for evidence in log2_e_values) > 350


def test_handles_null_ids_conflicting_columns_and_empty_input(spark):
    text = f"password={make_fake_key(3)}"
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text), (None, text)]), "secrets"
    )
    expected = [
        {
            "kind": "assign",
            "start": 0,
            "end": len(text),
            "value_start": len("password="),
        }
    ]
    assert [row["secrets"] for row in collect_records(find_secrets(docs))] == [
        expected,
        expected,
    ]
    assert run_scan(spark, []) == []
