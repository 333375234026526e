"""Fuzz tests that compare the parsers with plain Python references on randomly mutated text."""

import json
import random
import re
from datetime import datetime
from urllib.parse import unquote_plus

from fleetmetrics.analytics.offsets import partition_offsets
from fleetmetrics.sources.progress_json import parse_progress
from fleetmetrics.sources.push_log import parse_pushed_samples, with_targets
from tests.support import NAN, assert_rows_equal, make_event, make_df


def damaged(text, count=4000):
    """Return ``text`` and variants of it with a few characters deleted, inserted or replaced."""
    rng = random.Random(0)
    variants = {text}
    while len(variants) < count:
        characters = list(text)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(characters) + 1)
            replacement = rng.choices(
                "{}[]\"',:\\/#%+-. \t\r\n\f0019eEé", k=rng.randrange(2)
            )
            characters[start : start + rng.choice([0, 1, 1, 7])] = replacement
        variants.add("".join(characters))
    return sorted(variants)


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(record, name, *types):
    value = record.get(name) if isinstance(record, dict) else None
    return value if type(value) in types else None


def parse_utc_timestamp(text):
    try:
        match = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", text or "")
        return match and datetime.fromisoformat(text)
    except ValueError:
        return None


def test_progress_parser_matches_reference(spark):
    def parse_reference(text):
        record = parse_json_object(text)
        ts = parse_utc_timestamp(get_typed_field(record, "timestamp", str))
        num_rows = get_typed_field(record, "numInputRows", int)
        ids = get_typed_field(record, "id", str), get_typed_field(record, "runId", str)
        rate = get_typed_field(record, "inputRowsPerSecond", int, float)
        if None not in (ts, num_rows, *ids) and num_rows >= 0:
            duration = get_typed_field(
                get_typed_field(record, "durationMs", dict), "getBatch", int
            )
            yield text, ts, *ids, num_rows, NAN if rate is None else rate, duration

    texts = damaged(
        '{"id": "q\\u00e9", "runId":"r","timestamp":"2025-03-10T21:00:00.125Z","numInputRows": 120,'
        '"inputRowsPerSecond":12.75, "durationMs":{"getBatch":310}, "s":[{"a":null},true]}'
    )
    parsed = parse_progress(
        make_df(spark, "progress_lines", [{"line_text": t} for t in texts])
    )
    assert_rows_equal(
        parsed.filter("valid"),
        "line_text ts query_id run_id num_input_rows input_rows_per_second get_batch_ms",
        [row for text in texts for row in parse_reference(text)],
    )


def test_offset_parser_matches_reference(spark):
    def parse_reference(source_no, text):
        topics = parse_json_object(text) or {}
        if not all(isinstance(partitions, dict) for partitions in topics.values()):
            return []
        rows = [
            (source_no, topic, *entry)
            for topic in topics
            for entry in topics[topic].items()
        ]
        return rows if all(type(row[-1]) is int for row in rows) else []

    texts = damaged(
        '{"orders": {"first":170, "second": -25}, "a\\"b":{}, "sales":{"0":300}}'
    )
    progress = make_df(
        spark, "progress", [make_event(0, sources=[{"end_offset": t} for t in texts])]
    )
    assert_rows_equal(
        partition_offsets(progress),
        "source_no topic partition_name end_offset",
        [
            row
            for source in enumerate(texts, start=1)
            for row in parse_reference(*source)
        ],
    )


def test_url_parser_matches_reference(spark):
    def parse_reference(url):
        parts = url.split("/")
        labels = dict(zip(parts[6::2], parts[7::2], strict=False))
        match = re.fullmatch("http://[^/]+/metrics/job/[^/]+(/[^/]+/[^/]+)*", url)
        if (
            not match
            or len(parts) != 6 + 2 * len(labels)
            or re.search("%(?![0-9a-fA-F]{2})", url)
        ):
            return url, False, None, None, None
        driver = labels.get("driver")
        return (
            url,
            True,
            parts[2],
            unquote_plus(parts[5]),
            driver and unquote_plus(driver),
        )

    urls = damaged(
        "http://gw:9091/metrics/job/j+k/a/1/driver/S%C3%BCd%2F%E2%9C%93%201/a1/2"
    )
    targets = with_targets(make_df(spark, "push_log", [{"url": url} for url in urls]))
    assert_rows_equal(
        targets, "url url_ok gateway job driver", map(parse_reference, urls)
    )


def test_payload_parser_matches_reference(spark):
    sample_pattern = re.compile(
        r"([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})?"
        r" ([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)"
    )

    def parse_reference(push_id, payload):
        type_declaration, help_by_family = None, {}
        for line_no, line in enumerate(payload.split("\n")[:-1], start=1):
            if match := re.fullmatch("# TYPE ([^ ]+) ([^ ]+)", line):
                type_declaration = match.groups()
            elif match := re.fullmatch("# HELP ([^ ]+) (.*)", line):
                help_by_family[match[1]] = match[2]
            elif match := sample_pattern.fullmatch(line):
                name, labels, value = match.groups("")
                family, metric_type = type_declaration or (name, "untyped")
                metadata = family, metric_type, help_by_family.get(family)
                yield push_id, line_no, *metadata, name, labels.removesuffix(
                    ","
                ), float(value)

    payloads = damaged(
        '# HELP a An a.\n# TYPE a gauge\na{x="1 }",} -1.5E3\nb +Inf\n# TYPE b c\nb 20\n'
    )
    pushes = [
        {"push_id": push_id, "payload": payload}
        for push_id, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        parse_pushed_samples(make_df(spark, "push_log", pushes)),
        "push_id line_no family metric_type help_text sample_name label_text sample_value",
        [row for push in pushes for row in parse_reference(**push)],
    )
