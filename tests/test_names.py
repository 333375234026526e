"""Test metric name normalization and executor label extraction."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetmetrics.functions.names import ALL_PREFIXES, may_normalize_to
from fleetmetrics.operators.labels import executor_labels
from fleetmetrics.operators.registry import normalize_names
from tests.support import (
    assert_rows_equal,
    assert_frames_equal,
    make_df,
    make_gauge,
    make_reading,
)

NAME_CASES = [
    ("application_1700000000000_0001.2.jvm.heap.committed", "jvm_heap_committed", True),
    ("application_1_1.driver.BlockManager.memUsed_MB", "blockmanager_memused_mb", True),
    ("orders.Items.Sold", "orders_items_sold", True),
    ("app-1-0.3.jvm.heap.used", "app_1_0_3_jvm_heap_used", True),
    ("applicationMaster.a.B-c", "b_c", True),
    ("Application.a.b", "application_a_b", True),
    ("application_1..x", "x", True),
    ("rpc:calls/sec ", "rpc:calls_sec_", True),
    ("İş\u212a📦\n", "_____", True),
    ("9a:b-c", "9a:b_c", False),
    ("application_1.2.", "", False),
    ("application_1.2", "application_1_2", False),
    ("application", "application", False),
    ("", "", False),
]


def create_names_df(spark, names):
    return make_df(spark, "raw_name string", [{"raw_name": name} for name in names])


def test_normalizes_known_names(spark):
    names_df = create_names_df(spark, [raw_name for raw_name, _, _ in NAME_CASES])
    assert_rows_equal(
        normalize_names(names_df), "raw_name metric_name name_ok", NAME_CASES
    )


@pytest.mark.parametrize("prefixes", [(), ALL_PREFIXES, ("a.", "+")])
def test_normalization_matches_reference_on_random_names(spark, prefixes):
    rng = random.Random(0)
    tokens = [
        "application",
        "app-",
        "local-",
        ".",
        ".",
        "a",
        "Z",
        "7",
        ":",
        "+",
        "\n",
        "é",
        "📦",
    ]
    names = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(3000)}

    def build_expected_row(raw_name):
        has_prefix = raw_name.startswith(prefixes)
        segments = raw_name.split(".", 2)
        path = segments[2] if has_prefix and len(segments) == 3 else raw_name
        name = re.sub("[^a-zA-Z0-9:_]", "_", path).lower()
        return (
            raw_name,
            name,
            bool(re.match("[a-z:_]", name)) and (len(segments) == 3 or not has_prefix),
        )

    result_df = normalize_names(create_names_df(spark, names), prefixes)
    assert_rows_equal(
        result_df, "raw_name metric_name name_ok", map(build_expected_row, names)
    )


@pytest.mark.parametrize("wanted", [["a_b"], ["a_bb", "_a"], ["a_"]])
def test_prefilter_has_no_false_negatives(spark, wanted):
    rng = random.Random(0)
    names = {
        "".join(rng.choices("aAbB.İ📦", k=rng.randrange(5))) for _ in range(20_000)
    }
    matches_df = normalize_names(create_names_df(spark, names)).filter(
        F.col("metric_name").isin(wanted)
    )
    assert not matches_df.isEmpty()
    assert_frames_equal(
        matches_df.filter(may_normalize_to("raw_name", wanted)), matches_df
    )


def test_first_gauge_determines_executor_label(spark):
    readings = [
        make_reading(0, "application_1.9.counted"),
        make_gauge(0, "application", 1),
        make_gauge(10, "application_1.6.b", 1),
        make_gauge(10, "application_1.5.jvm.heap.committed", None, "null"),
        make_gauge(20, "application_1.1.a", 1),
        make_gauge(0, "application_1..a", 1, reporter_id=2),
        make_gauge(0, "application.uptime", 1, reporter_id=3),
        make_gauge(0, "local-1.driver.a", 1, reporter_id=4),
    ]
    readings_df = make_df(spark, "readings", readings)
    common_labels = [(1, "5"), (2, ""), (3, "uptime")]
    columns = "reporter_id executor"
    assert_rows_equal(
        executor_labels(readings_df), columns, [*common_labels, (4, None)]
    )
    assert_rows_equal(
        executor_labels(readings_df, ALL_PREFIXES),
        columns,
        [*common_labels, (4, "driver")],
    )
