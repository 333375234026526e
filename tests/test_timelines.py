"""Time-sliced operators match a sequential per-key computation, regardless of slice boundaries."""

import math
import random
import statistics
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from fleetmetrics.operators.quantiles import (
    median_column,
    quantile_columns,
    rank_values,
)
from fleetmetrics.operators.timelines import (
    SLICE_SECONDS_SETTING,
    Timeline,
    running_max,
    join_as_of,
    running_last,
    lowest,
    with_running_values,
    aggregate_consecutive_runs,
    total,
    with_history,
    with_previous,
)
from fleetmetrics.session import changed_settings
from tests.support import assert_rows_equal, ts_at, make_df, collect_records

SCHEMA = (
    "key string, ts timestamp, seq bigint, value bigint, rare bigint, state boolean"
)


def generate_random_rows():
    rng = random.Random(0)
    for seq in rng.sample(range(400), 400):
        seconds = rng.randrange(0, 900, 5)
        yield {
            "key": rng.choice(["hot", "hot", "hot", "cold", None, f"lone{seq}"]),
            "ts": ts_at(seconds),
            "seq": seq,
            "value": rng.choice([0, -1, 1, 2**55]) + rng.randrange(-50, 50),
            "rare": seq if rng.random() < 0.05 else None,
            "state": seconds % 300 < 200 and rng.random() < 0.95,
        }


ROWS = list(generate_random_rows())


def get_sorted_rows_per_key(backwards=False):
    """Yield each key's rows sorted by timestamp and sequence number."""
    for key in {row["key"] for row in ROWS}:
        key_rows = [row for row in ROWS if row["key"] == key]
        yield sorted(key_rows, key=itemgetter("ts", "seq"), reverse=backwards)


@pytest.fixture(params=[1, 60, 10**6])
def rows(request, spark):
    """Yield the test DataFrame with time slices spanning one timestamp, several rows, or all rows."""
    with changed_settings(spark, {SLICE_SECONDS_SETTING: str(request.param)}):
        yield make_df(spark, SCHEMA, ROWS)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates(rows, backwards):
    expected = []
    for key_rows in get_sorted_rows_per_key(backwards):
        values = [row["value"] for row in key_rows]
        last_non_null = None
        for count, row in enumerate(key_rows, start=1):
            last_non_null = last_non_null if row["rare"] is None else row["rare"]
            prefix = values[:count]
            expected.append(
                (
                    row["seq"],
                    sum(prefix),
                    min(prefix),
                    max(prefix),
                    last_non_null,
                    sum(values),
                )
            )
    value = F.col("value")
    aggregates = {
        "a": total(value),
        "b": lowest(value),
        "c": running_max(value),
        "d": running_last(F.col("rare")),
    }
    result = with_running_values(
        rows, Timeline(["key"], backwards=backwards), aggregates, final={"e": "a"}
    )
    assert_rows_equal(result, "seq a b c d e", expected)


def test_previous_row(rows):
    expected = []
    for key_rows in get_sorted_rows_per_key():
        seqs = [row["seq"] for row in key_rows]
        expected += zip(seqs, [None, *seqs], strict=False)
    result = with_previous(rows, Timeline(["key"]), "seq")
    assert_rows_equal(
        result.selectExpr("seq", "previous.seq AS before"), "seq before", expected
    )


def test_history(rows):
    expected = {
        row["seq"]: [prior_row["value"] for prior_row in key_rows[:index][-7:]]
        for key_rows in get_sorted_rows_per_key()
        for index, row in enumerate(key_rows)
    }
    result = with_history(rows, Timeline(["key"]), "value", 7)
    assert {row["seq"]: row["history"] for row in collect_records(result)} == expected


def test_aggregate_consecutive_runs(rows):
    expected = []
    for key_rows in get_sorted_rows_per_key():
        runs = [list(run) for _, run in groupby(key_rows, itemgetter("state"))]
        padded_runs = [[{"seq": None}], *runs, [{"seq": None}]]
        for previous_run, run, next_run in zip(
            padded_runs, runs, padded_runs[2:], strict=False
        ):
            values = [row["value"] for row in run]
            boundaries = [
                row["seq"] for row in (previous_run[-1], run[0], run[-1], next_run[0])
            ]
            expected.append((*boundaries, len(run), sum(values), max(values)))
    input_df = rows.withColumn("peak", F.col("value"))
    result = aggregate_consecutive_runs(
        input_df, Timeline(["key"]), "state", sums=["value"], peaks=["peak"]
    )
    boundaries = {
        name: F.col(f"{name}.seq") for name in ("before", "first", "last", "after")
    }
    assert_rows_equal(
        result.withColumns(boundaries),
        "before first last after length value peak",
        expected,
    )


@pytest.mark.parametrize("tolerance", [0, 10, 60])
def test_join_as_of(spark, tolerance):
    def find_latest_matching_seq(row):
        matches = [
            (right_row["ts"], right_row["seq"])
            for right_row in ROWS[:60]
            if right_row["key"] == row["key"]
            and 0 <= (row["ts"] - right_row["ts"]).total_seconds() <= tolerance
        ]
        return max(matches, default=(None, None))[1]

    right_df = make_df(spark, SCHEMA, ROWS[:60]).select(
        "key", F.struct("ts", "seq").alias("mark")
    )
    result = join_as_of(
        make_df(spark, SCHEMA, ROWS), right_df, ["key"], "mark", tolerance
    )
    expected = [(row["seq"], find_latest_matching_seq(row)) for row in ROWS]
    assert_rows_equal(
        result.withColumn("mark", F.col("mark.seq")), "seq mark", expected
    )


def test_quantiles_and_median(spark):
    quantiles = {"a": "0.07", "b": "0.5", "c": "0.999"}
    expected = []
    for key_rows in get_sorted_rows_per_key():
        values = sorted(row["value"] for row in key_rows)
        ranks = [
            math.ceil(Fraction(quantile) * len(values))
            for quantile in quantiles.values()
        ]
        median = float(statistics.median(values))
        expected.append(
            (key_rows[0]["key"], *(values[rank - 1] for rank in ranks), median)
        )
    result = (
        rank_values(make_df(spark, SCHEMA, ROWS), ["key"], "value")
        .groupBy("key")
        .agg(
            *quantile_columns("value", quantiles),
            median_column("value").alias("median"),
        )
    )
    assert_rows_equal(result, "key a b c median", expected)
