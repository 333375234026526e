"""Test models against reference implementations or evaluate them on held-out data."""

import random
import statistics
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from fleetmetrics.models.baselines import duration_baselines
from fleetmetrics.models.capacity import batch_cost_model, input_rate_forecast
from fleetmetrics.models.process_anomalies import process_anomaly_scores
from fleetmetrics.models.process_risk import oom_risk
from fleetmetrics.models.workloads import workload_groups
from fleetmetrics.plans import estimates
from fleetmetrics.session import changed_settings
from fleetmetrics.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    assert_frames_equal,
    ts_at,
    make_event,
    make_df,
    make_gauge,
    collect_records,
    make_reporter,
)


def compute_clipped_baseline(durations):
    """Compute a reference duration baseline by iterative 3-sigma clipping with exact fractions."""
    values, iterations = list(map(Fraction, durations)), 0
    while True:
        mean, variance = statistics.mean(values), statistics.variance(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                len(durations),
                len(values),
                iterations,
                float(mean),
                variance**0.5,
                int(max(values)),
            )
        values, iterations = inliers, iterations + 1


@pytest.mark.parametrize("significant_bits", [14, 4])
def test_baselines_match_reference_sigma_clipping(spark, significant_bits):
    rng = random.Random(0)
    durations_by_query = {
        "equal": [7] * 10,
        "on the limit": [0] * 17 + [3, -3],
        "just beyond": [0] * 10 + [1],
        "one at a time": [5] * 30 + [10**power for power in range(2, 16)],
        "long tail": [int(rng.lognormvariate(9, 0.6)) for _ in range(500)],
        "too few": [1] * 9,
    }
    events = [
        make_event(second, trigger_ms=ms, query_id=query, reporter_id=reporter_id)
        for reporter_id, (query, durations) in enumerate(durations_by_query.items())
        for second, ms in enumerate(durations)
    ]
    ignored_events = [
        make_event(900, 0, 99, query_id="too few"),
        make_event(901, 1, None, query_id="too few"),
    ]
    progress_df = make_df(spark, "progress", events + events[:40] + ignored_events)
    assert_rows_equal(
        duration_baselines(progress_df, significant_bits=significant_bits),
        "query_id batches kept rounds mean_ms stddev_ms max_kept_ms",
        [
            (query, *compute_clipped_baseline(values))
            for query, values in durations_by_query.items()
            if len(values) >= 10
        ],
    )


def test_cost_model_handles_perfect_fit_and_zero_slope(spark):
    cost_functions = {
        "linear": lambda rows: 100 + 2 * rows,
        "constant": lambda rows: 50,
        "valley": lambda rows: (rows - 6) ** 2,
    }
    events = [
        make_event(rows, rows, cost_fn(rows), query_id=query, reporter_id=reporter_id)
        for reporter_id, (query, cost_fn) in enumerate(cost_functions.items())
        for rows in range(1, 12)
    ]
    assert_rows_equal(
        batch_cost_model(make_df(spark, "progress", events)),
        "query_id overhead_ms ms_per_row r_squared max_rows_per_second",
        [
            ("linear", 100, 2, 1, 500),
            ("constant", 50, 0, None, None),
            ("valley", 10, 0, 0, None),
        ],
    )


def test_cost_model_detects_zero_variance_across_partitions(spark):
    events = [
        make_event(
            second,
            *batch_stats,
            query_id=f"{name} {value}",
            reporter_id=index * 1000 + value,
        )
        for value in range(1, 60)
        for second in range(1, 200)
        for index, (name, batch_stats) in enumerate(
            [("rows", (value, second)), ("ms", (second, value))]
        )
    ]
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        models_df = batch_cost_model(make_df(spark, "progress", events))
        expected = [(f"ms {value}", 0, None) for value in range(1, 60)]
        assert_rows_equal(models_df, "query_id ms_per_row r_squared", expected)


def test_forecast_outperforms_last_value_baseline(spark, large_sample_dir):
    forecast_mape, baseline_mape, count = (
        estimates.input_rate_forecast(spark, large_sample_dir)
        .selectExpr(
            "avg(abs(forecast_rate - actual_rate) / actual_rate)",
            "avg(abs(previous_rate - actual_rate) / actual_rate)",
            "count(*)",
        )
        .first()
    )
    assert count >= 300
    assert forecast_mape < 0.95 * baseline_mape


def test_held_out_rate_affects_only_later_forecasts(spark):
    def run_forecast(rates):
        events = [
            make_event(100 * n, input_rows_per_second=rate)
            for n, rate in enumerate(rates)
        ]
        invalid_events = [
            make_event(1, input_rows_per_second=0),
            make_event(2, input_rows_per_second=np.inf),
        ]
        return input_rate_forecast(
            make_df(spark, "progress", events * 2 + invalid_events)
        )

    rng = random.Random(0)
    rates = [rng.uniform(80, 120) for _ in range(24)]
    original_df = run_forecast(rates)
    expected = [(100 * n, rates[n], rates[n - 1]) for n in range(20, 24)]
    assert_rows_equal(original_df, "seq actual_rate previous_rate", expected)
    perturbed_df = run_forecast([*rates[:21], 5000, *rates[22:]])
    assert_frames_equal(
        *(
            df.where("seq <= 2100").drop("actual_rate")
            for df in (original_df, perturbed_df)
        )
    )


def test_risk_ranks_oom_processes_higher(spark, large_sample_dir):
    rows = collect_records(estimates.oom_risk(spark, large_sample_dir))
    oom_scores = [row["risk"] for row in rows if row["out_of_memory"]]
    non_oom_scores = [row["risk"] for row in rows if not row["out_of_memory"]]
    assert min(len(oom_scores), len(non_oom_scores)) >= 20
    assert all(0 <= row["risk"] <= 1 for row in rows)
    assert (
        np.mean(np.sign(np.subtract.outer(oom_scores, non_oom_scores))) + 1
    ) / 2 >= 0.7


def compute_process_risks(spark, exit_code_fn, late_usage):
    """Return held-out OOM risk scores by reporter ID for a dataset of twelve processes.

    Odd-numbered processes have high heap usage, except the last, which has only null readings.
    """
    readings = [
        make_gauge(
            n + second, "jvm.heap.usage", None if n == 11 else usage, reporter_id=n
        )
        for n in range(12)
        for second, usage in [(0, 0.3), (60, 0.4 + n % 2 / 2), (61, late_usage)]
    ]
    reporters = [
        make_reporter(reporter_id, exit_code=exit_code_fn(reporter_id))
        for reporter_id in range(12)
    ]
    risks_df = oom_risk(
        make_df(spark, "readings", readings), make_df(spark, "reporters", reporters)
    )
    return {row["reporter_id"]: row["risk"] for row in collect_records(risks_df)}


def test_risk_ignores_held_out_labels_and_later_readings(spark):
    risks = compute_process_risks(spark, lambda n: 52 * (n % 2), late_usage=0.1)
    assert risks[10] < risks[11] < risks[9]
    relabelled_risks = compute_process_risks(
        spark, lambda n: 52 * ((n + n // 9) % 2), late_usage=1
    )
    assert relabelled_risks == pytest.approx(risks)


def test_risk_handles_single_class_training_set(spark):
    assert compute_process_risks(spark, lambda n: 52 * (n < 9), 0.5) == {
        9: 1,
        10: 1,
        11: 1,
    }


def test_workload_clusters_are_compact_and_deterministic(spark, fleet_dir):
    groups_df = estimates.workload_groups(spark, fleet_dir)
    groups_pdf = groups_df.toPandas()
    features = np.log1p(groups_pdf[["mean_rows", "mean_ms"]]).assign(
        idle=groups_pdf["empty_share"]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(groups_pdf["group_no"]).transform("mean")
    assert set(groups_pdf["group_no"]) <= {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.6 * (features**2).to_numpy().sum()
    assert_frames_equal(
        workload_groups(read_table(spark, fleet_dir, "progress").repartition(7)),
        groups_df,
    )


def test_workload_training_data_spans_multiple_partitions(spark, fleet_dir):
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as mock_fit:
        estimates.workload_groups(spark, fleet_dir)
    _, training_df = mock_fit.call_args.args
    assert training_df.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize(
    ("rows", "numbers"), [([5, 5, 5], [0, 0, 0]), ([900, 5, 5], [1, 0, 0])]
)
def test_identical_workloads_share_a_group(spark, rows, numbers):
    events = [
        make_event(second, size, 10, query_id=str(second))
        for second, size in enumerate(rows)
    ]
    groups_df = workload_groups(make_df(spark, "progress", events))
    assert_rows_equal(groups_df, "mean_rows group_no", zip(rows, numbers, strict=True))


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    def make_readings(minute, usage, tasks):
        values = {"jvm.heap.usage": usage, "executor.threadpool.activeTasks": tasks}
        return [make_gauge(60 * minute, name, value) for name, value in values.items()]

    loads = [random.Random(seed).randrange(1, 9) for seed in range(200)]
    normal_readings = [
        row
        for minute, load in enumerate(loads)
        for row in make_readings(minute, load / 10, load)
    ]
    single_reading = make_gauge(0, "jvm.heap.usage", 0.5, reporter_id=2)
    readings_df = make_df(
        spark,
        "readings",
        [*normal_readings, *make_readings(200, usage=0.8, tasks=1), single_reading],
    )
    scores_df = process_anomaly_scores(readings_df, make_df(spark, "reporters", []))
    assert scores_df.where("score BETWEEN 0 AND 100").count() == 202
    top_score_df = scores_df.orderBy(F.desc("score")).limit(1)
    assert_rows_equal(
        top_score_df, "minute_start cluster_id", [(ts_at(60 * 200), "undefined")]
    )
