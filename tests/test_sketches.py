"""Test that approximate aggregations stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

from fleetmetrics.analytics.sketches import busiest_metrics
from fleetmetrics.operators.registry import QUANTILES
from fleetmetrics.plans import estimates
from fleetmetrics.plans.statements import render_statement
from tests.support import make_df, collect_records, run_sql

INSTRUMENTS_SQL = """
    SELECT reporter_id, raw_name, kind, max(ts) AS last_ts, list(amount ORDER BY amount) AS amounts,
        list(epoch(ts) ORDER BY amount) AS times
    FROM (SELECT DISTINCT * FROM observations)
    WHERE kind IN ('histogram', 'timer')
    GROUP BY ALL
"""
WITH_GRAINS_SQL = f"""
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start
    FROM source JOIN ({render_statement("reporter_labels")}) USING (reporter_id)
"""
GRAIN_EXPR = "['hour', 'cluster', 'fleet'][bit_count(grouping(cluster_id, hour_start)) + 1] AS grain"


def pair_rows_by_key(estimated, exact, key_columns):
    """Pair estimated and exact rows by key, asserting that both results have the same keys."""
    results = [collect_records(estimated), collect_records(exact)]
    rows_by_key = [
        {tuple(row[name] for name in key_columns.split()): row for row in rows}
        for rows in results
    ]
    assert len(results[0]) == len(results[1]) > 0
    assert rows_by_key[0].keys() == rows_by_key[1].keys()
    return [(row, rows_by_key[1][key]) for key, row in rows_by_key[0].items()]


def test_observation_quantiles_are_within_rank_error(spark, fleet_dir):
    result_df = estimates.approx_observation_quantiles(spark, fleet_dir)
    for row, exact_row in pair_rows_by_key(
        result_df, run_sql(fleet_dir, INSTRUMENTS_SQL), "reporter_id raw_name kind"
    ):
        amounts = exact_row["amounts"]
        assert row["metric_count"] == len(amounts)
        for column, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[column]), bisect_right(amounts, row[column])
            )
            target_rank = math.ceil(float(quantile) * len(amounts))
            assert any(
                abs(rank + 1 - target_rank) <= 0.001 * len(amounts) + 1
                for rank in ranks
            )


def test_decayed_quantiles_match_weighted_cdf(spark, fleet_dir):
    result_df = estimates.decayed_quantiles(spark, fleet_dir)
    for row, exact_row in pair_rows_by_key(
        result_df, run_sql(fleet_dir, INSTRUMENTS_SQL), "reporter_id raw_name kind"
    ):
        amounts, latest_time = exact_row["amounts"], max(exact_row["times"])
        weights = [
            math.exp(-0.015 * (latest_time - time)) for time in exact_row["times"]
        ]
        assert (row["ts"], row["metric_count"]) == (exact_row["last_ts"], len(amounts))
        for column, quantile in QUANTILES.items():
            assert row[column] in amounts
            cdf_lower = sum(weights[: bisect_left(amounts, row[column])]) / sum(weights)
            cdf_upper = sum(weights[: bisect_right(amounts, row[column])]) / sum(
                weights
            )
            assert cdf_lower - 1e-6 <= float(quantile) <= cdf_upper + 1e-6


def test_latency_rollup_is_within_tolerance_at_every_grain(
    spark, large_sample_dir, tmp_path
):
    exact_sql = f"""
        WITH source AS (
            SELECT DISTINCT * FROM observations
            JOIN ({render_statement("exported_names")}) USING (raw_name)
            WHERE kind = 'timer' AND name_ok)
        SELECT metric_name, {GRAIN_EXPR}, cluster_id, hour_start,
            list(amount * 1e-9 ORDER BY amount) AS seconds
        FROM ({WITH_GRAINS_SQL})
        GROUP BY metric_name, ROLLUP (cluster_id, hour_start)
    """
    result_df = estimates.approx_latency_rollup(
        spark, large_sample_dir, str(tmp_path / "sketches")
    )
    key_columns = "metric_name grain cluster_id hour_start"
    for row, exact_row in pair_rows_by_key(
        result_df, run_sql(large_sample_dir, exact_sql), key_columns
    ):
        seconds = exact_row["seconds"]
        count = len(exact_row["seconds"])
        assert row["metric_count"] == count
        for column, quantile in {
            "p50_seconds": 0.5,
            "p95_seconds": 0.95,
            "p99_seconds": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.02) * count), 1)
            max_rank = min(math.ceil((quantile + 0.02) * count) + 1, count)
            assert seconds[min_rank - 1] <= row[column] <= seconds[max_rank - 1]


def test_active_series_count_is_within_tolerance_at_every_grain(spark, fleet_dir):
    exact_sql = f"""
        WITH source AS ({render_statement("collect_registry")})
        SELECT {GRAIN_EXPR}, cluster_id, hour_start,
            count(DISTINCT (reporter_id, sample_name, quantile)) AS series
        FROM ({WITH_GRAINS_SQL})
        GROUP BY ROLLUP (cluster_id, hour_start)
    """
    result_df = estimates.approx_active_series(spark, fleet_dir)
    for row, exact_row in pair_rows_by_key(
        result_df, run_sql(fleet_dir, exact_sql), "grain cluster_id hour_start"
    ):
        assert abs(row["active_series"] - exact_row["series"]) <= max(
            0.05 * exact_row["series"], 2
        )


def assert_heavy_hitters(result_df, counts, tolerance):
    error_bound = tolerance * sum(counts.values())
    estimated_counts = {
        row["metric_name"]: row["estimated_rows"] for row in collect_records(result_df)
    }
    assert estimated_counts
    assert {
        name for name, count in counts.items() if count >= 2 * error_bound
    } <= estimated_counts.keys()
    for name, estimate in estimated_counts.items():
        assert counts[name] >= error_bound
        assert abs(estimate - counts[name]) <= error_bound


def test_busiest_metrics_finds_fleet_heavy_hitters(spark, fleet_dir):
    exact_sql = f"""
        SELECT metric_name, count(*) AS shipped
        FROM observations JOIN ({render_statement("exported_names")}) USING (raw_name)
        GROUP BY ALL
    """
    counts = {
        row["metric_name"]: row["shipped"]
        for row in collect_records(run_sql(fleet_dir, exact_sql))
    }
    assert_heavy_hitters(
        estimates.approx_busiest_metrics(spark, fleet_dir), counts, 0.001
    )


def test_busiest_metrics_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        "early": 2500,
        **{f"rare{index}": 1 for index in range(100_000)},
        "late": 2500,
    }
    rows = [{"raw_name": name} for name, count in counts.items() for _ in range(count)]
    assert_heavy_hitters(
        busiest_metrics(make_df(spark, "raw_name string", rows), 0.01), counts, 0.01
    )
