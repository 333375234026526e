"""Tests that jobs and queries with data-dependent control flow handle empty input."""

import pytest

from fleetmetrics.cli import JOBS, QUERIES
from fleetmetrics.sources.tables import SCHEMAS
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize(
    "name",
    [
        "push_metrics",
        "incremental_push",
        "gateway_merge",
        "gateway_scrape",
        "downsample",
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, tmp_path, name):
    assert JOBS[name](spark, empty_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "approx_busiest_metrics",
        "duration_baselines",
        "input_rate_forecast",
        "oom_risk",
        "process_anomaly_scores",
        "workload_groups",
    ],
)
def test_estimation_queries_handle_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
