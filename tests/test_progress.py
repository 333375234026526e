"""Test the nine progress metrics exported by the streaming query listener."""

from fleetmetrics.operators.exposition import listener_body
from fleetmetrics.operators.progress import (
    METRIC_COLUMNS,
    progress_events,
    progress_metrics,
    progress_samples,
    running_progress_metrics,
)
from fleetmetrics.sources.push_log import parse_pushed_samples
from tests.support import (
    NAN,
    assert_rows_equal,
    assert_frames_equal,
    make_event,
    make_df,
    make_reporter,
)

METRIC_COLUMN_NAMES = " ".join(METRIC_COLUMNS)
EVENTS = [
    make_event(
        0, 74470, duration_ms={"triggerExecution": 1841, "getBatch": 14, "getOffset": 2}
    ),
    make_event(
        1000,
        0,
        duration_ms={"triggerExecution": 3, "latestOffset": 9},
        query_id="other",
    ),
    make_event(
        2000, 30, duration_ms=None, input_rows_per_second=NAN, run_id="restarted"
    ),
]
EXPECTED_SERIES = [
    (1, 1, 74470, 74470, 1, 2, 1841, 14, 2),
    (2, 1, 74470, 0, 1, 2, 3, 14, 2),
    (3, 2, 74500, 30, NAN, 2, 3, 14, 2),
]


def run_progress_events(spark, rows=EVENTS, **options):
    return progress_events(make_df(spark, "progress", rows[::-1]), **options)


def test_missing_durations_are_forward_filled(spark):
    assert_rows_equal(
        running_progress_metrics(run_progress_events(spark)),
        METRIC_COLUMN_NAMES,
        EXPECTED_SERIES,
    )
    assert_rows_equal(
        progress_metrics(run_progress_events(spark)),
        METRIC_COLUMN_NAMES,
        EXPECTED_SERIES[-1:],
    )


def test_duplicate_events_increment_counters(spark):
    metrics_df = running_progress_metrics(run_progress_events(spark, EVENTS[:1] * 2))
    assert_rows_equal(
        metrics_df, "batches_total input_rows_total", [(1, 74470), (2, 148940)]
    )


def test_counts_only_batches_when_query_stats_disabled(spark):
    reporters_df = make_df(spark, "reporters", [make_reporter(1, query_stats=False)])
    assert_rows_equal(
        progress_metrics(run_progress_events(spark, EVENTS * 2), reporters_df),
        METRIC_COLUMN_NAMES,
        [(6, *[0] * 8)],
    )


def test_falls_back_to_latest_offset_when_enabled(spark):
    metrics_df = progress_metrics(run_progress_events(spark, accept_latest_offset=True))
    assert_rows_equal(metrics_df, "query_duration_get_offset_ms", [(9,)])


def test_metrics_can_be_grouped_by_query(spark):
    metrics_df = progress_metrics(
        run_progress_events(spark), by=["reporter_id", "query_id"]
    )
    expected = [("query", 2, 14), ("other", 1, 0)]
    assert_rows_equal(
        metrics_df, "query_id batches_total query_duration_get_batch_ms", expected
    )


def test_listener_body_round_trips_all_samples(spark):
    metrics_df = progress_metrics(run_progress_events(spark))
    pushes_df = metrics_df.select(
        metrics_df.seq.alias("push_id"), listener_body().alias("payload")
    )
    columns = ["sample_name", "metric_type", "help_text", "sample_value"]
    assert_frames_equal(
        parse_pushed_samples(pushes_df).select(columns),
        progress_samples(metrics_df).select(columns),
    )
