"""Test progress queries against hand-computed results. Most events are duplicated and must count once."""

from datetime import UTC, datetime

from tests.support import (
    INF,
    assert_rows_equal,
    ts_at,
    make_event,
    make_gauge,
    make_reporter,
)

FIRST_HOUR, SECOND_HOUR = ts_at(-3000), ts_at(600)


def test_replayed_batch_counts_once_and_is_not_replaced_by_empty_trigger(worked):
    progress = [
        make_event(0, 5, batch_id=1, query_name="named"),
        make_event(10, 7, batch_id=1, run_id="second", reporter_id=2),
        make_event(20, 0, batch_id=1, run_id="second", reporter_id=2),
        make_event(30, 2, batch_id=2, run_id="second", reporter_id=2),
    ]
    columns = (
        "query_name runs listeners event_count last_ts batches input_rows replayed_rows"
    )
    result = worked("query_totals", progress=progress * 2)
    assert_rows_equal(result, columns, [("named", 2, 2, 4, ts_at(30), 2, 9, 5)])


def test_throughput_rolls_up_across_grains(worked):
    progress = [
        make_event(0, 5, 100),
        make_event(1, 0, None, reporter_id=2),
        make_event(600, 2, 30),
    ]
    reporters = [make_reporter(1, cluster_id="c", driver="d", query_stats=False)]
    expected = [
        ("driver", FIRST_HOUR, "c", "d", 1, 1, 5, 1, 100),
        ("driver", FIRST_HOUR, "undefined", "undefined", 1, 0, 0, 1, 0),
        ("driver", SECOND_HOUR, "c", "d", 1, 1, 2, 1, 30),
        ("cluster", FIRST_HOUR, "c", None, 1, 1, 5, 1, 100),
        ("cluster", FIRST_HOUR, "undefined", None, 1, 0, 0, 1, 0),
        ("cluster", SECOND_HOUR, "c", None, 1, 1, 2, 1, 30),
        ("hour", FIRST_HOUR, None, None, 2, 1, 5, 1, 100),
        ("hour", SECOND_HOUR, None, None, 1, 1, 2, 1, 30),
        ("all", None, None, None, 3, 2, 7, 1, 130),
    ]
    columns = """grain hour_start cluster_id driver event_count non_empty_batches input_rows queries
        busy_ms"""
    result = worked(
        "fleet_throughput_rollup", progress=progress * 2, reporters=reporters
    )
    assert_rows_equal(result, columns, expected)


def test_duration_quantiles_use_nearest_rank(worked):
    timed_events = [make_event(n, 1, 10 * n) for n in range(1, 21)]
    result = worked(
        "batch_duration_quantiles",
        progress=timed_events * 2 + [make_event(30, 0, 999), make_event(31)],
    )
    columns = "batches p50_ms p75_ms p95_ms p98_ms p999_ms max_ms"
    assert_rows_equal(result, columns, [(20, 100, 150, 190, 200, 200, 200)])


def test_phase_time_share_is_relative_to_all_timed_batches(worked):
    progress = [
        make_event(
            0, duration_ms={"triggerExecution": 60, "getOffset": 10, "addBatch": 20}
        ),
        make_event(
            1, duration_ms={"triggerExecution": 40, "getOffset": None, "addBatch": 30}
        ),
        make_event(2, duration_ms={"addBatch": 999}),
        make_event(
            3,
            duration_ms={"triggerExecution": 0, "latestOffset": 1},
            query_id="instant",
        ),
    ]
    expected = [("getOffset", 1, 10, 10, 0.1), ("addBatch", 2, 50, 30, 0.5)]
    expected.append(("latestOffset", 1, 1, 1, None))
    result = worked("phase_time_breakdown", progress=progress * 2)
    assert_rows_equal(result, "phase event_count total_ms max_ms time_share", expected)


def test_ten_slowest_batches_break_ties_by_timestamp(worked):
    slowest = make_event(
        50, duration_ms={"triggerExecution": 9, "b": 4, "a": 4, "c": None}
    )
    progress = [
        *(make_event(n, 1, 5) for n in range(12)),
        slowest,
        make_event(600, 1, 1),
        make_event(601),
    ]
    expected = [(FIRST_HOUR, n + 2, ts_at(n), None) for n in range(9)]
    expected += [(FIRST_HOUR, 1, ts_at(50), "a"), (SECOND_HOUR, 1, ts_at(600), None)]
    result = worked("slowest_batches", progress=progress * 2, reporters=[])
    assert_rows_equal(result, "hour_start place ts slowest_phase", expected)


def test_backlog_requires_three_consecutive_finite_rates(worked):
    rates = [3, 7, 2.5, 2, 3, 3, INF, 3]
    progress = [
        make_event(1000 * n, 10, input_rows_per_second=rate)
        for n, rate in enumerate(rates)
    ]
    result = worked(
        "backlog_episodes", progress=progress * 2 + [make_event(1500, query_id="other")]
    )
    columns = "start_ts end_ts batches input_rows peak_deficit"
    assert_rows_equal(result, columns, [(ts_at(0), ts_at(2000), 3, 30, 5)])


def test_stall_requires_at_least_one_minute_within_single_run(worked):
    input_rows_by_second = {
        0: 0,
        60: 0,
        70: 1,
        80: 0,
        139: 0,
        140: 1,
        150: 0,
        160: -1,
        900: 0,
    }
    progress = [make_event(*pair) for pair in input_rows_by_second.items()] + [
        make_event(1000, 0, run_id="next")
    ]
    expected = [
        (ts_at(0), ts_at(60), 2, None, ts_at(70)),
        (ts_at(150), ts_at(900), 3, ts_at(140), None),
    ]
    columns = "start_ts end_ts empty_triggers last_input_ts resumed_ts"
    assert_rows_equal(
        worked("stalled_queries", progress=progress * 2), columns, expected
    )


def test_restart_is_compared_with_previous_run(worked):
    progress = [
        make_event(0, 10, 20, run_id="a", batch_id=1),
        make_event(10, 10, 20, run_id="a", batch_id=2),
        make_event(25, 5, 30, run_id="b", batch_id=2, reporter_id=2),
        make_event(40, 0, 99, run_id="b", batch_id=1, reporter_id=2),
        make_event(35, 5, None, run_id="c", batch_id=1, reporter_id=2),
    ]
    expected = [("b", "a", 15, True, 1, 3), ("c", "b", -5, False, 0, None)]
    columns = "run_id previous_run_id downtime_seconds new_listener replayed_batches cost_ratio"
    assert_rows_equal(
        worked("query_restarts", progress=progress * 2), columns, expected
    )


def test_unset_watermark_is_skipped_without_resetting_hold_duration(worked):
    unset_watermark = datetime.fromtimestamp(0, UTC)
    watermarks = {
        0: unset_watermark,
        10: ts_at(5),
        20: None,
        400: ts_at(5),
        410: ts_at(412.5),
    }
    progress = [
        make_event(second, event_time={"watermark_ts": watermark})
        for second, watermark in watermarks.items()
    ]
    columns = "event_count last_watermark last_lag_seconds max_lag_seconds longest_hold_seconds"
    result = worked("watermark_lag", progress=progress * 2)
    assert_rows_equal(result, columns, [(3, ts_at(412.5), -2.5, 395, 390)])


def test_monotonic_state_growth_is_flagged_as_never_evicting(worked):
    state_row_counts = [
        (100 + 10 * n, [5, 9, None, 4][n] if n < 4 else None) for n in range(10)
    ]
    progress = [
        make_event(
            120 * n,
            state_operators=[{"num_rows_total": count} for count in operator_counts],
        )
        for n, operator_counts in enumerate(state_row_counts)
    ]
    columns = """operator_no event_count first_rows last_rows peak_rows shrinks rows_per_minute
        never_evicts"""
    expected = [(1, 10, 100, 190, 190, 0, 5, True), (2, 3, 5, 4, 9, 1, -1 / 6, False)]
    assert_rows_equal(worked("state_growth", progress=progress * 2), columns, expected)


def test_partition_skew_includes_idle_partitions_and_excludes_offset_rewinds(worked):
    offsets = [
        (
            '{"t": {"0": 0, "1": 0, "2": 5}}',
            '{"t": {"0": 6, "1": 2, "2": 5, "new": 9}}',
        ),
        ('{"t": {"0": 6, "1": 2}}', '{"t": {"0": 1, "1": 4}}'),
        ('{"logOffset": 1}', '{"logOffset": 2}'),
    ]
    progress = [
        make_event(n, sources=[{"start_offset": start, "end_offset": end}])
        for n, (start, end) in enumerate(offsets)
    ]
    columns = "topic partition_count records busiest_partition busiest_records skew"
    result = worked("partition_skew", progress=progress * 2)
    assert_rows_equal(result, columns, [("t", 3, 10, "0", 6, 1.8)])


def test_batch_joins_same_driver_heap_reading_from_preceding_minute(worked):
    readings = [
        make_gauge(10, "application_1.driver.jvm.heap.used", 5, reporter_id=2),
        make_gauge(20, "application_1.driver.jvm.heap.used", "NaN", reporter_id=2),
        make_gauge(30, "application_1.7.jvm.heap.used", 6, reporter_id=3),
        make_gauge(30, "application_2.driver.jvm.heap.used", 7, reporter_id=4),
    ]
    progress = [
        make_event(9),
        make_event(10),
        make_event(70),
        make_event(71),
        make_event(40, reporter_id=9),
    ]
    reporters = [
        make_reporter(1),
        make_reporter(2),
        make_reporter(3),
        make_reporter(4, app_id="other"),
    ]
    tables = {"progress": progress * 2, "readings": readings, "reporters": reporters}
    result = worked("batch_driver_heap", **tables)
    expected = [(9, None), (10, 5), (70, 5), (71, None), (40, None)]
    assert_rows_equal(result, "seq heap_used", expected)
