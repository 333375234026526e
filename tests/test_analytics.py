"""Edge-case tests for the analytics queries, with hand-computed expected results."""

import json
from fleetmetrics.analytics.export_audits import report_gaps
from fleetmetrics.analytics.offsets import offset_gaps, partition_offsets
from fleetmetrics.analytics.root_cause import downstream_queries, slowdown_correlations
from fleetmetrics.analytics.series import cluster_gauge_totals, meter_rates
from tests.support import (
    assert_rows_equal,
    ts_at,
    make_event,
    make_df,
    make_gauge,
    make_reading,
    make_reporter,
)

ALERT_SCHEMA = """
    rule_id bigint, reporter_id bigint, raw_name string, start_seq bigint, start_ts timestamp,
    end_ts timestamp"""


def test_lineage_follows_shared_and_dedicated_sink_paths(spark):
    def make_query_event(query_id, source_path, sink_path):
        sources = [{"description": f"FileStreamSource[{source_path}]"}]
        return make_event(
            0,
            query_id=query_id,
            sources=sources,
            sink_description=f"FileSink[{sink_path}]",
        )

    events = [
        make_query_event("a", "raw", "shared"),
        make_query_event("b", "raw", "shared"),
        make_query_event("b", "raw", "own"),
        make_query_event("c", "shared", "loop"),
        make_query_event("c", "loop", "loop"),
        make_query_event("d", "loop", ""),
        make_query_event("d", "own", ""),
        make_query_event("e", "", "unread"),
    ]
    expected = [
        ("a", "c", 1),
        ("a", "d", 2),
        ("b", "c", 1),
        ("b", "d", 1),
        ("c", "d", 1),
    ]
    result = downstream_queries(make_df(spark, "progress", events))
    assert_rows_equal(result, "query_id downstream_query_id hops", expected)


def test_offset_gaps_detect_skipped_and_reprocessed_records(spark):
    def make_batch_event(second, start, end, **columns):
        offsets = [json.dumps({"topic": {"0": offset}}) for offset in (start, end)]
        source = {"start_offset": offsets[0], "end_offset": offsets[1]}
        return make_event(second, sources=[source], **columns)

    events = [
        make_batch_event(0, 5, 10),
        make_batch_event(400, 10, 20),
        make_batch_event(800, 23, 30),
    ]
    events.append(make_batch_event(900, 23, 30, run_id="restarted"))
    gaps = offset_gaps(make_df(spark, "progress", events * 2))
    assert_rows_equal(gaps, "seq gap after_restart", [(800, 3, False), (900, -7, True)])


def test_partition_offsets_accept_only_nested_integer_maps(spark):
    large_offset_map = {
        'a "quoted" topic': {str(partition): 1 for partition in range(20_000)}
    }
    # These malformed offsets are synthetic test data.
    malformed_offsets = [
        '{"t": {"0": 1,}}',
        '{"t": {"0": 1 "1": 1}}',
        '{"t": {"0": 1}, "u": {"0": 1,}}',
        '{"t": {"0": 1, "1": 01}}',
        '{"t": {"0": 1, "1": 1.0}}',
        '{"t": {"0": 1}, "logOffset": 3}',
    ]
    sources = [
        {"end_offset": text}
        for text in [json.dumps(large_offset_map, indent=1), *malformed_offsets]
    ]
    offsets = partition_offsets(
        make_df(spark, "progress", [make_event(0, sources=sources)])
    )
    assert_rows_equal(
        offsets.groupBy("topic").count(), "topic count", [(*large_offset_map, 20_000)]
    )


def test_meter_rates_treat_decrease_as_counter_reset(spark):
    counts = {50: 100, 60: 130, 70: 5}
    readings = [
        make_reading(second, "m", "meter", metric_count=n)
        for second, n in counts.items()
    ]
    rates = meter_rates(make_df(spark, "readings", readings))
    assert_rows_equal(
        rates, "minute_start increase resets per_second", [(ts_at(60), 35, 1, 1.75)]
    )


def test_gauge_becomes_stale_at_five_minutes(spark):
    readings = make_df(
        spark,
        "readings",
        [make_gauge(0, "g", 1), make_gauge(0.5, "g", 10, reporter_id=2)],
    )
    expected = [
        (ts_at(0), 1),
        *((ts_at(60 * minute), 11) for minute in range(1, 5)),
        (ts_at(300), 10),
    ]
    totals = cluster_gauge_totals(readings, make_df(spark, "reporters", []))
    assert_rows_equal(totals, "at_ts total_value", expected)


def test_missed_report_count_rounds_half_up(spark):
    readings = make_df(
        spark, "readings", [make_reading(second, "a") for second in (0, 15, 39.5, 64.5)]
    )
    assert_rows_equal(
        report_gaps(readings), "gap_seconds missed_reports", [(24.5, 1), (25, 2)]
    )


def test_correlation_is_numerically_stable_for_large_gauge_values(spark):
    events = [make_event(60 * minute, trigger_ms=minute**2) for minute in range(6)]
    readings = [
        make_gauge(60 * minute, name, value)
        for minute in range(6)
        for name, value in {
            "huge": 2**53 - minute**2,
            "vast": 1e300 * minute**2,
            "flat": 1,
        }.items()
    ]
    result = slowdown_correlations(
        make_df(spark, "progress", events),
        make_df(spark, "readings", readings),
        make_df(spark, "reporters", [make_reporter(1)]),
    )
    assert_rows_equal(result, "sample_name correlation", [("huge", -1), ("vast", 1)])
