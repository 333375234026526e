"""Test conversion of registry readings to samples, labelled reports and request bodies."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetmetrics.operators.exposition import (
    registry_bodies,
    sample_bodies,
    with_text_labels,
)
from fleetmetrics.operators.instruments import custom_gauges, summarize_observations
from fleetmetrics.operators.labels import push_addresses
from fleetmetrics.operators.registry import (
    QUANTILES,
    REPORT_KEY,
    collect_registry,
    export_samples,
    reported_readings,
)
from fleetmetrics.operators.reports import (
    PUSHED_SAMPLE_COLUMNS,
    labelled_report,
    runtime_samples,
)
from fleetmetrics.plans import sink
from fleetmetrics.sources.push_log import parse_pushed_samples
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    assert_frames_equal,
    ts_at,
    make_df,
    make_gauge,
    make_reading,
    collect_records,
    make_reporter,
    run_reference_query,
)

SAMPLE_COLUMNS = "family metric_type sample_name quantile sample_value"


def test_exports_expected_samples_for_each_metric_kind(spark):
    readings = [
        make_gauge(0, "application_1_1.5.jvm.heap.committed", 5423543),
        make_reading(0, "a.b", "counter", metric_count=-3),
        make_reading(0, "req.total", "meter", metric_count=7),
        make_reading(
            0, "h", "histogram", metric_count=10, **dict.fromkeys(QUANTILES, 3.0)
        ),
        make_reading(0, "t", "timer", metric_count=4, p50=2e9),
    ]
    expected = [
        ("jvm_heap_committed", "gauge", "jvm_heap_committed", None, 5423543),
        ("a_b", "gauge", "a_b", None, -3),
        ("req_total_total", "counter", "req_total_total", None, 7),
        *(("h", "summary", "h", quantile, 3) for quantile in QUANTILES.values()),
        ("h", "summary", "h_count", None, 10),
        ("t", "summary", "t", "0.5", 2),
        ("t", "summary", "t_count", None, 4),
    ]
    assert_rows_equal(
        collect_registry(make_df(spark, "readings", readings * 2)),
        SAMPLE_COLUMNS,
        expected,
    )


def test_exports_only_numeric_and_boolean_gauges(spark):
    readings = [
        make_gauge(0, "on", "true", "boolean"),
        make_gauge(0, "off", "false", "boolean"),
        make_gauge(0, "undefined", "NaN"),
        make_gauge(0, "low", "-Infinity"),
        make_gauge(0, "text", "12", "other"),
        make_gauge(0, "padded", " 12"),
        make_gauge(0, "unset", None, "null"),
    ]
    expected = [("on", 1), ("off", 0), ("undefined", NAN), ("low", -INF)]
    samples_df = collect_registry(make_df(spark, "readings", readings))
    assert_rows_equal(samples_df, "family sample_value", expected)


def test_values_are_rounded_to_nearest_double(spark):
    timer = make_reading(0, "t", "timer", metric_count=2**53 + 1, p50=3.0)
    samples = collect_records(export_samples(make_df(spark, "readings", [timer])))
    assert sorted(sample["sample_value"] for sample in samples) == [
        3.0 * 1e-9,
        float(2**53),
    ]


def test_keeps_first_valid_reading_per_metric_family(spark):
    readings = [
        make_gauge(0, "a-b", "text", "other"),
        make_gauge(0, "a_b", 2),
        make_gauge(0, "a.b", 1),
        make_reading(0, "A.B", "counter", metric_count=3),
    ]
    reporters_df = make_df(
        spark, "reporters", [make_reporter(1, cluster_id="sink-test")]
    )
    assert_rows_equal(
        labelled_report(make_df(spark, "readings", readings), reporters_df),
        "raw_name job driver cluster_id instance job_id executor",
        [
            (
                "a.b",
                "spark-push-gateway",
                "undefined",
                "sink-test",
                "undefined",
                None,
                None,
            )
        ],
    )


def test_push_addresses_url_encode_labels(spark):
    reporters = [
        make_reporter(1, driver="a b+é/~*", job_id=""),
        make_reporter(2, gateway=None),
    ]
    expected_url = (
        "http://gw:9091/metrics/job/my%20job/driver/a%20b%2B%C3%A9%2F%7E*"
        "/cluster_id/undefined/instance/undefined/job_id/"
    )
    addresses_df = push_addresses(make_df(spark, "reporters", reporters), job="my job")
    assert_rows_equal(addresses_df, "reporter_id url", [(1, expected_url), (2, None)])


def test_body_lists_families_in_registry_order(spark):
    readings = [
        make_reading(0, "a", "meter", metric_count=10**7),
        make_reading(0, "b", "timer", metric_count=4, p50=2e9, p999=INF),
        make_reading(0, "c", "counter", metric_count=-3),
        make_gauge(0, "d", "NaN"),
        make_gauge(0, "Z", "-Infinity"),
    ]
    expected_body = (
        "# HELP z \n# TYPE z gauge\nz -Inf\n"
        "# HELP d \n# TYPE d gauge\nd NaN\n"
        "# HELP c \n# TYPE c gauge\nc -3.0\n"
        "# HELP b \n# TYPE b summary\n"
        'b{quantile="0.5",} 2.0\nb{quantile="0.999",} +Inf\nb_count 4.0\n'
        "# HELP a_total \n# TYPE a_total counter\na_total 1.0E7\n"
    )
    bodies_df = registry_bodies(
        reported_readings(make_df(spark, "readings", readings + readings[::-1]))
    )
    assert_rows_equal(bodies_df, "families samples body", [(5, 7, expected_body)])


def test_help_text_escapes_newlines_and_backslashes(spark):
    sample = {
        "metric_family": "up",
        "metric_type": "gauge",
        "help_text": "a\\b\nc",
        "sample_name": "up",
        "label_text": 'area="heap"',
        "sample_value": 1,
    }
    bodies_df = sample_bodies(
        runtime_samples(make_df(spark, "jvm_samples", [sample])), REPORT_KEY
    )
    expected_body = '# HELP up a\\\\b\\nc\n# TYPE up gauge\nup{area="heap",} 1.0\n'
    assert_rows_equal(bodies_df, "body", [(expected_body,)])


@pytest.mark.parametrize("query", [sink.render_exposition, sink.push_requests])
def test_bodies_round_trip_reported_samples_exactly(spark, awkward_dir, query):
    pushes_df = query(spark, awkward_dir).selectExpr(
        *REPORT_KEY, "struct(reporter_id, seq) AS push_id", "body AS payload"
    )
    parsed_df = parse_pushed_samples(pushes_df).select(
        *REPORT_KEY, *PUSHED_SAMPLE_COLUMNS
    )
    reported_df = with_text_labels(sink.labelled_report(spark, awkward_dir)).select(
        parsed_df.columns
    )
    assert_frames_equal(parsed_df, reported_df)
    assert parsed_df.exceptAll(reported_df).isEmpty()


def test_push_requests_use_reporter_urls(spark, awkward_dir):
    expected = run_reference_query(awkward_dir, "push_metrics").select(
        [*REPORT_KEY, "url"]
    )
    assert_frames_equal(
        sink.push_requests(spark, awkward_dir).select(*REPORT_KEY, "url"), expected
    )


def test_summarized_observations_export_count_and_quantiles(spark):
    observations = [
        make_reading(n, "wait", "timer", amount=n * 10**9) for n in range(1, 21)
    ]
    readings_df = summarize_observations(make_df(spark, "observations", observations))
    expected = [
        (None, 20),
        *zip(QUANTILES.values(), [10, 15, 19, 20, 20, 20], strict=True),
    ]
    assert_rows_equal(export_samples(readings_df), "quantile sample_value", expected)


def test_custom_gauges_accept_arbitrary_schemas_and_result_types(spark):
    sales = [
        {"reporter_id": 1, "ts": ts_at(second), "price": Decimal("1.25")}
        for second in (0, 5)
    ]
    gauges = {
        "Sales.Total": F.sum("price"),
        "sales.any": F.count("*") > 0,
        "sales.none": F.max(F.when(F.col("price") < 0, 1)),
        "sales.text": F.count("*").cast("string"),
        "sales.range": F.array(F.min("price"), F.max("price")),
    }
    sales_df = make_df(
        spark, "reporter_id bigint, ts timestamp, price decimal(5, 2)", sales
    )
    expected = [("sales_total", ts_at(5), 2.5), ("sales_any", ts_at(5), 1)]
    samples_df = export_samples(custom_gauges(sales_df, gauges))
    assert_rows_equal(samples_df, "sample_name ts sample_value", expected)
