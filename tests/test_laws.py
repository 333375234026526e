"""Invariant tests that cross-check results computed in different ways."""

from functools import reduce

from pyspark.sql import functions as F
from fleetmetrics.operators.gateway import latest_state
from fleetmetrics.operators.grouping import first_per_key, descending_order
from fleetmetrics.operators.registry import KINDS, collect_registry
from fleetmetrics.plans import audits, listener
from fleetmetrics.sources.tables import read_table
from tests.support import assert_frames_equal


def test_final_running_metrics_match_totals(spark, awkward_dir):
    running_metrics = listener.running_progress_metrics(spark, awkward_dir)
    last_rows = first_per_key(
        running_metrics, ["reporter_id"], descending_order("batches_total")
    )
    assert_frames_equal(last_rows, listener.progress_metrics(spark, awkward_dir))


def test_registry_equals_union_of_metric_kinds(spark, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings")
    per_kind_dfs = [collect_registry(readings, kinds=[kind]) for kind in KINDS]
    assert_frames_equal(
        reduce(lambda acc, df: acc.union(df), per_kind_dfs), collect_registry(readings)
    )


def test_every_reading_is_either_exported_or_rejected(spark, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings")
    exported = (
        collect_registry(readings).select("reporter_id", "seq", "raw_name").distinct()
    )
    (rejected_count,) = (
        audits.rejected_readings(spark, awkward_dir).agg(F.sum("rejected")).first()
    )
    assert exported.count() + rejected_count == readings.distinct().count()


def test_latest_state_is_idempotent(spark, awkward_dir):
    gateway_state = audits.held_samples(spark, awkward_dir)
    assert_frames_equal(latest_state(gateway_state), gateway_state)
