"""Export the final state of each gateway after all reporters in a fleet have pushed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import LABELS, push_url
from fleetmetrics.functions.text_format import quantile_label
from fleetmetrics.operators.exposition import sample_bodies
from fleetmetrics.operators.gateway import latest_state
from fleetmetrics.operators.labels import (
    SET_LABELS,
    known_executors,
    with_reporter_settings,
)
from fleetmetrics.operators.progress import (
    progress_events,
    progress_metrics,
    progress_samples,
)
from fleetmetrics.operators.registry import (
    SAMPLE_COLUMNS,
    get_latest_readings,
    to_samples,
)
from fleetmetrics.sources.tables import check_schema, fingerprint, read_tables
from fleetmetrics.storage.kept_table import TransactionalTable
from fleetmetrics.storage.scratch import materialize, scratch_folder

_INPUTS = ("progress", "readings", "reporters")
_GROUPING_KEY = ("gateway", *LABELS)


def current_values(
    progress: DataFrame, readings: DataFrame, reporters: DataFrame
) -> DataFrame:
    """Return the samples stored on each gateway after every listener and sink has pushed.

    Reporters with identical labels overwrite each other's metric families. If all other sort keys
    tie, the listener takes precedence over the sink.
    """
    executors = materialize(known_executors(readings))
    sink_samples = to_samples(
        with_reporter_settings(get_latest_readings(readings), executors, "executor")
    )
    listener_samples = progress_samples(
        progress_metrics(progress_events(progress), reporters)
    )
    samples = sink_samples.selectExpr(
        "*", "'' AS help_text", "false AS from_listener"
    ).unionByName(
        listener_samples.selectExpr(
            "*", "sample_name AS family", "true AS from_listener"
        ),
        allowMissingColumns=True,
    )
    pushed = with_reporter_settings(samples, reporters, "gateway", *SET_LABELS).filter(
        "gateway IS NOT NULL"
    )
    state = latest_state(
        pushed, ("ts", "seq", "reporter_id", "from_listener"), _GROUPING_KEY
    )
    return state.select(
        *_GROUPING_KEY, *SAMPLE_COLUMNS, "reporter_id", "ts", "help_text"
    )


def fleet_export_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate input schemas, then write ``current_values`` and the push ``bodies`` for each group.

    Returns the current values.
    """
    output_dir = output_dir or scratch_folder(spark, "fleet-export")
    for table in _INPUTS:
        check_schema(spark, input_dir, table)
    load_id = fingerprint(spark, input_dir, *_INPUTS)

    values_table = TransactionalTable(spark, f"{output_dir}/current_values")
    values_table.replace(
        current_values(*read_tables(spark, input_dir, *_INPUTS)), load_id
    )

    samples = values_table.read().withColumn(
        "label_text", quantile_label(F.col("quantile"))
    )
    bodies = sample_bodies(samples, _GROUPING_KEY).withColumn("url", push_url())
    TransactionalTable(spark, f"{output_dir}/bodies").replace(bodies, load_id)
    return values_table.read().drop("help_text")
