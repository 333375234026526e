"""Parse metric registry dumps in the JSON format of Spark's metrics servlet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.json_values import (
    boolean_at,
    integer_at,
    is_missing,
    members_at,
    number_at,
    string_at,
    with_parsed_json,
)
from fleetmetrics.operators.registry import KINDS, QUANTILES, REPORT_KEY

READING_COLUMNS = (
    *REPORT_KEY,
    "raw_name",
    "kind",
    "value_type",
    "gauge_value",
    "metric_count",
    *QUANTILES,
)

_NANOSECONDS_PER_UNIT = {
    "seconds": 1e9,
    "milliseconds": 1e6,
    "microseconds": 1e3,
    "nanoseconds": 1,
}


def _gauge_columns() -> dict[str, Column]:
    numeric_value = number_at("metric", "$.value")
    boolean_value = boolean_at("metric", "$.value")
    value_type = (
        F.when(numeric_value.isNotNull(), "number")
        .when(boolean_value.isNotNull(), "boolean")
        .when(is_missing("metric", "$.value"), "null")
        .otherwise("other")
    )
    is_gauge = F.col("kind") == "gauge"
    return {
        "value_type": F.when(is_gauge, value_type),
        "gauge_value": F.when(
            is_gauge, F.coalesce(numeric_value, boolean_value.cast("double"))
        ),
    }


def _quantile_scale() -> Column:
    """Return the quantile unit conversion factor, or null if the metric has no usable quantiles."""
    unit = F.when(is_missing("metric", "$.duration_units"), "milliseconds").otherwise(
        string_at("metric", "$.duration_units")
    )
    scale_by_unit = F.map_from_arrays(
        F.lit(list(_NANOSECONDS_PER_UNIT)), F.lit(list(_NANOSECONDS_PER_UNIT.values()))
    )
    kind = F.col("kind")
    return F.when(kind == "histogram", 1.0).when(
        kind == "timer", F.try_element_at(scale_by_unit, unit)
    )


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Parse a batch or stream of dumps into one row per dump and metric, keeping duplicates.

    A malformed dump produces a single row with a ``reason`` and the raw ``dump_json``.
    """
    sections = F.array(*(members_at("document", f"$.{kind}s") for kind in KINDS))
    reason = "IF(coalesce(trim(dump_json), '') = '', 'blank', 'not_a_json_object')"
    scale = F.col("scale")
    return (
        with_parsed_json(dumps, "dump_json")
        .select(
            *REPORT_KEY,
            F.expr(f"IF(document IS NULL, {reason}, NULL) AS reason"),
            F.expr("IF(document IS NULL, dump_json, NULL) AS dump_json"),
            F.when(F.isnotnull("document"), sections).alias("sections"),
        )
        .select("*", F.posexplode_outer("sections").alias("section_no", "section"))
        .select("*", F.explode_outer("section").alias("raw_name", "metric"))
        .filter("raw_name IS NOT NULL OR reason IS NOT NULL")
        .withColumn("kind", F.get(F.lit(list(KINDS)), "section_no"))
        .withColumn("scale", _quantile_scale())
        .withColumns(
            {
                **_gauge_columns(),
                "metric_count": F.when(
                    F.col("kind") != "gauge", integer_at("metric", "$.count")
                ),
                **{
                    column: scale * number_at("metric", f"$.{column}")
                    for column in QUANTILES
                },
            }
        )
        .select(*READING_COLUMNS, "reason", "dump_json")
    )


def deduplicate_dumps(dumps: DataFrame) -> DataFrame:
    """Drop duplicate dumps so that each is parsed only once."""
    return dumps.select(*REPORT_KEY, "dump_json").distinct()


def get_dump_readings(parsed_dumps: DataFrame) -> DataFrame:
    """Return the metric readings from `parse_dumps`, with timers in nanoseconds."""
    return parsed_dumps.filter("raw_name IS NOT NULL").select(*READING_COLUMNS)


def get_malformed_dumps(parsed_dumps: DataFrame) -> DataFrame:
    """Return the dumps that `parse_dumps` could not parse."""
    return parsed_dumps.filter("reason IS NOT NULL").select(
        *REPORT_KEY, "reason", "dump_json"
    )
