"""Builds readings from raw data, emulating the instruments of a live metric registry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from fleetmetrics.operators.quantiles import quantile_columns, rank_values
from fleetmetrics.operators.registry import IS_SUMMARY, QUANTILES

INSTRUMENT_KEY = ("reporter_id", "raw_name", "kind")


def summarize_observations(observations: DataFrame) -> DataFrame:
    """Return one reading per instrument as of its latest observation, ignoring duplicates.

    Counters and meters sum their increments. Histograms and timers report a count and six exact
    quantiles over all their measurements.
    """
    # Increments need no ranking, so a constant measurement collapses them to one row per instrument.
    measurements = (
        observations.filter(f"{IS_SUMMARY} OR kind IN ('counter', 'meter')")
        .distinct()
        .withColumn("measurement", F.expr(f"IF({IS_SUMMARY}, amount, 0)"))
    )
    increments = F.expr(f"sum(amount) FILTER (WHERE NOT {IS_SUMMARY}) AS increments")
    latest_position = F.max(F.struct("ts", "seq")).alias("last")
    return (
        rank_values(
            measurements, INSTRUMENT_KEY, "measurement", increments, latest_position
        )
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.max("last").alias("last"),
            F.coalesce(F.sum("increments"), F.sum("weight")).alias("metric_count"),
            *quantile_columns(
                f"IF({IS_SUMMARY}, double(measurement), NULL)", QUANTILES
            ),
        )
        .select("reporter_id", "last.*", "raw_name", "kind", "metric_count", *QUANTILES)
    )


def _gauge_value_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "boolean" if isinstance(data_type, BooleanType) else "other"


def custom_gauges(df: DataFrame, gauges: Mapping[str, Column]) -> DataFrame:
    """Evaluate named aggregates per reporter and return them as gauge readings.

    ``df`` must have a ``reporter_id`` column. Readings are timestamped with the reporter's latest
    ``ts``, or the current time if that column is missing. As with any other gauge, only numeric
    and boolean values are exported as samples.
    """
    if not gauges:
        raise ValueError("name at least one gauge")
    names_by_alias = {f"gauge_{index}": name for index, name in enumerate(gauges)}
    ts = F.max("ts") if "ts" in df.columns else F.current_timestamp()
    aggregated = df.groupBy("reporter_id").agg(
        ts.alias("ts"),
        *(gauges[name].alias(alias) for alias, name in names_by_alias.items()),
    )

    def build_reading(alias: str, name: str) -> Column:
        value_type = _gauge_value_type(aggregated.schema[alias].dataType)
        value = F.lit(None) if value_type == "other" else F.col(alias)
        return F.struct(
            F.lit(name).alias("raw_name"),
            F.when(F.isnull(alias), "null").otherwise(value_type).alias("value_type"),
            value.cast("double").alias("gauge_value"),
        )

    return aggregated.select(
        "reporter_id",
        "ts",
        F.expr("0L AS seq"),
        F.expr("'gauge' AS kind"),
        F.inline(
            F.array(
                *(build_reading(alias, name) for alias, name in names_by_alias.items())
            )
        ),
    )
