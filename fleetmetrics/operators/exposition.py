"""Renders metrics as Pushgateway request bodies in the text exposition format.

Each body is one request and therefore one row; no larger group is ever collected. Values are
shuffled before rendering because the rendered text is several times larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.text_format import (
    family_header,
    quantile_label,
    sample_line,
    series_text,
)
from fleetmetrics.operators.progress import METRICS
from fleetmetrics.operators.registry import (
    QUANTILES,
    REPORT_KEY,
    registry_order,
    with_exported_values,
)


def _concat_ordered(order: Sequence[Column | str], text: Column) -> Column:
    """Return an aggregate that concatenates each group's ``text`` values, sorted by ``order``."""
    parts = F.collect_list(F.struct(*order, text.alias("text")))
    return F.array_join(F.sort_array(parts)["text"], "")


def listener_body() -> Column:
    """Render the request body for a row of the nine listener metrics."""
    parts = []
    for metric in METRICS:
        name = F.lit(metric.sample_name)
        parts.append(
            family_header(name, F.lit(metric.metric_type), F.lit(metric.help_text))
        )
        parts.append(sample_line(name, metric.column))
    return F.concat(*parts)


def with_exposition_block(named_readings: DataFrame) -> DataFrame:
    """Add each named reading's exposition text as ``block`` and its sample count as ``samples``.

    Help text is left empty because the gateway warns when processes disagree on it for a family.
    """
    quantile_lines = [
        sample_line(series_text("family", quantile_label(F.lit(quantile))), column)
        for column, quantile in QUANTILES.items()
    ]
    block = F.concat_ws(
        "",
        family_header("family", "metric_type", F.lit("")),
        F.when(F.col("metric_type") == "summary", F.concat_ws("", *quantile_lines)),
        sample_line("plain_name", "plain_value"),
    )
    count_sql = " + ".join(
        f"int({column} IS NOT NULL)" for column in ("plain_value", *QUANTILES)
    )
    return with_exported_values(named_readings).withColumns(
        {"block": block, "samples": F.expr(count_sql)}
    )


def registry_bodies(
    named_readings: DataFrame,
    by: Sequence[str] = REPORT_KEY,
    *,
    partitioned: bool = False,
) -> DataFrame:
    """Render one ``body`` per key from named readings, with family and sample counts.

    Set ``partitioned`` to skip the shuffle when the input is already partitioned by the key.
    """
    return (
        with_exposition_block(
            named_readings if partitioned else named_readings.repartition(*by)
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("families"),
            F.sum("samples").alias("samples"),
            _concat_ordered(registry_order(), F.col("block")).alias("body"),
        )
    )


def with_text_labels(samples: DataFrame) -> DataFrame:
    """Add ``label_text`` and an empty ``help_text`` so registry samples match pushed samples."""
    return samples.withColumns(
        {"help_text": F.lit(""), "label_text": quantile_label("quantile")}
    )


def sample_bodies(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Render one ``body`` per key, with samples sorted by name and label.

    The samples must have ``label_text`` and ``help_text`` columns.
    """
    line = sample_line(series_text("sample_name", F.col("label_text")), "sample_value")
    header = family_header("family", F.min("metric_type"), F.min("help_text"))
    return (
        samples.repartition(*by)
        .groupBy(*by, "family")
        .agg(
            F.concat(
                header, _concat_ordered(["sample_name", "label_text"], line)
            ).alias("block")
        )
        .groupBy(*by)
        .agg(_concat_ordered(["family"], F.col("block")).alias("body"))
    )
