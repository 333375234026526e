"""Render the Prometheus text exposition format. Every line ends with a line feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantile_label(quantile: Column | str) -> Column:
    """Format the ``quantile="Q"`` label; an empty string if the quantile is null."""
    return F.coalesce(F.concat(F.lit('quantile="'), quantile, F.lit('"')), F.lit(""))


def family_header(
    family: Column | str, metric_type: Column | str, help_text: Column | str
) -> Column:
    """Format the ``# HELP`` and ``# TYPE`` header lines of a metric family."""
    escaped = F.replace(
        F.replace(help_text, F.lit("\\"), F.lit(r"\\")), F.lit("\n"), F.lit(r"\n")
    )
    help_line = F.concat_ws(" ", F.lit("# HELP"), family, escaped)
    type_line = F.concat_ws(" ", F.lit("# TYPE"), family, metric_type)
    return F.concat_ws("\n", help_line, type_line, F.lit(""))


def series_text(sample_name: Column | str, label_text: Column) -> Column:
    """Format the sample name, followed by its labels in braces if it has any."""
    labels = F.when(label_text != "", F.concat(F.lit("{"), label_text, F.lit(",}")))
    return F.concat_ws("", sample_name, labels)


def sample_line(series: Column | str, value_col: str) -> Column:
    """Format a sample line whose value round-trips as a double; null if the value is null."""
    value_sql = f"""CASE double({value_col})
        WHEN double('Infinity') THEN '+Inf'
        WHEN double('-Infinity') THEN '-Inf'
        ELSE string(double({value_col}))
    END"""
    return F.concat(series, F.lit(" "), F.expr(value_sql), F.lit("\n"))
