"""Computes exact quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.timelines import Timeline, with_running_values, total
from fleetmetrics.storage.scratch import materialize

# Values are ranked in logarithmic buckets, each with a relative width of about 4%.
_BUCKETS_PER_DOUBLING = 16
_MIN_DOUBLE_EXPONENT = -1075


def value_timeline(keys: Sequence[str], value_col: str) -> Timeline:
    """Build a timeline of each key's finite values in ascending order, in logarithmic buckets."""
    log_magnitude = (
        F.log2(F.abs(F.col(value_col).cast("double"))) - _MIN_DOUBLE_EXPONENT
    )
    bucket = F.coalesce(
        F.floor(F.signum(value_col) * log_magnitude * _BUCKETS_PER_DOUBLING), F.lit(0)
    )
    return Timeline(keys, [value_col], bucket)


def cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute cumulative weights for a histogram with one ``weight`` row per key and finite value.

    Adds ``weight_so_far`` (the weight of this and all smaller values) and ``total_weight``.
    The histogram is materialized first because ranking reads it twice.
    """
    return with_running_values(
        materialize(histogram),
        value_timeline(keys, value_col),
        {"weight_so_far": total(F.col("weight"))},
        final={"total_weight": "weight_so_far"},
    )


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `cumulative_weights` from row counts, plus ``extra_aggs`` per key and value."""
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("weight"), *extra_aggs
    )
    return cumulative_weights(histogram, keys, value_col)


def quantile_columns(value_expr: str, quantiles: Mapping[str, str]) -> list[Column]:
    """Return one named aggregate per quantile, selecting the value at rank ``ceil(q * n)``.

    ``value_expr`` is a SQL expression that increases monotonically with the ranked value. Quantiles
    are decimal strings so that ranks can be compared as integers, avoiding rounding errors.
    """
    columns = []
    for name, quantile in quantiles.items():
        fraction = Fraction(quantile)
        rank_filter = f"weight_so_far * {fraction.denominator} >= total_weight * {fraction.numerator}"
        columns.append(
            F.expr(f"min({value_expr}) FILTER (WHERE {rank_filter}) AS {name}")
        )
    return columns


def median_column(value_expr: str) -> Column:
    """Return a median aggregate over ranked values, averaging the middle two for even counts."""
    lower = f"min({value_expr}) FILTER (WHERE weight_so_far * 2 >= total_weight)"
    upper = f"min({value_expr}) FILTER (WHERE weight_so_far * 2 > total_weight)"
    return F.expr(f"({lower} + {upper}) / 2")
