"""Column expressions for numeric sample values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a JVM-formatted number; null for anything else, including padded numbers."""
    return F.when(
        text.rlike(rf"^(?:{DECIMAL_PATTERN}|NaN|-?Infinity)\z"), text.try_cast("double")
    )


def counter_increase(previous: Column, current: Column) -> Column:
    """Compute a cumulative counter's increase, treating a decrease as a reset to zero."""
    return F.when(current < previous, current).otherwise(current - previous)
