"""Prevent Catalyst from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that it is evaluated only once.

    Predicate pushdown inlines a column's expression into every filter that references it, which
    would reparse a document for each field tested. Filters on a generator's output are never
    pushed below it.
    """
    return F.explode(F.array(value))
