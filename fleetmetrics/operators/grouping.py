"""Per-key reductions that Spark applies map-side as well as after the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rollup:
    """A mergeable aggregation with the same input and output columns.

    Raw rows, the aggregates of one load and the stored aggregates of all previous loads can
    therefore be merged in any order.
    """

    keys: Sequence[str]
    sums: Sequence[str] = ()
    lows: Sequence[str] = ()
    highs: Sequence[str] = ()

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        return rows.groupBy(*self.keys).agg(*self.aggregates)

    @property
    def aggregates(self) -> list[Column]:
        """The aggregate expressions for the non-key columns."""
        return [
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.min(name).alias(name) for name in self.lows),
            *(F.max(name).alias(name) for name in self.highs),
        ]

    @property
    def columns(self) -> list[str]:
        """The input and output column names."""
        return [*self.keys, *self.sums, *self.lows, *self.highs]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the first row per key, or all rows tied for first if ``with_ties`` is set.

    Spark plans this filter as a window group limit before and after the shuffle, so each task
    shuffles only its top-ranked rows, even for skewed keys.
    """
    rank = F.rank() if with_ties else F.row_number()
    ranked = rows.withColumn(
        "_place", rank.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter("_place = 1").drop("_place")


def descending_order(*columns: str) -> list[Column]:
    """Return descending sort expressions for ``columns``."""
    return [F.desc(column) for column in columns]


def hash_bucket(keys: Sequence[Column | str], num_buckets: int = 1024) -> Column:
    """Hash keys into buckets to batch small groups.

    Spark incurs milliseconds of overhead for each group it passes to Python.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
