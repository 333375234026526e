"""Joins a large, possibly skewed DataFrame to a much smaller lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of a materialized lookup table that has one row per key.

    Spark broadcasts the lookup table if its measured size allows, and otherwise splits skewed keys
    across tasks. However, it skips the skew optimization if a downstream step could reuse the
    partitioning by key, and then runs that step in one task too. To prevent this, the join uses
    temporary copies of the join keys. For the same reason, materialize ``lookup`` first if it is
    the result of an aggregation.
    """
    key_aliases = {key: f"_look_up_{key}" for key in keys}
    return (
        df.withColumns({alias: F.col(key) for key, alias in key_aliases.items()})
        .join(lookup.withColumnsRenamed(key_aliases), list(key_aliases.values()), how)
        .drop(*key_aliases.values())
    )
