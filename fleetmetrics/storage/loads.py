"""Helpers for jobs that load their input incrementally."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.times import HOUR, period_number
from fleetmetrics.storage.kept_table import TransactionalTable

Result = TypeVar("Result")


def next_load_name(table: TransactionalTable) -> str:
    """Return the table's next load name, which is stable across retries until the load commits."""
    return str(len(table.loads) + 1)


def load_ranges(df: DataFrame, range_key: Column, num_loads: int) -> list[Column]:
    """Return predicates that split ``df`` into ascending, equal-width ranges of an integer key."""
    if num_loads < 1:
        raise ValueError(f"need at least one load, not {num_loads}")
    min_key, max_key = df.agg(F.min(range_key), F.max(range_key)).fillna(0).first()
    boundaries = [
        min_key + (max_key - min_key + 1) * i // num_loads for i in range(num_loads + 1)
    ]
    return [range_key.between(start, end - 1) for start, end in pairwise(boundaries)]


def changed_hours(
    df: DataFrame, key_columns: Sequence[str], committed_loads: Sequence[str]
) -> dict[int, str]:
    """Map each arrival hour that changed since its last load to a new load name, in hour order.

    Load names contain the epoch hour and a checksum of its row keys, so new hours and hours with
    additional rows are detected regardless of their age.
    """
    last_checksums = dict(
        name.split("_")[:2] for name in committed_loads if "_" in name
    )
    hourly_checksums = df.groupBy(period_number("received_at", HOUR)).agg(
        F.sum(F.xxhash64(*key_columns).cast("decimal(20)")).cast("string")
    )
    return {
        hour: f"{hour}_{checksum}_{len(committed_loads)}"
        for hour, checksum in sorted(hourly_checksums.collect())
        if last_checksums.get(str(hour)) != checksum
    }


def arrived_in_hours(hours: Collection[int]) -> Column:
    """Build a filter for rows received in the given hours, with bounds for predicate pushdown."""
    start = min(hours, default=0) * HOUR
    end = (max(hours, default=0) + 1) * HOUR
    in_range = F.col("received_at").between(
        *(F.timestamp_seconds(F.lit(bound)) for bound in (start, end))
    )
    return in_range & period_number("received_at", HOUR).isin(list(hours))


def write_concurrently(
    spark: SparkSession, *write_fns: Callable[[], Result]
) -> list[Result]:
    """Run independent writes as concurrent Spark jobs, raising any failure after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]
