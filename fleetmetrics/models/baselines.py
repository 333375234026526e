"""Compute each query's baseline batch duration by iterative sigma clipping.

Spark aggregates a query's durations into a histogram with a bounded number of bins, each with exact
sums. A task then clips whole bins for as long as the result stays exact. A query needs another
Spark pass over its remaining durations only if a clipping bound falls inside a bin.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmetrics.analytics.throughput import timed_batches
from fleetmetrics.storage.scratch import materialize

_SIGMA_THRESHOLD = 3

_CLIP_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.string(),
        "batches": pa.int64(),
        "kept": pa.int64(),
        "rounds": pa.int32(),
        "mean_ms": pa.float64(),
        "stddev_ms": pa.float64(),
        "min_kept_ms": pa.int64(),
        "max_kept_ms": pa.int64(),
    }
)


class HistogramBin(NamedTuple):
    """The minimum, maximum, count, sum and sum of squares of the durations in one bin."""

    low: int
    high: int
    size: int
    total: int
    squares: int


def _sigma_clip(bins: list[HistogramBin], iterations: int) -> dict:
    """Sigma-clip using integer arithmetic. Return the bounds, plus summary stats if converged."""
    while True:
        count = sum(b.size for b in bins)
        total = sum(b.total for b in bins)
        scaled_variance = count * sum(b.squares for b in bins) - total**2
        # A duration x is retained if |count * x - total| <= threshold.
        threshold = math.isqrt(
            _SIGMA_THRESHOLD**2 * count * scaled_variance // (count - 1)
        )
        low = max(-((threshold - total) // count), min(b.low for b in bins))
        high = min((total + threshold) // count, max(b.high for b in bins))
        bounds = {"min_kept_ms": low, "max_kept_ms": high}
        inlier_bins = [b for b in bins if low <= b.low and b.high <= high]
        if len(inlier_bins) == len(bins):
            stddev = math.sqrt(scaled_variance / (count * (count - 1)))
            summary = {"kept": count, "mean_ms": total / count, "stddev_ms": stddev}
            return {"rounds": iterations, **bounds, **summary}
        iterations += 1
        if sum(b.low <= high and low <= b.high for b in bins) > len(inlier_bins):
            return {"rounds": iterations, **bounds}
        bins = inlier_bins


def _sigma_clip_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = batch.drop_columns("cells").to_pylist()
        fields = [
            map(int, field.to_pylist()) for field in batch["cells"].flatten().flatten()
        ]
        bins = map(HistogramBin, *fields)
        for result, num_bins in zip(
            results, batch["cells"].value_lengths().tolist(), strict=True
        ):
            result.update(_sigma_clip(list(islice(bins, num_bins)), result["rounds"]))
        yield pa.RecordBatch.from_pylist(results, _CLIP_RESULT_SCHEMA)


def _build_histograms(durations: DataFrame, significant_bits: int) -> DataFrame:
    """Build each query's histogram in ``cells``, binning durations by their leading bits."""
    shift = f"greatest(int(log2(abs(double(trigger_ms)))) + 1 - {significant_bits}, 0)"
    decimal_ms = F.col("trigger_ms").cast("decimal(19, 0)")
    bin_stats = F.struct(
        F.min("trigger_ms").alias("low"),
        F.max("trigger_ms").alias("high"),
        F.count("*").alias("size"),
        # Python converts large integers much faster from strings than from decimals.
        F.sum(decimal_ms).cast("string").alias("total"),
        F.sum(decimal_ms * decimal_ms).cast("string").alias("squares"),
    )
    leading_bits = F.expr(f"shiftleft(shiftright(trigger_ms, {shift}), {shift})")
    return (
        durations.groupBy("query_id", "batches", "rounds", leading_bits)
        .agg(bin_stats.alias("cell"))
        .groupBy("query_id", "rounds")
        .agg(
            F.coalesce(F.max("batches"), F.sum("cell.size")).alias("batches"),
            F.collect_list("cell").alias("cells"),
        )
    )


def duration_baselines(
    progress: DataFrame, min_batches: int = 10, significant_bits: int = 14
) -> DataFrame:
    """Compute per-query baselines, iteratively dropping durations over three sigma from the mean.

    ``significant_bits`` trades histogram size against number of passes without affecting results.
    """
    durations = timed_batches(progress).select("query_id", "trigger_ms")
    remaining = durations.selectExpr("*", "bigint(NULL) AS batches", "0 AS rounds")
    converged = []
    while True:
        histograms = _build_histograms(remaining, significant_bits)
        results = materialize(
            histograms.where(F.col("batches") >= max(min_batches, 2)).mapInArrow(
                _sigma_clip_queries, from_arrow_schema(_CLIP_RESULT_SCHEMA)
            )
        )
        converged.append(results.where("kept IS NOT NULL"))
        unconverged = results.where("kept IS NULL")
        if unconverged.isEmpty():
            return reduce(lambda acc, df: acc.union(df), converged).drop("min_kept_ms")
        remaining = durations.join(unconverged, "query_id").where(
            "trigger_ms BETWEEN min_kept_ms AND max_kept_ms"
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
