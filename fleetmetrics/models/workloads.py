"""Groups of queries that behave alike, so that settings can be tuned by group."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.progress import deduplicate_events
from fleetmetrics.storage.scratch import materialize

_FEATURE_EXPRS = ("log1p(mean_rows)", "log1p(mean_ms)", "empty_share")


def _mean_and_stddev(axis: str) -> Column:
    """An aggregate. The deviation of a constant is exactly 0, whatever the rounding."""
    return F.expr(
        f"struct(avg({axis}), IF(min({axis}) < max({axis}), stddev_pop({axis}), 0))"
    )


def _standardize(axis: str, mean: float, deviation: float) -> Column:
    return (F.expr(axis) - mean) / deviation if deviation else F.lit(0.0)


def workload_groups(progress: DataFrame, groups: int = 4, tasks: int = 32) -> DataFrame:
    """Clusters queries by batch size, latency and idleness with k-means.

    Groups are numbered by rising batch size. The fit runs on ``tasks`` partitions at any size of
    input or cluster, which makes it repeatable.
    """
    profiles = materialize(
        deduplicate_events(progress, "query_id", "num_input_rows", "trigger_ms")
        .filter("trigger_ms >= 0 AND num_input_rows >= 0")
        .groupBy("query_id")
        .agg(
            F.avg("num_input_rows").alias("mean_rows"),
            F.avg("trigger_ms").alias("mean_ms"),
            F.expr("avg(int(num_input_rows = 0)) AS empty_share"),
        )
    )
    scales = profiles.agg(*map(_mean_and_stddev, _FEATURE_EXPRS)).first()
    if not any(deviation for _, deviation in scales):
        return profiles.withColumn("group_no", F.lit(0))
    point = [
        _standardize(axis, *scale)
        for axis, scale in zip(_FEATURE_EXPRS, scales, strict=True)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*point)))
    # The first centres are drawn by position, so positions must depend on the data alone.
    arranged = points.repartition(tasks, "query_id")
    model = KMeans(k=groups, seed=0).fit(arranged.sortWithinPartitions("query_id"))
    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = F.lit([sorted(centres).index(centre) for centre in centres])
    return model.transform(points).select(
        *profiles.columns, F.get(numbers, "prediction").alias("group_no")
    )
