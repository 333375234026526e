"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.session import is_local
from fleetmetrics.storage.folders import (
    create_temp_folder,
    interim_folder,
    list_names,
    move,
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmetrics-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for a run with no configured output location."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, path: str | None, prefix: str) -> DataFrame:
    """Write ``df`` to a new folder, in scratch space by default, and read it back."""
    return _write_and_reload(df, path or scratch_folder(df.sparkSession, prefix))


def read_or_compute(
    spark: SparkSession,
    folder: str,
    table_name: str,
    compute_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Read ``table_name`` from ``folder``, computing and writing it first if it does not exist.

    The table is written to a hidden temporary path and then renamed, so partial output from an
    interrupted run cannot be mistaken for a complete table.
    """
    if table_name not in list_names(spark, folder):
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        compute_fn().write.parquet(temp_path)
        move(spark, temp_path, f"{folder}/{table_name}")
    return spark.read.parquet(f"{folder}/{table_name}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a shared Parquet table that is deleted when the application exits.

    The returned DataFrame has truncated lineage, survives executor loss, and has accurate size
    statistics, so Spark broadcasts it in a join only if it is actually small.
    """
    spark = df.sparkSession
    return _write_and_reload(
        df, f"{create_temp_folder(spark, _get_checkpoint_dir(spark))}/rows"
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with interim_folder(spark, _get_checkpoint_dir(spark)) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex}")
