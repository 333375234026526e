"""Transactional Parquet tables with atomic, idempotent loads.

Each load writes data files to a new folder, then publishes a small commit file listing the table's
active folders. An interrupted load leaves the last committed snapshot readable, an already
committed load is skipped, and no files are overwritten or deleted::

    table/data/<random name>/<partition column>=<value>/part-*.parquet
    table/commits/<version>-<load name>.json

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmetrics.functions.times import HOUR, period_number, utc_date
from fleetmetrics.storage import folders

_SINGLE_PARTITION = "all"


class PartitionSpec(NamedTuple):
    """A table's partition column name and expression. Loads rewrite partitions independently."""

    name: str
    value: Column


def partition_by_date(ts_column: str) -> PartitionSpec:
    """Partition by UTC date, with a separate partition for null timestamps."""
    return PartitionSpec(
        "utc_date", F.coalesce(utc_date(ts_column).cast("string"), F.lit("undated"))
    )


def partition_by_hour(ts_column: str) -> PartitionSpec:
    """Partition by epoch hour, with a separate partition for null timestamps."""
    return PartitionSpec(
        "epoch_hour",
        F.coalesce(period_number(ts_column, HOUR).cast("string"), F.lit("undated")),
    )


@dataclass(frozen=True)
class _Commit:
    """Commit file contents, including each partition's folders and the partitions written."""

    schema: dict | None = None
    split: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)


class TransactionalTable:
    """A Parquet table at ``path`` with a commit log. ``loads`` lists committed loads in order.

    All writers must pass the same partition spec as ``split``; readers can omit it.
    """

    def __init__(
        self, spark: SparkSession, path: str, split: PartitionSpec | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._split = split
        self._last = _Commit(split=split and split.name)
        commit_files = folders.list_names(spark, f"{path}/commits")
        self.loads = [
            name.removesuffix(".json").partition("-")[2] for name in commit_files
        ]
        if commit_files:
            commit_json = folders.read_text(spark, f"{path}/commits/{commit_files[-1]}")
            self._last = _Commit(**json.loads(commit_json))

    @property
    def partitions(self) -> list[str]:
        """The partitions in the latest snapshot, in sorted order."""
        return sorted(self._last.folders)

    @property
    def last_written(self) -> list[str]:
        """The partitions written by the latest load."""
        return self._last.written

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally pruned to the given partitions."""
        if self._last.schema is None:
            raise FileNotFoundError(f"no load has been committed to {self._path}")
        schema = StructType.fromJson(self._last.schema)
        paths = [
            f"{self._path}/data/{folder}"
            for partition, data_folders in self._last.folders.items()
            if partitions is None or partition in partitions
            for folder in data_folders
        ]
        if not paths:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self._spark.range(0).select(*null_columns).limit(0)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that rows in ``df`` map to; empty if the table has none yet."""
        if self._split is None or not self.partitions:
            return self.partitions
        return [
            partition
            for (partition,) in df.select(self._split.value).distinct().collect()
        ]

    def partitions_holding(self, keys: DataFrame) -> list[str]:
        """Return the partitions that may contain rows matching ``keys`` on all key columns."""
        if len(self.partitions) <= 1:
            return self.partitions
        return self.partitions_of(_null_safe_filter_join(self.read(), keys, "semi"))

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append ``df``, unless this load is already committed."""
        if load_name not in self.loads:
            self._rewrite([], df, load_name)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str],
        load_name: str,
    ) -> None:
        """Union ``partitions`` with ``changes``, apply ``merge_fn`` and overwrite them.

        Does nothing if this load is already committed. ``partitions`` must include every partition
        with rows affected by the changes; the others are neither read nor rewritten.
        """
        if load_name not in self.loads:
            combined_df = (
                self.read(partitions).unionByName(changes) if self.loads else changes
            )
            self._rewrite(partitions, merge_fn(combined_df), load_name)

    def replace(self, df: DataFrame, load_name: str) -> None:
        """Overwrite the table with ``df``, unless this load is the latest commit."""
        if self.loads[-1:] != [load_name]:
            self._rewrite(self.partitions, df, load_name)

    def replace_keys(self, keys: DataFrame, df: DataFrame, load_name: str) -> None:
        """Delete rows matching ``keys`` and insert ``df``, unless this load is the latest commit."""
        if self.loads[-1:] != [load_name]:
            if partitions := self.partitions_holding(keys):
                df = _null_safe_filter_join(
                    self.read(partitions), keys, "anti"
                ).unionByName(df)
            self._rewrite(partitions, df, load_name)

    def compact(self) -> None:
        """Compact each multi-folder partition into a single folder, rebalancing file sizes."""
        manifest = dict(self._last.folders)
        for partition in (name for name in self.partitions if len(manifest[name]) > 1):
            folder = f"{uuid.uuid4().hex}/{self._subfolder(partition)}"
            self.read([partition]).hint("rebalance").write.parquet(
                f"{self._path}/data/{folder}"
            )
            manifest[partition] = [folder]
        if manifest != self._last.folders:
            self._publish(replace(self._last, folders=manifest), self.loads[-1])

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, including those of a running load."""
        data_path = f"{self._path}/data"
        active_folders = {
            folder
            for data_folders in self._last.folders.values()
            for folder in data_folders
        }
        all_folders = (
            f"{name}/{subfolder}"
            for name in folders.list_names(self._spark, data_path)
            for subfolder in folders.list_names(self._spark, f"{data_path}/{name}")
        )
        return [
            f"{data_path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _subfolder(self, partition: str) -> str:
        return f"{self._last.split}={partition}" if self._last.split else partition

    def _rewrite(
        self, replaced_partitions: Collection[str], df: DataFrame, load_name: str
    ) -> None:
        if self._last.split != (self._split and self._split.name):
            raise ValueError(f"{self._path} is split by {self._last.split}")
        folder = uuid.uuid4().hex
        written_partitions = self._write(df, f"{self._path}/data/{folder}")
        manifest = {
            name: data_folders
            for name, data_folders in self._last.folders.items()
            if name not in replaced_partitions
        }
        for name in written_partitions:
            manifest[name] = [
                *manifest.get(name, []),
                f"{folder}/{self._subfolder(name)}",
            ]
        self._publish(
            _Commit(
                df.schema.jsonValue(), self._last.split, manifest, written_partitions
            ),
            load_name,
        )

    def _write(self, df: DataFrame, path: str) -> list[str]:
        """Write ``df`` with one subfolder per partition and return the partitions written."""
        if self._split is None:
            df.write.parquet(f"{path}/{_SINGLE_PARTITION}")
            return [_SINGLE_PARTITION]
        partition_column, partition_expr = self._split
        df.withColumn(partition_column, partition_expr).write.partitionBy(
            partition_column
        ).parquet(path)
        return folders.partition_values(self._spark, path)

    def _publish(self, commit: _Commit, load_name: str) -> None:
        commits_path = f"{self._path}/commits"
        version = f"{len(self.loads) + 1:010d}"
        if folders.has_match(self._spark, f"{commits_path}/{version}-*"):
            raise FileExistsError(f"another writer has changed {self._path}")
        commit_json = json.dumps(asdict(commit))
        folders.publish_text(
            self._spark, commits_path, f"{version}-{load_name}.json", commit_json
        )
        self._last = commit
        self.loads.append(load_name)


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_condition = " AND ".join(
        f"stored.{name} <=> wanted.{name}" for name in keys.columns
    )
    return df.alias("stored").join(
        keys.distinct().alias("wanted"), F.expr(join_condition), how
    )
