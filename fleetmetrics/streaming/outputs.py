"""Streaming output tables. Spark manages batching, offsets, state and recovery.

Each micro-batch writes only new or updated rows and never reads earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetmetrics.operators.grouping import first_per_key, descending_order
from fleetmetrics.session import changed_settings, fixed_partition_count
from fleetmetrics.storage import folders
from fleetmetrics.storage.kept_table import TransactionalTable, PartitionSpec
from fleetmetrics.storage.splits import read_in_small_splits, small_split_settings
from fleetmetrics.streaming.change_sink import change_writer

# Changes are compacted once for each span of this many micro-batches.
BATCHES_PER_SPAN = 120

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating tens of megabytes of disk for every partition of every operator.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class AppendOutput:
    """An append-only stream written with Spark's exactly-once file sink."""

    stream: DataFrame
    path: str
    partition_by: Sequence[str] = ()

    def writer(self) -> DataStreamWriter:
        """Return the Parquet writer for the stream."""
        writer = self.stream.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.partition_by)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        stored_df = self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            self.path
        )
        return stored_df.select(self.stream.columns)


@dataclass(frozen=True)
class ChangelogOutput:
    """An update-mode stream that logs every row version under ``<path>/changes``."""

    stream: DataFrame
    path: str

    def writer(self) -> DataStreamWriter:
        """Return the changelog writer for the stream."""
        changes_dir = folders.qualify_path(
            self.stream.sparkSession, f"{self.path}/changes"
        )
        return change_writer(self.stream, changes_dir, BATCHES_PER_SPAN)

    def spans(self) -> list[str]:
        """List the micro-batch spans that contain changes, oldest first."""
        span_ids = folders.partition_values(
            self.stream.sparkSession, f"{self.path}/changes"
        )
        return sorted(span_ids, key=int)

    def changes(self, spans: Sequence[str] | None = None) -> DataFrame:
        """Read changelog rows with their ``batch_no`` from the given spans (all by default)."""
        spark = self.stream.sparkSession
        schema = StructType([*self.stream.schema]).add("batch_no", "long")
        spans = self.spans() if spans is None else spans
        paths = [f"{self.path}/changes/span={span}" for span in spans]
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return spark.range(0).select(*nulls).limit(0)
        return read_in_small_splits(spark, schema, *paths)


@dataclass(frozen=True)
class UpsertOutput(ChangelogOutput):
    """A changelog output deduplicated on ``keys``, keeping the latest row by ``order``.

    Completed spans are merged into ``<path>/compacted``, so a read ranks at most one span. A
    ``split`` derived from the keys limits each merge to the partitions that have changed.
    """

    keys: Sequence[str]
    split: PartitionSpec | None = None
    order: Sequence[str] = ("batch_no",)

    def _compacted(self) -> tuple[TransactionalTable, list[str]]:
        """Return the compacted table and the spans not yet merged into it."""
        table = TransactionalTable(
            self.stream.sparkSession, f"{self.path}/compacted", self.split
        )
        merged_spans = set(table.loads)
        return table, [span for span in self.spans() if span not in merged_spans]

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, descending_order(*self.order))

    def compact(self) -> None:
        """Merge all pending spans except the latest, which Spark may still write to."""
        table, pending_spans = self._compacted()
        for span in pending_spans[:-1]:
            changes = self.changes([span])
            table.merge(changes, self._current, table.partitions_of(changes), span)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        table, pending_spans = self._compacted()
        changes = self.changes(pending_spans)
        if not table.loads:
            return self._current(changes).drop("batch_no")
        changed_partitions = table.partitions_of(changes)
        unchanged_df = table.read(set(table.partitions) - set(changed_partitions))
        return (
            self._current(table.read(changed_partitions).union(changes))
            .union(unchanged_df)
            .drop("batch_no")
        )


def run_available_now(*outputs: AppendOutput | ChangelogOutput) -> None:
    """Write all available data to the outputs concurrently and wait for completion.

    Each output is checkpointed in ``<path>.checkpoint``. State is stored off-heap in RocksDB unless
    the session is configured otherwise.
    """
    spark = outputs[0].stream.sparkSession
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(fixed_partition_count(spark))
    queries = []
    try:
        with changed_settings(spark, settings | small_split_settings(spark)):
            for output in outputs:
                writer = output.writer().trigger(availableNow=True)
                queries.append(
                    writer.start(checkpointLocation=f"{output.path}.checkpoint")
                )
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for output in outputs:
        if isinstance(output, UpsertOutput):
            output.compact()
