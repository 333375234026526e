"""Helpers for writing Parquet files from inside Python tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetWriter
from pyspark import TaskContext, cloudpickle


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark directory path or URI to a PyArrow file system and a path within it."""
    uri = quote(folder if ":" in folder else f"file:{folder}", safe=":/@")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def stream_batch_no() -> int:
    """Return the ID of the micro-batch that the current task is processing."""
    return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))


@contextmanager
def task_file(
    folder: str, prefix: str = "part"
) -> Iterator[Callable[[pa.RecordBatch], None]]:
    """Yield a function that appends a batch to this task's file, creating it on the first write.

    ``folder`` must be a URI that PyArrow can open on every executor. The file is moved to a
    deterministic name only once complete, so task retries do not create duplicates.
    """
    file_system, path = open_folder(folder)
    task_context = TaskContext.get()
    file_name = f"{prefix}-{task_context.partitionId():05d}.parquet"
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}-{file_name}"
    writer = None

    def write(batch: pa.RecordBatch) -> None:
        nonlocal writer
        if writer is None:
            file_system.create_dir(path)
            writer = stack.enter_context(
                ParquetWriter(temp_path, batch.schema, file_system)
            )
        writer.write_batch(batch)

    with ExitStack() as stack:
        yield write
    if writer is not None:
        file_system.move(temp_path, f"{path}/{file_name}")


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
