"""Transports that deliver pushes to gateways. This code runs in the executors' Python workers."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import cache
from http.client import HTTPConnection
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from fleetmetrics.storage.task_files import stream_batch_no, task_file

DELIVERED = "delivered"
NO_GATEWAY = "no_gateway"
GATEWAY_DOWN = "gateway_down"
REJECTED = "rejected"

CONTENT_TYPE = "text/plain; version=0.0.4; charset=utf-8"


class Push(NamedTuple):
    """A push request. ``in_outage`` is true if its timestamp is in a recorded gateway outage."""

    url: str
    body: str
    send_order: int
    in_outage: bool = False


class PushRejected(Exception):
    """Raised when the gateway is reachable but rejects the request body."""

    outcome = REJECTED


# Takes a batch with the columns of `Push` and returns each row's error, or None if delivered.
SendBatch = Callable[[pa.RecordBatch], list[Exception | None]]


class PushTransport(Protocol):
    """A transport that sends pushes individually. It is pickled and opened once per task.

    An optional ``threads`` attribute sets how many URLs are sent to concurrently. Order is
    preserved per URL.
    """

    def open(self, load: str) -> AbstractContextManager[Callable[[Push], None]]:
        """Return a context manager yielding a function that sends a push of ``load`` or raises."""


class BatchTransport(Protocol):
    """Like `PushTransport`, but for destinations that accept batches of pushes."""

    def open_batches(self, load: str) -> AbstractContextManager[SendBatch]:
        """Return a context manager yielding a function that sends a push batch of ``load``."""


Transport = PushTransport | BatchTransport


def _post(connection: HTTPConnection, path: str, body: str) -> None:
    try:
        connection.request("POST", path, body.encode(), {"Content-Type": CONTENT_TYPE})
        response = connection.getresponse()
        message = f"{response.status} {response.read().decode(errors='replace')}"
    except Exception:
        # The connection reopens automatically on the next push.
        connection.close()
        raise
    if response.status >= 500:
        raise ConnectionError(message)
    if response.status >= 300:
        raise PushRejected(message)


@dataclass(frozen=True)
class HttpTransport:
    """An HTTP transport for gateways. A POST replaces only the metric families in its body.

    Every push is attempted regardless of earlier failures. Each task sends to up to ``threads``
    URLs concurrently, so an unresponsive one does not block the others.
    """

    timeout_seconds: float = 10
    threads: int = 16
    connect: Callable[..., HTTPConnection] = HTTPConnection

    @contextmanager
    def open(self, load: str) -> Iterator[Callable[[Push], None]]:
        """Yield a send function that reuses one connection per thread and gateway."""

        @cache
        def get_connection(host: str, thread_id: int) -> HTTPConnection:
            return stack.enter_context(
                closing(self.connect(host, timeout=self.timeout_seconds))
            )

        def send(push: Push) -> None:
            host, _, path = push.url.removeprefix("http://").partition("/")
            _post(get_connection(host, threading.get_ident()), f"/{path}", push.body)

        with ExitStack() as stack:
            yield send


@dataclass(frozen=True)
class FolderTransport:
    """A transport that simulates gateways with Parquet files and fails pushes during outages.

    ``folder`` must be a URI that PyArrow can open on every executor.
    """

    folder: str

    @contextmanager
    def open_batches(self, load: str) -> Iterator[SendBatch]:
        """Write one file per task to the load's subdirectory, keeping bodies in Arrow memory."""
        outage_error = ConnectionRefusedError("the gateway is down")

        def send(pushes: pa.RecordBatch) -> list[Exception | None]:
            write(
                pushes.filter(pc.invert(pushes["in_outage"])).drop_columns("in_outage")
            )
            return [
                outage_error if down else None
                for down in pushes["in_outage"].to_pylist()
            ]

        with task_file(f"{self.folder}/load={load}") as write:
            yield send


@contextmanager
def _open_batch_adapter(transport: PushTransport, load: str) -> Iterator[SendBatch]:
    def try_send(push: Push) -> Exception | None:
        """Send a push, returning any exception so that a failure does not abort the others."""
        try:
            send(push)
        except Exception as error:
            return error
        return None

    def send_sequentially(pushes: Iterable[Push]) -> list[Exception | None]:
        return [try_send(push) for push in pushes]

    def send_batch(batch: pa.RecordBatch) -> list[Exception | None]:
        pushes = (Push(**row) for row in batch.to_pylist())
        pushes_by_url = [list(group) for _, group in groupby(pushes, attrgetter("url"))]
        return list(chain.from_iterable(pool.map(send_sequentially, pushes_by_url)))

    with transport.open(load) as send, ThreadPoolExecutor(
        getattr(transport, "threads", 1)
    ) as pool:
        yield send_batch


def _open_transport(
    transport: Transport, load: str
) -> AbstractContextManager[SendBatch]:
    if hasattr(transport, "open_batches"):
        return transport.open_batches(load)
    return _open_batch_adapter(transport, load)


def _outcome_from_error(error: Exception | None) -> dict:
    if error is None:
        return {"outcome": DELIVERED}
    return {"outcome": getattr(error, "outcome", GATEWAY_DOWN), "error": repr(error)}


def send_sorted(
    transport: Transport, load: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send one task's requests, already sorted by URL, and replace their bodies with outcomes.

    ``send_order`` continues from each URL's ``sent_before``. When streaming, pass None for ``load``
    to use the micro-batch ID.
    """
    schema = pa.schema({"outcome": pa.string(), "error": pa.string()})
    last_url, send_order = None, 0
    with _open_transport(transport, load or str(stream_batch_no())) as send:
        for batch in batches:
            urls, send_orders = batch["url"].to_pylist(), []
            for url, sent_before in zip(
                urls, batch["sent_before"].to_pylist(), strict=True
            ):
                send_order, last_url = (
                    send_order if url == last_url else sent_before
                ) + 1, url
                send_orders.append(url and send_order)
            numbered = batch.append_column(
                "send_order", pa.array(send_orders, pa.int64())
            )
            errors = iter(
                send(numbered.select(Push._fields).filter(batch["url"].is_valid()))
            )
            rows = [
                _outcome_from_error(next(errors)) if url else {"outcome": NO_GATEWAY}
                for url in urls
            ]
            metadata = numbered.drop_columns(["body", "in_outage", "sent_before"])
            outcomes = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.record_batch(
                metadata.columns + outcomes.columns,
                metadata.column_names + schema.names,
            )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
