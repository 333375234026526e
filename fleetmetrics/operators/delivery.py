"""Deliver requests, given as rows with a ``gateway``, ``url``, ``ts`` and body.

Failed pushes are recorded but not retried, since the next push contains the full values anyway.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmetrics.operators.grouping import hash_bucket
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.transports import (
    DELIVERED,
    GATEWAY_DOWN,
    NO_GATEWAY,
    Transport,
    send_sorted,
)
from fleetmetrics.session import fixed_partition_count
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_date
from fleetmetrics.storage.loads import next_load_name
from fleetmetrics.storage.scratch import materialize


def mark_outages(
    requests: DataFrame, outages: DataFrame | None, at: str = "ts"
) -> DataFrame:
    """Add ``in_outage`` using an existence join, so overlapping outages do not duplicate rows."""
    if outages is None:
        return requests.withColumn("in_outage", F.lit(False))
    gateway = F.col("request.gateway").outer()
    ts = F.col(f"request.{at}").outer()
    matching_outages = outages.where(
        (F.col("gateway") == gateway)
        & (F.col("down_from") <= ts)
        & (F.isnull("down_to") | (F.col("down_to") > ts))
    )
    return requests.alias("request").select(
        "*", matching_outages.exists().alias("in_outage")
    )


def _partition_by_address(requests: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partition requests by URL and sort each URL's requests by ``order``."""
    # Requests with a null URL need no ordering, so salt them to avoid a skewed partition.
    null_url_salt = F.when(F.isnull("url"), F.xxhash64(*order))
    if requests.isStreaming:
        # Streaming DataFrames cannot be sorted, but a micro-batch has few requests per reporter.
        sort_keys = [(name, "ascending") for name in ("url", *order)]
        schema = to_arrow_schema(requests.schema)
        buckets = requests.groupBy(hash_bucket(["url", null_url_salt]))
        return buckets.applyInArrow(
            lambda table: table.sort_by(sort_keys).cast(schema), requests.schema
        )
    num_partitions = fixed_partition_count(requests.sparkSession)
    return requests.repartition(
        num_partitions, "url", null_url_salt
    ).sortWithinPartitions("url", *order)


def send(
    requests: DataFrame,
    order: Sequence[str],
    transport: Transport,
    load_name: str | None = None,
    body: Column | None = None,
) -> DataFrame:
    """Send the requests returned by `mark_outages`.

    The result replaces each body with ``send_order``, ``outcome`` and ``error``. Evaluating it
    sends the requests, so it must be written exactly once. Gateways are last-write-wins, so a
    single task sends each URL's requests sequentially. A retried task resends its requests in the
    same order.
    """
    if "sent_before" not in requests.columns:
        requests = requests.withColumn("sent_before", F.lit(0))
    outcome_schema = StructType.fromDDL(
        "send_order bigint, outcome string, error string"
    )
    schema = StructType(
        [*requests.drop("body", "in_outage", "sent_before").schema, *outcome_schema]
    )
    return (
        _partition_by_address(requests, order)
        .withColumn("body", F.col("body") if body is None else body)
        .mapInArrow(partial(send_sorted, transport, load_name), schema)
    )


def _filter_new_requests(table: TransactionalTable, requests: DataFrame) -> DataFrame:
    """Return the requests not already in ``table``, scanning only the partitions they belong to."""
    if not table.loads:
        return requests
    existing_ids = table.read(table.partitions_of(requests)).select("request_id")
    return requests.join(existing_ids, "request_id", "anti").select(requests.columns)


def _with_prior_attempt_count(
    requests: DataFrame, outcomes: TransactionalTable
) -> DataFrame:
    """Add ``sent_before``, the number of attempts made for each URL in earlier runs."""
    if not outcomes.loads:
        return requests
    counts = (
        outcomes.read().groupBy("url").agg(F.max("send_order").alias("sent_before"))
    )
    return join_lookup_table(requests, materialize(counts), ["url"]).fillna(
        {"sent_before": 0}
    )


def _write_accepted_requests(
    requests: DataFrame, order: Sequence[str], gateway: TransactionalTable, body: Column
) -> DataFrame:
    """Append the new requests a gateway would accept and return every request's ``outcome``."""
    outcome = (
        F.when(F.isnull("url"), NO_GATEWAY)
        .when(F.col("in_outage"), GATEWAY_DOWN)
        .otherwise(DELIVERED)
    )
    attempts = materialize(requests.withColumn("outcome", outcome).drop("in_outage"))
    accepted = _filter_new_requests(
        gateway, attempts.where(F.col("outcome") == DELIVERED).drop("outcome")
    )
    gateway.append(
        accepted.orderBy("url", *order).withColumn("body", body),
        next_load_name(gateway),
    )
    return attempts.drop("body")


def deliver(
    requests: DataFrame,
    order: Sequence[str],
    output_dir: str,
    *,
    transport: Transport | None = None,
    outages: DataFrame | None = None,
    body: Column | None = None,
) -> DataFrame:
    """Attempt requests not yet in the ``outcomes`` table and return outcomes for all requests.

    The idempotency key is derived from a request's ``order`` columns, URL and body. No push is
    repeated or retried, and one whose URL or body has changed is a new push with its own outcome.

    Without a transport, requests the gateways would have accepted are written to the ``gateway``
    table. Each load is globally sorted by URL and ``order``, so even a single hot URL is written by
    many tasks. If the body can be derived from other columns, pass that expression as ``body``
    instead of a column of that name: it is then rendered last and never shuffled.
    """
    spark = requests.sparkSession
    body = F.col("body") if body is None else body
    outcomes = TransactionalTable(
        spark, f"{output_dir}/outcomes", partition_by_date("ts")
    )
    idempotency_key = F.concat_ws(" ", F.xxhash64(*order).cast("string"), "url", body)
    requests = new_requests = requests.withColumn(
        "request_id", F.sha2(idempotency_key, 256)
    )
    if is_rerun := bool(outcomes.loads):
        requests = materialize(requests)
        new_requests = _filter_new_requests(outcomes, requests)

    if not is_rerun or not new_requests.isEmpty():
        marked_requests = mark_outages(new_requests, outages)
        load_name = next_load_name(outcomes)
        if transport is None:
            attempts = _write_accepted_requests(
                marked_requests,
                order,
                TransactionalTable(spark, f"{output_dir}/gateway"),
                body,
            )
        else:
            attempts = send(
                _with_prior_attempt_count(marked_requests, outcomes),
                order,
                transport,
                load_name,
                body,
            )
        outcomes.append(attempts, load_name)
    if not is_rerun:
        return outcomes.read()
    return outcomes.read(outcomes.partitions_of(requests)).join(
        requests, "request_id", "semi"
    )
