"""Write web pages to indexed WARC 1.1 archives and read selected records using the index.

Each record is a separate gzip member, so it can be read from its offset and length alone. Readers
filter the Parquet index and fetch the selected byte ranges in a few large requests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmetrics.llm.batches import iter_slices
from fleetmetrics.llm.expressions import or_empty
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.storage.folders import qualify_path
from fleetmetrics.storage.scratch import materialize
from fleetmetrics.storage.task_files import open_folder

INDEX_SCHEMA = """
    page_id long, url string, record_type string, payload_digest string,
    archive string, offset long, length long"""
RECORD_SCHEMA = """
    page_id long, url string, record_type string, payload_digest string,
    payload_bytes long, refers_to long, payload binary"""

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"
_EPOCH = datetime.fromtimestamp(0, UTC)


class DamagedRecord(ValueError):
    """Raised when a record is corrupt or does not match its index entry."""


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters to prevent header injection."""
    return _UNKNOWN_URL if url is None else quote(url, safe=punctuation)


def _record_id(page: Mapping, digest: str, date: str) -> str:
    name = repr((page["page_id"], page["url"], digest, date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record(page: Mapping, digest: str, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit with HTTP headers but no payload."""
    original = page["original"]
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def _parse_record(member: bytes, entry: Mapping) -> dict:
    location = f"{entry['archive']} at {entry['offset']}"
    try:
        fields, body = _split_headers(zlib.decompress(member, _GZIP_WBITS))
        http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    except (zlib.error, KeyError, ValueError) as error:
        raise DamagedRecord(f"{location}: {error}") from error
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = (
        fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_revisit
        else _digest(payload)
    )
    if digest != entry["payload_digest"]:
        raise DamagedRecord(f"{location}: the digest differs from the index")
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "refers_to": refers_to and int(refers_to),
        "payload": None if is_revisit else payload,
    }


def _write_archive(
    pages: Iterable[Mapping], folder: str, date: str, max_bytes: int, compression: int
) -> list[dict]:
    """Write pages until the archive reaches ``max_bytes`` and return their index entries.

    The file is published atomically and named by its content hash, so a retried or speculative
    task can never overwrite an indexed archive with different bytes.
    """
    file_system, path = open_folder(folder)
    file_system.create_dir(path)
    tmp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    hasher = hashlib.sha256()
    entries = []
    offset = 0
    with file_system.open_output_stream(tmp_path, buffer_size=2**20) as archive:
        for page in pages:
            digest = _digest(page["payload"])
            member = zlib.compress(
                _format_record(page, digest, date), compression, _GZIP_WBITS
            )
            archive.write(member)
            hasher.update(member)
            entry = {name: page[name] for name in ("page_id", "url", "record_type")}
            entries.append(
                dict(entry, payload_digest=digest, offset=offset, length=len(member))
            )
            offset += len(member)
            if offset >= max_bytes:
                break
    name = f"{hasher.hexdigest()[:32]}.warc.gz"
    file_system.move(tmp_path, f"{path}/{name}")
    for entry in entries:
        entry["archive"] = name
    return entries


def _with_revisit_metadata(pages: DataFrame) -> DataFrame:
    """Add ``record_type`` and, for revisits, the ID and URL of the ``original`` page."""
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    duplicates = materialize(
        hashed.groupBy("content")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
        .drop("copies")
    )
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    return join_lookup_table(hashed, duplicates, ["content"]).select(
        *pages.columns,
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, original).alias("original"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = _EPOCH,
    max_archive_bytes: int = 64 * 2**20,
    compression: int = 4,
) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) and return the index.

    Output goes to ``archives`` and ``index`` under ``folder``, which PyArrow must be able to open
    on every executor. The index must not exist yet. It is committed last and lists only complete
    archives.

    Payloads are deduplicated: the page with the smallest ID is written as a response and the
    others as revisits. Rows that share that ID are also responses, and a null ID is never
    referenced. Null HTML becomes an empty payload. The index stores each URL unchanged; the WARC
    header stores it percent-encoded, or ``about:invalid`` if it is null.
    """
    spark = pages.sparkSession
    archive_dir = qualify_path(spark, f"{folder}/archives")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[part] for batch in batches for part in iter_slices(batch["payload"])
        )
        rows = chain.from_iterable(part.to_pylist() for part in parts)
        for first_row in rows:
            remaining = chain([first_row], rows)
            entries = _write_archive(
                remaining, archive_dir, date, max_archive_bytes, compression
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        or_empty(F.col("html")).cast("binary").alias("payload"),
    )
    _with_revisit_metadata(typed_pages).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record, with its ``archive``, ``offset`` and ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group one archive's sorted index entries so that nearby records share a range request."""
    group: list[dict] = []
    size = 0
    for entry in entries:
        gap = (
            max(0, entry["offset"] - group[-1]["offset"] - group[-1]["length"])
            if group
            else 0
        )
        if group and (gap > max_gap or size + gap + entry["length"] > max_bytes):
            yield group
            group, size, gap = [], 0, 0
        group.append(entry)
        size += gap + entry["length"]
    if group:
        yield group


def read_records(
    index_entries: DataFrame,
    folder: str,
    max_gap: int = 2**16,
    max_request_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Read the record for each row of ``index_entries``; see `RECORD_SCHEMA`.

    Records up to ``max_gap`` bytes apart share a request. A response's size and digest are computed
    from its ``payload``. A revisit has no payload and reports the size and digest of the page it
    ``refers_to``. A record that does not match its index entry fails the job with `DamagedRecord`.
    """
    archive_dir = qualify_path(index_entries.sparkSession, f"{folder}/archives")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(archive_dir)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, entries in groupby(rows, itemgetter("archive")):
            with file_system.open_input_file(f"{path}/{name}") as archive:
                for group in coalesce_ranges(entries, max_gap, max_request_bytes):
                    yield pa.RecordBatch.from_pylist(
                        _fetch_records(archive, group), schema
                    )

    return (
        index_entries.select("archive", "offset", "length", "url", "payload_digest")
        .repartitionByRange("archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def read_pages(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` for each row of ``index_entries``.

    A revisit resolves to the HTML of its original, which need not be in ``index_entries`` and is
    read once for all its revisits. HTML that was null on write is returned as an empty string.
    """
    join_keys = ["page_id", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    revisits = materialize(
        read_records(index_entries.where(is_revisit), folder).drop("payload")
    )
    referenced_keys = (
        revisits.select("refers_to", "payload_digest").distinct().toDF(*join_keys)
    )
    responses = read_index(index_entries.sparkSession, folder).where(~is_revisit)
    original_entries = responses.join(
        referenced_keys, join_keys, "semi"
    ).dropDuplicates(join_keys)
    originals = read_records(original_entries, folder).select(*join_keys, "payload")
    payloads = materialize(originals.withColumnRenamed("page_id", "refers_to"))

    columns = ("page_id", "url", F.col("payload").cast("string").alias("html"))
    resolved = join_lookup_table(
        revisits, payloads, ["refers_to", "payload_digest"]
    ).select(*columns)
    return (
        read_records(index_entries.where(~is_revisit), folder)
        .select(*columns)
        .union(resolved)
    )


def _fetch_records(archive: pa.NativeFile, group: list[dict]) -> list[dict]:
    start = group[0]["offset"]
    data = memoryview(
        archive.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
    )
    return [
        _parse_record(data[row["offset"] - start :][: row["length"]], row)
        for row in group
    ]
