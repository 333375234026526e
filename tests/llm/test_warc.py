import base64
import gzip
import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from fleetmetrics.llm.queries import archived_pages
from fleetmetrics.llm.warc import (
    coalesce_ranges,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_random_text,
    collect_records,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_report(html_by_id):
    first_id_by_payload = {}
    for page_id, html in sorted(html_by_id.items()):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
            "record_type": "response" if first_id == page_id else "revisit",
            "refers_to": None if first_id == page_id else first_id,
        }


def test_report_matches_reference_on_sample_duplicate_and_edge_case_pages(
    spark, corpus_dir, tmp_path
):
    sample = pq.read_table(f"{corpus_dir}/pages.parquet")["html"].to_pylist()
    html_by_id = dict(
        enumerate(sample + sample[:20] + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS)
    )
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://example.org/{page_id}", html)
            for page_id, html in html_by_id.items()
        ],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    report_df = archived_pages(spark, str(tmp_path)).orderBy("page_id")
    assert collect_records(report_df) == list(expected_report(html_by_id))


def test_archives_can_be_read_without_the_index(spark, tmp_path):
    # The first page's payload mimics a WARC record boundary.
    adversarial_html = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    rows = [
        (1, "http://example.org/a b\r\nX: é", adversarial_html),
        (2, None, adversarial_html),
    ]
    write_archives(make_pages_df(spark, rows), f"{tmp_path}/my archives")
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/archives/*")
    )
    records_by_type = {}
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        size = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n") and data[size : size + 4] == b"\r\n\r\n"
        )
        records_by_type[fields["WARC-Type"]] = (
            fields,
            data[:size].split(b"\r\n\r\n", 1)[1],
        )
        data = data[size + 4 :]
    (response, payload), (revisit, revisit_payload) = (
        records_by_type["response"],
        records_by_type["revisit"],
    )
    assert (payload.decode(), revisit_payload) == (adversarial_html, b"")
    assert response["WARC-Target-URI"] == "http://example.org/a%20b%0D%0AX:%20%C3%A9"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Payload-Digest"] == f"sha1:{sha1_base32(payload)}"


def test_only_selected_records_are_read(spark, tmp_path):
    html_by_id = {page_id: make_random_text(page_id, 200) for page_id in range(120)} | {
        140: make_random_text(0, 900_000)
    }
    rows = [
        (page_id, f"http://example.org/{page_id % 7}", html)
        for page_id, html in html_by_id.items()
    ]
    index_df = write_archives(
        make_pages_df(spark, rows), str(tmp_path), max_archive_bytes=10_000
    )
    entries = collect_records(index_df)
    assert len({entry["archive"] for entry in entries}) > 8
    # Zero out the unselected records to verify that they are never parsed.
    for entry in (entry for entry in entries if entry["page_id"] % 7):
        with open(tmp_path / "archives" / entry["archive"], "r+b") as archive:
            archive.seek(entry["offset"])
            archive.write(bytes(entry["length"]))
    records = collect_records(
        read_records(index_df.filter("url LIKE '%/0'"), str(tmp_path))
    )
    expected = {
        page_id: html for page_id, html in html_by_id.items() if page_id % 7 == 0
    }
    assert {row["page_id"]: row["payload"].decode() for row in records} == expected

    wrong_digest_df = index_df.filter("page_id = 0").withColumn(
        "payload_digest", F.lit("OTHER")
    )
    for corrupt_df in (index_df.filter("page_id = 1"), wrong_digest_df):
        with pytest.raises(PythonException, match="DamagedRecord"):
            read_records(corrupt_df, str(tmp_path)).collect()


def test_pages_round_trip_even_if_revisit_targets_are_filtered_out(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    rows += [rows[5], rows[20], (5, None, "another page"), (None, None, "another page")]
    index_df = write_archives(make_pages_df(spark, rows), str(tmp_path))

    def read_page_counts(condition):
        return Counter(
            map(tuple, read_pages(index_df.filter(condition), str(tmp_path)).collect())
        )

    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    assert read_page_counts("true") == Counter(expected)
    assert read_page_counts("page_id >= 20") == Counter(
        row for row in expected if (row[0] or 0) >= 20
    )
    assert not read_page_counts("false")


def test_coalesces_nearby_byte_ranges():
    ranges = [
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 90),
        (141, 1),
        (142, 500),
        (642, 1),
    ]
    entries = [{"offset": offset, "length": length} for offset, length in ranges]
    groups = coalesce_ranges(entries, max_gap=5, max_bytes=100)
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 10, 25], [41, 51], [141], [142], [642]]


def test_handles_null_and_duplicate_ids_conflicting_columns_existing_path_and_empty_input(
    spark, tmp_path
):
    rows = [
        (0, "u", "a"),
        (0, "u", "a"),
        (None, None, "a"),
        (None, "u", "b"),
        (None, "u", "b"),
    ]
    index_df = write_archives(
        with_conflicting_columns(make_pages_df(spark, rows), "payload"),
        f"{tmp_path}/odd",
    )
    records = collect_records(read_records(index_df, f"{tmp_path}/odd"))
    assert Counter(
        (row["page_id"], row["record_type"], row["refers_to"]) for row in records
    ) == {
        (0, "response", None): 2,
        (None, "revisit", 0): 1,
        (None, "response", None): 2,
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(make_pages_df(spark, rows), f"{tmp_path}/odd")
    empty_index_df = write_archives(make_pages_df(spark, []), f"{tmp_path}/empty")
    assert read_records(empty_index_df, f"{tmp_path}/empty").count() == 0
