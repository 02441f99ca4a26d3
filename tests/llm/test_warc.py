import gzip
import hashlib
import random
import zlib
from base64 import b32encode
from collections import Counter
from email.parser import BytesHeaderParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, sha1

from tastemill.llm import jobs, warc, warc_format
from tastemill.llm.jobs_sql import ARCHIVED_PAGES
from tastemill.llm.tables import read_table
from tastemill.sources.storage import write_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    disable_broadcast_joins,
    query,
    table,
    with_clashing_columns,
)

# All pages and archives in this module, including the corrupt ones, are synthetic test data.
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n" * 20
)
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "é" * 499 + "a",
    "é" * 500,
    WARC_LIKE_PAYLOAD,
    "﻿\r\n\r" * 400,
]


def make_edge_case_pages(spark):
    urls = [
        None,
        "",
        "http://a.example/é",
        "http://a.example/a b\r\nWARC-Type: revisit",
    ]
    return table(
        spark, "pages", [(n - 5, urls[n % 4], p) for n, p in enumerate(PAYLOADS * 3)]
    )


def read_gzip_members(archive_dir):
    """Yield the WARC header and block of each gzip member, independently of the reader under test."""
    for file in sorted(archive_dir.glob("*.warc.gz")):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            raw_header, block = record.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            header = BytesHeaderParser().parsebytes(raw_header)
            assert block[int(header["Content-Length"]) :] == b"\r\n\r\n"
            yield header, block[:-4]


def build_raw_warc_record(record_type, name, block, *extra_headers):
    headers = [
        b"WARC/1.0",
        b"warc-type:" + record_type,
        b"WARC-Record-ID: <urn:x:%s>" % name,
        *extra_headers,
    ]
    headers += [
        b"WARC-Target-URI:\r\n\thttp://b.example/" + name,
        b"WARC-Date: 2020-01-01T00:00:00Z",
    ]
    return b"\r\n".join(
        [*headers, b"Content-Length: %d" % len(block), b"", block, b"", b""]
    )


@pytest.mark.parametrize("fits", [True, False])
def test_job_matches_reference_sql_on_edge_case_pages(spark, tmp_path, fits):
    if not fits:
        disable_broadcast_joins(spark)
    hot_key_pages = spark.range(100, 3000).selectExpr(
        "id", "'http://hot.example'", "repeat('hot', 400)"
    )
    pages = write_table(
        make_edge_case_pages(spark).union(hot_key_pages), str(tmp_path), "pages"
    )
    assert_same_rows(
        jobs.archived_pages(spark, str(tmp_path)), query(ARCHIVED_PAGES, pages=pages)
    )


def test_job_matches_reference_sql_on_sample_data(spark, medium_dir):
    expected = query(ARCHIVED_PAGES, pages=read_table(spark, medium_dir, "pages"))
    assert_same_rows(jobs.archived_pages(spark, medium_dir), expected)


def test_writes_valid_warc_files_with_revisits_referencing_responses(spark, tmp_path):
    records = warc.deduplicate(
        warc.to_response_records(with_clashing_columns(make_edge_case_pages(spark)))
    )
    warc.write_archives(records, str(tmp_path / "out"))
    members = list(read_gzip_members(tmp_path / "out"))
    by_id = {header["WARC-Record-ID"]: (header, block) for header, block in members}
    assert members[0][0]["WARC-Type"] == "warcinfo" and len(by_id) == len(members)
    captures = [member for member in members if member[0]["WARC-Type"] != "warcinfo"]
    assert len(captures) == 3 * len(PAYLOADS)
    for header, block in captures:
        payload = (
            PAYLOADS[(int(header["WARC-Page-ID"]) + 5) % len(PAYLOADS)] or ""
        ).encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        assert header["WARC-Payload-Digest"] == f"sha1:{digest}"
        if header.get_all("WARC-Type") == ["revisit"]:
            assert block.endswith(b"Content-Length: %d\r\n\r\n" % len(payload))
            original_header, block = by_id[header["WARC-Refers-To"]]
            assert (
                header["WARC-Refers-To-Target-URI"]
                == original_header["WARC-Target-URI"]
            )
        assert block.split(b"\r\n\r\n", 1)[1] == payload


@pytest.mark.parametrize("fits", [True, False])
def test_null_and_duplicate_ids_round_trip_as_separate_records(spark, tmp_path, fits):
    if not fits:
        disable_broadcast_joins(spark)
    payload_a = "a" * 1000
    payload_b = "b" * 1000
    path = str(tmp_path / "out")
    rows = (
        [(None, "u", payload_a)] * 2
        + [(7, "u", payload_a)] * 3
        + [(7, "v", payload_b), (8, "v", payload_b)]
    )
    pages = table(
        spark, "pages", rows + [(9, "w", "small")] * 2 + [(None, "x", "c" * 1000)]
    )
    warc.write_archives(warc.deduplicate(warc.to_response_records(pages)), path)
    result = warc.resolve_revisits(warc.read_archives(spark, path))
    assert collect_sorted_rows(
        result.selectExpr("page_id", "url", "string(payload)")
    ) == collect_sorted_rows(pages)
    link_counts = Counter(
        collect_sorted_rows(result.select("page_id", "original.page_id"))
    )
    expected_once = [(None, None), (7, None), (7, 8), (8, None)]
    expected_twice = [(None, 7), (7, 7), (9, None)]
    assert link_counts == Counter(expected_once + 2 * expected_twice)
    assert result.filter("NOT refers_to <=> original.record_id").isEmpty()
    repartitioned_ids = warc.deduplicate(
        warc.to_response_records(pages.repartition(3))
    ).select("record_id")
    assert collect_sorted_rows(repartitioned_ids.distinct()) == collect_sorted_rows(
        result.select("record_id")
    )


def test_deduplicates_third_party_archives_across_files(spark, tmp_path):
    body = b"\xff\x00" * 600
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    digest_header = (
        b"WARC-Payload-Digest: sha1:" + hashlib.sha1(body).hexdigest().encode()
    )
    first_archive = [
        build_raw_warc_record(b"request", b"q", b"GET / HTTP/1.1\r\n\r\n"),
        build_raw_warc_record(b"response", b"a", http_header + body) + b"\r\n",
        build_raw_warc_record(
            b"revisit", b"r", b"", digest_header, b"WARC-Refers-To: <urn:x:a>"
        ),
    ]
    second_archive = [
        build_raw_warc_record(b"response", b"b", http_header + body),
        build_raw_warc_record(
            b"revisit", b"s", http_header, b"WARC-Refers-To: <urn:x:elsewhere>"
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "in/2.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    records = warc.deduplicate(warc.read_archives(spark, str(tmp_path / "in")))
    warc.write_archives(records, str(tmp_path / "out"))
    result = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out")))
    a, b, r, s = sorted(result.collect(), key=lambda row: row.url)
    assert [row.record_type for row in (a, b, r, s)] == [
        "revisit",
        "response",
        *["revisit"] * 2,
    ]
    assert a.refers_to == r.refers_to == b.record_id != "<urn:x:b>"
    assert a.payload == b.payload == r.payload == body
    assert (s.refers_to, s.payload, s.original) == ("<urn:x:elsewhere>", None, None)


def test_records_over_16_mb_round_trip(spark, tmp_path):
    pages = spark.range(2).select(
        col("id").alias("page_id"),
        lit("u").alias("url"),
        expr("repeat(id, 17e6) AS html"),
    )
    warc.write_archives(
        warc.to_response_records(pages.coalesce(1)), str(tmp_path / "out")
    )
    result = warc.read_archives(spark, str(tmp_path / "out"), payloads=False)
    assert collect_sorted_rows(result.select("payload_digest")) == collect_sorted_rows(
        pages.select(sha1("html"))
    )


def test_preserves_line_endings_across_read_buffer_boundaries(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["\r", "\n", "\r\n", "\0"], k=3000)) for _ in range(150)
    ]
    pages = table(spark, "pages", [(n, "u", text) for n, text in enumerate(texts)])
    warc.write_archives(warc.to_response_records(pages), str(tmp_path / "out"))
    # Recompress a whole file as a single gzip member so that reads fill the buffers completely.
    first_file = min(tmp_path.glob("out/*.warc.gz"))
    (tmp_path / "out/whole.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(first_file.read_bytes()))
    )
    result = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert len(result) > 150 and all(
        row.payload.decode() == texts[row.page_id] for row in result
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_table(table(spark, "pages", []), str(tmp_path), "pages")
    assert jobs.archived_pages(spark, str(tmp_path)).isEmpty()


def test_payloads_are_not_shuffled(spark):
    plan = get_physical_plan(
        warc.deduplicate(warc.to_response_records(make_edge_case_pages(spark)))
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


@pytest.mark.parametrize("cut", [slice(0, -9), slice(1, None), slice(0, 30)])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, cut):
    (tmp_path / "bad.warc").write_bytes(
        build_raw_warc_record(b"response", b"a", b"some payload")[cut]
    )
    with pytest.raises(Exception, match="bad.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.text("\r\nW", max_size=12).map(str.encode)), st.integers(1, 200))
def test_decoding_is_independent_of_chunk_size(blocks, chunk_size):
    stream = b"".join(
        build_raw_warc_record(b"response", b"a", block) for block in blocks
    )
    chunks = [
        stream[start : start + chunk_size]
        for start in range(0, len(stream), chunk_size)
    ]
    assert [
        record["payload"] for record in warc_format.decode_records(chunks)
    ] == blocks
