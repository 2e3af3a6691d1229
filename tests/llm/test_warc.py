import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, get_executed_plan, collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, with_conflicting_columns
from tripdock.llm import read_warc, resolve_revisits, write_warc
from tripdock.llm.queries import ARCHIVED_PAGES_SQL, archived_pages

# Synthetic page bodies; some deliberately mimic WARC record and HTTP chunk framing.
EDGE_CASE_BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.",
    "0\r\n\r\n",
    "﻿WARC/1WARC/1.",
    *["é" * 500] * 3,
    *["e" * 999] * 2,
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df, "payload", "original")


def make_warc_record(block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    lines += ["Content-Type: application/http", f"content-length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_segment_records(record_id, *blocks, total=None):
    records = [
        make_warc_record(
            blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
        )
    ]
    for segment_number, block in enumerate(blocks[1:], start=2):
        fields = {
            "Record_ID": f"{record_id}{segment_number}",
            "Segment_Origin_ID": record_id,
            "Segment_Number": segment_number,
        }
        if segment_number == len(blocks):
            fields["Segment_Total_Length"] = total or sum(map(len, blocks))
        records.append(make_warc_record(block, Type="continuation", **fields))
    return records


@pytest.mark.parametrize("pages", ["sample", "odd", "none"])
def test_archived_pages_match_reference_sql(spark, data_root, tmp_path, pages):
    data_dir = data_root / "sf0.01" if pages == "sample" else tmp_path
    rows = (
        [(n, None, body) for n, body in enumerate(EDGE_CASE_BODIES)]
        if pages == "odd"
        else []
    )
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(data_dir)), ARCHIVED_PAGES_SQL, data_dir
    )


def test_round_trip_is_lossless_with_small_segments_and_chunks(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}\r\nEvil: 1", body)
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    rows += [rows[6], (None, None, "é" * 500)]
    write_warc(
        make_pages_df(spark, rows),
        str(tmp_path / "out"),
        segment_bytes=97,
        chunk_bytes=31,
    )
    records = resolve_revisits(
        read_warc(spark, str(tmp_path / "out")).checkpoint(), ["payload"]
    )
    records = records.withColumn(
        "payload", F.coalesce("original.payload", "payload")
    ).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert Counter((r.page_id, bytes(r.payload)) for r in records) == Counter(expected)
    assert all(
        r.declared_digest == "sha1:" + hashlib.sha1(r.payload).hexdigest()
        for r in records
    )
    assert {r.url for r in records} >= {
        "about:blank",
        "http://example.com/0%0D%0AEvil: 1",
    }


def test_archive_layout_conforms_to_warc_spec(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "http://example.com/", "x" * 40)]).coalesce(1)
    write_warc(pages_df, str(tmp_path / "out"), segment_bytes=100, chunk_bytes=26)
    [archive_path] = (tmp_path / "out").glob("*.gz")
    content = gzip.decompress(archive_path.read_bytes())
    headers = []
    blocks = b""
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        headers.append(
            dict(line.split(": ") for line in header.decode().split("\r\n")[1:])
        )
        blocks = blocks + content[:length]
        content = content[length + 4 :]
    assert [header["WARC-Type"] for header in headers] == ["response", "continuation"]
    assert headers[1]["WARC-Segment-Origin-ID"] == headers[0]["WARC-Record-ID"]
    assert headers[1]["WARC-Segment-Total-Length"] == str(len(blocks))
    assert blocks.endswith(
        b"\r\n\r\n1A\r\n" + b"x" * 26 + b"\r\nE\r\n" + b"x" * 14 + b"\r\n0\r\n\r\n"
    )


def test_uncompressed_archive_is_read_incrementally(spark, tmp_path):
    payloads = [b"%03d WARC/1.0\r\n\r\n" % n * 6001 for n in range(100)]
    records = [
        make_warc_record(b"HTTP/1.1 200 OK\r\n\r\n" + payload) for payload in payloads
    ]
    (tmp_path / "crawl é 100%.warc").write_bytes(b"".join(records))
    records_df = read_warc(spark, str(tmp_path))
    assert "content:binary" not in get_executed_plan(records_df)
    assert collect_sorted_rows(records_df, "status", "payload") == [
        ("ok", payload) for payload in payloads
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # All records are synthetic, and all but the first two are deliberately corrupt.
    http_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    body = b"3;note=x\r\n\xff\x00a\r\nb\r\nbcdefghijkl\r\n0\r\nTrailer: 1\r\n\r\n"
    segments = make_segment_records(
        "scattered", http_header, *(body[n : n + 4] for n in range(0, len(body), 4))
    )
    records = [
        *segments[:0:-1],
        make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nplain", Record_ID="plain"),
        *make_segment_records("gap", http_header, b"0", b"\r\n\r\n")[::2],
        *make_segment_records("unfinished", http_header, b"0", b"\r\n\r\n")[:2],
        *make_segment_records("headless", http_header, b"0\r\n\r\n")[1:],
        *make_segment_records("torn", http_header, b"0\r\n\r\n"),
        make_segment_records("torn", http_header, b"1\r\n\r\n")[1],
        *make_segment_records("short", http_header, b"0\r\n\r\n", total=999),
        make_warc_record(http_header + b"5\r\nabc", Record_ID="chunks"),
        b"WARC/1.0\r\nWARC-Record-ID: lengthless\r\n\r\nstray\r\n\r\n",
        make_warc_record(b"cut off here", Record_ID="cut")[:-9],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(segments[0] + segments[3])
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "status", "payload"
    ) == [
        ("chunks", "bad_chunks", None),
        ("cut", "truncated", None),
        ("gap", "broken_segments", None),
        ("headless", "broken_segments", None),
        ("lengthless", "malformed", None),
        ("plain", "ok", b"plain"),
        ("scattered", "ok", b"\xff\x00abcdefghijkl"),
        ("short", "wrong_total_length", None),
        ("torn", "broken_segments", None),
        ("unfinished", "broken_segments", None),
    ]
