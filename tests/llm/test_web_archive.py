"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import datetime, timezone
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakemill.llm import jobs, sql
from lakemill.llm.capture_index import IndexFile, url_key
from lakemill.llm.warc_format import build_page_record, parse_record
from lakemill.llm.web_archive import WebArchive
from tests.support.compare import assert_matches_sql, assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(spark, str(tmp_path / "web archive"))


def test_job_matches_reference_sql(spark, sample_lake_dir):
    assert assert_matches_sql(
        jobs.archived_pages(spark, sample_lake_dir),
        sample_lake_dir,
        sql.ARCHIVED_PAGES_SQL,
    )


def test_url_key_reverses_host_and_canonicalizes_url(frame):
    expected_keys = {
        "https://www.Example.org:443/Page?b=2&a=1#top": "org,example)/Page?a=1&b=2",
        "http://name@blog.example.org.": "org,example,blog)/",
        "example.org:8080?x": "org,example:8080)/?x",
        "http://[::1]/": "[::1])/",
    }
    assert_rows(
        frame("url string", *zip(expected_keys)).select("url", url_key(F.col("url"))),
        *expected_keys.items(),
    )


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(archive, table):
    large_html = "я" * 1_500_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\0"
    rows = [
        (3, "http://a.example/", warc_like_html),
        (2, "http://a.example/\r\nInjected: 1", warc_like_html),
        (4, None, None),
    ]
    rows += [
        (5, "", ""),
        (6, "http://пример.example/ ", large_html),
        (7, None, "x"),
        (7, None, "x"),
        (7, None, warc_like_html),
    ]
    pages_df = table([*rows, (None, "http://a.example/", "lost")], PAGES_SCHEMA)
    archive.write(pages_df)
    assert_rows(
        archive.lookup(pages_df).select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        (2, rows[1][1], "response", None, len(warc_like_html), warc_like_html.encode()),
        (3, rows[0][1], "revisit", 2, len(warc_like_html), None),
        (4, None, "response", None, 0, b""),
        (5, "", "revisit", 4, 0, None),
        (6, rows[4][1], "response", None, 3_000_000, large_html.encode()),
        *[(7, None, "response", None, 1, b"x")] * 2,
        (7, None, "revisit", 2, len(warc_like_html), None),
    )


def test_writes_standard_warc_and_keeps_small_duplicates_as_responses(
    archive, table, tmp_path
):
    pages_df = table(
        [
            (page_id, "http://a.example/", html)
            for page_id, html in enumerate(["ab", "ab", "c", "c"])
        ],
        PAGES_SCHEMA,
    )
    archive.write(
        pages_df,
        min_revisit_bytes=2,
        captured_at=datetime(2024, 1, 2, tzinfo=timezone.utc),
        file_bytes=1,
    )
    records = []
    for path in tmp_path.rglob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            content_length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[content_length : content_length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[content_length + 4 :]

    records_by_page = {record.get("Page-ID"): record for record in records}
    assert (
        sorted(record["WARC-Type"] for record in records)
        == ["response"] * 3 + ["revisit"] + ["warcinfo"] * 4
    )
    assert (
        records_by_page["1"]["WARC-Refers-To"] == records_by_page["0"]["WARC-Record-ID"]
    )
    assert {record["WARC-Date"] for record in records} == {"2024-01-02T00:00:00Z"}


def test_lookup_spans_blocks_and_files_but_reads_only_matching_blocks(
    spark, archive, table, frame, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    url_templates = [
        "hot.example/",
        "shop.example/{}",
        "m.shop.example/{}",
        "shopping.example/{}",
    ]
    archive.write(
        table(
            [
                (n, "http://" + url_templates[n % 4].format(n), str(n))
                for n in range(800)
            ],
            PAGES_SCHEMA,
        ),
        block_captures=7,
    )

    urls_df = frame(
        "url string",
        ("https://www.hot.example",),
        ("shop.example/5",),
        ("absent.example",),
    )
    assert_rows(archive.lookup(urls_df).select("page_id"), (5,), *zip(range(0, 800, 4)))
    assert_rows(
        archive.lookup_site("shop.example").select("page_id"),
        *((n,) for n in range(800) if n % 4 in (1, 2)),
    )

    key = "example,shop)/5"
    index_dir = tmp_path / "web archive/index"
    manifest = spark.read.parquet(str(index_dir / "files")).collect()
    (matching_entry,) = (
        row for row in manifest if row.first_key <= key <= row.last_key
    )
    file_spy = Mock(
        wraps=pa.BufferReader((index_dir / matching_entry.name).read_bytes())
    )
    assert [
        capture[1]
        for capture in IndexFile(file_spy, matching_entry.directory_at).captures(
            key, key
        )
    ] == [5]
    assert len(manifest) == 8 and file_spy.read_at.call_count <= 3


def test_parse_record_rejects_corrupted_payload():
    record = gzip.decompress(
        build_page_record(
            "archive", "2024-01-02T00:00:00Z", 1, "about:blank", b"intact", None
        )
    )
    # Simulate corruption by altering the payload.
    with pytest.raises(ValueError, match="damaged"):
        parse_record(gzip.compress(record.replace(b"intact", b"broken")))


def test_empty_archive_returns_no_rows_and_rejects_overwrite(archive, table, frame):
    archive.write(table([], PAGES_SCHEMA))
    assert_rows(archive.lookup(frame("url string", ("a.example",))))
    with pytest.raises(FileExistsError):
        archive.write(table([], PAGES_SCHEMA))
