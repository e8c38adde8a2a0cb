"""Store web pages in WARC files, with a `capture_index` for fetching individual records by range read."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.files import Folder
from lakemill.llm.capture_index import (
    CAPTURE_COLUMNS,
    MAX_UNICODE_CHAR,
    find_captures,
    host_key,
    url_key,
    write_index,
)
from lakemill.llm.rows import map_rows
from lakemill.llm.shared_files import create_file, require_empty_folder, open_file
from lakemill.llm.steps import spread, store
from lakemill.llm.text import to_utf8_bytes
from lakemill.llm.warc_format import (
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from lakemill.operators.joins import lookup
from lakemill.workspace import scratch_scope, distribute_library

# Placeholder for pages without a URL, since each page record requires a target URI.
NO_URL = "about:blank"

# Reads are bucketed into file ranges of this size. One task reads all requested records in a range.
_READ_RANGE_BYTES = 1 << 20

_RECORD_COLUMNS = {
    "url": "string",
    "page_id": "long",
    "target_uri": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


class WebArchive:
    """A WARC archive in a folder shared by all executors.

    Lookups return one row per record: the original `url`, `page_id`, `target_uri`, `record_type`, `refers_to`,
    `payload_bytes`, `payload_digest` (Base32 SHA-1) and, for responses, the `payload`, verified against its digest.
    """

    def __init__(self, spark: SparkSession, path: str):
        distribute_library(spark)
        self._spark, self._path = spark, path

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        block_captures: int = 1000,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row to the archive folder, which must be empty.

        The payload is the UTF-8 encoded HTML, of any length; null is treated as empty. Payloads of at least
        `min_revisit_bytes` are deduplicated: the lowest `page_id` gets a response record and the others get revisit
        records. Rows with a null `page_id` are dropped, rows with a duplicate `page_id` each get a record, and
        other columns are ignored. Files roll over once they reach `file_bytes`.
        """
        folder = f"{require_empty_folder(self._spark, self._path).uri}/records"
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first_row in rows:
                file_name, stream = create_file(folder, ".warc.gz")
                with stream:
                    offset = stream.write(build_warcinfo_record(file_name, date))
                    for key, page_id, url, payload, refers_to in chain(
                        [first_row], rows
                    ):
                        length = stream.write(
                            build_page_record(
                                folder, date, page_id, url or NO_URL, payload, refers_to
                            )
                        )
                        yield key, page_id, url, file_name, offset, length
                        offset += length
                        if offset >= file_bytes:
                            break

        payloads = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            to_utf8_bytes("html").alias("payload"),
        ).where("page_id IS NOT NULL")
        with scratch_scope():
            with_refs = _with_references(payloads, min_revisit_bytes)
            records = with_refs.select(
                _index_key(F.col("url")).alias("key"),
                "page_id",
                "url",
                "payload",
                "refers_to",
            )
            write_index(
                store(map_rows(records, write_files, CAPTURE_COLUMNS)),
                f"{self._path}/index",
                block_captures,
            )

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return the records whose URL key matches that of any value in the `url` column, without duplicates."""
        key = _index_key(F.make_valid_utf8("url"))
        return self._fetch(
            urls.select(key.alias("low")).withColumn("high", F.col("low"))
        )

    def lookup_site(self, host: str) -> DataFrame:
        """Return the records for a host and all its subdomains."""
        prefix = F.concat(host_key(F.lit(host)), "follower")
        delimiters = self._spark.range(1).select(
            F.explode(F.lit([")", ",", ":"])).alias("follower")
        )
        return self._fetch(
            delimiters.select(
                prefix.alias("low"),
                F.concat(prefix, F.lit(MAX_UNICODE_CHAR)).alias("high"),
            )
        )

    def _fetch(self, key_ranges: DataFrame) -> DataFrame:
        folder = f"{Folder(self._spark, self._path).uri}/records"

        def read_records(locations: Iterator[tuple]) -> Iterator[tuple]:
            for file_name, file_locations in groupby(locations, itemgetter(0)):
                with open_file(folder, file_name) as file:
                    for _, offset, length, url in file_locations:
                        yield url, *parse_record(file.read_at(length, offset))

        locations = find_captures(key_ranges, f"{self._path}/index").select(
            "file", "offset", "length", "url"
        )
        partitioned = spread(
            locations, "file", F.floor(F.col("offset") / _READ_RANGE_BYTES)
        )
        return map_rows(
            partitioned.sortWithinPartitions("file", "offset"),
            read_records,
            _RECORD_COLUMNS,
        )


def _index_key(url: Column) -> Column:
    return url_key(F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL)))


def _with_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of the original page for each duplicate payload.

    Only digests are grouped, and payloads are shuffled by `page_id`, so duplicate payloads do not cause skew.
    """
    digest = F.sha2("payload", 256)
    candidates = pages.where(F.octet_length("payload") >= min_revisit_bytes)
    digests = store(candidates.select("page_id", digest.alias("digest")))
    id_bounds = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    revisits = (
        lookup(
            digests,
            id_bounds.where("original < last"),
            "digest",
            "inner",
            where=F.expr("original < page_id"),
        )
        .groupBy("page_id")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("digest", "original"))).alias(
                "originals"
            )
        )
    )
    refers_to = F.when(
        F.col("originals").isNotNull(), F.try_element_at("originals", digest)
    )
    return pages.join(store(revisits), "page_id", "left").withColumn(
        "refers_to", refers_to
    )
