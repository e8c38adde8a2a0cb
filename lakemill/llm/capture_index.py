"""A two-level index that maps URLs to record locations in WARC files.

Captures are sorted by a SURT-style key and stored in compressed blocks. The key reverses the host labels, so a
domain and its subdomains sort together. A sparse directory holds the first key and byte range of each block. A
lookup binary-searches the directory and reads only the blocks that may contain the requested keys.

The index is range-partitioned by key into files, each with its own directory, so no machine has to load the
directory of the whole index. `files` is a Parquet manifest of the index files and their key ranges.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.files import Folder
from lakemill.llm.rows import map_rows
from lakemill.llm.shared_files import create_file, require_empty_folder, open_file
from lakemill.workspace import distribute_library

CAPTURE_COLUMNS = {
    "key": "string",
    "page_id": "long",
    "url": "string",
    "file": "string",
    "offset": "long",
    "length": "long",
}
_FILE_COLUMNS = {
    "name": "string",
    "first_key": "string",
    "last_key": "string",
    "directory_at": "long",
}
_LOOKUP_COLUMNS = {
    "name": "string",
    "directory_at": "long",
    "low": "string",
    "high": "string",
}

_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"

# Append to a key prefix to get the upper bound for a prefix scan.
MAX_UNICODE_CHAR = "\U0010ffff"

_ENTRY_KEY = itemgetter(0)


def host_key(url: Column) -> Column:
    """Return the URL's host labels, lowercased and reversed, without a leading `www`, e.g. `org,example,blog`."""
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"^www\d*\.|\.$", ""
    )
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """Build the index key, e.g. `org,example)/page?a=1&b=2` for `https://www.Example.org:443/page?b=2&a=1#top`.

    Drops the scheme, credentials, default ports and fragment, and sorts the query parameters.
    """
    port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (2, 3, 4)
    )
    return F.concat(
        host_key(url),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def write_index(captures: DataFrame, path: str, captures_per_block: int = 1000) -> None:
    """Write an index of rows with `CAPTURE_COLUMNS` to an empty folder. One key may span several blocks and files."""
    distribute_library(captures.sparkSession)
    folder_uri = require_empty_folder(captures.sparkSession, path).uri

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks = iter(lambda: list(islice(rows, captures_per_block)), [])
        for first_block in blocks:
            name, stream = create_file(folder_uri, ".index.gz")
            with stream:
                directory, offset = [], 0
                for block in chain([first_block], blocks):
                    length = stream.write(_compress(block))
                    directory.append((_ENTRY_KEY(block[0]), offset, length))
                    offset += length
                stream.write(_compress(directory))
            yield name, _ENTRY_KEY(first_block[0]), _ENTRY_KEY(block[-1]), offset

    sort_keys = ["key", "page_id"]
    sorted_captures = (
        captures.select(*CAPTURE_COLUMNS)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_rows(sorted_captures, write_partition, _FILE_COLUMNS).write.parquet(
        f"{path}/files"
    )


def find_captures(key_ranges: DataFrame, path: str) -> DataFrame:
    """Return the captures with a key between `low` and `high`, inclusive, for each distinct range in `key_ranges`."""
    spark = key_ranges.sparkSession
    distribute_library(spark)
    folder_uri = Folder(spark, path).uri
    # Safe to collect: there is at most one file per shuffle partition, regardless of the number of captures.
    manifest = (
        spark.read.parquet(f"{path}/files")
        .select("first_key", "last_key", "name", "directory_at")
        .collect()
    )
    files = spark.sparkContext.broadcast(sorted(map(tuple, manifest)))

    def find_overlapping_files(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for low, high in ranges:
            start, stop = bisect_left(
                files.value, low, key=itemgetter(1)
            ), bisect_right(files.value, high, key=_ENTRY_KEY)
            yield from (
                (name, directory_at, low, high)
                for _, _, name, directory_at in files.value[start:stop]
            )

    def search_files(lookups: Iterator[tuple]) -> Iterator[tuple]:
        for (name, directory_at), file_lookups in groupby(lookups, itemgetter(0, 1)):
            with open_file(folder_uri, name) as file:
                index = IndexFile(file, directory_at)
                for _, _, low, high in file_lookups:
                    yield from index.captures(low, high)

    lookups = map_rows(
        key_ranges.select("low", "high").dropna().distinct(),
        find_overlapping_files,
        _LOOKUP_COLUMNS,
    )
    return map_rows(
        lookups.repartition("name").sortWithinPartitions("name", "low"),
        search_files,
        CAPTURE_COLUMNS,
    )


class IndexFile:
    """Reader for a single index file. Each block is read once when lookups are made in key order."""

    def __init__(self, file: pa.NativeFile, directory_at: int):
        self._directory = _decompress(
            file.read_at(file.size() - directory_at, directory_at)
        )
        self._block = lru_cache(maxsize=2)(
            lambda offset, length: _decompress(file.read_at(length, offset))
        )

    def captures(self, low: str, high: str) -> Iterator[list]:
        """Yield the captures with a key between `low` and `high`, inclusive."""
        start = max(bisect_left(self._directory, low, key=_ENTRY_KEY) - 1, 0)
        for _, offset, length in self._directory[
            start : bisect_right(self._directory, high, key=_ENTRY_KEY)
        ]:
            block = self._block(offset, length)
            yield from block[
                bisect_left(block, low, key=_ENTRY_KEY) : bisect_right(
                    block, high, key=_ENTRY_KEY
                )
            ]


def _compress(entries: list[tuple]) -> bytes:
    return gzip.compress(json.dumps(entries).encode(), compresslevel=6, mtime=0)


def _decompress(block: bytes) -> list[list]:
    return json.loads(gzip.decompress(block))
