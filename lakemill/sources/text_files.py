"""Reader for source extracts delivered as CSV or JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Corrupt record column: the raw text of a malformed record, otherwise null.
RAW_RECORD = "raw_record"

# Default reader options. CSV quoting follows RFC 4180; an unquoted empty field is null and a quoted one is ''.
FILE_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"lineSep": "\n"},
}

_NULL_SENTINEL = "\0null\0"


def read_text_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a directory of `csv` or `json` files with an explicit schema in permissive mode.

    Malformed records keep any parseable fields, with the original text in `raw_record`. Multiline CSV files are
    not splittable, so each is read by one task; pass `multiLine="false"` if fields never contain line breaks.

    Each file may use LF or CRLF line endings. In a CRLF file, a quoted line break is read as LF unless
    `lineSep` is passed.
    """
    read_schema = StructType([*schema.fields, StructField(RAW_RECORD, StringType())])
    read_options = {
        **FILE_FORMAT_OPTIONS[file_format],
        **options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RAW_RECORD,
    }
    if file_format == "csv":
        # Spark's default nullValue is '', which would also convert quoted empty fields to null.
        read_options.setdefault("nullValue", _NULL_SENTINEL)
    return (
        spark.read.format(file_format)
        .schema(read_schema)
        .options(**read_options)
        .load(path)
    )
