"""Load landed text files into a typed table and quarantine malformed records."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.concurrency import run_concurrently
from lakemill.frames import union_by_name
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.text_files import RAW_RECORD, read_text_files
from lakemill.workspace import materialize

logger = logging.getLogger(__name__)


def load_text_files(
    folders: Mapping[str, str],
    schema: StructType,
    warehouse: ParquetWarehouse,
    table: str,
    **options: str,
) -> DataFrame:
    """Load text files from `folders`, a format-to-path mapping, and return all records with an `accepted` flag.

    Valid records overwrite `table`. The raw text of malformed records overwrites `<table>_quarantine`.
    `options` are passed to the Spark readers, e.g. `sep` or `lineSep`.
    """
    parsed = union_by_name(
        read_text_files(warehouse.spark, path, fmt, schema, **options).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt, path in folders.items()
    )
    # Spark validates only the fields a query uses. Materialize full records so column pruning cannot change `accepted`.
    records = materialize(parsed).withColumn("accepted", F.isnull(RAW_RECORD))
    loaded_count, quarantined_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(table).replace(
            records.where("accepted").select("file_format", *schema.names)
        ),
        lambda: warehouse.table(f"{table}_quarantine").overwrite(
            records.where("NOT accepted").select("file_format", RAW_RECORD)
        ),
    )
    logger.info(
        "Loaded %d records into %s and quarantined %d.",
        loaded_count,
        table,
        quarantined_count,
    )
    return records.drop(RAW_RECORD)
