"""CLI command handlers. Each prints JSON lines and returns an exit code."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemill.cli.reports import REPORTS, parse_report_arguments
from lakemill.loading.files import load_text_files
from lakemill.operators.cleaning import empty_to_null
from lakemill.plans.catalog import BATCHES, standard_jobs
from lakemill.plans.declarations import Declaration, parse_declaration
from lakemill.plans.definitions import Job, Replica
from lakemill.quality import reconciliation
from lakemill.sinks.catalog import CatalogWarehouse
from lakemill.sinks.database import DatabaseWarehouse
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sinks.table import Warehouse
from lakemill.sources.database import Database, DatabaseSources
from lakemill.sources.fetched import SUCCESS
from lakemill.sources.lake import Lake, StreamingLake
from lakemill.sources.schemas import Sources
from lakemill.streaming.bookings import BookingArchive, DailyWorkCentreHours
from lakemill.streaming.production import ProductionStatusChanges
from lakemill.streaming.replicas import ReplicaStream
from lakemill.streaming.routing import FetchRouter
from lakemill.streaming.sales import LinesWithHeaders
from lakemill.sync.log import SyncLog
from lakemill.sync.runner import Synchronizer

Command = Callable[[SparkSession, Namespace], int]

STREAMS = {
    "booking_archive": BookingArchive,
    "daily_work_centre_hours": DailyWorkCentreHours,
    "fetch_totals": FetchRouter,
    "production_status_changes": ProductionStatusChanges,
    "sales_lines_with_headers": LinesWithHeaders,
}


def sync(spark: SparkSession, options: Namespace) -> int:
    """Run sync jobs and print the result of each."""
    after_fetch = empty_to_null if options.empty_to_null else None
    sources = _create_sources(spark, options)
    warehouse = _create_warehouse(spark, options)
    synchronizer = Synchronizer(
        sources, warehouse, _load_jobs(options), after_fetch, options.log_table
    )
    results = synchronizer.refresh(
        [key for name in options.jobs for key in BATCHES.get(name, [name])]
    )
    for result in results:
        _print_json(asdict(result))
    return (
        0
        if all(result.status == SUCCESS and not result.log_error for result in results)
        else 1
    )


def freshness(spark: SparkSession, options: Namespace) -> int:
    """Print each job's last successful sync."""
    for row in (
        SyncLog(_create_warehouse(spark, options), options.log_table)
        .freshness(_load_jobs(options))
        .collect()
    ):
        _print_json(row.asDict())
    return 0


def reconcile(spark: SparkSession, options: Namespace) -> int:
    """Store the keys on which a replica and its source disagree."""
    job = _find_replica_job(options, options.job)
    sources = _create_sources(spark, options)
    warehouse = ParquetWarehouse(spark, options.warehouse)
    replica = Synchronizer(sources, warehouse, [job]).read(job.key)
    return _write_table(
        warehouse,
        f"{job.target}_findings",
        reconciliation.reconcile(replica, sources, job),
    )


def load(spark: SparkSession, options: Namespace) -> int:
    """Load text files into a table, quarantining malformed records."""
    warehouse = ParquetWarehouse(spark, options.warehouse)
    name = options.table
    reader_options = dict(
        assignment.partition("=")[::2] for assignment in options.option
    )
    folders = {options.file_format: options.folder}
    schema = StructType.fromDDL(options.schema)
    load_text_files(folders, schema, warehouse, name, **reader_options)
    for table in (name, f"{name}_quarantine"):
        _print_json({"table": table, "rows": warehouse.table(table).count()})
    return 0


def report(spark: SparkSession, options: Namespace) -> int:
    """Compute a report and store it as a table of the same name."""
    report_fn = REPORTS[options.name]
    df = report_fn(
        spark,
        options.lake,
        **parse_report_arguments(report_fn, options.set, options.warehouse),
    )
    return _write_table(ParquetWarehouse(spark, options.warehouse), options.name, df)


def stream(spark: SparkSession, options: Namespace) -> int:
    """Keep a table current as files land in the lake."""
    if not options.warehouse and not options.state_folder:
        raise SystemExit("A stream into a database or a catalog needs --state-folder.")
    warehouse = _create_warehouse(spark, options)
    declared_sources = _load_declaration(options).sources
    if options.name in STREAMS:
        job = STREAMS[options.name](warehouse, options.state_folder)
    else:
        job = ReplicaStream(
            warehouse,
            _find_replica_job(options, options.name),
            options.state_folder,
            declared_sources,
        )
    lake = StreamingLake(
        spark,
        options.lake,
        declared=declared_sources,
        files_per_batch=options.files_per_batch,
    )
    if options.interval:
        job.start(lake, options.interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(lake)
    _print_json({"table": job.name, "rows": job.result().count()})
    return 0


def snapshots(spark: SparkSession, options: Namespace) -> int:
    """Print the current folder of Parquet tables, and the folders that are no longer in use."""
    for name in options.tables:
        table = ParquetWarehouse(spark, options.warehouse).table(name)
        _print_json(
            {
                "table": name,
                "folder": table.current_folder(),
                "unused_folders": table.unused_folders(),
            }
        )
    return 0


def _create_sources(spark: SparkSession, options: Namespace) -> Sources:
    declared_sources = _load_declaration(options).sources
    if options.lake:
        return Lake(spark, options.lake, declared=declared_sources)
    database, table_options = _load_database_config(spark, options.source_database)
    return DatabaseSources(database, **table_options, declared=declared_sources)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.warehouse:
        return ParquetWarehouse(spark, options.warehouse, options.keep_snapshots)
    if options.target_catalog:
        return CatalogWarehouse(spark, options.target_catalog)
    database, table_options = _load_database_config(spark, options.target_database)
    return DatabaseWarehouse(database, **table_options)


def _load_database_config(
    spark: SparkSession, config_path: Path
) -> tuple[Database, dict]:
    """Read a JSON config file and return the database and its table options."""
    config = json.loads(config_path.read_text(encoding="utf-8"))
    table_options = {
        name: config.pop(name)
        for name in ("table_prefix", "split_by")
        if name in config
    }
    return Database(spark, **config), table_options


def _load_declaration(options: Namespace) -> Declaration:
    return (
        parse_declaration(options.declared.read_text(encoding="utf-8"))
        if options.declared
        else Declaration()
    )


def _load_jobs(options: Namespace) -> tuple[Job, ...]:
    return (*standard_jobs(), *_load_declaration(options).jobs)


def _find_replica_job(options: Namespace, key: str) -> Replica:
    for job in _load_jobs(options):
        if job.key == key and isinstance(job, Replica):
            return job
    raise SystemExit(f"No replica has the key {key!r}.")


def _write_table(warehouse: ParquetWarehouse, name: str, df: DataFrame) -> int:
    table = warehouse.table(name)
    _print_json(
        {"table": name, "rows": table.overwrite(df), "folder": table.current_folder()}
    )
    return 0


def _print_json(record: dict) -> None:
    print(json.dumps(record, default=str))
