"""The shared sync pipeline: fetch, clean, write and log, for a single job or a batch of jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, wait
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakemill.concurrency import CONCURRENT_ACTIONS, started
from lakemill.frames import from_records
from lakemill.functions.times import utc_now
from lakemill.operators.cleaning import count_nulls
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_latest_per_key
from lakemill.plans.catalog import standard_jobs
from lakemill.plans.definitions import DefinitionError, Job, Replica
from lakemill.sinks.table import Table, Warehouse
from lakemill.sources.fetched import FAILED, SUCCESS
from lakemill.sources.schemas import Sources
from lakemill.sync.log import LOG_SCHEMA, LOG_TABLE, SyncLog
from lakemill.workspace import scratch_scope

logger = logging.getLogger(__name__)


class UnknownJobError(LookupError):
    """No job has the requested key. Keys are case-sensitive."""


@dataclass(frozen=True)
class SyncResult:
    """The outcome of a single job run.

    `write_mode` is `bootstrap` for an initial load, `merge`, `replace`, or `none` if nothing was fetched.
    `rows_fetched` is the row count before deduplication. Both are None for a failed run.
    `log_error` holds the error message if a successful run could not be logged.
    """

    job: str
    status: str
    write_mode: str | None = None
    rows_fetched: int | None = None
    codes_repaired: int = 0
    error: str | None = None
    log_error: str | None = None
    finished_at: datetime = field(default_factory=utc_now)


class Synchronizer:
    """Runs jobs from `sources` into `warehouse`. Sync state is stored in the target tables, not in this object.

    `after_fetch` is applied to each job's fetched rows before the job's cleaning step. For example, pass
    `empty_to_null` if downstream consumers expect null instead of '' and 0.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        jobs: Iterable[Job] | None = None,
        after_fetch: Callable[[DataFrame], DataFrame] | None = None,
        log_table: str = LOG_TABLE,
    ):
        self.sources = sources
        self.warehouse = warehouse
        self._after_fetch = after_fetch or (lambda df: df)
        self.log = SyncLog(warehouse, log_table)
        self.jobs: dict[str, Job] = {}
        for job in standard_jobs() if jobs is None else jobs:
            if self.jobs.setdefault(job.key, job) is not job:
                raise DefinitionError(f"Job {job.key} is defined twice.")

    def sync(self, job_key: str) -> SyncResult:
        """Run and log one job. On failure, raise the error and leave the target table and the log unchanged.

        A failed log write does not fail the run. It is retried once, and a second failure is reported in `log_error`.
        """
        result = self._run(job_key)
        if self._record([result]) is None:
            return result
        return replace(result, log_error=self._record([result]))

    def refresh(
        self, job_keys: Sequence[str], concurrent_jobs: int = CONCURRENT_ACTIONS
    ) -> list[SyncResult]:
        """Run each distinct job once and return the results in order. A failed job does not stop the others.

        Successful runs are logged as they complete, so the log stays accurate if the application crashes mid-batch.
        Entries that fail to be logged are retried with the next ones, and once more at the end.
        """
        unlogged: list[SyncResult] = []
        with started(
            self.warehouse.spark,
            self._attempt,
            dict.fromkeys(job_keys),
            concurrent_jobs,
        ) as futures:
            pending = set(futures)
            while pending:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                unlogged += [
                    future.result()
                    for future in done
                    if future.result().status == SUCCESS
                ]
                if self._record(unlogged) is None:
                    unlogged = []
        log_error = self._record(unlogged)
        results = (future.result() for future in futures)
        return [
            replace(result, log_error=log_error) if result in unlogged else result
            for result in results
        ]

    def backfill(self, job_key: str) -> list[str]:
        """Backfill a job's new columns in its non-empty replica and return their names. Runs before every upsert.

        Each existing row takes the new values from one source row that matches on all other job columns, or
        nulls if there is no match. No rows are added and no existing values change, so the high-water mark is
        unaffected.
        """
        job = self._job(job_key)
        table = self.table(job_key)
        if not job.row_key or table.is_empty():
            return []
        target_df = table.read()
        existing_columns = [
            name
            for name in job.columns
            if name.lower() in map(str.lower, target_df.columns)
        ]
        new_columns = [name for name in job.columns if name not in existing_columns]
        if new_columns:
            source_df = get_latest_per_key(
                job.clean(self._after_fetch(job.fetch(self.sources))), existing_columns
            )
            table.widen(
                lookup(target_df, source_df, existing_columns, nulls_match=True)
            )
            logger.info(
                "Job %s filled the new columns %s.", job_key, ", ".join(new_columns)
            )
        return new_columns

    def table(self, job_key: str) -> Table:
        """Return a job's target table."""
        return self.warehouse.table(self._job(job_key).target)

    def read(self, job_key: str) -> DataFrame:
        """Read a job's target table. If it has no rows, return an empty DataFrame with the job's columns."""
        table = self.table(job_key)
        return (
            self._job(job_key).fetch(self.sources).limit(0)
            if table.is_empty()
            else table.read()
        )

    def _job(self, job_key: str) -> Job:
        if job_key not in self.jobs:
            raise UnknownJobError(f"No job has the key {job_key!r}.")
        return self.jobs[job_key]

    def _attempt(self, job_key: str) -> SyncResult:
        try:
            return self._run(job_key)
        except Exception as error:
            logger.error("Job %s failed: %s", job_key, error)
            return SyncResult(job_key, FAILED, error=str(error))

    def _run(self, job_key: str) -> SyncResult:
        job = self._job(job_key)
        table = self.table(job_key)
        with scratch_scope():
            result = (
                self._upsert(job, table) if job.row_key else self._replace(job, table)
            )
        logger.info(
            "Job %s fetched %d rows, write mode %s.",
            job_key,
            result.rows_fetched,
            result.write_mode,
        )
        if result.codes_repaired:
            logger.warning(
                "Job %s repaired %d blank codes.", job_key, result.codes_repaired
            )
        return result

    def _replace(self, job: Job, table: Table) -> SyncResult:
        rows_fetched = table.replace(
            job.clean(self._after_fetch(job.fetch(self.sources)))
        )
        return SyncResult(
            job.key, SUCCESS, "replace" if rows_fetched else "none", rows_fetched
        )

    def _upsert(self, job: Replica, table: Table) -> SyncResult:
        self.backfill(job.key)
        is_bootstrap = table.is_empty()
        lower_bound = None
        if job.version:
            lower_bound = job.resume_after(
                None if is_bootstrap else table.high_water_mark(job.version)
            )
        batch_df, observation = _clean_and_deduplicate(
            job, self._after_fetch(job.fetch(self.sources, lower_bound))
        )
        if job.lookback is None:
            table.merge(batch_df, job.row_key)
        else:
            table.merge_newer(batch_df, job.row_key, job.version)

        metrics = observation.get
        if not metrics["_fetched"]:
            return SyncResult(job.key, SUCCESS, "none", 0)
        write_mode = "bootstrap" if is_bootstrap else "merge"
        return SyncResult(
            job.key, SUCCESS, write_mode, metrics["_fetched"], metrics["_repaired"]
        )

    def _record(self, successful_runs: Sequence[SyncResult]) -> str | None:
        """Log successful runs. Return the error message if the write fails, otherwise None."""
        entries = [
            {
                "TableName": run.job,
                "LastSync": run.finished_at,
                "Status": run.status,
                "RowsAffected": run.rows_fetched,
            }
            for run in successful_runs
        ]
        try:
            if entries:
                self.log.record(from_records(self.warehouse.spark, entries, LOG_SCHEMA))
        except Exception as error:
            logger.error(
                "Could not log %s: %s",
                ", ".join(run.job for run in successful_runs),
                error,
            )
            return f"{type(error).__name__}: {error}"
        return None


def _clean_and_deduplicate(
    job: Replica, fetched_df: DataFrame
) -> tuple[DataFrame, Observation]:
    """Clean fetched rows and keep the latest per key, with an observation of the row and repair counts.

    The counts are aggregated per key during deduplication and summed after the shuffle, during the write. This
    reads the source only once and avoids double counting when a map task is retried after executor loss.
    """
    cleaned_df = job.clean(
        fetched_df.withColumn("_blanks", count_nulls(job.blank_codes))
    )
    metrics = {"_fetched": F.count("*"), "_repaired": F.sum("_blanks")}
    latest_df = get_latest_per_key(
        cleaned_df, job.row_key, [job.version] if job.version else [], metrics
    )
    obs = Observation()
    return (
        latest_df.observe(obs, *(F.sum(name).alias(name) for name in metrics)).select(
            *job.columns
        ),
        obs,
    )
