"""Replica and extract job definitions. Both are plain dataclasses executed by `lakemill.sync`."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.times import EPOCH, time_literal
from lakemill.operators.cleaning import (
    fill_defaults,
    fill_null_codes,
    convert_to_plant_time,
)
from lakemill.sources.schemas import Sources


class DefinitionError(ValueError):
    """Raised when a job definition is inconsistent or does not match its source."""


@contextmanager
def _translate_definition_errors(key: str) -> Iterator[None]:
    try:
        yield
    except KeyError as error:
        raise DefinitionError(f"Job {key} reads the unknown source {error}.") from error
    except AnalysisException as error:
        raise DefinitionError(
            f"Job {key} does not fit its sources: {error.getMessage()}"
        ) from error


@dataclass(frozen=True)
class Replica:
    """A job that replicates a source, or a join of sources, to a target table.

    Attributes:
        key: The job name.
        source: The name of the source to read.
        columns: The output columns, in order.
        row_key: The primary key columns. If empty, the table is overwritten on every run.
        where: A Spark SQL filter on the source rows.
        computed: Spark SQL expressions for derived columns.
        aggregates: Aggregate functions by column. If set, rows are grouped by the remaining columns.
        version: The timestamp column for incremental loads. If unset, every run reads the full source.
        lookback: How far before the high-water mark to re-read, to pick up late-arriving rows.
        join: A function that joins other sources before `where` is applied.
        blank_codes: Columns whose nulls are replaced with ''.
        plant_times: Columns to convert from UTC to plant time.
        target_name: The target table name. Defaults to `original_<key>`.
    """

    key: str
    source: str
    columns: Sequence[str]
    row_key: Sequence[str] = ()
    where: str | None = None
    computed: Mapping[str, str] = field(default_factory=dict)
    aggregates: Mapping[str, str] = field(default_factory=dict)
    version: str | None = None
    lookback: timedelta | None = None
    join: Callable[[DataFrame, Sources], DataFrame] | None = None
    blank_codes: Sequence[str] = ()
    plant_times: Sequence[str] = ()
    target_name: str | None = None

    def __post_init__(self) -> None:
        referenced_cols = {
            *self.row_key,
            *self.computed,
            *self.aggregates,
            *self.blank_codes,
            *self.plant_times,
            self.version,
        }
        unknown_cols = sorted(referenced_cols - {None, *self.columns})
        if unknown_cols:
            raise DefinitionError(
                f"Job {self.key} names {', '.join(unknown_cols)} outside its columns."
            )
        if len({name.strip().lower() for name in self.columns}) < len(self.columns):
            raise DefinitionError(f"Job {self.key} lists a column twice.")
        if self.version and not self.row_key:
            raise DefinitionError(
                f"Job {self.key} is incremental and so needs a row key."
            )
        if self.lookback is not None and not self.version:
            raise DefinitionError(
                f"Job {self.key} has a look-back but no version column."
            )
        if self.version in self.plant_times:
            raise DefinitionError(
                f"Job {self.key} would shift its version column, and with it the high-water mark."
            )

    @property
    def target(self) -> str:
        """The target table name."""
        return self.target_name or f"original_{self.key}"

    def resume_after(self, high_water_mark: datetime | None) -> datetime:
        """Return the exclusive lower bound on the version column for an incremental load.

        Without a high-water mark, the load starts from the epoch, or reads every version if `lookback` is set.
        """
        if self.lookback is None:
            return high_water_mark or EPOCH
        return (
            high_water_mark - min(self.lookback, high_water_mark - datetime.min)
            if high_water_mark
            else datetime.min
        )

    def unfiltered(self, sources: Sources) -> DataFrame:
        """Return the source rows with joins and computed columns applied, before filtering."""
        df = (
            self.join(sources[self.source], sources)
            if self.join
            else sources[self.source]
        )
        return df.withColumns(
            {name: F.expr(expression) for name, expression in self.computed.items()}
        )

    def fetch(self, sources: Sources, newer_than: datetime | None = None) -> DataFrame:
        """Return the job's rows before cleaning and deduplication.

        Raises `DefinitionError`, before any data is read, if the job references an unknown source or column.
        """
        with _translate_definition_errors(self.key):
            df = self.unfiltered(sources)
            if newer_than is not None:
                df = df.where(F.col(self.version) > time_literal(newer_than))
            if self.where:
                df = df.where(self.where)
            if self.aggregates:
                df = df.groupBy(
                    *(name for name in self.columns if name not in self.aggregates)
                ).agg(
                    *(
                        F.call_function(function, F.col(name)).alias(name)
                        for name, function in self.aggregates.items()
                    )
                )
            return df.select(*self.columns)

    def clean(self, df: DataFrame) -> DataFrame:
        """Fill nulls in `blank_codes` columns and convert `plant_times` columns to plant time."""
        if self.blank_codes:
            df = fill_null_codes(df, self.blank_codes)
        if self.plant_times:
            df = convert_to_plant_time(df, self.plant_times)
        return df


@dataclass(frozen=True)
class Extract:
    """A job that overwrites the `target` table with the result of a `query` over the sources."""

    key: str
    target: str
    query: Callable[[Sources], DataFrame]

    source = "planning query"
    row_key = ()

    def fetch(self, sources: Sources) -> DataFrame:
        """Return the query result. Raises `DefinitionError` if the query references an unknown source or column."""
        with _translate_definition_errors(self.key):
            return self.query(sources)

    def clean(self, df: DataFrame) -> DataFrame:
        """Fill in the default values that planning tables require."""
        return fill_defaults(df)


Job = Replica | Extract
