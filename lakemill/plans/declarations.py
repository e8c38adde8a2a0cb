"""JSON declarations for adding sources and jobs without writing code.

A declaration is either an object with `sources` and `jobs`, or a list of jobs.

- Sources are keyed by name. Each has `columns` as DDL (`"id bigint, name string"`) and an optional `table` name.
- A replica has the fields of `Replica`, with `target` for the table name and `lookback_days` for the lookback window.
  Each of its `joins` specifies a `source`, an `on` condition and an optional `how` (default: `inner`).
- An extract has a `key`, a `target` and a Spark SQL `query` that references sources as `{name}` placeholders.

A source's `columns` and an extract's `query` may also be lists of lines. See `examples` for one of each kind.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from importlib import resources
from string import Formatter
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.plans.definitions import DefinitionError, Extract, Job, Replica
from lakemill.sources.schemas import DeclaredSource, Sources


@dataclass(frozen=True)
class Declaration:
    """Additional sources and jobs. Pass `sources` to a reader as `declared`, and `jobs` to a `Synchronizer`."""

    sources: Mapping[str, DeclaredSource] = field(default_factory=dict)
    jobs: tuple[Job, ...] = ()


def parse_declaration(text: str) -> Declaration:
    """Parse a JSON declaration. Raises `DefinitionError` if it is malformed or inconsistent."""
    try:
        config = json.loads(text)
        return (
            _build_declaration(jobs=config)
            if isinstance(config, list)
            else _build_declaration(**config)
        )
    except (json.JSONDecodeError, ParseException, TypeError) as error:
        raise DefinitionError(f"The declaration is not correct: {error}") from error


def example_declaration(name: str) -> Declaration:
    """Load a bundled example declaration by name."""
    return parse_declaration(
        (resources.files(__package__) / "examples" / f"{name}.json").read_text(
            encoding="utf-8"
        )
    )


@dataclass(frozen=True)
class _JoinSpec:
    source: str
    on: str
    how: str = "inner"


def _build_declaration(
    sources: Mapping[str, dict] | None = None, jobs: Sequence[dict] = ()
) -> Declaration:
    return Declaration(
        {
            name: _build_source(**{"table": name, **fields})
            for name, fields in (sources or {}).items()
        },
        tuple(
            _build_extract(**fields) if "query" in fields else _build_replica(**fields)
            for fields in jobs
        ),
    )


def _build_source(
    table: str, columns: str | Sequence[str], shares_table: bool = False
) -> DeclaredSource:
    schema_ddl = columns if isinstance(columns, str) else ", ".join(columns)
    return DeclaredSource(table, StructType.fromDDL(schema_ddl), shares_table)


def _build_replica(
    target: str | None = None,
    joins: Sequence[dict] = (),
    lookback_days: float | None = None,
    **fields: Any,
) -> Replica:
    join = (
        partial(
            _apply_joins, fields.get("source"), [_JoinSpec(**join) for join in joins]
        )
        if joins
        else None
    )
    lookback = None if lookback_days is None else timedelta(days=lookback_days)
    return Replica(**fields, join=join, lookback=lookback, target_name=target)


def _build_extract(key: str, target: str, query: str | Sequence[str]) -> Extract:
    query_text = query if isinstance(query, str) else "\n".join(query)
    source_names = sorted(
        {name for _, name, _, _ in Formatter().parse(query_text) if name}
    )
    if not source_names:
        raise DefinitionError(f"The query of job {key} names no source in braces.")
    return Extract(key, target, partial(_run_query, query_text, source_names))


def _apply_joins(
    name: str, joins: Sequence[_JoinSpec], rows: DataFrame, sources: Sources
) -> DataFrame:
    """Join each source, aliased by name so that conditions and computed columns can use qualified references."""
    rows = rows.alias(name)
    for join in joins:
        rows = rows.join(
            sources[join.source].alias(join.source), F.expr(join.on), join.how
        )
    return rows


def _run_query(text: str, names: Sequence[str], sources: Sources) -> DataFrame:
    tables = {name: sources[name] for name in names}
    return tables[names[0]].sparkSession.sql(text, **tables)
