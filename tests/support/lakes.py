"""Builders for small test data lakes. All data is synthetic, including the deliberately corrupted text."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakemill.plans.replicas import BOOKED_HOURS, ITEM_MASTER, PURCHASE_ORDERS
from lakemill.sources.schemas import (
    FETCH_BATCHES_TABLE,
    LATER_EXTRACTED_SOURCES,
    LATER_EXTRACTS_TABLE,
    MACHINE_SHIFTS_TABLE,
    SOURCES,
)

Records = Sequence[Mapping[str, Any]]

parse_timestamp = datetime.fromisoformat

_FETCH_BATCHES_ARROW_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "job": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "outcome": pa.string(),
        "col_names": pa.list_(pa.string()),
        "cells": pa.list_(pa.list_(pa.string())),
    }
)
_MACHINE_SHIFTS_ARROW_SCHEMA = pa.schema(
    {"machine_id": pa.int64(), "cwoc": pa.string(), "week_hours": pa.list_(pa.int32())}
)


def make_records(columns: str, *rows: tuple, **constants: Any) -> list[dict[str, Any]]:
    """Build records from space-separated column names and row tuples, adding `constants` to each."""
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def write_lake(lake_dir: Path | str, sources: Mapping[str, Records]) -> str:
    """Append one Parquet file to each table with new records, and create any other missing tables empty.

    Decimals may be given as numbers or strings, and timestamps as ISO 8601 strings.
    """
    rows_by_table = defaultdict(list)
    for name, source_rows in sources.items():
        rows_by_table[SOURCES[name].table if name in SOURCES else name] += (
            {"src": name, **row} for row in source_rows
        )
    for table, schema in _build_table_schemas().items():
        path = Path(lake_dir, f"{table}.parquet")
        if rows_by_table[table] or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            columns = {
                field.name: [
                    _coerce_value(row.get(field.name), field.type)
                    for row in rows_by_table[table]
                ]
                for field in schema
            }
            pq.write_table(
                pa.table(columns, schema), path / f"{uuid.uuid4().hex}.parquet"
            )
    return str(lake_dir)


def drop_column(lake_dir: str, table: str, column: str) -> None:
    """Drop a column from a lake table by rewriting its Parquet files."""
    for path in Path(lake_dir, f"{table}.parquet").iterdir():
        pq.write_table(pq.read_table(path).drop_columns(column), path)


def _build_table_schemas() -> dict[str, pa.Schema]:
    schemas_by_table = defaultdict(lambda: [pa.schema({"src": pa.string()})])
    for name, source in SOURCES.items():
        for table in (
            source.table,
            *[LATER_EXTRACTS_TABLE] * (name in LATER_EXTRACTED_SOURCES),
        ):
            schemas_by_table[table].append(to_arrow_schema(source.schema))
    merged_schemas = {
        table: pa.unify_schemas(schemas) for table, schemas in schemas_by_table.items()
    }
    return {
        FETCH_BATCHES_TABLE: _FETCH_BATCHES_ARROW_SCHEMA,
        MACHINE_SHIFTS_TABLE: _MACHINE_SHIFTS_ARROW_SCHEMA,
        **merged_schemas,
    }


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        parse_timestamp(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type)
        else value
    )


_ITEMS = [
    *(" " * 9 + drawing for drawing in ("A1", "a1", "A1 ", "B2", "3C", "6D", "SLS")),
    *("PRJ000001A1", "PRJ000001B2", "PRJ000001" + "Я" * 45, "SLS000000A1", " A1", ""),
]
_VALUES_BY_COLUMNS = {
    "item mitm sitm": _ITEMS,
    "pdno orno": [
        *(f"SFC{number}" for number in range(20)),
        "sfc1",
        "SFC1 ",
        "ORDER-NUMBER-TOO-LONG",
        "",
    ],
    "bpid ofbp itbp otbp": ["P1", "P2", "P3", "P4", "P5", "p1", "P1 ", ""],
    "cuni cuqp unit": ["pcs", "kg", "m", ""],
    "bmdl": [f"M{number}" for number in range(12)],
    "bmrv": ["9", "10"],
    "citg": ["301", "3010"],
    "emno": ["E1", "E1", "E1", "e1", ""],
    "cwar": ["1", "1", "01", "10"],
    "ityp": ["F02", "F02", "f02"],
    "nama_bg_bg": ["Фирма", "SYNTAX Ltd", "Tax office", "ТАХ", ""],
    "dsca_bg_bg corn_bg_bg": [
        "Вал",
        'a "quoted",\r\ntwo-line \\ name ',
        "\U0001f529",
        "Ａ",
        "é",
        "",
    ],
    "hdst": [10, 10, 10, 24, 24, 25, 29, 30],
    "osta": [10, 40, 70, 70, 71],
    "opst": [1, 5, 6, 7, 50, 51],
    "pono": [10, 20],
    "opno": [0, 10, 20],
    "bmst": [10, 20, 30],
    "vaty": [2019, 2020, 2024],
    "apry": [2020, 2021, 2024],
    "sequencenumber": list(range(30)),
}
_VALUES_BY_COLUMN = {
    name: values
    for names, values in _VALUES_BY_COLUMNS.items()
    for name in names.split()
}
_VALUES_BY_TYPE = {
    "string": ["a", "A", "a ", "b", "c", "d", "0", ""],
    "int": [1, 2, 3, 4],
    "bigint": [0, -1, 7, 2**63 - 1],
    "decimal(19,6)": [
        "0",
        "1",
        "1.01",
        "1.02",
        "-3",
        "0.000001",
        "0.5",
        "25",
        "40",
        "1234567890123.456789",
    ],
    "timestamp_ntz": [
        *(
            "1969-12-31 23:59:59.999999",
            "1970-01-01",
            "2018-01-01 23:59",
            "2020-01-01 23:59",
            "2020-01-02",
        ),
        *(
            "2023-01-01",
            "2023-12-31 23:00",
            "2024-01-01",
            "2024-03-10 02:30",
            "2024-06-30 05:00",
            "2024-07-01",
        ),
        *(
            "2024-12-31 21:00:00.123456",
            "2025-01-01",
            "2025-04-02",
            "2025-06-01 04:59",
            "2025-07-01",
            "2025-08-04",
        ),
    ],
}
_CELLS = [
    *(
        "7",
        "-7",
        "+7",
        " 7",
        "7\n",
        "٧",
        "9223372036854775808",
        "1.5",
        "1.1234567",
        "1e3",
        "n/a",
        "",
        None,
    ),
    *(
        "2024-03-09 23:30:00",
        "2024-01-15T22:30:00.123Z",
        "2024-01-15T22:30:00-00:30",
        "1970-01-01 00:00:00+02:00",
    ),
    *(
        "2024-02-30 10:00:00",
        "2024-01-15 24:00:00",
        "2024-01-15",
        "2024-01-15 22:30:00.12",
    ),
]


def generate_dirty_sources(seed: int, rows_per_source: int = 50) -> dict[str, Records]:
    """Generate random records for every source, using low-cardinality values to force duplicate keys and version ties."""
    rng = random.Random(seed)

    def sample_value(column: str, data_type: str) -> Any:
        if rng.random() < 0.06:
            return None
        if data_type == "string" and rng.random() < 0.04:
            return f"unknown {rng.randrange(1000)}"
        return rng.choice(_VALUES_BY_COLUMN.get(column, _VALUES_BY_TYPE[data_type]))

    sources = {
        FETCH_BATCHES_TABLE: [
            _generate_dirty_fetch(rng, run_id) for run_id in range(rows_per_source)
        ]
    }
    timestamps = _VALUES_BY_TYPE["timestamp_ntz"]
    for name, source in SOURCES.items():
        column_types = {
            field.name: field.dataType.simpleString() for field in source.schema
        }
        rows = [
            {
                column: sample_value(column, data_type)
                for column, data_type in column_types.items()
            }
            for _ in range(rows_per_source)
        ]
        if source.versioned:
            for row in rows:
                row["landed_at"] = max(row["timestamp"] or "", rng.choice(timestamps))
        sources[name] = rows + rng.choices(rows, k=rows_per_source // 5)
    later_extract_rows = [
        {**row, "src": name}
        for name in LATER_EXTRACTED_SOURCES
        for row in sources[name]
    ]
    sources[LATER_EXTRACTS_TABLE] = rng.sample(
        later_extract_rows, len(later_extract_rows) // 5
    )
    calendars = [
        range(168),
        [8, 9, 10, 13, 14, 32, 33],
        [167, 0, 0, 1, None, 168, -1],
        [200],
        [],
        None,
    ]
    sources[MACHINE_SHIFTS_TABLE] = [
        {
            "machine_id": machine_id,
            "cwoc": sample_value("cwoc", "string"),
            "week_hours": hours and list(hours),
        }
        for machine_id, hours in enumerate(calendars * 5)
    ]
    return sources


def _generate_dirty_fetch(rng: random.Random, run_id: int) -> dict[str, Any]:
    job = rng.choice(
        [BOOKED_HOURS, BOOKED_HOURS, ITEM_MASTER, ITEM_MASTER, PURCHASE_ORDERS]
    )
    col_names = [
        rng.choice([name, name, name.upper(), f" {name} "])
        for name in job.columns
        if rng.random() < 0.9
    ]
    col_names += rng.choices([*job.columns, "extra", None], k=rng.randrange(3))
    rng.shuffle(col_names)
    row_lengths = rng.choices(
        [len(col_names)] * 6 + [len(col_names) - 2, len(col_names) + 1, None],
        k=rng.randrange(8),
    )
    cells = [
        None if length is None else rng.choices(_CELLS, k=length)
        for length in row_lengths
    ]
    has_payload = rng.random() < 0.9
    return {
        "run_id": run_id,
        "job": job.key if rng.random() < 0.9 else job.key.upper(),
        "fetched_at": rng.choice(_VALUES_BY_TYPE["timestamp_ntz"]),
        "outcome": rng.choice(["SUCCESS"] * 6 + ["FAILED", "success"]),
        "col_names": col_names if has_payload else None,
        "cells": cells if has_payload else None,
    }
