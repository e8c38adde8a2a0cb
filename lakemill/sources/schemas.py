"""The 31 ERP sources: their columns, and the lake table that holds each."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class Sources(Protocol):
    """Anything that hands out ERP sources by name: a lake, a database, or a dictionary of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Source:
    """The layout of one source. Its column names are listed by type, separated by spaces.

    A versioned source also has `timestamp`, when a version was written, and `landed_at`, when it
    reached the lake.
    """

    table: str
    text: str
    integers: str = ""
    longs: str = ""
    amounts: str = ""
    times: str = ""
    versioned: bool = False

    @property
    def schema(self) -> StructType:
        """The source's columns, all nullable."""
        groups = (
            (self.text, StringType()),
            (self.integers, IntegerType()),
            (self.longs, LongType()),
            (self.amounts, DecimalType(19, 6)),
            (
                f"{self.times} timestamp landed_at" if self.versioned else self.times,
                TimestampNTZType(),
            ),
        )
        return StructType(
            [
                StructField(name, kind)
                for names, kind in groups
                for name in names.split()
            ]
        )

    @property
    def shares_table(self) -> bool:
        """Whether the lake table holds other sources too, told apart by its `src` column."""
        return sum(source.table == self.table for source in SOURCES.values()) > 1


@dataclass(frozen=True)
class DeclaredSource:
    """A source beyond the standard ones. With `shares_table`, its rows are those whose `src` is its name."""

    table: str
    schema: StructType
    shares_table: bool = False

    versioned = False


SOURCES = {
    # Sales orders and their lines, with one row per delivery or amendment.
    "tdsls400": Source(
        "order_headers",
        text="orno ofbp itbp stad cdec ccur corn_bg_bg",
        integers="hdst",
        amounts="oamt",
        times="ddat odat",
        versioned=True,
    ),
    "tdsls401": Source(
        "order_lines",
        text="orno item ofbp corn_bg_bg ttyp",
        integers="pono clyn",
        amounts="pric qoor qidl oamt",
        times="ddta odat",
        versioned=True,
    ),
    # Purchase orders and their lines.
    "tdpur400": Source("order_headers", text="orno otbp ccur", integers="hdst"),
    "tdpur401": Source(
        "order_lines",
        text="orno item otbp cuqp",
        integers="pono",
        amounts="pric qoor qidl oamt",
        times="ddta ddtb",
    ),
    # Sales invoices, invoice totals and purchase invoice lines.
    "tfacr200": Source(
        "invoice_records",
        text="ttyp itbp orno ccur",
        integers="vaty",
        longs="ninv",
        amounts="amnt vata balc",
        times="docd dued",
    ),
    "cisli305": Source(
        "invoice_records", text="brid itbp ccur", amounts="amti", times="idat"
    ),
    "tfacp256": Source(
        "invoice_records",
        text="ityp icur item orno",
        integers="apry",
        longs="idoc",
        amounts="iamt iqan",
        times="data",
    ),
    # Production orders, their operations and materials, and the materials of planned orders.
    "tisfc001": Source(
        "production_orders",
        text="pdno mitm cprj grid rgrp",
        integers="osta",
        amounts="qrdr qdlv qoor",
        times="cdld rdld",
        versioned=True,
    ),
    "tisfc010": Source(
        "operation_steps",
        text="pdno refo tano cwoc mtyp",
        integers="opno opst",
        amounts="rutm mvtm mopr qpli qcmp",
        times="prdt",
        versioned=True,
    ),
    "ticst001": Source(
        "material_lines", text="pdno sitm", integers="pono opno", amounts="ques qucs"
    ),
    "cprrp010": Source(
        "material_lines", text="orno mitm sitm", integers="opno kotr", amounts="qana"
    ),
    # Hours booked on the shop floor.
    "bptmm120": Source(
        "booked_hours",
        text="orno cprj cuni cwoc emno logn mcno tano username",
        integers="opno seqn",
        longs="sequencenumber",
        amounts="hrea hrma perc",
        times="stdt endt rgdt trdt",
        versioned=True,
    ),
    # Bill-of-material headers and lines, and standard routings.
    "tibom300": Source("material_lines", text="bmdl bmrv mitm", integers="bmst"),
    "tibom310": Source(
        "material_lines", text="bmdl bmrv sitm", integers="pono", amounts="qana scpf"
    ),
    "tirou401": Source(
        "operation_steps",
        text="mitm rorv refo cwoc mtyp",
        integers="opno",
        amounts="rutm prte prtm",
        versioned=True,
    ),
    # Items, unit conversions, partners' item codes, item sales data and stock lots.
    "tcibd001": Source(
        "item_master",
        text="item dsca_bg_bg dscb_bg_bg seab_bg_bg cdf_bcod cdf_adal cdf_adal_bg_bg cuni citg cpln",
        amounts="wght cdf_quad",
    ),
    "tcibd003": Source("item_details", text="item unit", amounts="conv"),
    "tcibd004": Source(
        "item_details",
        text="item bpid citt aitc_bg_bg aitd_bg_bg",
        longs="sequencenumber",
        versioned=True,
    ),
    "tdisa001": Source(
        "item_details", text="item ccur cups cvat", amounts="pris qimo", versioned=True
    ),
    "whinr140": Source("item_details", text="item cwar", amounts="qhnd"),
    # Partners, customer defaults and addresses.
    "tccom100": Source("partner_records", text="bpid nama_bg_bg", integers="bprl"),
    "tccom110": Source(
        "partner_records", text="ofbp cdec osno cadr", times="stdt endt"
    ),
    "tccom130": Source(
        "partner_records", text="cadr namc_bg_bg pstc_bg_bg ccit ccty cste telp"
    ),
    # Work centres, machines, tasks, standard operations, projects, product lines, provinces and cities.
    "tirou001": Source("code_lists", text="cwoc dsca_bg_bg", integers="kowc"),
    "tirou002": Source("code_lists", text="mcno dsca_bg_bg"),
    "tirou003": Source("code_lists", text="tano dsca_bg_bg"),
    "tirou450": Source("code_lists", text="refo dsca_bg_bg"),
    "tcmcs052": Source("code_lists", text="cprj dsca_bg_bg seab"),
    "tcmcs061": Source("code_lists", text="cpln dsca_bg_bg"),
    "tcmcs143": Source("code_lists", text="ccty cste dsca_bg_bg"),
    "tccom139": Source("code_lists", text="ccty cste city dsca_bg_bg"),
}

VERSIONED_SOURCES = tuple(name for name, source in SOURCES.items() if source.versioned)

# Past runs of the sync jobs, each with the text rows it fetched.
FETCH_BATCHES_TABLE = "fetch_batches"
FETCH_BATCHES_SCHEMA = (
    "run_id bigint, job string, fetched_at timestamp_ntz, outcome string, "
    "col_names array<string>, cells array<array<string>>"
)

# The machines available to planning, with the hours of the week in which they work, from 0 (Monday 00:00) to 167.
MACHINE_SHIFTS_TABLE = "machine_shifts"
MACHINE_SHIFTS_SCHEMA = (
    "machine_id bigint, mcno string, cwoc string, week_hours array<int>"
)

# A second, later full extract of some unversioned sources, told apart by `src`.
LATER_EXTRACTS_TABLE = "later_extracts"
LATER_EXTRACTED_SOURCES = ("tcibd001", "tdpur400", "tccom100")
