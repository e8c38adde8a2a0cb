"""The twenty standard replicas.

Job keys, sources and columns use the ERP system's names. Columns are listed in the order that downstream
consumers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.bom.structure import (
    APPROVED_HEADER_FILTER,
    COMPONENT_LINE_FILTER,
    lines_of_current_revision,
)
from lakemill.business import SALES_ITEM_PREFIX
from lakemill.operators.joins import lookup
from lakemill.plans.definitions import Replica
from lakemill.sources.schemas import Sources


def _with_operation_description(routings: DataFrame, sources: Sources) -> DataFrame:
    descriptions = (
        sources["tirou450"].groupBy("refo").agg(F.max("dsca_bg_bg").alias("dsca_bg_bg"))
    )
    return lookup(routings, descriptions, "refo")


def _with_province_name(addresses: DataFrame, sources: Sources) -> DataFrame:
    return addresses.join(sources["tcmcs143"], ["ccty", "cste"], "left")


SALES_ORDERS = Replica(
    key="tdsls400",
    source="tdsls400",
    columns="orno ddat corn_bg_bg oamt ccur ofbp odat hdst itbp stad cdec timestamp".split(),
    row_key=["orno"],
    where="ddat >= TIMESTAMP_NTZ '2020-01-02'",
    version="timestamp",
)

# A line's deliveries are treated as versions of one row, so they are deduplicated to the latest, not summed.
SALES_LINES = Replica(
    key="tdsls401",
    source="tdsls401",
    columns="oamt ofbp orno ddta item pric odat qoor timestamp corn_bg_bg pono ttyp clyn".split(),
    row_key=["orno", "pono"],
    where="ddta >= TIMESTAMP_NTZ '2020-01-02'",
    version="timestamp",
)

PRODUCTION_ORDERS = Replica(
    key="tisfc001",
    source="tisfc001",
    columns="pdno mitm qrdr osta cprj grid qdlv timestamp".split(),
    row_key=["pdno"],
    version="timestamp",
)

OPERATIONS = Replica(
    key="tisfc010",
    source="tisfc010",
    columns="opno refo opst cwoc rutm mtyp pdno qpli qcmp timestamp".split(),
    row_key=["pdno", "opno"],
    where="startswith(pdno, 'SFC') AND prdt >= TIMESTAMP_NTZ '2024-01-01'",
    version="timestamp",
)

ITEM_MASTER = Replica(
    key="tcibd001",
    source="tcibd001",
    columns="cdf_bcod item dsca_bg_bg cdf_adal_bg_bg cuni wght citg cdf_quad".split(),
    row_key=["item"],
)

PARTNER_ITEM_CODES = Replica(
    key="tcibd004",
    source="tcibd004",
    columns="aitc_bg_bg aitd_bg_bg bpid citt item sequencenumber timestamp".split(),
    row_key=["item", "bpid", "citt"],
    version="timestamp",
)

WORK_CENTRES = Replica(
    key="tirou001",
    source="tirou001",
    columns="cwoc dsca_bg_bg kowc".split(),
    row_key=["cwoc"],
)

MACHINES = Replica(
    key="tirou002",
    source="tirou002",
    columns="dsca_bg_bg mcno".split(),
    row_key=["mcno"],
)

# Roles 2 and 4 are customers. Tax accounts are identified by name.
PARTNERS = Replica(
    key="tccom100",
    source="tccom100",
    columns="nama_bg_bg bpid".split(),
    row_key=["bpid"],
    where="bprl IN (2, 4) AND NOT contains(nama_bg_bg, 'TAX')",
)

# Currency is a grouping column but not part of the row key, so a request billed in two currencies keeps only one.
INVOICE_TOTALS = Replica(
    key="cisli305",
    source="cisli305",
    columns="idat brid ccur amti itbp".split(),
    row_key=["brid", "itbp", "idat"],
    where="idat >= TIMESTAMP_NTZ '2018-01-02'",
    aggregates={"amti": "max"},
)

PURCHASE_ORDERS = Replica(
    key="tdpur400",
    source="tdpur400",
    columns="hdst orno ccur".split(),
    row_key=["orno"],
)

PURCHASE_LINES = Replica(
    key="tdpur401",
    source="tdpur401",
    columns="item ddta pric qidl orno otbp pono".split(),
)

BOM_HEADERS = Replica(
    key="tibom300",
    source="tibom300",
    columns="bmdl bmrv mitm".split(),
    row_key=["bmdl", "mitm"],
    where=APPROVED_HEADER_FILTER,
    aggregates={"bmrv": "max"},
)

BOM_LINES = Replica(
    key="tibom310",
    source="tibom310",
    columns="pono sitm qana scpf bmdl bmrv".split(),
    row_key=["bmdl", "pono", "sitm"],
    join=lines_of_current_revision,
    where=COMPONENT_LINE_FILTER,
    aggregates={"qana": "max", "scpf": "max"},
)

ITEM_SALES_DATA = Replica(
    key="tdisa001",
    source="tdisa001",
    columns="item ccur cups pris cvat qimo timestamp".split(),
    row_key=["item"],
    version="timestamp",
)

# Only the routing is versioned, so a description change alone does not trigger a reload.
ROUTINGS = Replica(
    key="tirou401",
    source="tirou401",
    columns="opno refo cwoc mitm rutm mtyp prte prtm rorv timestamp dsca_bg_bg".split(),
    row_key=["mitm", "opno", "rorv"],
    join=_with_operation_description,
    where=f"NOT startswith(ltrim(mitm), '{SALES_ITEM_PREFIX}')",
    version="timestamp",
)

# The description is the province name, not the city name, and is joined before null codes are filled.
ADDRESSES = Replica(
    key="tccom130",
    source="tccom130",
    columns="cadr namc_bg_bg pstc_bg_bg ccit ccty cste telp dsca_bg_bg".split(),
    row_key=["cadr"],
    join=_with_province_name,
    blank_codes=["ccty", "cste", "ccit"],
)

# Rows are not filtered by validity date, because an unset end date is stored as the epoch and would look expired.
PARTNER_DEFAULTS = Replica(
    key="tccom110",
    source="tccom110",
    columns="ofbp cdec osno cadr stdt endt".split(),
    row_key=["ofbp"],
)

# City codes are not unique across provinces and countries, so the key needs all three columns.
CITIES = Replica(
    key="tccom139",
    source="tccom139",
    columns="ccty cste city dsca_bg_bg".split(),
    row_key=["ccty", "cste", "city"],
    blank_codes=["ccty", "cste", "city"],
)

BOOKED_HOURS = Replica(
    key="tbptmm120",
    source="bptmm120",
    columns=(
        "cprj cuni cwoc emno endt hrea hrma logn mcno opno orno perc rgdt seqn sequencenumber stdt tano timestamp "
        "trdt username"
    ).split(),
    row_key=["sequencenumber"],
    version="timestamp",
    plant_times=["endt", "rgdt", "stdt", "trdt"],
)

REPLICAS = (
    SALES_ORDERS,
    SALES_LINES,
    PRODUCTION_ORDERS,
    OPERATIONS,
    ITEM_MASTER,
    PARTNER_ITEM_CODES,
    WORK_CENTRES,
    MACHINES,
    PARTNERS,
    INVOICE_TOTALS,
    PURCHASE_ORDERS,
    PURCHASE_LINES,
    BOM_HEADERS,
    BOM_LINES,
    ITEM_SALES_DATA,
    ROUTINGS,
    ADDRESSES,
    PARTNER_DEFAULTS,
    CITIES,
    BOOKED_HOURS,
)
