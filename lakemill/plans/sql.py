"""DuckDB SQL for the planning extracts and the replica source queries."""

from __future__ import annotations

from typing import NamedTuple

from lakemill.sources.sql import with_lake_sources


class FetchSpec(NamedTuple):
    """A replica's source query, `SELECT columns FROM relation`, and its row key."""

    columns: str
    relation: str
    key: str | None


REPLICA_FETCHES = {
    "tdsls400": FetchSpec(
        "orno, ddat, corn_bg_bg, oamt, ccur, ofbp, odat, hdst, itbp, stad, cdec, timestamp",
        "SELECT * FROM tdsls400 WHERE ddat::DATE >= DATE '2020-01-02'",
        "orno",
    ),
    "tdsls401": FetchSpec(
        "oamt, ofbp, orno, ddta, item, pric, odat, qoor, timestamp, corn_bg_bg, pono, ttyp, clyn",
        "SELECT * FROM tdsls401 WHERE ddta::DATE >= DATE '2020-01-02'",
        "orno, pono",
    ),
    "tisfc001": FetchSpec(
        "pdno, mitm, qrdr, osta, cprj, grid, qdlv, timestamp", "FROM tisfc001", "pdno"
    ),
    "tisfc010": FetchSpec(
        "opno, refo, opst, cwoc, rutm, mtyp, pdno, qpli, qcmp, timestamp",
        "SELECT * FROM tisfc010 WHERE pdno[1:3] = 'SFC' AND year(prdt) >= 2024",
        "pdno, opno",
    ),
    "tcibd001": FetchSpec(
        "cdf_bcod, item, dsca_bg_bg, cdf_adal_bg_bg, cuni, wght, citg, cdf_quad",
        "FROM tcibd001",
        "item",
    ),
    "tcibd004": FetchSpec(
        "aitc_bg_bg, aitd_bg_bg, bpid, citt, item, sequencenumber, timestamp",
        "FROM tcibd004",
        "item, bpid, citt",
    ),
    "tirou001": FetchSpec("cwoc, dsca_bg_bg, kowc", "FROM tirou001", "cwoc"),
    "tirou002": FetchSpec("dsca_bg_bg, mcno", "FROM tirou002", "mcno"),
    "tccom100": FetchSpec(
        "nama_bg_bg, bpid",
        "SELECT * FROM tccom100 WHERE bprl IN (2, 4) AND instr(nama_bg_bg, 'TAX') = 0",
        "bpid",
    ),
    "cisli305": FetchSpec(
        "idat, brid, ccur, amti, itbp",
        "SELECT idat, brid, ccur, itbp, max(amti) AS amti FROM cisli305 WHERE idat >= '2018-01-02' GROUP BY ALL",
        "brid, itbp, idat",
    ),
    "tdpur400": FetchSpec("hdst, orno, ccur", "FROM tdpur400", "orno"),
    "tdpur401": FetchSpec(
        "item, ddta, pric, qidl, orno, otbp, pono", "FROM tdpur401", None
    ),
    "tibom300": FetchSpec(
        "bmdl, bmrv, mitm",
        "SELECT bmdl, mitm, max(bmrv) AS bmrv FROM tibom300 WHERE bmst = 20 AND mitm[1:3] <> 'SLS' GROUP BY ALL",
        "bmdl, mitm",
    ),
    "tibom310": FetchSpec(
        "pono, sitm, qana, scpf, bmdl, bmrv",
        """SELECT bmdl, bmrv, pono, sitm, max(qana) AS qana, max(scpf) AS scpf FROM tibom310 line
           WHERE sitm[1:3] <> 'SLS'
             AND bmrv = (SELECT max(bmrv) FROM tibom300 WHERE bmdl = line.bmdl AND bmst = 20 AND mitm[1:3] <> 'SLS')
           GROUP BY ALL""",
        "bmdl, pono, sitm",
    ),
    "tdisa001": FetchSpec(
        "item, ccur, cups, pris, cvat, qimo, timestamp", "FROM tdisa001", "item"
    ),
    "tirou401": FetchSpec(
        "opno, refo, cwoc, mitm, rutm, mtyp, prte, prtm, rorv, timestamp, dsca_bg_bg",
        """SELECT *, (SELECT max(named.dsca_bg_bg) FROM tirou450 named WHERE named.refo = step.refo) AS dsca_bg_bg
           FROM tirou401 step WHERE NOT regexp_matches(mitm, '^ *SLS')""",
        "mitm, opno, rorv",
    ),
    "tccom130": FetchSpec(
        "cadr, namc_bg_bg, pstc_bg_bg, ccit, ccty, cste, telp, dsca_bg_bg",
        """SELECT * REPLACE (ifnull(ccit, '') AS ccit, ifnull(ccty, '') AS ccty, ifnull(cste, '') AS cste)
           FROM (FROM tccom130 LEFT JOIN tcmcs143 USING (ccty, cste))""",
        "cadr",
    ),
    "tccom110": FetchSpec(
        "ofbp, cdec, osno, cadr, stdt, endt", "FROM tccom110", "ofbp"
    ),
    "tccom139": FetchSpec(
        "ccty, cste, city, dsca_bg_bg",
        "SELECT * REPLACE (ifnull(ccty, '') AS ccty, ifnull(cste, '') AS cste, ifnull(city, '') AS city) FROM tccom139",
        "ccty, cste, city",
    ),
    "tbptmm120": FetchSpec(
        "cprj, cuni, cwoc, emno, endt, hrea, hrma, logn, mcno, opno, orno, perc, rgdt, seqn, sequencenumber, stdt, "
        "tano, timestamp, trdt, username",
        """SELECT * REPLACE (endt + to_hours(3) AS endt, rgdt + to_hours(3) AS rgdt,
                             stdt + to_hours(3) AS stdt, trdt + to_hours(3) AS trdt) FROM bptmm120""",
        "sequencenumber",
    ),
}

PRODUCTION_OPERATIONS_SQL = with_lake_sources("""
SELECT DISTINCT
    o.pdno AS OrderNo, o.cprj AS Project, project.dsca_bg_bg AS ProjectDescription, ltrim(o.mitm, ' ') AS PartNo,
    product.dsca_bg_bg AS Product, if(epoch_us(o.cdld) = 0, o.rdld, o.cdld) AS DueDate,
    ifnull(step.opno, 10) AS OpNo, ifnull(step.tano, '10') AS TaskNo,
    ifnull(task.dsca_bg_bg, 'Поръчка без операции') AS Operation, ifnull(step.cwoc, '999') AS ResourceGroup,
    ifnull(step.qpli, o.qrdr) AS OrderedQuantity,
    if(step.qpli IS NULL, o.qrdr - o.qdlv, step.qpli - step.qcmp)::DECIMAL(38, 6) AS RemainingQuantity,
    step.rutm AS RemainingTime, ifnull(step.mvtm::DOUBLE / 24, 0) AS MoveTime,
    ifnull(centre.dsca_bg_bg, 'Поръчки без операции') AS ResourceGroupName, 'Време за Партида' AS TimeType,
    o.mitm[10:49] AS Drawing, ifnull(step.mopr, 0) AS NumOfOp, product.wght AS Weight, line.dsca_bg_bg AS CoverType,
    material.item AS MaterialType, material.seab_bg_bg AS Thickness, o.cdld AS ConfirmedDeliveryDate,
    if(epoch_us(o.cdld) = 0, 0, 1) AS ConfirmedDeliveryDateFromLN, o.rgrp AS RoutingGroup, 0 AS PlannedOrder,
    material.dscb_bg_bg AS Dscb, project.seab AS Seab, step.opst AS Status
FROM tisfc001 o
JOIN tcibd001 product ON product.item = o.mitm
LEFT JOIN tcmcs061 line ON line.cpln = product.cpln
LEFT JOIN tcmcs052 project ON project.cprj = o.cprj
LEFT JOIN (FROM tisfc010 WHERE opst <= 5) step ON step.pdno = o.pdno
LEFT JOIN tirou003 task ON task.tano = step.tano
LEFT JOIN tirou001 centre ON centre.cwoc = step.cwoc
LEFT JOIN (FROM ticst001 WHERE pono = 10) used ON used.pdno = o.pdno
LEFT JOIN (FROM tcibd001 WHERE citg = '301') material ON material.item = used.sitm
WHERE o.osta <= 70 AND o.rdld > TIMESTAMP '2023-01-01'
""")

MATERIAL_REQUIREMENTS_SQL = with_lake_sources("""
SELECT OrderNo, ltrim(mitm, ' ') AS MainItem, ltrim(sitm, ' ') AS RequiredItem, dsca_bg_bg AS RequiredMaterial,
       step AS OpNo, quantity::DECIMAL(38, 6) AS RequiredQuantity, code AS AdalCode, cdf_quad AS ItemSquare
FROM (
    SELECT pdno AS OrderNo, mitm, sitm, dsca_bg_bg, if(opno = 0, 10, opno) AS step, ques - qucs AS quantity,
           cdf_adal_bg_bg AS code, cdf_quad
    FROM ticst001 JOIN tisfc001 USING (pdno) JOIN tcibd001 ON item = mitm
    WHERE osta <= 70 AND quantity > 0.01 AND ltrim(mitm, ' ') <> ltrim(sitm, ' ')
    UNION ALL
    SELECT orno, mitm, sitm, dsca_bg_bg, opno, qana, cdf_adal, cdf_quad
    FROM cprrp010 JOIN tcibd001 ON ltrim(item, ' ') = ltrim(sitm, ' ')
    WHERE kotr = 2
)
""")

SALES_BACKLOG_SQL = with_lake_sources("""
WITH folded AS (
    SELECT orno, pono, item, pric, min(ddta) AS due, min(qoor) AS ordered, sum(qidl) AS delivered
    FROM tdsls401 GROUP BY ALL
)
SELECT orno AS OrderNo, pono AS PoNo, nama_bg_bg AS Customer, ddat AS SalesDueDate, due AS DueDate,
       ltrim(item, ' ') AS PartNo, (ordered - delivered)::DECIMAL(38, 6) AS Quantity,
       (SELECT sum(qhnd) FROM whinr140 lot
        WHERE lot.item = folded.item AND cwar = '1' AND lot.item[1] NOT IN ('', ' ')) AS Stock,
       dsca_bg_bg AS Product, hdst AS Status, ccur AS Currency, pric AS Amount
FROM folded JOIN tdsls400 USING (orno) JOIN tccom100 ON bpid = ofbp JOIN tcibd001 USING (item)
WHERE hdst < 30 AND ordered > delivered AND NOT regexp_matches(item, '^ *[36]')
""")

NEEDED_STOCK_SQL = with_lake_sources("""
SELECT ltrim(item, ' ') AS PartNo, dsca_bg_bg AS Product, sum(qhnd) AS Quantity, cwar AS Warehouse
FROM whinr140 lot JOIN tcibd001 USING (item)
WHERE qhnd > 0
  AND EXISTS (FROM ticst001 JOIN tisfc010 USING (pdno) WHERE sitm = lot.item AND ques - qucs > 0.01 AND opst <= 50)
GROUP BY item, dsca_bg_bg, cwar
""")

OPEN_PURCHASES_SQL = with_lake_sources("""
SELECT orno[1:10] || '_' || pono AS OrderNo, ltrim(line.item, ' ') AS PartNo, dsca_bg_bg AS Product,
       round((qoor - qidl) * if(cuqp = cuni, 1, conv), 6)::DECIMAL(38, 6) AS Quantity,
       if(ddtb < '2025-07-01', TIMESTAMP '2025-07-01', ddtb) AS DeliveryDate,
       oamt AS Amount, ccur AS Currency, hdst AS Status
FROM tdpur401 line JOIN tdpur400 USING (orno) JOIN tcibd001 USING (item)
LEFT JOIN tcibd003 factor ON factor.item = line.item AND factor.unit = cuqp
WHERE qoor > qidl AND hdst < 25
  AND EXISTS (FROM ticst001 JOIN tisfc010 USING (pdno) WHERE sitm = line.item AND ques - qucs > 0.01 AND opst <= 5)
""")

SALES_INVOICES_SQL = with_lake_sources("""
SELECT * FROM (
    SELECT ttyp, ninv, nama_bg_bg, docd, ccur, amnt, vata, dued, balc, orno, vaty
    FROM tfacr200 LEFT JOIN tccom100 ON bpid = itbp WHERE vaty >= 2020
) invoices(inv_type, inv_number, business_partner, inv_date, currency, amount, tax, maturity_date, inv_balance,
           order_num, fiscal_year)
""")

PURCHASE_INVOICES_SQL = with_lake_sources("""
SELECT * FROM (
    SELECT idoc, iamt, icur, ityp, item, dsca_bg_bg, orno, iqan, data, apry, bpid, nama_bg_bg
    FROM tfacp256 LEFT JOIN tcibd001 USING (item) LEFT JOIN tdpur400 USING (orno) LEFT JOIN tccom100 ON bpid = otbp
    WHERE ityp = 'F02' AND apry >= 2021
) invoices(idoc, amount, currency, inv_type, item, item_desc, order_num, quantity, approval_date, fiscal_year,
           bp_id, bp_name)
""")

OPEN_OPERATIONS_WITH_SALES_SQL = with_lake_sources("""
WITH combinations AS (
    SELECT DISTINCT pdno, cprj, mitm, cdld, rdld, qoor, opno, opst, refo, product.dsca_bg_bg, aitc_bg_bg
    FROM tisfc001 JOIN tisfc010 USING (pdno)
    LEFT JOIN tcibd001 product ON trim(product.item, ' ') = trim(mitm, ' ')
    LEFT JOIN tcibd001 drawing ON trim(drawing.item, ' ') = trim(mitm[10:49], ' ')
    LEFT JOIN tcibd004 code ON code.item = drawing.item
    WHERE opst < 7
)
SELECT pdno AS OrderNo, ifnull(opno, 10) AS OpNo, refo, opst AS Status, cprj AS Project,
       if(epoch_us(cdld) = 0, rdld, cdld) AS DueDate, mitm[10:49] AS Drawing, ltrim(mitm, ' ') AS PartNo,
       qoor AS OrderedQuantity, dsca_bg_bg AS Product,
       (SELECT max(sale.corn_bg_bg) FROM tdsls401 sale WHERE trim(sale.item, ' ') = trim(mitm, ' ')) AS corn_bg_bg,
       aitc_bg_bg
FROM combinations
""")

EXTRACT_SQL = {
    "planning_production": PRODUCTION_OPERATIONS_SQL,
    "planning_bom": MATERIAL_REQUIREMENTS_SQL,
    "planning_sales": SALES_BACKLOG_SQL,
    "planning_stock": NEEDED_STOCK_SQL,
    "planning_purchase": OPEN_PURCHASES_SQL,
    "planning_invoices": SALES_INVOICES_SQL,
    "planning_purchase_invoices": PURCHASE_INVOICES_SQL,
    "planning_open_sales": OPEN_OPERATIONS_WITH_SALES_SQL,
}
