"""DuckDB SQL equivalents of the reports."""

from __future__ import annotations

from lakemill.sources.sql import build_latest_per_key_clause, with_lake_sources

_SUPPLY_AND_DEMAND_CTES = """
issues AS (
    SELECT pdno, sitm AS item, ques - qucs AS quantity,
           (SELECT min(rdld) FROM tisfc001 o WHERE o.pdno = line.pdno) AS moment
    FROM ticst001 line
    WHERE ques - qucs > 0.01 AND (SELECT max(osta) FROM tisfc001 o WHERE o.pdno = line.pdno) <= 70
), converted AS (
    SELECT orno, item, ddtb AS moment,
           if(EXISTS (FROM tcibd001 master WHERE master.item = line.item AND cuni = cuqp), qoor - qidl,
              round((qoor - qidl) * (SELECT max(conv) FROM tcibd003 c WHERE c.item = line.item AND unit = cuqp), 6)
           ) AS quantity
    FROM tdpur401 line
    WHERE qoor > qidl AND (SELECT max(hdst) FROM tdpur400 o WHERE o.orno = line.orno) < 25
), receipts AS (FROM converted WHERE quantity IS NOT NULL)
"""

MATERIAL_SHORTAGES_SQL = with_lake_sources(f"""
WITH {_SUPPLY_AND_DEMAND_CTES}, needed AS (
    SELECT ltrim(item, ' ') AS part_no, sum(quantity) AS demand
    FROM (SELECT item, quantity FROM issues UNION ALL SELECT sitm, qana FROM cprrp010 WHERE kotr = 2 AND qana > 0)
    WHERE item IS NOT NULL GROUP BY ALL
), covered AS (
    SELECT *,
           (SELECT ifnull(sum(qhnd), 0) FROM whinr140 WHERE ltrim(item, ' ') = part_no AND qhnd > 0) AS stock,
           (SELECT ifnull(sum(quantity), 0) FROM receipts WHERE ltrim(item, ' ') = part_no) AS on_order
    FROM needed
)
SELECT *, greatest(demand - stock - on_order, 0) AS shortage FROM covered
""")

PROJECTED_STOCK_SQL = with_lake_sources(f"""
WITH {_SUPPLY_AND_DEMAND_CTES}, days AS (
    SELECT item, if(moment >= '2025-07-01', moment::DATE, DATE '2025-07-01') AS day,
           sum(outgoing) AS issues, sum(incoming) AS receipts
    FROM (SELECT item, moment, quantity AS outgoing, 0 AS incoming FROM issues
          UNION ALL SELECT item, moment, 0, quantity FROM receipts)
    WHERE item IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT ifnull(sum(qhnd), 0) FROM whinr140 lot WHERE lot.item = days.item AND qhnd > 0)
          + sum(receipts - issues) OVER (PARTITION BY item ORDER BY day) AS balance
FROM days
""")

PEGGED_SUPPLY_SQL = with_lake_sources(f"""
WITH {_SUPPLY_AND_DEMAND_CTES}, needs AS (
    SELECT *, sum(size) OVER (PARTITION BY item ORDER BY needed_on, pdno) AS top
    FROM (SELECT item, pdno, greatest(moment::DATE, DATE '2025-07-01') AS needed_on, sum(quantity) AS size
          FROM issues GROUP BY ALL)
), lots AS (
    SELECT *, sum(size) OVER (PARTITION BY item ORDER BY covered_by DESC, expected_on, orno) AS top
    FROM (SELECT item, 'purchase' AS covered_by, orno, greatest(moment::DATE, DATE '2025-07-01') AS expected_on,
                 sum(quantity) AS size
          FROM receipts WHERE quantity > 0 GROUP BY ALL
          UNION ALL SELECT item, 'stock', NULL, NULL, sum(qhnd) FROM whinr140 WHERE qhnd > 0 GROUP BY item
          UNION ALL SELECT item, 'nothing', NULL, NULL, sum(quantity) FROM issues GROUP BY item)
)
SELECT item, pdno, needed_on, covered_by, orno, expected_on,
       least(needs.top, lots.top) - greatest(needs.top - needs.size, lots.top - lots.size) AS quantity,
       if(covered_by = 'nothing', NULL, greatest(expected_on - needed_on, 0))::INT AS days_late
FROM needs JOIN lots USING (item) WHERE quantity > 0
""")

STOCK_ALLOCATION_SQL = with_lake_sources("""
WITH lines AS (
    SELECT orno, pono, item, min(ddta) AS due, min(qoor) - ifnull(sum(qidl), 0) AS open_qty
    FROM tdsls401 line
    WHERE pono IS NOT NULL AND item IS NOT NULL AND (SELECT max(hdst) FROM tdsls400 o WHERE o.orno = line.orno) < 30
    GROUP BY ALL HAVING open_qty > 0
), queued AS (
    SELECT *, sum(open_qty) OVER (PARTITION BY item ORDER BY due NULLS LAST, orno, pono) AS wanted,
           (SELECT greatest(sum(qhnd), 0) FROM whinr140 lot WHERE lot.item = lines.item AND cwar = '1') AS stock
    FROM lines
)
SELECT orno, pono, item, due, open_qty, least(wanted, stock) - least(wanted - open_qty, stock) AS allocated,
       open_qty - allocated AS short_qty
FROM queued
""")

SALES_ORDER_PERIODS_SQL = with_lake_sources(f"""
WITH versions AS (
    SELECT * FROM tdsls400 WHERE orno IS NOT NULL AND timestamp IS NOT NULL
    {build_latest_per_key_clause("orno, timestamp", "hdst, oamt, ddat")}
), openings AS (
    SELECT * FROM versions WINDOW past AS (PARTITION BY orno ORDER BY timestamp)
    QUALIFY row_number() OVER past = 1 OR hdst IS DISTINCT FROM lag(hdst) OVER past
         OR oamt IS DISTINCT FROM lag(oamt) OVER past OR ddat IS DISTINCT FROM lag(ddat) OVER past
)
SELECT orno, timestamp AS valid_from, lead(timestamp) OVER (PARTITION BY orno ORDER BY timestamp) AS valid_to,
       hdst, oamt, ddat, valid_to IS NULL AS is_current
FROM openings
""")

PRICE_AT_ORDER_TIME_SQL = with_lake_sources(f"""
WITH lines AS (
    SELECT orno, pono, item, odat, pric FROM tdsls401 WHERE orno IS NOT NULL AND pono IS NOT NULL
    {build_latest_per_key_clause("orno, pono", "timestamp, item, odat, pric")}
)
SELECT lines.*, pris AS list_price, ccur AS list_currency, timestamp AS list_since
FROM lines LEFT JOIN tdisa001 price ON price.item = lines.item AND timestamp <= odat
{build_latest_per_key_clause("orno, pono", "timestamp, pris, ccur")}
""")

DELIVERY_TERMS_SQL = with_lake_sources(f"""
SELECT orno, ofbp, ifnull(nullif(own.cdec, ''), nullif(usual.cdec, '')) AS terms,
       CASE WHEN own.cdec <> '' THEN 'order' WHEN usual.cdec <> '' THEN 'partner' ELSE 'none' END AS terms_from,
       ifnull(nullif(stad, ''), nullif(cadr, '')) AS address, osno AS supplier_no
FROM (SELECT * FROM tdsls400 WHERE orno IS NOT NULL {build_latest_per_key_clause("orno", "timestamp, ofbp, cdec, stad")}) own
LEFT JOIN (SELECT * FROM tccom110 {build_latest_per_key_clause("ofbp", "stdt, cdec, cadr, osno")}) usual USING (ofbp)
""")

ADDRESS_CITIES_SQL = with_lake_sources("""
SELECT cadr, ifnull(address.ccty, '') AS ccty, ifnull(address.cste, '') AS cste, ifnull(ccit, '') AS ccit,
       count(found) > 0 AS matched, max(dsca_bg_bg) AS city_name
FROM tccom130 address
LEFT JOIN (SELECT *, true AS found FROM tccom139) place
  ON ifnull(place.ccty, '') = ifnull(address.ccty, '') AND ifnull(place.cste, '') = ifnull(address.cste, '')
 AND ifnull(city, '') = ifnull(ccit, '')
WHERE cadr IS NOT NULL GROUP BY 1, 2, 3, 4
""")

WEEKLY_LOAD_SQL = with_lake_sources(f"""
WITH operations AS (
    SELECT * FROM tisfc010 WHERE pdno IS NOT NULL AND opno IS NOT NULL
    {build_latest_per_key_clause("pdno, opno", "timestamp, opst, cwoc, prdt, rutm")}
), weeks AS (
    SELECT ifnull(cwoc, '999') AS cwoc, date_trunc('week', prdt)::DATE AS week_start, count(*) AS operations,
           sum(ifnull(rutm, 0)) AS hours
    FROM operations WHERE opst <= 5 GROUP BY 1, 2
)
SELECT cwoc, week_start, (SELECT max(dsca_bg_bg) FROM tirou001 centre WHERE centre.cwoc = weeks.cwoc) AS centre_name,
       operations, hours, sum(hours) OVER (PARTITION BY cwoc ORDER BY week_start NULLS LAST) AS cumulative_hours
FROM weeks
""")

PLANNED_VERSUS_BOOKED_SQL = with_lake_sources(f"""
WITH operations AS (
    SELECT * FROM tisfc010 WHERE pdno IS NOT NULL AND opno IS NOT NULL {build_latest_per_key_clause("pdno, opno", "timestamp, rutm")}
), booked AS (
    SELECT * FROM bptmm120 WHERE sequencenumber IS NOT NULL {build_latest_per_key_clause("sequencenumber", "timestamp, orno, opno, hrea")}
)
SELECT pdno, operations.opno, rutm AS planned_hours, count(sequencenumber) AS bookings,
       ifnull(sum(hrea), 0) AS reported_hours, ifnull(sum(hrea), 0) - rutm AS overrun_hours
FROM operations LEFT JOIN booked ON orno = pdno AND booked.opno = operations.opno
GROUP BY 1, 2, 3
""")

OVERLAPPING_BOOKINGS_SQL = with_lake_sources(f"""
WITH newest AS (
    SELECT * FROM bptmm120 WHERE sequencenumber IS NOT NULL {build_latest_per_key_clause("sequencenumber", "timestamp, emno, stdt, endt")}
), clocked AS (FROM newest WHERE emno <> '' AND stdt > '1970-01-01' AND endt > stdt)
SELECT a.sequencenumber AS first_number, b.sequencenumber AS second_number, emno,
       greatest(a.stdt, b.stdt) AS overlap_start, least(a.endt, b.endt) AS overlap_end
FROM clocked a JOIN clocked b USING (emno)
WHERE a.sequencenumber < b.sequencenumber AND a.stdt < b.endt AND b.stdt < a.endt
""")

RECEIVABLES_AGEING_SQL = with_lake_sources("""
WITH unpaid AS (
    SELECT DISTINCT ninv, itbp, ccur, dued, balc, if(epoch_us(dued) = 0, NULL, DATE '2025-07-01' - dued::DATE) AS age
    FROM tfacr200 WHERE vaty > 2019 AND balc <> 0
)
SELECT itbp, ccur, count(*) AS open_items, sum(balc) AS total, sum(if(age IS NULL, balc, 0)) AS undated,
       sum(if(age <= 0, balc, 0)) AS not_due, sum(if(age > 0 AND age <= 30, balc, 0)) AS days_1_30,
       sum(if(age > 30 AND age <= 60, balc, 0)) AS days_31_60, sum(if(age > 60 AND age <= 90, balc, 0)) AS days_61_90,
       sum(if(age > 90, balc, 0)) AS days_over_90
FROM unpaid GROUP BY ALL
""")

INVOICE_MATCH_SQL = with_lake_sources("""
WITH received AS (
    SELECT orno, item, ifnull(sum(qidl), 0) AS pieces, ifnull(sum(round(qidl * pric, 6)), 0) AS worth
    FROM tdpur401 WHERE orno <> '' AND item <> '' GROUP BY ALL
), invoiced AS (
    SELECT orno, item, ifnull(sum(iqan), 0) AS pieces, ifnull(sum(iamt), 0) AS worth
    FROM tfacp256 WHERE orno <> '' AND item <> '' AND ityp = 'F02' GROUP BY ALL
)
SELECT orno, item, ifnull(received.pieces, 0) AS received_qty, ifnull(received.worth, 0) AS received_value,
       ifnull(invoiced.pieces, 0) AS invoiced_qty, ifnull(invoiced.worth, 0) AS invoiced_value,
       CASE WHEN received.pieces IS NULL THEN 'no_order' WHEN invoiced.pieces IS NULL THEN 'not_invoiced'
            WHEN abs(received_qty - invoiced_qty) > 0.01 THEN 'quantity'
            WHEN abs(received_value - invoiced_value) > 0.01 THEN 'price' ELSE 'matched' END AS verdict
FROM received FULL JOIN invoiced USING (orno, item)
""")

SUPPLIER_SPEND_SQL = with_lake_sources("""
WITH lines AS (
    SELECT icur AS currency, apry AS fiscal_year, iamt,
           (SELECT max(otbp) FROM tdpur400 o WHERE o.orno = line.orno) AS supplier
    FROM tfacp256 line WHERE ityp = 'F02' AND apry > 2020
), totals AS (
    SELECT CASE grouping(fiscal_year, supplier) WHEN 0 THEN 'supplier' WHEN 1 THEN 'year' ELSE 'currency' END AS level,
           currency, fiscal_year, supplier, count(*) AS line_count, ifnull(sum(iamt), 0) AS spend
    FROM lines GROUP BY currency, ROLLUP (fiscal_year, supplier)
)
SELECT *, if(level = 'supplier', rank() OVER by_spend, NULL)::INT AS spend_rank
FROM totals WINDOW by_spend AS (PARTITION BY level, currency, fiscal_year ORDER BY spend DESC)
""")
