"""DuckDB queries for the holdout rows and their ground truth, used to evaluate prediction accuracy."""

from __future__ import annotations

from lakemill.sources.sql import build_latest_per_key_clause, with_lake_sources

ACTUAL_HOURS_SQL = with_lake_sources(f"""
WITH operations AS (
    SELECT * FROM tisfc010 WHERE pdno IS NOT NULL AND opno IS NOT NULL
    {build_latest_per_key_clause("pdno, opno", "timestamp, opst, rutm, prdt")}
), booked AS (
    SELECT * FROM bptmm120 WHERE sequencenumber IS NOT NULL {build_latest_per_key_clause("sequencenumber", "timestamp, orno, opno, hrea")}
)
SELECT pdno, opno, rutm AS planned_hours,
       (SELECT sum(hrea) FROM booked WHERE orno = pdno AND booked.opno = operations.opno AND opst >= 7
        HAVING sum(hrea) > 0) AS actual_hours
FROM operations WHERE rutm > 0 AND prdt >= '2024-07-01'
""")

LATE_LINES_SQL = with_lake_sources("""
SELECT orno, pono, if(sum(qidl) >= min(qoor), max(timestamp) FILTER (qidl > 0) > min(ddta), NULL) AS late
FROM tdsls401 WHERE orno IS NOT NULL AND pono IS NOT NULL GROUP BY orno, pono HAVING min(odat) >= '2024-07-01'
""")

ACTUAL_DEMAND_SQL = with_lake_sources("""
WITH lines AS (
    SELECT (SELECT max(citg) FROM tcibd001 master WHERE master.item = line.item) AS citg,
           min(qoor) AS quantity, date_trunc('month', min(odat)) AS month_start
    FROM tdsls401 line WHERE orno IS NOT NULL AND pono IS NOT NULL GROUP BY orno, pono, item HAVING quantity > 0
), months AS (
    SELECT DISTINCT citg, unnest(range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS month_start
    FROM lines WHERE citg IS NOT NULL AND lines.month_start < '2025-01-01'
)
SELECT citg, month_start::DATE AS month_start, ifnull(sum(quantity), 0) AS actual_qty
FROM months LEFT JOIN lines USING (citg, month_start) GROUP BY ALL
""")
