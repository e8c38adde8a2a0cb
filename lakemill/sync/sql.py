"""DuckDB reference queries for the replicas, batch reports and sync log produced by the entry points."""

from __future__ import annotations

from collections.abc import Iterable

from lakemill.plans.catalog import standard_jobs
from lakemill.plans.sql import EXTRACT_SQL, REPLICA_FETCHES
from lakemill.sources.sql import build_latest_per_key_clause, with_lake_sources


def build_two_run_sql(
    job_key: str, final_select: str, first_sees: str = "landed_at < '2025-01-01'"
) -> str:
    """Build a query that simulates two runs of a job as CTEs and ends with `final_select`.

    `fetch_1` and `fetch_2` hold the rows fetched by each run, and `replica_1` and `replica_2` the replica after each.
    `first_sees` is a predicate that filters the first run of an incremental job.
    """
    columns, relation, key = REPLICA_FETCHES[job_key]
    first_filter = "true"
    second_filter = "true"
    order_by = columns
    if "timestamp" in columns:
        first_filter = f"{first_sees} AND timestamp > '1970-01-01'"
        second_filter = (
            "timestamp > (SELECT ifnull(max(timestamp), '1970-01-01') FROM replica_1)"
        )
        order_by = f"timestamp, {columns}"
    dedup_clause = build_latest_per_key_clause(key, order_by) if key else ""
    merge_condition = (
        " AND ".join(f"incoming.{name} = stored.{name}" for name in key.split(", "))
        if key
        else "true"
    )
    return with_lake_sources(f"""
        WITH fetch_1 AS (SELECT {columns} FROM ({relation}) WHERE {first_filter}),
        replica_1 AS (SELECT * FROM fetch_1 {dedup_clause}),
        fetch_2 AS (SELECT {columns} FROM ({relation}) WHERE {second_filter}),
        replica_2 AS (
            (SELECT * FROM fetch_2 {dedup_clause})
            UNION ALL
            SELECT * FROM replica_1 stored WHERE NOT EXISTS (FROM fetch_2 incoming WHERE {merge_condition})
        )
        {final_select}
    """)


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"SELECT * FROM ({query})" for query in queries)


SALES_ORDERS_REPLICA_SQL = build_two_run_sql("tdsls400", "FROM replica_2")
SALES_LINES_REPLICA_SQL = build_two_run_sql("tdsls401", "FROM replica_2")
PRODUCTION_ORDERS_REPLICA_SQL = build_two_run_sql("tisfc001", "FROM replica_2")
OPERATIONS_REPLICA_SQL = build_two_run_sql("tisfc010", "FROM replica_2")
PARTNER_ITEM_CODES_REPLICA_SQL = build_two_run_sql("tcibd004", "FROM replica_2")
ITEM_SALES_DATA_REPLICA_SQL = build_two_run_sql("tdisa001", "FROM replica_2")
ROUTINGS_REPLICA_SQL = build_two_run_sql("tirou401", "FROM replica_2")
BOOKED_HOURS_REPLICA_SQL = build_two_run_sql("tbptmm120", "FROM replica_2")
ITEM_MASTER_REPLICA_SQL = build_two_run_sql("tcibd001", "FROM replica_2")
PURCHASE_LINES_REPLICA_SQL = build_two_run_sql("tdpur401", "FROM replica_2")
CITIES_REPLICA_SQL = build_two_run_sql("tccom139", "FROM replica_2")
WORK_CENTRES_REPLICA_SQL = build_two_run_sql("tirou001", "FROM replica_1")
MACHINES_REPLICA_SQL = build_two_run_sql("tirou002", "FROM replica_1")
PARTNERS_REPLICA_SQL = build_two_run_sql("tccom100", "FROM replica_1")
INVOICE_TOTALS_REPLICA_SQL = build_two_run_sql("cisli305", "FROM replica_1")
PURCHASE_ORDERS_REPLICA_SQL = build_two_run_sql("tdpur400", "FROM replica_1")
BOM_HEADERS_REPLICA_SQL = build_two_run_sql("tibom300", "FROM replica_1")
BOM_LINES_REPLICA_SQL = build_two_run_sql("tibom310", "FROM replica_1")
ADDRESSES_REPLICA_SQL = build_two_run_sql("tccom130", "FROM replica_1")
PARTNER_DEFAULTS_REPLICA_SQL = build_two_run_sql("tccom110", "FROM replica_1")

MORNING_BATCH_SQL = union_all_sql(
    build_two_run_sql(
        job,
        f"""SELECT '{job}' AS job, 'SUCCESS' AS status, (SELECT count(*) FROM fetch_1) AS rows_fetched,
                   (SELECT count(*) FROM replica_1) AS target_rows""",
        first_sees="true",
    )
    for job in REPLICA_FETCHES
)

MIDDAY_BATCH_SQL = union_all_sql(
    build_two_run_sql(
        job,
        f"""SELECT '{job}' AS job, 'SUCCESS' AS status, (SELECT count(*) FROM fetch_2) AS rows_fetched,
                   (SELECT count(*) FROM replica_1) AS rows_before, (SELECT count(*) FROM replica_2) AS rows_after""",
    )
    for job in REPLICA_FETCHES
    if job != "tcibd001"
)

NIGHT_BATCH_SQL = union_all_sql(
    f"SELECT '{job}' AS job, 'SUCCESS' AS status, count(*) AS rows_fetched, count(*) AS target_rows FROM ({query})"
    for job, query in EXTRACT_SQL.items()
)

DEPLOYMENT_CHECK_SQL = with_lake_sources("""
WITH sales AS (
    SELECT count(*) AS fetched, count(DISTINCT [orno]) AS kept
    FROM tdsls400 WHERE ddat >= '2020-01-02' AND timestamp > '1970-01-01'
),
purchases AS (
    SELECT count(*) AS fetched, count(DISTINCT [orno]) AS kept, (count(orno) < count(*))::INT AS null_keys
    FROM tdpur400
),
lines AS (SELECT count(*) AS fetched FROM tdpur401),
requests(request_no, job, write_mode, rows_fetched, target_rows) AS (
    SELECT 1, 'tdsls400', 'bootstrap', fetched, kept FROM sales
    UNION ALL SELECT 2, 'tdsls400', 'merge', 0, kept FROM sales
    UNION ALL SELECT 3, 'tdpur400', 'bootstrap', fetched, kept FROM purchases
    UNION ALL SELECT 4, 'tdpur400', 'merge', fetched, kept + null_keys FROM purchases
    UNION ALL SELECT 5, 'tdpur401', 'replace', fetched, fetched FROM lines
    UNION ALL SELECT 6, 'tdpur401', 'replace', fetched, fetched FROM lines
)
SELECT request_no, job, 'SUCCESS' AS status, if(rows_fetched = 0, 'none', write_mode) AS write_mode,
       rows_fetched, target_rows
FROM requests
UNION ALL SELECT 7, 'TDSLS400', 'FAILED', NULL, NULL, NULL
""")

DECLARED_STOCK_JOBS_SQL = with_lake_sources("""
SELECT 'stock_by_warehouse' AS job, item, cwar, sum(qhnd) AS qhnd FROM whinr140 WHERE qhnd > 0 GROUP BY ALL
UNION ALL
SELECT 'negative_lots', item, cwar, qhnd FROM whinr140 WHERE qhnd < 0
""")

_LATEST_BOOKING_CLAUSE = build_latest_per_key_clause(
    "sequencenumber", "timestamp, orno, opno, hrea"
)

LOOKBACK_REPLICA_SQL = with_lake_sources(f"""
WITH versions AS (FROM bptmm120 WHERE sequencenumber IS NOT NULL AND timestamp IS NOT NULL),
taken_1 AS (FROM versions WHERE landed_at < '2024-07-01'),
taken_2 AS (
    FROM taken_1 UNION ALL
    FROM versions
    WHERE landed_at < '2025-01-01' AND ifnull(timestamp > (SELECT max(timestamp) - to_days(30) FROM taken_1), true)
),
taken_3 AS (
    FROM taken_2 UNION ALL
    FROM versions WHERE ifnull(timestamp > (SELECT max(timestamp) - to_days(30) FROM taken_2), true)
)
SELECT sequencenumber, orno, opno, hrea, timestamp FROM taken_3 {_LATEST_BOOKING_CLAUSE}
""")

CASE_INSENSITIVE_REPLICA_SQL = with_lake_sources(f"""
SELECT lower(rtrim(item, ' ')) AS match_key, item, pris, ccur, timestamp
FROM tdisa001 WHERE item IS NOT NULL AND timestamp IS NOT NULL
{build_latest_per_key_clause("match_key", "timestamp, item, pris, ccur")}
""")

SYNC_LOG_SQL = f"""
SELECT job AS TableName, fetched_at AS LastSync, outcome AS Status, ifnull(len(cells), 0) AS RowsAffected
FROM fetch_batches WHERE outcome = 'SUCCESS' {build_latest_per_key_clause("job", "fetched_at, run_id")}
"""

FRESHNESS_SQL = f"""
SELECT jobs.*, LastSync AS lastSync, ifnull(RowsAffected, 0) AS lastRows
FROM (VALUES {", ".join(str((job.key, job.target, job.source)) for job in standard_jobs())})
     jobs(key, localTable, cloudTable)
LEFT JOIN ({SYNC_LOG_SQL}) ON TableName = key
"""

ORDER_BOOK_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, c_name, c_mktsegment, n_name
FROM orders JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderstatus IN ('O', 'P') AND o_orderdate > '1970-01-01'
"""

OPEN_PART_DEMAND_SQL = """
SELECT l_partkey, (SELECT p_name FROM part WHERE p_partkey = l_partkey) AS p_name, count(*) AS lines,
       sum(l_quantity) AS quantity, min(l_shipdate) AS first_ship
FROM lineitem
WHERE l_linestatus = 'O' AND l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_orderstatus IN ('O', 'P'))
GROUP BY l_partkey
"""

WIDENED_REPLICA_SQL = f"""
WITH versions AS (SELECT pdno, osta, timestamp, qdlv, cdld, landed_at FROM production_orders WHERE pdno IS NOT NULL),
loaded AS (
    SELECT * FROM versions WHERE landed_at < '2025-01-01' AND timestamp > '1970-01-01'
    {build_latest_per_key_clause("pdno", "timestamp, osta")}
)
SELECT pdno, osta, timestamp, qdlv, cdld FROM versions this
WHERE timestamp > (SELECT ifnull(max(timestamp), '1970-01-01') FROM loaded)
   OR EXISTS (FROM loaded WHERE pdno = this.pdno AND timestamp = this.timestamp AND osta IS NOT DISTINCT FROM this.osta)
{build_latest_per_key_clause("pdno", "timestamp, osta, qdlv, cdld")}
"""
