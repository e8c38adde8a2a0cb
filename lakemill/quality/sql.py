"""DuckDB SQL equivalents of the exact audits."""

from __future__ import annotations

from lakemill.plans.sql import REPLICA_FETCHES
from lakemill.quality.keys import DECLARED_KEYS, ITEM_KEYED_JOBS, FOREIGN_KEYS
from lakemill.sources.schemas import VERSIONED_SOURCES
from lakemill.sources.sql import build_latest_per_key_clause, with_lake_sources

_PENDING_LOAD_PREDICATE = "landed_at >= '2025-01-01' OR landed_at IS NULL"


def _build_key_audit_sql(source: str, key_columns: tuple[str, ...]) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    return f"""
        SELECT '{source}' AS source, (SELECT count(*) FROM {source}) AS row_count,
               (SELECT count(*) FROM {source} WHERE NOT ({key_not_null})) AS null_key_rows,
               count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
               ifnull(max(copies), 0) AS max_rows_per_key
        FROM (SELECT count(*) AS copies FROM {source} WHERE {key_not_null} GROUP BY {", ".join(key_columns)})
    """


def _build_orphan_codes_sql(link: str, master: str) -> str:
    return f"""
        SELECT '{link}' AS link, {link} AS code, count(*) AS row_count FROM {link.partition(".")[0]}
        WHERE {link} <> '' AND NOT EXISTS (FROM {master.partition(".")[0]} WHERE {master} = {link}) GROUP BY ALL
    """


def _build_high_water_mark_sql(source: str) -> str:
    return f"""
        SELECT '{source}' AS source, mark, loaded_rows,
               count(*) FILTER (timestamp > mark) AS rows_to_fetch,
               count(*) FILTER (timestamp <= mark) AS rows_passed_over,
               count(waiting) - count(timestamp) AS rows_unversioned
        FROM (SELECT ifnull(max(timestamp), '1970-01-01') AS mark, count(*) AS loaded_rows
              FROM {source} WHERE landed_at < '2025-01-01')
        LEFT JOIN (SELECT timestamp, true AS waiting FROM {source} WHERE {_PENDING_LOAD_PREDICATE}) ON true
        GROUP BY mark, loaded_rows
    """


def _collisions(job_key: str) -> str:
    _, relation, key = REPLICA_FETCHES[job_key]
    normalized_key = ", ".join(
        f"lower(rtrim({name}::VARCHAR, ' '))" for name in key.split(", ")
    )
    return f"""
        SELECT '{job_key}' AS job, count(*) AS spellings, min(shown) AS least_key, max(shown) AS greatest_key
        FROM (SELECT DISTINCT {key}, {key.replace(", ", " || '|' || ")} AS shown FROM ({relation}))
        WHERE shown IS NOT NULL GROUP BY {normalized_key} HAVING spellings > 1
    """


def _build_closed_after_open_sql(
    source: str, key: str, status_column: str, open_condition: str
) -> str:
    return f"""
        SELECT '{source}' AS source, {key} AS order_no, {status_column} AS status, timestamp AS status_at,
               max(timestamp) FILTER ({status_column} {open_condition}) OVER (PARTITION BY {key}) AS last_open_at
        FROM {source} WHERE {key} IS NOT NULL AND {status_column} IS NOT NULL AND timestamp IS NOT NULL
        {build_latest_per_key_clause(key, f"timestamp, {status_column}")} AND NOT {status_column} {open_condition} AND last_open_at IS NOT NULL
    """


KEY_COLLISIONS_SQL = with_lake_sources(
    "UNION ALL".join(_collisions(job.key) for job in ITEM_KEYED_JOBS)
)

CLOSED_BUT_PLANNED_SQL = with_lake_sources(f"""
{_build_closed_after_open_sql("tdsls400", "orno", "hdst", "< 30")}
UNION ALL
{_build_closed_after_open_sql("tisfc001", "pdno", "osta", "<= 70")}
""")

KEY_AUDIT_SQL = with_lake_sources(
    "UNION ALL".join(
        _build_key_audit_sql(source, key) for source, key in DECLARED_KEYS.items()
    )
)

ORPHAN_CODES_SQL = with_lake_sources(
    "UNION ALL".join(
        _build_orphan_codes_sql(link, master)
        for master, fk_columns in FOREIGN_KEYS.items()
        for link in fk_columns
    )
)

HIGH_WATER_MARKS_SQL = with_lake_sources(
    "UNION ALL".join(map(_build_high_water_mark_sql, VERSIONED_SOURCES))
)

MERGE_PREVIEW_SQL = with_lake_sources(f"""
WITH versions AS (FROM tisfc010 WHERE pdno IS NOT NULL AND opno IS NOT NULL AND timestamp IS NOT NULL),
target AS (SELECT pdno, opno, max(timestamp) AS stored_at FROM versions WHERE landed_at < '2025-01-01' GROUP BY ALL),
batch AS (SELECT pdno, opno, max(timestamp) AS incoming_at FROM versions WHERE {_PENDING_LOAD_PREDICATE} GROUP BY ALL)
SELECT pdno, opno, stored_at, incoming_at,
       CASE WHEN incoming_at > stored_at THEN 'newer' WHEN incoming_at < stored_at THEN 'older'
            WHEN incoming_at = stored_at THEN 'same' WHEN stored_at IS NULL THEN 'insert' ELSE 'untouched' END AS action
FROM target FULL JOIN batch USING (pdno, opno)
""")

MISSED_VERSIONS_SQL = with_lake_sources("""
WITH versions AS (
    SELECT sequencenumber, timestamp, min(landed_at) AS landed_at
    FROM bptmm120 WHERE sequencenumber IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), seen AS (
    SELECT *, landed_at::DATE + to_hours(if(hour(landed_at) < 5, 5, 29)) AS run_at FROM versions
)
SELECT *, greatest(max(timestamp) OVER earlier_runs, TIMESTAMP '1970-01-01') AS mark
FROM seen
WINDOW earlier_runs AS (ORDER BY run_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY timestamp <= mark
""")

DROPPED_KEYS_SQL = """
WITH stored AS (
    SELECT 'tcibd001' AS job, item AS row_key FROM item_master
    UNION SELECT src, orno FROM order_headers WHERE src = 'tdpur400'
    UNION SELECT src, bpid FROM partner_records
          WHERE src = 'tccom100' AND bprl IN (2, 4) AND nama_bg_bg NOT LIKE '%TAX%'
), later AS (
    SELECT src AS job, CASE src WHEN 'tcibd001' THEN item WHEN 'tdpur400' THEN orno ELSE bpid END AS row_key,
           src <> 'tccom100' OR ifnull(bprl IN (2, 4) AND nama_bg_bg NOT LIKE '%TAX%', false) AS passes
    FROM later_extracts
)
SELECT job, row_key, if(count(passes) = 0, 'deleted', 'left_scope') AS finding
FROM stored LEFT JOIN later USING (job, row_key) WHERE row_key IS NOT NULL
GROUP BY job, row_key HAVING count(*) FILTER (passes) = 0
"""
