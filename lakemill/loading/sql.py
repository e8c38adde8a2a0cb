"""DuckDB SQL queries that reproduce the results of the loading jobs."""

from __future__ import annotations

from lakemill.sources.sql import with_lake_sources

_ROWS_SUBQUERY = """(
    SELECT run_id, job, outcome, fetched_at, col_names, unnest(cells) AS entry,
           generate_subscripts(cells, 1)::INT AS row_no, [lower(trim(name, ' ')) FOR name IN col_names] AS names
    FROM fetch_batches
)"""

_COLUMN_NAMES_SUBQUERY = r"""(
    SELECT run_id, job, fetched_at, col_no::INT AS col_no, col_name,
           lower(regexp_replace(col_name, '^\s+|\s+$', '', 'g')) AS name
    FROM (SELECT *, unnest(col_names) AS col_name, generate_subscripts(col_names, 1) AS col_no FROM fetch_batches)
    WHERE col_name IS NOT NULL
)"""


def _cell_sql(name: str) -> str:
    return f"entry[list_position(names, '{name}')]"


def _parse_time_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text},
            '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{3}})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - CASE {text}[-6]
            WHEN '+' THEN ({text}[-5:] || ':00')::INTERVAL
            WHEN '-' THEN -({text}[-5:] || ':00')::INTERVAL
            ELSE to_hours(0) END
        END"""


def _format_time_sql(time: str) -> str:
    return f"strftime({time}, '%Y-%m-%dT%H:%M:%S.%gZ')"


TYPED_BOOKINGS_SQL = rf"""
WITH texts AS (
    SELECT run_id, row_no, len(entry) = len(col_names) AS well_shaped,
           {_cell_sql("sequencenumber")} AS number_text, nullif({_cell_sql("orno")}, '') AS orno,
           {_cell_sql("hrea")} AS hours_text, {_cell_sql("timestamp")} AS time_text
    FROM {_ROWS_SUBQUERY} WHERE job = 'tbptmm120' AND outcome = 'SUCCESS'
), typed AS (
    SELECT *,
           if(regexp_full_match(number_text, '-?\d+'), try_cast(number_text AS BIGINT), NULL) AS sequencenumber,
           try_cast(regexp_extract(hours_text, '^-?\d{{1,13}}(\.\d{{1,6}})?$') AS DECIMAL(19, 6)) AS hrea,
           {_parse_time_sql("time_text")} AS timestamp
    FROM texts
)
SELECT run_id, row_no, sequencenumber, orno, hrea, timestamp,
       CASE WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
            WHEN sequencenumber IS NULL THEN 'no_key'
            WHEN hours_text <> '' AND hrea IS NULL OR time_text <> '' AND timestamp IS NULL THEN 'bad_value'
            ELSE 'ok' END AS verdict
FROM typed
"""

_WORKING_TIME_COLUMNS = ("endt", "rgdt", "stdt", "trdt")
_SHIFTED_TIME_EXPRS = ", ".join(
    f"ifnull({_format_time_sql(_parse_time_sql(name) + ' + to_hours(3)')}, {name}) AS {name}"
    for name in _WORKING_TIME_COLUMNS
)

SHIFTED_TEXT_TIMES_SQL = f"""
SELECT run_id, row_no, {_SHIFTED_TIME_EXPRS}, timestamp
FROM (
    SELECT run_id, row_no, {", ".join(f"{_cell_sql(name)} AS {name}" for name in (*_WORKING_TIME_COLUMNS, "timestamp"))}
    FROM {_ROWS_SUBQUERY} WHERE job = 'tbptmm120'
)
"""

_LATEST_VALUE_EXPRS = ", ".join(
    f"nullif(last({_cell_sql(name)} ORDER BY fetched_at, run_id, row_no) "
    f"FILTER (list_contains(names, '{name}')), '') AS {name}"
    for name in (
        "dsca_bg_bg",
        "cdf_bcod",
        "cdf_adal_bg_bg",
        "cuni",
        "wght",
        "citg",
        "cdf_quad",
    )
)

FETCHED_ITEMS_SQL = f"""
SELECT {_cell_sql("item")} AS item, {_LATEST_VALUE_EXPRS}
FROM {_ROWS_SUBQUERY} WHERE job = 'tcibd001' AND outcome = 'SUCCESS' AND item <> '' GROUP BY item
"""

CELLS_OF_FIRST_COLUMNS_SQL = f"""
SELECT run_id, row_no, col_no, col_name, entry[col_no] AS cell
FROM {_ROWS_SUBQUERY} JOIN (SELECT * FROM {_COLUMN_NAMES_SUBQUERY} QUALIFY col_no = min(col_no) OVER (PARTITION BY run_id, name)) USING (run_id)
"""

SCHEMA_DRIFT_SQL = f"""
WITH expected AS (
    SELECT job, unnest(string_split(names, ' ')) AS name FROM (VALUES
        ('tcibd001', 'cdf_bcod item dsca_bg_bg cdf_adal_bg_bg cuni wght citg cdf_quad'),
        ('tisfc001', 'pdno mitm qrdr osta cprj grid qdlv timestamp'),
        ('tdpur400', 'hdst orno ccur'),
        ('tdpur401', 'item ddta pric qidl orno otbp pono')) definitions(job, names)
), present AS (
    SELECT run_id, job, fetched_at, name, count(*) AS copies
    FROM {_COLUMN_NAMES_SUBQUERY} WHERE job IN (SELECT job FROM expected) GROUP BY ALL
), findings AS (
    SELECT job, name, fetched_at, 'missing' AS finding
    FROM fetch_batches JOIN expected USING (job) ANTI JOIN present USING (run_id, name) WHERE col_names IS NOT NULL
    UNION ALL SELECT job, name, fetched_at, 'unexpected' FROM present ANTI JOIN expected USING (job, name)
    UNION ALL SELECT job, name, fetched_at, 'repeated' FROM present WHERE copies > 1
)
SELECT job, name AS col_name, finding, count(*) AS runs, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM findings GROUP BY ALL
"""

INVOICES_AS_TEXT_SQL = with_lake_sources(f"""
SELECT nullif(ttyp, '') AS ttyp, nullif(ninv, 0)::VARCHAR AS ninv, nullif(itbp, '') AS itbp, nullif(orno, '') AS orno,
       nullif(ccur, '') AS ccur, {_format_time_sql("docd")} AS docd, {_format_time_sql("dued")} AS dued,
       nullif(amnt, 0)::VARCHAR AS amnt, nullif(vata, 0)::VARCHAR AS vata, nullif(balc, 0)::VARCHAR AS balc,
       nullif(vaty, 0)::VARCHAR AS vaty
FROM tfacr200
""")
