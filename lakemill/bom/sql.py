"""Reference implementations of the BOM analyses as recursive DuckDB queries."""

from __future__ import annotations

from lakemill.sources.sql import build_latest_per_key_clause, with_lake_sources

_LINKS_CTE = """
WITH RECURSIVE approved AS (FROM tibom300 WHERE bmst = 20 AND mitm[1:3] <> 'SLS'),
positions AS (
    SELECT mitm, bmdl, pono, sitm, ifnull(max(qana), 0) AS qana
    FROM approved header JOIN tibom310 line USING (bmdl)
    WHERE sitm[1:3] <> 'SLS' AND line.bmrv = (SELECT max(bmrv) FROM approved WHERE bmdl = header.bmdl)
    GROUP BY ALL
),
all_links AS (SELECT mitm AS parent, sitm AS child, sum(qana) AS quantity FROM positions GROUP BY ALL),
links AS (FROM all_links WHERE parent <> child),
reach(parent, child) AS (
    SELECT parent, child FROM links
    UNION SELECT reach.parent, links.child FROM reach JOIN links ON links.parent = reach.child
),
acyclic AS (FROM links WHERE NOT EXISTS (FROM reach WHERE reach.parent = links.child AND reach.child = links.parent)),
paths(top, item, trail, quantity) AS (
    SELECT parent, child, [parent, child], quantity::DOUBLE FROM links
    UNION ALL
    SELECT top, child, list_append(trail, child), paths.quantity * links.quantity::DOUBLE
    FROM paths JOIN links ON parent = item WHERE NOT list_contains(trail, child)
)
"""

EXPLOSION_SQL = with_lake_sources(f"""{_LINKS_CTE}
SELECT top AS product, item AS component, sum(quantity) AS quantity, count(*) AS paths,
       min(len(trail) - 1)::INT AS min_level, max(len(trail) - 1)::INT AS max_level
FROM paths WHERE top NOT IN (SELECT child FROM links) GROUP BY ALL
""")

WHERE_USED_SQL = with_lake_sources(f"""{_LINKS_CTE}
SELECT item AS component, count(*) FILTER (steps = 1) AS direct_parents, count(*) AS assemblies,
       count(*) FILTER (top NOT IN (SELECT child FROM links)) AS end_products, max(steps)::INT AS farthest_level
FROM (SELECT top, item, min(len(trail) - 1) AS steps FROM paths GROUP BY ALL) GROUP BY item
""")

LOW_LEVEL_CODES_SQL = with_lake_sources(f"""{_LINKS_CTE},
depths(item, depth) AS (
    SELECT unnest([parent, child]), 0 FROM links
    UNION SELECT child, depth + 1 FROM depths JOIN acyclic ON parent = item
)
SELECT item, max(depth) AS low_level FROM depths GROUP BY item
""")

LOOPS_SQL = with_lake_sources(f"""{_LINKS_CTE},
mutual AS (
    (SELECT parent, child FROM reach INTERSECT SELECT child, parent FROM reach)
    UNION SELECT parent, child FROM all_links WHERE parent = child
)
SELECT parent AS item, min(child) AS loop_id, count(*) AS loop_size,
       parent IN (SELECT parent FROM all_links WHERE parent = child) AS lists_itself
FROM mutual GROUP BY parent
""")

WEIGHT_ROLLUP_SQL = with_lake_sources(f"""{_LINKS_CTE},
weights AS (SELECT item, max(wght) AS weight FROM tcibd001 GROUP BY item),
rolled AS (
    SELECT top, sum(quantity * ifnull(weight, 0)::DOUBLE) FILTER (item NOT IN (SELECT parent FROM links)) AS total,
           bool_or(item IN (SELECT parent FROM reach WHERE parent = child)) AS meets_loop
    FROM paths LEFT JOIN weights USING (item) GROUP BY top
)
SELECT top AS item, weight AS master_weight, if(meets_loop, NULL, total) AS rolled_weight
FROM rolled LEFT JOIN weights ON weights.item = top
""")

LEAD_TIMES_SQL = with_lake_sources(f"""{_LINKS_CTE},
steps AS (
    SELECT * FROM tirou401 WHERE rorv IS NOT NULL AND opno IS NOT NULL
    {build_latest_per_key_clause("mitm, rorv, opno", "timestamp, prtm, rutm")} AND rorv = max(rorv) OVER (PARTITION BY mitm)
),
work AS (SELECT mitm, greatest(sum(ifnull(prtm, 0) + ifnull(rutm, 0)), 0) AS minutes FROM steps GROUP BY mitm),
chains(top, item, elapsed) AS (
    SELECT parent, parent, ifnull(minutes, 0) FROM links LEFT JOIN work ON mitm = parent
    UNION
    SELECT top, child, elapsed + ifnull(minutes, 0)
    FROM chains JOIN acyclic ON parent = item LEFT JOIN work ON mitm = child
)
SELECT top AS item, min(elapsed) AS own_minutes, max(elapsed) AS lead_minutes FROM chains GROUP BY top
""")
