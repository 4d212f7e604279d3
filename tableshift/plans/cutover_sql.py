"""Independent SQL statements (DuckDB dialect) of the results of the jobs around the switch."""

from tableshift.plans import access_sql, planning_sql, storage_sql
from tableshift.plans.inventory_sql import INVENTORY

FAILURE_CAUSES = r"""
WITH last AS (
  SELECT database, tableName, unnest(arg_max({'route': route, 'error': error, 'at': started_at}, (started_at, attempt_id)))
  FROM move_attempts WHERE NOT dry_run GROUP BY database, tableName
), words AS (
  SELECT *, list_filter(regexp_split_to_array(error, '[ \t\r\n]+'), lambda w: w <> '') AS w FROM last WHERE error <> 'Complete'
)
SELECT array_to_string(list_transform(w, lambda x: CASE WHEN (database <> '' AND contains(x, database)) OR (tableName <> '' AND contains(x, tableName))
                                                        THEN '?' ELSE x END), ' ') AS cause,
       count(*)::BIGINT AS n_tables, list_sort(list(DISTINCT route)) AS routes, max("at") AS last_at
FROM words GROUP BY 1
"""

DIRECT_PATH_ACCESS = INVENTORY + """
, r AS (SELECT * FROM access_requests WHERE path IS NOT NULL), m AS (
  SELECT r.request_id, arg_max({'database': database, 'tableName': tableName, 'type': type, 'location': location},
                               (length(location), -n)) AS t
  FROM r JOIN (SELECT *, row_number() OVER (ORDER BY database, tableName) AS n FROM inv WHERE type IN ('MANAGED', 'EXTERNAL') AND location <> '') i
    ON r.path = i.location OR starts_with(r.path, i.location || '/')
  GROUP BY r.request_id
)
SELECT principal, t.database AS database, t.tableName AS tableName, action,
       CASE WHEN t.type = 'EXTERNAL' THEN 'REGISTER' WHEN starts_with(t.location, 'hdfs:/warehouse/') THEN 'CLONE_TABLE' ELSE 'EXTERNALIZE' END AS route,
       count(*)::BIGINT AS n_requests, max(ts) AS last_at
FROM m JOIN r USING (request_id) GROUP BY ALL
"""

SOURCE_DROP_PLAN = access_sql.GRANTS + r"""
, places AS (
  SELECT database, tableName, location FROM inv WHERE location <> ''
  UNION ALL SELECT NULL, NULL, regexp_replace(regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1), '/$', '') FROM dest_listing
), p AS (SELECT * FROM inv WHERE type IN ('MANAGED', 'EXTERNAL')), uses AS (
  SELECT p.database, p.tableName, r.ts FROM p JOIN resolved r
    ON r.known AND r.catalog = 'legacy' AND r.database = lower(p.database) AND r.tableName = lower(p.tableName)
  UNION ALL SELECT p.database, p.tableName, r.ts FROM p JOIN access_requests r
    ON p.location <> '' AND (r.path = p.location OR starts_with(r.path, p.location || '/'))
), used AS (SELECT database, tableName, max(ts) AS last_used FROM uses GROUP BY ALL)
SELECT p.database, p.tableName, p.type,
       CASE WHEN (p.database, p.tableName) NOT IN (SELECT (database, tableName) FROM dest_listing)
              OR (p.database, p.tableName) NOT IN (SELECT (database, tableName) FROM move_attempts WHERE NOT dry_run AND error = 'Complete') THEN 'NOT_MOVED'
            WHEN p.type = 'MANAGED' AND p.location <> '' AND EXISTS (
              SELECT 1 FROM places o WHERE (o.location = p.location OR starts_with(o.location, p.location || '/'))
                AND (o.database IS DISTINCT FROM p.database OR o.tableName IS DISTINCT FROM p.tableName)) THEN 'FILES_NEEDED'
            WHEN last_used >= TIMESTAMP '2024-12-01' THEN 'STILL_USED' ELSE 'DROP' END AS decision, last_used
FROM p LEFT JOIN used USING (database, tableName)
"""

TRANSFER_OWNERS = r"""
WITH moved AS (
  SELECT DISTINCT 'SCHEMA' AS securable_type, database AS name, '`' || replace(database, '`', '``') || '`' AS quoted, NULL AS dest_owner FROM dest_listing
  UNION SELECT 'TABLE', database || '.' || tableName, '`' || replace(database, '`', '``') || '`.`' || replace(tableName, '`', '``') || '`',
               regexp_extract(information, '(?:^|\n)Owner: ([^\n]*)', 1) FROM dest_listing
), owners AS (SELECT securable_type, securable, arg_max(owner, seq) AS source_owner FROM ownership_log GROUP BY ALL)
SELECT securable_type, 'modern.' || name AS securable, dest_owner, source_owner,
       'ALTER ' || securable_type || ' `modern`.' || quoted || ' OWNER TO `' || replace(source_owner, '`', '``') || '`' AS statement
FROM moved JOIN owners USING (securable_type) WHERE securable = 'legacy.' || name AND source_owner IS DISTINCT FROM dest_owner
"""

UPGRADE_SCHEMAS = f"""
SELECT 1 AS step_no, 'LOCATION' AS step, database_name AS database, '' AS tableName, action,
       CASE WHEN action = 'CREATE' THEN 'DRY_RUN' ELSE 'SKIPPED' END AS status FROM ({planning_sql.PLAN_EXTERNAL_LOCATIONS})
UNION ALL SELECT 2, 'SCHEMA', database_name, '', action, CASE WHEN action = 'CREATE' THEN 'DRY_RUN' ELSE 'SKIPPED' END FROM ({planning_sql.CREATE_MISSING_SCHEMAS})
UNION ALL SELECT 3, 'TABLE', database, tableName, route, status FROM ({planning_sql.MIGRATE_CATALOG})
"""

RECOPY_CHANGED_TABLES = storage_sql.FILES + """
, last AS (
  SELECT database, tableName, unnest(arg_max({'route': route, 'copied_at': started_at}, (started_at, attempt_id)))
  FROM move_attempts WHERE NOT dry_run AND error = 'Complete' GROUP BY database, tableName
)
SELECT p.database, p.tableName, l.route, l.copied_at, count(f.path)::BIGINT AS new_files, coalesce(sum(f.length), 0)::BIGINT AS new_bytes,
       CASE WHEN count(f.path) > 0 THEN 'COPY_AGAIN' ELSE 'UP_TO_DATE' END AS action
FROM phys p JOIN last l USING (database, tableName)
LEFT JOIN dfiles f ON f.database = p.database AND f.tableName = p.tableName AND f.modificationTime >= l.copied_at
WHERE l.route <> 'REGISTER' GROUP BY ALL
"""

_DECIDED = access_sql.ACCESS_CHECK_BATCH
_REPLAYED = _DECIDED.replace("FROM (SELECT *, unnest(privileges) AS p FROM grant_log)", "FROM (SELECT *, unnest(privileges) AS p FROM dest_grant_log)").replace(
    "  FROM resolved r\n", """  FROM (SELECT * REPLACE ('modern' AS catalog, (database, tableName) IN (SELECT (lower(database), lower(tableName)) FROM dest_listing) AS known)
        FROM resolved) r\n""")
CUTOVER_BREAKAGES = f"""
SELECT n.principal, n.database, n.tableName, n.action, n.decision AS reason, count(*)::BIGINT AS n_requests, max(ts) AS last_at
FROM (SELECT DISTINCT * FROM ({_REPLAYED})) n JOIN access_requests USING (request_id)
WHERE n.decision <> 'ALLOWED' AND request_id IN (SELECT request_id FROM ({_DECIDED}) WHERE catalog = 'legacy' AND decision = 'ALLOWED')
GROUP BY ALL
"""

REDUNDANT_GRANTS = access_sql.GRANTS + """
, pairs AS (
  SELECT g.principal, g.securable_type, g.securable, g.privilege, b.principal AS by_principal, b.securable_type AS by_type, b.securable AS by_securable
  FROM grants g JOIN grants b ON b.privilege = g.privilege AND (b.principal, b.securable_type, b.securable) <> (g.principal, g.securable_type, g.securable)
  WHERE ((b.securable_type = g.securable_type AND b.securable = g.securable)
      OR (g.securable_type = 'TABLE' AND b.securable_type = 'SCHEMA' AND b.securable = split_part(g.securable, '.', 1) || '.' || split_part(g.securable, '.', 2))
      OR (g.securable_type IN ('TABLE', 'SCHEMA') AND b.securable_type = 'CATALOG' AND b.securable = split_part(g.securable, '.', 1)))
    AND (b.principal IN (g.principal, 'account users')
      OR (g.principal <> 'account users' AND g.principal NOT IN (SELECT group_name FROM memberships)
          AND (g.principal, b.principal) IN (SELECT (member, group_name) FROM memberships)))
)
SELECT principal, securable_type, securable, privilege, unnest(min({'by_principal': by_principal, 'by_securable': by_securable}))
FROM pairs WHERE (by_principal, by_type, by_securable, privilege) NOT IN (SELECT (principal, securable_type, securable, privilege) FROM pairs)
GROUP BY principal, securable_type, securable, privilege
"""
