"""Independent SQL statements (DuckDB dialect) of the access jobs' results.

Holding a privilege is written as a brute-force ``EXISTS`` over (identity, privilege, securable),
and nested groups as a recursive query, unlike the jobs' key-deduplicating joins.
"""

from tableshift.plans.inventory_sql import INVENTORY

_KNOWN = ("'CREATE CATALOG', 'CREATE EXTERNAL LOCATION', 'CREATE FUNCTION', 'CREATE SCHEMA', "
          "'CREATE TABLE', 'CREATE VIEW', 'EXECUTE', 'MODIFY', 'SELECT', 'USE CATALOG', 'USE SCHEMA', "
          "'CREATE EXTERNAL TABLE', 'READ FILES', 'WRITE FILES'")

GRANTS = INVENTORY + f"""
, ev AS (
  SELECT seq, event_time, action, principal, securable_type, securable,
         replace(upper(trim(p)), '_', ' ') AS privilege
  FROM (SELECT *, unnest(privileges) AS p FROM grant_log)
), dec AS (
  SELECT principal, securable_type, securable, privilege, arg_max(action, seq) AS action,
         max(seq) AS granted_seq, arg_max(event_time, seq) AS granted_at
  FROM ev WHERE privilege IN ({_KNOWN}) GROUP BY ALL
), grants AS (
  SELECT principal, securable_type, securable, privilege, granted_seq, granted_at FROM dec WHERE action = 'GRANT'
), req AS (
  SELECT request_id, ts, principal, action, string_split(lower(replace(name, '`', '')), '.') AS parts,
         lower(coalesce(current_catalog, 'legacy')) AS cc, lower(coalesce(current_schema, 'default')) AS cs
  FROM access_requests WHERE name IS NOT NULL
), res AS (
  SELECT request_id, ts, principal, action,
         CASE WHEN len(parts) >= 3 THEN parts[-3] ELSE cc END AS catalog,
         CASE WHEN len(parts) >= 2 THEN parts[-2] ELSE cs END AS database,
         parts[-1] AS tableName
  FROM req
), known_objs AS (
  SELECT 'legacy' AS catalog, lower(database) AS database, lower(tableName) AS tableName FROM inv
  UNION SELECT 'modern', lower(database), lower(tableName) FROM dest_listing
), resolved AS (
  SELECT r.*, EXISTS (SELECT 1 FROM known_objs k WHERE k.catalog = r.catalog AND k.database = r.database
                      AND k.tableName = r.tableName) AS known
  FROM res r
)
"""

REFRESH_CURRENT_GRANTS = GRANTS + "SELECT * FROM grants"

GRANTS_AS_OF = GRANTS.replace("FROM (SELECT *, unnest(privileges) AS p FROM grant_log)",
                              "FROM (SELECT *, unnest(privileges) AS p FROM grant_log "
                              "WHERE event_time <= TIMESTAMP '2024-07-01 00:00:00')") + "SELECT * FROM grants"

SHOW_GRANTS = GRANTS + """
SELECT * FROM grants WHERE (securable_type, securable) IN (
  ('CATALOG', 'legacy'), ('SCHEMA', 'legacy.clickstream'), ('TABLE', 'legacy.clickstream.events_raw'))
"""

DANGLING_GRANTS = GRANTS + """
SELECT * FROM grants g WHERE
  (securable_type = 'TABLE' AND securable NOT IN (
     SELECT 'legacy.' || database || '.' || tableName FROM inv WHERE database IN (SELECT name FROM schema_listing)))
  OR (securable_type = 'SCHEMA' AND securable NOT IN (SELECT 'legacy.' || name FROM schema_listing))
"""

MIGRATE_GRANTS = GRANTS + """
, d AS (SELECT DISTINCT database, tableName FROM dest_listing)
, t AS (
  SELECT 'CATALOG' AS securable_type, 'legacy' AS securable, ['modern'] AS parts
  UNION ALL SELECT DISTINCT 'SCHEMA', 'legacy.' || database, ['modern', database] FROM d
  UNION ALL SELECT 'TABLE', 'legacy.' || database || '.' || tableName, ['modern', database, tableName] FROM d
)
SELECT g.principal, g.securable_type, array_to_string(t.parts, '.') AS securable, g.privilege,
       'GRANT ' || g.privilege || ' ON ' || g.securable_type || ' '
       || array_to_string(list_transform(t.parts, lambda x: '`' || replace(x, '`', '``') || '`'), '.')
       || ' TO `' || replace(g.principal, '`', '``') || '`' AS statement
FROM grants g JOIN t USING (securable_type, securable)
"""

GRANT_PARITY_AFTER_MIGRATION = GRANTS + f"""
, dest_dec AS (
  SELECT principal, securable, privilege, arg_max(action, seq) AS action
  FROM (SELECT *, replace(upper(trim(p)), '_', ' ') AS privilege FROM (SELECT *, unnest(privileges) AS p FROM dest_grant_log))
  WHERE privilege IN ({_KNOWN}) GROUP BY principal, securable_type, securable, privilege
), moved AS (
  SELECT DISTINCT database, tableName FROM inv SEMI JOIN dest_listing USING (database, tableName)
), direct AS (
  SELECT 'before' AS side, principal, securable, privilege FROM grants
  UNION SELECT 'after', principal, securable, privilege FROM dest_dec WHERE action = 'GRANT'
), held AS (
  SELECT * FROM direct
  UNION SELECT side, member, securable, privilege FROM direct JOIN memberships ON group_name = principal
  WHERE principal <> 'account users'
), names AS (
  SELECT database, tableName, side, unnest([c, c || '.' || database, c || '.' || database || '.' || tableName]) AS securable
  FROM moved, (VALUES ('before', 'legacy'), ('after', 'modern')) v(side, c)
), h AS (SELECT DISTINCT database, tableName, side, principal, privilege FROM names JOIN held USING (side, securable))
SELECT database, tableName, principal, privilege, CASE side WHEN 'before' THEN 'LOST' ELSE 'GAINED' END AS change
FROM h WHERE NOT EXISTS (
  SELECT 1 FROM h o WHERE o.database = h.database AND o.tableName = h.tableName AND o.privilege = h.privilege
  AND o.side <> h.side AND o.principal IN (h.principal, 'account users'))
"""

EFFECTIVE_PRIVILEGES = GRANTS + """
, chosen AS (SELECT unnest(['analysts', 'user1@corp.example']) AS principal)
, ids AS (
  SELECT principal, principal AS identity FROM chosen
  UNION SELECT principal, 'account users' FROM chosen
  UNION SELECT c.principal, m.group_name FROM chosen c JOIN memberships m ON m.member = c.principal
), objs AS (
  SELECT 'CATALOG' AS securable_type, 'legacy' AS securable
  UNION SELECT 'SCHEMA', 'legacy.' || database FROM inv
  UNION SELECT 'TABLE', 'legacy.' || database || '.' || tableName FROM inv
)
SELECT DISTINCT i.principal, o.securable_type, o.securable, g.privilege, g.principal AS source_principal,
       g.securable AS source_securable
FROM objs o JOIN grants g ON (o.securable = g.securable OR starts_with(o.securable, g.securable || '.'))
JOIN ids i ON g.principal = i.identity
"""

CURRENT_OWNERS = """
SELECT securable_type, securable, arg_max(owner, seq) AS owner, arg_max(event_time, seq) AS since,
       arg_min(owner, seq) AS created_by, (count(*) - 1)::BIGINT AS transfers
FROM ownership_log GROUP BY securable_type, securable
"""

AUDIT_GRANT_AUTHORITY = f"""
WITH ev AS (SELECT DISTINCT ON (seq) seq, event_time, actor, securable_type, securable, privileges FROM grant_log),
adm AS (SELECT 'metastore admins' AS a UNION SELECT member FROM memberships WHERE group_name = 'metastore admins'),
x AS (
  SELECT e.*, (SELECT owner FROM ownership_log o WHERE o.securable_type = e.securable_type
               AND o.securable = e.securable AND o.seq < e.seq ORDER BY o.seq DESC LIMIT 1) AS owner
  FROM ev e
), y AS (
  SELECT seq, event_time, actor, securable_type, securable,
         (actor NOT IN (SELECT a FROM adm) AND actor IS DISTINCT FROM owner) AS not_authorized,
         list_sort(list_distinct(list_filter(list_transform(privileges, lambda p: replace(upper(trim(p)), '_', ' ')),
                                             lambda p: p NOT IN ({_KNOWN})))) AS unknown_privileges
  FROM x
)
SELECT * FROM y WHERE not_authorized OR len(unknown_privileges) > 0
"""

GRANT_LOG_QUARANTINE = f"""
WITH x AS (
  SELECT seq, action, securable_type,
         list_transform(privileges, lambda p: replace(upper(trim(p)), '_', ' ')) AS norm
  FROM grant_log
), r AS (
  SELECT seq,
    CASE WHEN action NOT IN ('GRANT', 'REVOKE') THEN 'BAD_ACTION'
         WHEN securable_type NOT IN ('METASTORE', 'CATALOG', 'SCHEMA', 'TABLE', 'EXTERNAL LOCATION') THEN 'BAD_TYPE'
         WHEN len(list_filter(norm, lambda p: p IN ({_KNOWN}))) = 0 THEN 'NO_KNOWN_PRIVILEGE'
         WHEN len(list_filter(norm, lambda p: p IN ({_KNOWN}))) < len(norm) THEN 'PARTLY_UNKNOWN' END AS reason
  FROM x
)
SELECT seq, any_value(reason) AS reason, count(*)::BIGINT AS n_copies FROM r GROUP BY seq
HAVING any_value(reason) IS NOT NULL
"""

TRANSITIVE_GROUP_MEMBERSHIP = """
WITH RECURSIVE edges AS (SELECT DISTINCT member, group_name FROM memberships),
tc(member, group_name, depth) AS (
  SELECT member, group_name, 1 FROM edges
  UNION
  SELECT tc.member, e.group_name, tc.depth + 1 FROM tc JOIN edges e ON tc.group_name = e.member WHERE tc.depth < 32
)
SELECT member, group_name, min(depth)::INTEGER AS depth FROM tc GROUP BY member, group_name
"""

RESOLVE_NAMES = GRANTS + "SELECT request_id, catalog, database, tableName, known FROM resolved"

_DECIDE = """
, decided AS (
  SELECT r.*,
    CASE WHEN NOT known THEN 'NO_SUCH_OBJECT'
      WHEN NOT EXISTS (SELECT 1 FROM grants g JOIN ids i ON g.principal = i.identity
                       WHERE i.principal = r.principal AND g.privilege = 'USE CATALOG' AND g.securable = r.catalog)
        THEN 'NO_USE_CATALOG'
      WHEN NOT EXISTS (SELECT 1 FROM grants g JOIN ids i ON g.principal = i.identity
                       WHERE i.principal = r.principal AND g.privilege = 'USE SCHEMA'
                         AND g.securable IN (r.catalog, r.catalog || '.' || r.database))
        THEN 'NO_USE_SCHEMA'
      WHEN NOT EXISTS (SELECT 1 FROM grants g JOIN ids i ON g.principal = i.identity
                       WHERE i.principal = r.principal AND g.privilege = r.action
                         AND g.securable IN (r.catalog, r.catalog || '.' || r.database,
                                             r.catalog || '.' || r.database || '.' || r.tableName))
        THEN 'NO_PRIVILEGE'
      ELSE 'ALLOWED' END AS decision
  FROM resolved r
)
"""

_IDS_DIRECT = """
, ids AS (
  SELECT DISTINCT principal, principal AS identity FROM resolved
  UNION SELECT DISTINCT principal, 'account users' FROM resolved
  UNION SELECT DISTINCT r.principal, m.group_name FROM resolved r JOIN memberships m ON m.member = r.principal
)
"""

_IDS_NESTED = """
, tc AS (
  SELECT member, group_name FROM (
    WITH RECURSIVE edges AS (SELECT DISTINCT member, group_name FROM memberships),
    t(member, group_name, depth) AS (
      SELECT member, group_name, 1 FROM edges
      UNION SELECT t.member, e.group_name, t.depth + 1 FROM t JOIN edges e ON t.group_name = e.member WHERE t.depth < 32)
    SELECT DISTINCT member, group_name FROM t)
), ids AS (
  SELECT DISTINCT principal, principal AS identity FROM resolved
  UNION SELECT DISTINCT principal, 'account users' FROM resolved
  UNION SELECT DISTINCT r.principal, m.group_name FROM resolved r JOIN tc m ON m.member = r.principal
)
"""

ACCESS_CHECK_BATCH = GRANTS + _IDS_DIRECT + _DECIDE + """
SELECT request_id, principal, action, catalog, database, tableName, decision FROM decided
"""

NESTED_ACCESS_CHECK = GRANTS + _IDS_NESTED + _DECIDE + """
SELECT request_id, principal, action, catalog, database, tableName, decision FROM decided
"""

DENIED_REQUESTS_DAILY = GRANTS + _IDS_DIRECT + _DECIDE + """
SELECT CAST(ts AS DATE) AS day, decision, count(*)::BIGINT AS n_requests,
       count(DISTINCT principal)::BIGINT AS n_principals
FROM decided GROUP BY ALL
"""

CHECK_FILE_ACCESS = GRANTS + """
, fr AS (SELECT request_id, principal, action, path FROM access_requests WHERE path IS NOT NULL)
, locs AS (SELECT name, CASE WHEN ends_with(url, '/') THEN left(url, length(url) - 1) ELSE url END AS u
           FROM ext_locations)
, located AS (
  SELECT fr.*, (SELECT name FROM locs l WHERE fr.path = l.u OR starts_with(fr.path, l.u || '/')
                ORDER BY length(l.u) DESC, name LIMIT 1) AS location_name
  FROM fr
), ids AS (
  SELECT DISTINCT principal, principal AS identity FROM fr
  UNION SELECT DISTINCT principal, 'account users' FROM fr
  UNION SELECT DISTINCT r.principal, m.group_name FROM fr r JOIN memberships m ON m.member = r.principal
)
SELECT request_id, principal, action, location_name,
  CASE WHEN location_name IS NULL THEN 'NO_LOCATION'
       WHEN NOT EXISTS (SELECT 1 FROM grants g JOIN ids i ON g.principal = i.identity
                        WHERE i.principal = located.principal AND g.securable_type = 'EXTERNAL LOCATION'
                          AND g.securable = located.location_name AND g.privilege = located.action)
         THEN 'NO_PRIVILEGE'
       ELSE 'ALLOWED' END AS decision
FROM located
"""

TOP_REQUESTED_TABLES = GRANTS + """
, c AS (
  SELECT catalog, database, tableName, count(*)::BIGINT AS n_requests,
         count(DISTINCT principal)::BIGINT AS n_principals
  FROM resolved WHERE known GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY n_requests DESC, catalog, database, tableName))::INTEGER AS rank,
       catalog, database, tableName, n_requests, n_principals
FROM c ORDER BY rank LIMIT 10
"""

READABLE_TABLES_PER_PRINCIPAL = GRANTS + """
, p AS (SELECT DISTINCT principal FROM access_requests)
, ids AS (
  SELECT principal, principal AS identity FROM p
  UNION SELECT principal, 'account users' FROM p
  UNION SELECT p.principal, m.group_name FROM p JOIN memberships m ON m.member = p.principal
), held AS (SELECT DISTINCT i.principal, g.privilege, g.securable FROM ids i JOIN grants g ON g.principal = i.identity)
, t AS (SELECT DISTINCT database, tableName FROM inv)
, pt AS (SELECT p.principal, t.database, t.tableName FROM p, t)
SELECT p.principal, coalesce(c.n, 0)::BIGINT AS readable_tables
FROM p LEFT JOIN (
  SELECT principal, count(*) AS n FROM pt WHERE
    EXISTS (SELECT 1 FROM held h WHERE h.principal = pt.principal AND h.privilege = 'USE CATALOG'
            AND h.securable = 'legacy')
    AND EXISTS (SELECT 1 FROM held h WHERE h.principal = pt.principal AND h.privilege = 'USE SCHEMA'
                AND h.securable IN ('legacy', 'legacy.' || pt.database))
    AND EXISTS (SELECT 1 FROM held h WHERE h.principal = pt.principal AND h.privilege = 'SELECT'
                AND h.securable IN ('legacy', 'legacy.' || pt.database, 'legacy.' || pt.database || '.' || pt.tableName))
  GROUP BY principal) c USING (principal)
"""

UNUSED_GRANTS = GRANTS + """
SELECT g.* FROM grants g
WHERE g.securable_type = 'TABLE' AND g.principal <> 'account users'
  AND g.principal NOT IN (SELECT group_name FROM memberships)
  AND NOT EXISTS (SELECT 1 FROM resolved r WHERE r.principal = g.principal
                  AND r.catalog || '.' || r.database || '.' || r.tableName = g.securable)
"""

APPROX_HEAVY_REQUEST_TABLES = """
WITH n AS (SELECT lower(replace(name, '`', '')) AS name FROM access_requests WHERE name IS NOT NULL),
c AS (SELECT name, count(*)::BIGINT AS est_requests FROM n GROUP BY name)
SELECT name, est_requests FROM c WHERE est_requests >= 0.01 * (SELECT count(*) FROM n)
"""
