"""Independent SQL statements (DuckDB dialect) of the planning, history and attempt-log jobs."""

from tableshift.plans import storage_sql
from tableshift.plans.inventory_sql import INVENTORY

_Q = "'`' || replace({x}, '`', '``') || '`'"


def _quoted(*parts: str) -> str:
    return " || '.' || ".join(_Q.format(x=p) for p in parts)


MIGRATE_CATALOG = INVENTORY + f"""
, r AS (
  SELECT *, CASE WHEN type = 'MANAGED' AND starts_with(location, 'hdfs:/warehouse/') THEN 'CLONE_TABLE'
                 WHEN type = 'MANAGED' THEN 'EXTERNALIZE' WHEN type = 'EXTERNAL' THEN 'REGISTER'
                 ELSE 'SKIP' END AS route
  FROM inv
)
SELECT database, tableName, route, {_quoted("'legacy'", "database", "tableName")} AS source_name,
       {_quoted("'modern'", "database", "tableName")} AS dest_name,
       CASE WHEN route = 'SKIP' THEN 'SKIPPED' WHEN provider_uncertain THEN 'UNSUPPORTED'
            WHEN route = 'CLONE_PATH' AND lower(provider) NOT IN ('parquet', 'orc', 'csv', 'json') THEN 'UNSUPPORTED'
            ELSE 'DRY_RUN' END AS status
FROM r
"""

REGISTER_EXTERNAL_TABLES = INVENTORY + """
SELECT database, tableName, provider, type, location,
       CASE WHEN EXISTS (SELECT 1 FROM dest_listing d WHERE d.database = inv.database AND d.tableName = inv.tableName)
            THEN 'EXISTS' ELSE 'CREATE' END AS action
FROM inv WHERE type = 'EXTERNAL'
"""

CLONE_MANAGED_TABLES = INVENTORY + f"""
SELECT database, tableName, {_quoted("'legacy'", "database", "tableName")} AS source_name,
       {_quoted("'modern'", "database", "tableName")} AS dest_name,
       regexp_extract_all(regexp_extract(information, '(?:^|\\n)Partition Columns: ([^\\n]*)', 1), '`([^`]*)`', 1)
         AS partition_columns,
       CASE WHEN EXISTS (SELECT 1 FROM dest_listing d WHERE d.database = inv.database AND d.tableName = inv.tableName)
            THEN 'REPLACE' ELSE 'CREATE' END AS action
FROM inv WHERE type = 'MANAGED'
"""

CLONE_EXTERNAL_PATHS = INVENTORY + """
SELECT database, tableName, provider, location,
       CASE WHEN NOT provider_uncertain AND lower(provider) IN ('parquet', 'orc', 'csv', 'json') THEN 'COPY'
            ELSE 'UNSUPPORTED' END AS action
FROM inv WHERE type = 'EXTERNAL'
"""

EXTERNALIZE_MOUNTED_TABLES = INVENTORY + """
SELECT database, tableName, location FROM inv
WHERE type = 'MANAGED' AND NOT starts_with(location, 'hdfs:/warehouse/')
"""

CREATE_MISSING_SCHEMAS = INVENTORY + """
SELECT DISTINCT 'modern' AS catalog_name, database AS database_name,
       CASE WHEN database IN (SELECT database FROM dest_listing) THEN 'EXISTS' ELSE 'CREATE' END AS action
FROM inv
"""

PLAN_EXTERNAL_LOCATIONS = INVENTORY + """
SELECT name AS database_name, locationUri AS database_location, 'migration-credential' AS credential,
       CASE WHEN name IN (SELECT name FROM ext_locations) THEN 'EXISTS'
            WHEN locationUri IS NULL OR locationUri = '' THEN 'NO_LOCATION' ELSE 'CREATE' END AS action
FROM schemas
"""

PLAN_MISSING_LOCATIONS = storage_sql.LOCATION_COVERAGE.rsplit("SELECT", 1)[0] + r"""
, folders AS (
  SELECT b.database, regexp_extract(b.location, '^([^/:]+:)?(//[^/]*)?(/+[^/]+)?') AS folder
  FROM best b JOIN phys p USING (database, tableName)
  WHERE b.location_name IS NULL AND b.location <> '' AND NOT (p.type = 'MANAGED' AND starts_with(b.location, 'hdfs:/warehouse/'))
), merged AS (
  SELECT database, (SELECT o.folder FROM folders o WHERE f.folder = o.folder OR starts_with(f.folder, o.folder || '/')
                    ORDER BY length(o.folder) LIMIT 1) AS url
  FROM folders f
), planned AS (
  SELECT url, regexp_extract(url, '[^/]*$') AS segment, list_sort(list(DISTINCT database)) AS databases, count(*)::BIGINT AS n_tables
  FROM merged GROUP BY url
)
SELECT url, CASE WHEN count(*) OVER (PARTITION BY lower(segment)) > 1 OR lower(segment) IN (SELECT lower(name) FROM ext_locations)
                 THEN segment || '_' || md5(url) ELSE segment END AS name, databases, n_tables
FROM planned
"""

SYNC = INVENTORY + r"""
, d AS (
  SELECT database, tableName, arg_max(information, listed_at) AS information FROM dest_listing GROUP BY ALL
), dp AS (
  SELECT database, tableName,
    regexp_extract(information, '(?:^|\n)Type: ([^\n]*)', 1) AS type,
    CASE WHEN regexp_extract(information, '(?:^|\n)Serde Library: ([^\n]*)', 1) = 'org.apache.hadoop.hive.ql.io.orc.OrcSerde' THEN 'ORC'
         WHEN regexp_extract(information, '(?:^|\n)Provider: ([^\n]*)', 1) = 'hive' THEN 'parquet'
         ELSE regexp_extract(information, '(?:^|\n)Provider: ([^\n]*)', 1) END AS provider,
    regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1) AS raw_location,
    regexp_extract(information, '(?s)(?:^|\n)Schema: root(?:\n|$)(.*)', 1) AS cols
  FROM d
), dd AS (
  SELECT *, CASE WHEN ends_with(raw_location, '/') THEN left(raw_location, length(raw_location) - 1)
                 ELSE raw_location END AS location FROM dp
), s AS (
  SELECT database, tableName, type, provider, location,
         regexp_extract(information, '(?s)(?:^|\n)Schema: root(?:\n|$)(.*)', 1) AS cols FROM inv
), actions AS (
  SELECT coalesce(s.database, dd.database) AS database, coalesce(s.tableName, dd.tableName) AS tableName,
    CASE WHEN s.tableName IS NULL THEN 'DEST_ONLY' WHEN s.type <> 'EXTERNAL' THEN 'NOT_EXTERNAL'
         WHEN dd.tableName IS NULL THEN 'CREATE'
         WHEN s.provider IS DISTINCT FROM dd.provider OR s.location IS DISTINCT FROM dd.location
              OR s.cols IS DISTINCT FROM dd.cols THEN 'UPDATE'
         ELSE 'UNCHANGED' END AS action,
    s.location AS source_location, dd.location AS dest_location
  FROM s FULL OUTER JOIN dd ON s.database = dd.database AND s.tableName = dd.tableName
)
"""

SYNC_TABLES_JOB = SYNC + "SELECT * FROM actions"

SYNC_SCHEMAS_JOB = SYNC + """
SELECT database, action, count(*)::BIGINT AS n_tables FROM actions
WHERE database IN (SELECT name FROM schema_listing) GROUP BY ALL
"""

DROP_IMPACT = INVENTORY + """
SELECT database, tableName, type, location,
       CASE WHEN type = 'MANAGED' THEN 'DELETE_FILES' WHEN type = 'EXTERNAL' THEN 'KEEP_FILES'
            ELSE 'REMOVE_VIEW' END AS effect
FROM inv WHERE database IN ('clickstream', 'no_such_schema')
   OR database || '.' || tableName IN ('clickstream.events_raw')
"""

_COLS = r"""
  SELECT database, tableName, information,
         list_filter(string_split(regexp_extract(information, '(?s)(?:^|\n)Schema: root(?:\n|$)(.*)', 1), chr(10)),
                     lambda l: starts_with(l, ' |-- ')) AS ls
"""

SCHEMA_DRIFT_REPORT = INVENTORY + f"""
, d AS (SELECT database, tableName, arg_max(information, listed_at) AS information FROM dest_listing GROUP BY ALL)
, sl AS ({_COLS} FROM inv WHERE (database, tableName) IN (SELECT (database, tableName) FROM d))
, dl AS ({_COLS} FROM d WHERE (database, tableName) IN (SELECT (database, tableName) FROM inv))
, sc AS (
  SELECT database, tableName,
         regexp_extract(l, '^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$', 1) AS column_name,
         regexp_extract(l, '^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$', 2) AS t,
         regexp_extract(l, '^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$', 3) AS n
  FROM (SELECT database, tableName, unnest(ls) AS l FROM sl)
), dc AS (
  SELECT database, tableName,
         regexp_extract(l, '^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$', 1) AS column_name,
         regexp_extract(l, '^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$', 2) AS t,
         regexp_extract(l, '^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$', 3) AS n
  FROM (SELECT database, tableName, unnest(ls) AS l FROM dl)
)
SELECT coalesce(sc.database, dc.database) AS database, coalesce(sc.tableName, dc.tableName) AS tableName,
       coalesce(sc.column_name, dc.column_name) AS column_name,
       CASE WHEN sc.t IS NULL THEN 'ADDED' WHEN dc.t IS NULL THEN 'REMOVED' ELSE 'TYPE_CHANGED' END AS change,
       sc.t AS source_type, dc.t AS dest_type
FROM sc FULL OUTER JOIN dc ON sc.database = dc.database AND sc.tableName = dc.tableName
  AND sc.column_name = dc.column_name
WHERE sc.t IS NULL OR dc.t IS NULL OR sc.t <> dc.t OR sc.n <> dc.n
"""

_FIELDS = r"""
    regexp_extract(information, '(?:^|\n)Type: ([^\n]*)', 1) AS type,
    CASE WHEN regexp_extract(information, '(?:^|\n)Serde Library: ([^\n]*)', 1) = 'org.apache.hadoop.hive.ql.io.orc.OrcSerde' THEN 'ORC'
         WHEN regexp_extract(information, '(?:^|\n)Provider: ([^\n]*)', 1) = 'hive' THEN 'parquet'
         ELSE regexp_extract(information, '(?:^|\n)Provider: ([^\n]*)', 1) END AS provider,
    CASE WHEN ends_with(regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1), '/')
         THEN left(regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1),
                   length(regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1)) - 1)
         ELSE regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1) END AS location,
    regexp_extract(information, '(?:^|\n)Last Access: ([^\n]*)', 1) AS last_access,
    regexp_extract(information, '(?:^|\n)Owner: ([^\n]*)', 1) AS owner,
    regexp_extract(information, '(?s)(?:^|\n)Schema: root(?:\n|$)(.*)', 1) AS columns
"""

INVENTORY_CHANGES = f"""
WITH u AS (SELECT * FROM table_listing WHERE NOT isTemporary AND information IS NOT NULL),
b AS (SELECT database, tableName, arg_max(information, listed_at) AS information FROM u
      WHERE listed_at < TIMESTAMP '2025-01-07 00:00:00' GROUP BY ALL),
a AS (SELECT database, tableName, arg_max(information, listed_at) AS information FROM u
      WHERE listed_at >= TIMESTAMP '2025-01-07 00:00:00' GROUP BY ALL),
bf AS (SELECT database, tableName, {_FIELDS} FROM b),
af AS (SELECT database, tableName, {_FIELDS} FROM a),
pairs AS (
  SELECT bf.database, bf.tableName,
    [('type', bf.type, af.type), ('provider', bf.provider, af.provider), ('location', bf.location, af.location),
     ('last_access', bf.last_access, af.last_access), ('owner', bf.owner, af.owner),
     ('columns', bf.columns, af.columns)] AS f
  FROM bf JOIN af USING (database, tableName)
), x AS (SELECT database, tableName, unnest(f) AS v FROM pairs)
SELECT database, tableName, v[1] AS field, v[2] AS old_value, v[3] AS new_value FROM x
WHERE v[2] IS DISTINCT FROM v[3]
"""

TABLE_INVENTORY_HISTORY = f"""
WITH u AS (
  SELECT DISTINCT ON (database, tableName, listed_at) database, tableName, listed_at, information
  FROM table_listing WHERE NOT isTemporary AND information IS NOT NULL
), f AS (SELECT database, tableName, listed_at, {_FIELDS} FROM u),
l AS (
  SELECT *, lag((type, provider, location, owner, columns)) OVER (PARTITION BY database, tableName ORDER BY listed_at) AS prev
  FROM f
), s AS (
  SELECT database, tableName, listed_at AS valid_from, type, provider, location, owner FROM l
  WHERE prev IS NULL OR prev IS DISTINCT FROM (type, provider, location, owner, columns)
)
SELECT database, tableName, valid_from,
       lead(valid_from) OVER (PARTITION BY database, tableName ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY database, tableName ORDER BY valid_from) IS NULL AS is_current,
       type, provider, location, owner
FROM s
"""

LISTING_QUARANTINE = r"""
WITH latest AS (
  SELECT database, tableName, max(listed_at) AS m FROM table_listing
  WHERE NOT isTemporary AND information IS NOT NULL GROUP BY ALL
), r AS (
  SELECT t.database, t.tableName, t.listed_at,
    CASE WHEN information IS NULL THEN 'NULL_INFORMATION'
         WHEN isTemporary THEN 'TEMPORARY'
         WHEN NOT regexp_matches(information, '(?:^|\n)Type: ') THEN 'NO_TYPE'
         WHEN (regexp_matches(information, '(?:^|\n)Table: ')
               AND regexp_extract(information, '(?:^|\n)Table: ([^\n]*)', 1) <> t.tableName)
           OR (regexp_matches(information, '(?:^|\n)Database: ')
               AND regexp_extract(information, '(?:^|\n)Database: ([^\n]*)', 1) <> t.database) THEN 'NAME_MISMATCH'
         WHEN l.m > t.listed_at THEN 'SUPERSEDED' END AS reason
  FROM table_listing t LEFT JOIN latest l ON l.database = t.database AND l.tableName = t.tableName
)
SELECT database, tableName, listed_at, any_value(reason) AS reason, count(*)::BIGINT AS n_rows
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

_LATEST = """
WITH real AS (SELECT * FROM move_attempts WHERE NOT dry_run),
l0 AS (
  SELECT database, tableName, arg_max({'run_id': run_id, 'route': route, 'error': error},
                                      (started_at, attempt_id)) AS x,
         count(*)::BIGINT AS attempts, bool_or(error = 'Complete') AS done
  FROM real GROUP BY ALL
), l AS (SELECT database, tableName, x.run_id, x.route, x.error, attempts, done FROM l0), st AS (
  SELECT database, tableName, run_id, route,
         CASE WHEN error = 'Complete' THEN 'Complete' WHEN error IS NULL THEN 'INCOMPLETE' ELSE 'FAILED' END AS status,
         CASE WHEN error <> 'Complete' THEN substr(error, 1, 200) END AS error, attempts, done,
         error AS full_error
  FROM l
)
"""

MIGRATION_STATUS_REPORT = _LATEST + "SELECT database, tableName, run_id, route, status, error, attempts FROM st"

RESUME_MIGRATION = INVENTORY + _LATEST.replace("WITH real AS", ", real AS") + """
, w AS (
  SELECT database, tableName,
         CASE WHEN type = 'MANAGED' AND starts_with(location, 'hdfs:/warehouse/') THEN 'CLONE_TABLE'
              WHEN type = 'MANAGED' THEN 'EXTERNALIZE' WHEN type = 'EXTERNAL' THEN 'REGISTER' ELSE 'SKIP' END AS route
  FROM inv
)
SELECT w.database, w.tableName, w.route, coalesce(st.attempts, 0)::BIGINT AS attempts, st.full_error AS last_error
FROM w LEFT JOIN st USING (database, tableName)
WHERE w.route <> 'SKIP' AND NOT coalesce(st.done, false)
"""

MIGRATION_PROGRESS = INVENTORY + _LATEST.replace("WITH real AS", ", real AS") + """
, w AS (
  SELECT database, tableName,
         CASE WHEN type = 'MANAGED' AND starts_with(location, 'hdfs:/warehouse/') THEN 'CLONE_TABLE'
              WHEN type = 'MANAGED' THEN 'EXTERNALIZE' WHEN type = 'EXTERNAL' THEN 'REGISTER' ELSE 'SKIP' END AS route
  FROM inv
)
SELECT w.database, w.route, coalesce(st.status, 'PENDING') AS status, count(*)::BIGINT AS n_tables
FROM w LEFT JOIN st USING (database, tableName) WHERE w.route <> 'SKIP' GROUP BY ALL
"""

MIGRATION_WAVE_PLAN = storage_sql.FILES + _LATEST.replace("WITH real AS", ", real AS") + """
, w AS (
  SELECT database, tableName,
         CASE WHEN type = 'MANAGED' AND starts_with(location, 'hdfs:/warehouse/') THEN 'CLONE_TABLE'
              WHEN type = 'MANAGED' THEN 'EXTERNALIZE' WHEN type = 'EXTERNAL' THEN 'REGISTER' ELSE 'SKIP' END AS route
  FROM inv
), rest AS (
  SELECT w.database, w.tableName, w.route FROM w LEFT JOIN st USING (database, tableName)
  WHERE w.route <> 'SKIP' AND NOT coalesce(st.done, false)
), p AS (
  SELECT rest.*, coalesce(d.size_bytes, 0)::BIGINT AS size_bytes, coalesce(d.num_files, 0)::BIGINT AS num_files
  FROM rest LEFT JOIN detail d USING (database, tableName)
), r AS (
  SELECT *, coalesce(sum(size_bytes) OVER (ORDER BY size_bytes DESC, database, tableName
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS bytes_before
  FROM p
)
SELECT (floor(bytes_before / 1099511627776) + 1)::INTEGER AS wave, database, tableName, route, size_bytes, num_files,
       bytes_before
FROM r
"""
