"""Independent SQL statements (DuckDB dialect) of the inventory jobs' results.

Exports are registered as views under their names. The shared ``INVENTORY`` prefix spells out the
parsing rules once: latest run per table, anchored ``Label: value`` fields, provider normalisation.
"""

INVENTORY = r"""
WITH cur AS (
  SELECT database, tableName, arg_max(information, listed_at) AS information, max(listed_at) AS listed_at
  FROM table_listing WHERE NOT isTemporary AND information IS NOT NULL
  GROUP BY database, tableName
), raw AS (
  SELECT database, tableName, information, listed_at,
    regexp_extract(information, '(?:^|\n)Catalog: ([^\n]*)', 1) AS catalog,
    regexp_extract(information, '(?:^|\n)Type: ([^\n]*)', 1) AS type,
    regexp_extract(information, '(?:^|\n)Provider: ([^\n]*)', 1) AS raw_provider,
    regexp_extract(information, '(?:^|\n)Serde Library: ([^\n]*)', 1) AS serde_library,
    regexp_extract(information, '(?:^|\n)Location: ([^\n]*)', 1) AS raw_location,
    regexp_extract(information, '(?:^|\n)Created Time: ([^\n]*)', 1) AS created_time,
    regexp_extract(information, '(?:^|\n)Last Access: ([^\n]*)', 1) AS last_access
  FROM cur
), inv AS (
  SELECT catalog, database, tableName, type,
    CASE WHEN serde_library = 'org.apache.hadoop.hive.ql.io.orc.OrcSerde' THEN 'ORC'
         WHEN raw_provider = 'hive' THEN 'parquet' ELSE raw_provider END AS provider,
    (raw_provider = 'hive' AND serde_library NOT IN ('org.apache.hadoop.hive.ql.io.orc.OrcSerde',
      'org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe')) AS provider_uncertain,
    CASE WHEN ends_with(raw_location, '/') THEN left(raw_location, length(raw_location) - 1)
         ELSE raw_location END AS location,
    serde_library, created_time, last_access,
    try_strptime(substr(created_time, 5), '%b %d %H:%M:%S UTC %Y') AS created_at,
    listed_at, information
  FROM raw
), schemas0 AS (
  SELECT name, arg_max({'catalog': catalog, 'description': description, 'locationUri': locationUri},
                       listed_at) AS x
  FROM schema_listing GROUP BY name
), schemas AS (SELECT name, x.catalog, x.description, x.locationUri FROM schemas0)
"""

BUILD_CATALOG_INVENTORY = INVENTORY + """
SELECT catalog, database, tableName, type, provider, provider_uncertain, location, serde_library,
       created_time, last_access, created_at, listed_at
FROM inv WHERE database IN (SELECT name FROM schema_listing)
"""

ROUTE_COUNTS_BY_PROVIDER = INVENTORY + """
SELECT CASE WHEN type = 'MANAGED' AND starts_with(location, 'hdfs:/warehouse/') THEN 'CLONE_TABLE'
            WHEN type = 'MANAGED' THEN 'EXTERNALIZE' WHEN type = 'EXTERNAL' THEN 'REGISTER'
            ELSE 'SKIP' END AS route,
       provider, count(*)::BIGINT AS n_tables
FROM inv GROUP BY ALL
"""

SCHEMA_INVENTORY = INVENTORY + """
SELECT s.catalog, s.name AS database, s.description, s.locationUri AS location,
       (SELECT count(*) FROM inv WHERE inv.database = s.name)::BIGINT AS n_tables
FROM schemas s
"""

INVENTORY_COUNTS = INVENTORY + """
, t AS (SELECT * FROM inv WHERE database IN (SELECT name FROM schema_listing))
SELECT 'schemas' AS metric, (SELECT count(DISTINCT name) FROM schema_listing)::BIGINT AS n
UNION ALL SELECT 'schemas_filtered', (SELECT count(DISTINCT name) FROM schema_listing)::BIGINT
UNION ALL SELECT 'tables', (SELECT count(*) FROM t)::BIGINT
UNION ALL SELECT 'detail_rows', (SELECT count(*) FROM t WHERE type IN ('MANAGED', 'EXTERNAL'))::BIGINT
UNION ALL SELECT 'off_root', (SELECT count(*) FROM t WHERE type = 'MANAGED'
                                AND NOT starts_with(location, 'hdfs:/warehouse/'))::BIGINT
"""

PREVIEW_TABLES = INVENTORY + """
SELECT database, tableName, type, provider, location FROM inv
ORDER BY database COLLATE "C", tableName COLLATE "C" LIMIT 4
"""

STRIP_SCHEMA_SECTION = r"""
SELECT database, tableName, listed_at,
       CASE WHEN strpos(information, chr(10) || 'Schema:') > 0
            THEN left(information, strpos(information, chr(10) || 'Schema:') - 1)
            ELSE information END AS header
FROM table_listing WHERE information IS NOT NULL
"""

COLUMN_INVENTORY = INVENTORY + r"""
, cols AS (
  SELECT database, tableName, information,
         regexp_extract(information, '(?s)(?:^|\n)Schema: root(?:\n|$)(.*)', 1) AS coltext
  FROM inv
), lines AS (
  SELECT database, tableName, information,
         list_filter(string_split(coltext, chr(10)), lambda l: starts_with(l, ' |-- ')) AS ls
  FROM cols
), one AS (
  SELECT database, tableName, information, unnest(ls) AS line,
         unnest(generate_series(1, len(ls))) AS position
  FROM lines
)
SELECT database, tableName, position::INTEGER AS position,
  regexp_extract(line, '^ \|-- (.*): (.*) \(nullable = (true|false)\)$', 1) AS column_name,
  regexp_extract(line, '^ \|-- (.*): (.*) \(nullable = (true|false)\)$', 2) AS data_type,
  regexp_extract(line, '^ \|-- (.*): (.*) \(nullable = (true|false)\)$', 3) = 'true' AS nullable,
  list_contains(regexp_extract_all(regexp_extract(information, '(?:^|\n)Partition Columns: ([^\n]*)', 1),
                                   '`([^`]*)`', 1),
                regexp_extract(line, '^ \|-- (.*): (.*) \(nullable = (true|false)\)$', 1)) AS is_partition
FROM one
"""
