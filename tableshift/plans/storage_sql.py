"""Independent SQL statements (DuckDB dialect) of the storage jobs' results.

Coverage is stated directly as ``starts_with(path, location || '/')`` with the longest location
winning, rather than through prefix expansion, so these statements check the jobs' method too.
"""

from tableshift.plans.inventory_sql import INVENTORY

FILES = INVENTORY + r"""
, phys AS (SELECT * FROM inv WHERE type IN ('MANAGED', 'EXTERNAL'))
, own AS (
  SELECT location, database, tableName FROM phys WHERE location IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY database, tableName) = 1
), fm AS (
  SELECT f.path, f.length, f.modificationTime, o.database, o.tableName, o.location
  FROM data_files f JOIN own o ON starts_with(f.path, o.location || '/')
  QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY length(o.location) DESC) = 1
), dfiles AS (
  SELECT * FROM fm WHERE NOT regexp_matches(substr(path, length(location) + 2), '(^|/)[_.]')
), per AS (
  SELECT database, tableName, count(*) AS num_files, sum(length) AS size_bytes,
         max(modificationTime) AS last_modified
  FROM dfiles GROUP BY database, tableName
), detail AS (
  SELECT p.catalog, p.database, p.tableName, p.provider AS format, p.location, p.type,
         coalesce(per.num_files, 0)::BIGINT AS num_files, coalesce(per.size_bytes, 0)::BIGINT AS size_bytes,
         per.last_modified
  FROM phys p LEFT JOIN per USING (database, tableName)
)
"""

BUILD_TABLE_DETAIL_INVENTORY = FILES + """
SELECT catalog, database, tableName, format, location, num_files, size_bytes, last_modified FROM detail
"""

PARTITION_INVENTORY = FILES + r"""
, parted AS (
  SELECT database, tableName FROM inv WHERE type IN ('MANAGED', 'EXTERNAL')
    AND regexp_extract(information, '(?:^|\n)Partition Columns: ([^\n]*)', 1) <> ''
), pf AS (
  SELECT d.*, string_split(substr(path, length(location) + 2), '/') AS segs
  FROM dfiles d SEMI JOIN parted USING (database, tableName)
)
SELECT database, tableName,
       array_to_string(list_filter(segs[1:len(segs) - 1], lambda s: contains(s, '=')), '/') AS partition,
       count(*)::BIGINT AS num_files, sum(length)::BIGINT AS size_bytes, max(modificationTime) AS last_modified
FROM pf GROUP BY ALL
"""

SMALL_FILE_REPORT = FILES + """
SELECT database, tableName, count(*)::BIGINT AS num_files,
       count(*) FILTER (WHERE length < 16777216)::BIGINT AS small_files,
       avg(length::DOUBLE) AS avg_file_bytes,
       (count(*) FILTER (WHERE length < 16777216) >= 2
        AND count(*) FILTER (WHERE length < 16777216) * 2 > count(*)) AS candidate
FROM dfiles GROUP BY database, tableName
"""

STORAGE_BY_DATABASE = FILES + """
SELECT database, format, count(*)::BIGINT AS n_tables, sum(num_files)::BIGINT AS num_files,
       sum(size_bytes)::BIGINT AS size_bytes
FROM detail GROUP BY ROLLUP (database, format)
"""

ORPHAN_FILES = FILES + """
, locs AS (
  SELECT name, CASE WHEN ends_with(url, '/') THEN left(url, length(url) - 1) ELSE url END AS u FROM ext_locations
), orphan AS (
  SELECT * FROM data_files f WHERE NOT EXISTS (
    SELECT 1 FROM phys p WHERE p.location IS NOT NULL
      AND (f.path = p.location OR starts_with(f.path, p.location || '/')))
)
SELECT o.path, o.length, o.modificationTime,
       (SELECT name FROM locs l WHERE o.path = l.u OR starts_with(o.path, l.u || '/')
        ORDER BY length(l.u) DESC, name LIMIT 1) AS location_name
FROM orphan o
"""

STALE_TABLES = FILES + """
SELECT database, tableName, type, last_modified,
       CASE WHEN num_files = 0 THEN 'NO_FILES' ELSE 'STALE' END AS reason, size_bytes
FROM detail WHERE num_files = 0 OR last_modified < TIMESTAMP '2024-07-01 00:00:00'
"""

LARGEST_TABLES = FILES + """
SELECT (row_number() OVER (ORDER BY size_bytes DESC, database, tableName))::INTEGER AS rank,
       database, tableName, format, size_bytes, num_files
FROM detail ORDER BY size_bytes DESC, database, tableName LIMIT 20
"""

FILE_FORMAT_MISMATCH = FILES + """
, cls AS (
  SELECT DISTINCT database, tableName,
    CASE WHEN ends_with(path, '.parquet') THEN 'parquet' WHEN ends_with(path, '.orc') THEN 'orc'
         WHEN ends_with(path, '.csv') THEN 'csv' WHEN ends_with(path, '.json') THEN 'json'
         WHEN ends_with(path, '.avro') THEN 'avro' ELSE 'unknown' END AS c
  FROM dfiles
)
SELECT p.database, p.tableName, p.provider, list_sort(list(c)) AS file_formats
FROM cls JOIN phys p USING (database, tableName)
GROUP BY p.database, p.tableName, p.provider
HAVING bool_or(c <> CASE WHEN lower(p.provider) = 'delta' THEN 'parquet' ELSE lower(p.provider) END)
"""

LOCATION_COVERAGE = FILES + """
, locs AS (
  SELECT name, CASE WHEN ends_with(url, '/') THEN left(url, length(url) - 1) ELSE url END AS u FROM ext_locations
), best AS (
  SELECT p.database, p.tableName, p.location,
         (SELECT name FROM locs l WHERE p.location = l.u OR starts_with(p.location, l.u || '/')
          ORDER BY length(l.u) DESC, name LIMIT 1) AS location_name
  FROM phys p
)
SELECT database, tableName, location, location_name, location_name IS NOT NULL AS covered FROM best
"""

SHARED_TABLE_LOCATIONS = FILES + """
, t AS (SELECT database, tableName, location, type FROM phys WHERE location <> '')
SELECT a.database, a.tableName, b.database AS other_database, b.tableName AS other_tableName,
       CASE WHEN a.location = b.location THEN 'SAME' ELSE 'INSIDE' END AS relation,
       a.type = 'MANAGED' AS a_managed
FROM t a JOIN t b ON (a.location = b.location OR starts_with(b.location, a.location || '/'))
 AND NOT (a.database = b.database AND a.tableName = b.tableName)
"""

OVERLAPPING_LOCATIONS = """
WITH l AS (
  SELECT name, url, CASE WHEN ends_with(url, '/') THEN left(url, length(url) - 1) ELSE url END AS u
  FROM ext_locations
)
SELECT c.name, c.url, p.name AS parent_name, p.url AS parent_url, c.u = p.u AS same_url
FROM l c JOIN l p ON c.name <> p.name AND (c.u = p.u OR starts_with(c.u, p.u || '/'))
"""

LOCATION_STORAGE_SUMMARY = FILES + """
, locs AS (SELECT name, url, CASE WHEN ends_with(url, '/') THEN left(url, length(url) - 1) ELSE url END AS u
           FROM ext_locations)
, own_l AS (SELECT u, min(name) AS name FROM locs GROUP BY u)
, f AS (
  SELECT f.path, f.length, o.name FROM data_files f JOIN own_l o ON f.path = o.u OR starts_with(f.path, o.u || '/')
  QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY length(o.u) DESC) = 1
), t AS (
  SELECT p.database, p.tableName, o.name FROM phys p JOIN own_l o ON p.location = o.u OR starts_with(p.location, o.u || '/')
  QUALIFY row_number() OVER (PARTITION BY p.database, p.tableName ORDER BY length(o.u) DESC) = 1
)
SELECT l.name, l.url, (SELECT count(*) FROM t WHERE t.name = l.name)::BIGINT AS n_tables,
       (SELECT count(*) FROM f WHERE f.name = l.name)::BIGINT AS num_files,
       coalesce((SELECT sum(length) FROM f WHERE f.name = l.name), 0)::BIGINT AS size_bytes
FROM ext_locations l
"""

STORAGE_GROWTH_BY_MONTH = FILES + """
SELECT database, tableName, CAST(date_trunc('month', modificationTime) AS DATE) AS month,
       count(*)::BIGINT AS num_files, sum(length)::BIGINT AS size_bytes
FROM dfiles GROUP BY ALL
"""
