"""Independent SQL statements (DuckDB dialect) of the final results the streams must reach.

A stream's final table equals the batch result over the whole log, so most reuse the batch statements.
"""

from tableshift.plans import access_sql, storage_sql

GRANT_STREAM_CURRENT_GRANTS = access_sql.REFRESH_CURRENT_GRANTS
ACCESS_DECISION_STREAM = access_sql.ACCESS_CHECK_BATCH
GRANT_AUDIT_STREAM = access_sql.AUDIT_GRANT_AUTHORITY

FILE_LISTING_STREAM_DETAIL = storage_sql.FILES + """
SELECT database, tableName, num_files::BIGINT AS num_files, size_bytes::BIGINT AS size_bytes, last_modified
FROM per
"""

GRANT_EVENTS_PER_DAY_STREAM = """
WITH e AS (SELECT DISTINCT ON (seq) seq, event_time, action, principal FROM grant_log)
SELECT CAST(event_time AS DATE) AS day, action, count(*)::BIGINT AS n_events,
       count(DISTINCT principal)::BIGINT AS n_principals
FROM e GROUP BY ALL
"""
