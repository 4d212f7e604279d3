"""Independent SQL statements (DuckDB dialect) of what the copy jobs must produce from the source."""

PATH_SCAN = "SELECT * FROM legacy_ledger"

COPY_VERIFICATION = """
SELECT region, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS copy_rows, true AS equal
FROM legacy_ledger GROUP BY region
"""

LEDGER_UPSERT_COPY = """
SELECT DISTINCT ON (row_id) * FROM legacy_ledger ORDER BY row_id, updated_at DESC
"""

PARTITIONED_TABLE_ROUNDTRIP = """
SELECT f AS name_form, region, (2 * count(*))::BIGINT AS n_rows, (2 * sum(amount))::DECIMAL(38, 2) AS sum_amount
FROM legacy_ledger, (VALUES ('one_part'), ('two_part'), ('three_part')) v(f)
GROUP BY ALL
"""
