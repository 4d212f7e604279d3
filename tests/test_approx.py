"""Approximate jobs stay within their stated error bounds against exact DuckDB figures."""

from tableshift.plans import access_jobs
from tableshift.plans import access_sql
from tests.oracle import connect, data_root


def test_distinct_readers_within_five_percent(spark):
    folder = data_root() / "sf0.01"
    got = {(r.catalog, r.database, r.tableName): (r.approx_principals, r.n_requests)
           for r in access_jobs.approx_distinct_readers_per_table(spark, str(folder)).collect()}
    con = connect(folder)
    exact = con.sql(access_sql.GRANTS + """
        SELECT catalog, database, tableName, count(DISTINCT principal), count(*) FROM resolved WHERE known
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for c, d, t, n_p, n_r in exact:
        approx, n_req = got[(c, d, t)]
        assert n_req == n_r
        assert abs(approx - n_p) <= 0.05 * n_p
