"""Properties: adding grants never removes access, for request decisions and readable-table counts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st_

from tableshift.operators import access as acc
from tableshift.sources.tables import SCHEMAS

RANK = {"NO_USE_CATALOG": 0, "NO_USE_SCHEMA": 1, "NO_PRIVILEGE": 2, "ALLOWED": 3}
T0 = dt.datetime(2024, 1, 1)
GRANTEES = ["u1", "u2", "g", "account users"]
SECURABLES = ["legacy", "legacy.d", "legacy.e", "legacy.d.t", "legacy.e.x"]
PRIVS = ["USE CATALOG", "USE SCHEMA", "SELECT", "MODIFY"]
GRANT = st_.tuples(st_.sampled_from(GRANTEES), st_.sampled_from(PRIVS), st_.sampled_from(SECURABLES))


def _grants(spark, rows):
    return spark.createDataFrame([(p, "TABLE", s, priv, 1, T0) for p, priv, s in rows],
                                 "principal string, securable_type string, securable string, privilege string, "
                                 "granted_seq long, granted_at timestamp_ntz")


@settings(max_examples=4, deadline=None)
@given(base=st_.sets(GRANT, max_size=8), extra=st_.sets(GRANT, min_size=1, max_size=4))
def test_more_grants_never_remove_access(spark, base, extra):
    members = spark.createDataFrame([("u1", "g")], "member string, group_name string")
    known = spark.createDataFrame([("legacy", "d", "t"), ("legacy", "e", "x")],
                                  "catalog string, database string, tableName string")
    reqs = spark.createDataFrame(
        [(i, T0, p, a, n, "legacy", None, None) for i, (p, a, n) in enumerate(
            [(p, a, n) for p in ("u1", "u2") for a in ("SELECT", "MODIFY") for n in ("d.t", "e.x")])],
        SCHEMAS["access_requests"])
    resolved = acc.resolve_names(reqs, known)
    edges = acc.membership_edges(members)
    before = {r.request_id: r.decision for r in
              acc.check_table_access(resolved, _grants(spark, base), edges).collect()}
    after = {r.request_id: r.decision for r in
             acc.check_table_access(resolved, _grants(spark, base | extra), edges).collect()}
    assert all(RANK[after[k]] >= RANK[before[k]] for k in before)
    tables = spark.createDataFrame([("d", "t"), ("e", "x")], "database string, tableName string")
    principals = spark.createDataFrame([("u1",), ("u2",)], "principal string")
    n0 = {r.principal: r.readable_tables for r in
          acc.readable_table_counts(principals, tables, _grants(spark, base), edges).collect()}
    n1 = {r.principal: r.readable_tables for r in
          acc.readable_table_counts(principals, tables, _grants(spark, base | extra), edges).collect()}
    assert all(n1[p] >= n0[p] for p in n0)
