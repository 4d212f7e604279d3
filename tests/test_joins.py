"""Joins broadcast only what is small for Spark's driver, and shuffle the rest without copying it."""

import pytest
from pyspark.sql import functions as F

from tableshift.operators import access, cutover, graphs, joins
from tableshift.plans import access_jobs


def test_a_side_of_many_rows_is_neither_broadcast_nor_multiplied(spark):
    names = joins.materialize(spark.range(60_000).select(F.concat(F.lit("table_"), "id").alias("name"), F.lit(True).alias("known")))
    asked = spark.range(90_000).select((F.col("id") % 70_000).alias("n")).select(F.concat(F.lit("table_"), "n").alias("name"))
    found = joins.join_small(asked, names, ["name"], "left")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "Generate" not in plan
    assert found.count() == 90_000 and found.filter("known").count() == 80_000


def test_few_readers_are_counted_exactly_however_coarse_the_sketch(spark, tmp_path):
    requests = spark.range(5_000).selectExpr(
        "id AS request_id", "timestamp_ntz'2024-01-01 00:00:00' AS ts", "concat('reader', id % 700) AS principal", "'SELECT' AS action",
        "'sales.orders' AS name", "CAST(NULL AS string) AS current_catalog", "CAST(NULL AS string) AS current_schema", "CAST(NULL AS string) AS path")
    requests.write.parquet(f"{tmp_path}/access_requests.parquet")
    listing = ("database string, tableName string, isTemporary boolean, information string, listed_at timestamp_ntz")
    spark.createDataFrame([], listing).write.parquet(f"{tmp_path}/dest_listing.parquet")
    spark.sql("SELECT 'sales' AS database, 'orders' AS tableName, false AS isTemporary, 'Type: MANAGED' AS information, "
              "timestamp_ntz'2024-01-01 00:00:00' AS listed_at").write.parquet(f"{tmp_path}/table_listing.parquet")
    (row,) = access_jobs.approx_distinct_readers_per_table(spark, str(tmp_path), rsd=0.3).collect()
    assert (row.approx_principals, row.n_requests) == (700, 5_000)


def test_grants_are_compared_with_what_flows_down_from_schema_and_catalog(spark):
    def grants(catalog, *rows):
        kinds = ["CATALOG", "SCHEMA", "TABLE"]
        return spark.createDataFrame([(who, kinds[name.count(".")], ".".join(filter(None, [catalog, name.strip(".")])), what)
                                      for who, name, what in rows], "principal string, securable_type string, securable string, privilege string")

    source = grants("legacy", ("ann", "", "SELECT"), ("bob", ".s", "SELECT"), ("cy", ".s.a", "SELECT"), ("dee", ".s", "MODIFY"), ("team", ".s.b", "MODIFY"))
    dest = grants("modern", ("ann", ".s.a", "SELECT"), ("bob", "", "SELECT"), ("cy", ".s", "SELECT"), ("account users", ".s.b", "MODIFY"))
    moved = spark.createDataFrame([("s", "a"), ("s", "b"), ("t", "c")], "database string, tableName string")
    members = spark.createDataFrame([("eve", "team")], "member string, group_name string")
    found = {tuple(r) for r in access.grant_parity(source, dest, moved, members).collect()}
    assert found == {("s", "b", "ann", "SELECT", "LOST"), ("t", "c", "ann", "SELECT", "LOST"), ("t", "c", "bob", "SELECT", "GAINED"),
                     ("s", "b", "cy", "SELECT", "GAINED"), ("s", "a", "dee", "MODIFY", "LOST"), ("s", "b", "account users", "MODIFY", "GAINED")}


@pytest.fixture
def broadcasts(monkeypatch):
    """Function that gives the broadcast joins of a frame and of all that was written for it."""
    plans = []

    def written(df, purpose="stage"):
        plans.append(df)
        return joins.materialize(df, purpose)

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    for module in (access, cutover, graphs):
        monkeypatch.setattr(module, "materialize", written)
    return lambda df: [line for plan in [*plans, df] for line in plan._jdf.queryExecution().executedPlan().toString().splitlines()
                       if "BroadcastHashJoin" in line]


def test_requests_are_decided_without_broadcasts_on_a_guess(spark, broadcasts):
    asked = spark.sql("SELECT concat('u', id) AS principal, 'SELECT' AS action, 'legacy' AS catalog, 's' AS database, 't' AS tableName, true AS known FROM range(3)")
    grants = spark.createDataFrame([("team", "legacy", "USE CATALOG"), ("team", "legacy.s", "USE SCHEMA"), ("team", "legacy.s.t", "SELECT")],
                                   "principal string, securable string, privilege string")
    decided = access.check_table_access(asked, grants, spark.createDataFrame([("u1", "team")], "member string, group_name string"))
    assert not broadcasts(decided)
    assert {(r.principal, r.decision) for r in decided.collect()} == {("u0", "NO_USE_CATALOG"), ("u1", "ALLOWED"), ("u2", "NO_USE_CATALOG")}


def test_requests_refused_above_are_not_looked_up_below(spark, monkeypatch):
    looked_up = set()

    def written(df, purpose="stage"):
        found = joins.materialize(df, purpose)
        if purpose == "held":
            looked_up.update(tuple(r)[:2] for r in found.collect())
        return found

    monkeypatch.setattr(access, "materialize", written)
    asked = spark.sql("SELECT concat('u', id) AS principal, 'SELECT' AS action, 'legacy' AS catalog, 's' AS database, 't' AS tableName, true AS known FROM range(5)")
    grants = spark.createDataFrame(
        [(f"u{n}", "legacy.s.t", "SELECT") for n in range(3)] + [(f"u{n}", "legacy", "USE CATALOG") for n in range(1, 5)]
        + [(f"u{n}", "legacy.s", "USE SCHEMA") for n in range(2, 4)] + [("u4", "legacy", "USE SCHEMA"), ("u4", "legacy.s", "SELECT")], "principal string, securable string, privilege string")
    decided = access.check_table_access(asked, grants, spark.createDataFrame([], "member string, group_name string"))
    assert {(r.principal, r.decision) for r in decided.collect()} == {
        ("u0", "NO_USE_CATALOG"), ("u1", "NO_USE_SCHEMA"), ("u2", "ALLOWED"), ("u3", "NO_PRIVILEGE"), ("u4", "ALLOWED")}
    assert looked_up == {("u2", "legacy.s"), ("u3", "legacy.s"), ("u4", "legacy.s"), ("u2", "legacy.s.t")}


def test_groups_are_closed_without_broadcasts_on_a_guess(spark, broadcasts):
    chain = spark.createDataFrame([("u", "a"), ("a", "b"), ("b", "c")], "member string, group_name string")
    closed = access.transitive_group_membership(chain)
    assert not broadcasts(closed)
    assert {tuple(r) for r in closed.collect()} == {("u", "a", 1), ("a", "b", 1), ("b", "c", 1), ("u", "b", 2), ("a", "c", 2), ("u", "c", 3)}


def test_components_are_found_without_broadcasts_on_a_guess(spark, broadcasts):
    found = graphs.components(spark.createDataFrame([(1, 2), (2, 3), (3, 4), (8, 9)], "a int, b int"))
    assert not broadcasts(found)
    assert {tuple(r) for r in found.collect()} == {(2, 1), (3, 1), (4, 1), (9, 8)}


def test_drops_are_planned_without_broadcasts_on_a_guess(spark, broadcasts):
    tables = spark.createDataFrame([("s", "a", "MANAGED", "x:/s/a"), ("s", "b", "MANAGED", "x:/s/b")], "database string, tableName string, type string, location string")
    dest = spark.sql("SELECT 's' AS database, 'a' AS tableName, false AS isTemporary, 'Location: y:/a' AS information, timestamp_ntz'2024-01-01 00:00:00' AS listed_at")
    moves = spark.sql("SELECT 1L AS attempt_id, 's' AS database, 'a' AS tableName, false AS dry_run, 'Complete' AS error, timestamp_ntz'2024-01-01 00:00:00' AS started_at")
    requests = spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:00' AS ts, 's.a' AS name, 'legacy' AS current_catalog, 's' AS current_schema, CAST(NULL AS string) AS path")
    plan = cutover.source_drop_plan(tables, dest, moves, requests, access.object_keys(tables, "legacy"), F.expr("timestamp_ntz'2024-12-01 00:00:00'"))
    assert not broadcasts(plan)
    assert {(r.tableName, r.decision, r.last_used is None) for r in plan.collect()} == {("a", "DROP", False), ("b", "NOT_MOVED", True)}


def test_lost_privileges_are_counted_without_a_row_for_each(spark):
    schema = "principal string, securable_type string, securable string, privilege string"
    source = spark.createDataFrame([("ann", "CATALOG", "legacy", "SELECT"), ("bob", "CATALOG", "legacy", "SELECT"), ("cy", "SCHEMA", "legacy.s", "SELECT"),
                                    ("team", "TABLE", "legacy.s.a", "MODIFY"), ("dee", "CATALOG", "legacy", "MODIFY")], schema)
    dest = spark.createDataFrame([("ann", "TABLE", "modern.s.a", "SELECT"), ("bob", "SCHEMA", "modern.s", "SELECT"), ("cy", "TABLE", "modern.s.b", "SELECT"),
                                  ("account users", "TABLE", "modern.t.c", "MODIFY")], schema)
    moved = spark.createDataFrame([("s", "a"), ("s", "b"), ("t", "c"), ("t", "d")], "database string, tableName string")
    both = source, dest, moved, spark.createDataFrame([("eve", "team")], "member string, group_name string")
    rows = access.grant_parity(*both).filter("change = 'LOST'").groupBy("database").count().collect()
    assert {tuple(r) for r in access.count_lost_privileges(*both).collect()} == {tuple(r) for r in rows} == {("s", 6), ("t", 5)}


def test_sift_sends_every_match_to_the_first_part(spark):
    rows = spark.range(2000).withColumnRenamed("id", "k").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS k"))
    keys = spark.range(0, 2000, 40).withColumnRenamed("id", "k")
    maybe, surely_not = (sorted(r["k"] for r in part.filter("k IS NOT NULL").collect()) for part in joins.sift(rows, keys, "k"))
    assert set(range(0, 2000, 40)) <= set(maybe) and len(maybe) < 60
    assert sorted(maybe + surely_not) == list(range(2000))
