"""View order against a plain reading of the definitions, and views really created in another catalog."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tableshift.operators import views
from tableshift.plans import planning_jobs
from tests.oracle import data_root


def plain_references(definition, database):
    """Tables that a query reads, found character by character."""
    tokens, k = [], 0
    while k < len(definition):
        c = definition[k]
        if definition.startswith("--", k):
            k = (definition + "\n").index("\n", k)
        elif definition.startswith("/*", k):
            k = definition.index("*/", k) + 2
        elif c in "'\"":
            k = definition.index(c, k + 1) + 1
            tokens.append("'")
        elif c.isspace():
            k += 1
        else:
            word = re.match(r"(?:`[^`]*`|\w+)(?:\.(?:`[^`]*`|\w+))*|.", definition[k:])[0]
            tokens.append(word)
            k += len(word)
    found = set()
    for before, name in zip(tokens, tokens[1:]):
        if before.lower() in ("from", "join") and name != "(":
            parts = name.replace("`", "").lower().split(".")
            found.add((parts[-2] if len(parts) > 1 else database, parts[-1]))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_steps_match_a_plain_reading(spark, folder):
    root = data_root() / folder
    latest, there = {}, set(duckdb.sql(f"SELECT database, tableName FROM '{root}/dest_listing.parquet'").fetchall())
    for db, name, text in duckdb.sql(f"SELECT database, viewName, definition FROM '{root}/view_definitions.parquet' ORDER BY exported_at").fetchall():
        latest[db, name] = text
    needs = {v: None if text is None else plain_references(text, v[0]) for v, text in latest.items()}

    def step(view, open_=()):
        if view in open_ or needs[view] is None:
            return None
        steps = [0 if n in there else step(n, (*open_, view)) if n in needs else None for n in needs[view]]
        return None if None in steps else 1 + max(steps, default=0)

    expected = {(*v, step(v), "BLOCKED" if step(v) is None else "CREATE", tuple(sorted(".".join(n) for n in needs[v] or () if n not in there and n not in needs)))
                for v in latest}
    found = [(*r[:4], tuple(r["missing"])) for r in planning_jobs.migrate_views(spark, str(root)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_references_outside_strings_and_comments(spark):
    text = """WITH recent AS (SELECT * FROM Raw.Events WHERE kind <> 'from x.y') -- from a.b
      SELECT DISTINCT extract(year FROM t.ts), trim(both '(' from t.c), "join c.d", `from e.f` FROM /* join g.h */ `Odd.db`.`T``1` t
      JOIN legacy.sales . orders o ON t.a IS DISTINCT FROM o.a JOIN recent ON true, LATERAL explode(t.l) JOIN own JOIN range(3) r"""
    df = spark.createDataFrame([(text, "here"), (None, "x"), ("SELECT 1", "x")], "q string, db string")
    found = [r[0] and {tuple(t) for t in r[0]} for r in df.select(views.references("q", "db")).collect()]
    assert found[0] == {("raw", "events"), ("odd.db", "t`1"), ("sales", "orders"), ("here", "own")} and not found[1] and not found[2]
    moved = views.move_references(text, "here", "new")
    assert "FROM `new__raw`.`events` WHERE kind <> 'from x.y') -- from a.b" in moved and "JOIN recent ON" in moved
    assert moved.count("`new__") == 4 and "`new__odd.db`.`t``1` t" in moved


def test_views_are_created_in_order(spark, tmp_path):
    dest = "vw" + tmp_path.name[-8:].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{dest}__d` LOCATION '{tmp_path}/d'")
    spark.range(5).write.saveAsTable(f"`{dest}__d`.base")
    rows = [("d", "top", "SELECT * FROM middle JOIN legacy.D.base USING (id)"), ("d", "middle", "SELECT id FROM `base` WHERE id > 1"), ("d", "wrong", "SELECT nothing FROM base"),
            ("d", "after", "SELECT * FROM wrong"), ("d", "a", "SELECT * FROM b"), ("d", "b", "SELECT * FROM a"), ("d", "lost", "SELECT * FROM gone"), ("d", "empty", None)]
    definitions = spark.createDataFrame(rows, "database string, viewName string, definition string").withColumn("exported_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    plan = views.view_plan(definitions, spark.createDataFrame([("d", "base")], "database string, tableName string"))
    assert {r.viewName: r.step for r in plan.collect()} == {"top": 2, "middle": 1, "wrong": 1, "after": 2, "a": None, "b": None, "lost": None, "empty": None}
    report = {r.viewName: r.error for r in views.create_views(plan, dest).collect()}
    assert report["top"] == report["middle"] == "Complete" and set(report) == {"top", "middle", "wrong", "after"}
    assert all(0 < len(report[v]) <= 200 and report[v] != "Complete" for v in ("wrong", "after"))
    assert spark.table(f"`{dest}__d`.top").count() == 3
