"""Groups that move together and locations for uncovered tables, against plain Python and made-up cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableshift.operators import access, graphs, groups, planning, storage
from tableshift.plans import planning_jobs, storage_sql
from tests.oracle import connect, data_root
from tests.test_views import plain_references


def plain_groups(ids, links):
    """Smallest id reachable from each id, by merging sets one link at a time."""
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_move_groups(spark, folder):
    con = connect(data_root() / folder)
    members = {(db, name): kind for db, name, kind in con.sql(storage_sql.INVENTORY + "SELECT database, tableName, type FROM inv").fetchall()}
    links = [((a, b), (c, d)) for a, b, c, d, *_ in con.sql(storage_sql.SHARED_TABLE_LOCATIONS).fetchall()]
    latest = {(db, view): text for db, view, text in con.sql("SELECT database, viewName, definition FROM view_definitions ORDER BY exported_at").fetchall()}
    by_lower = {}
    for db, name in members:
        by_lower.setdefault((db.lower(), name.lower()), []).append((db, name))
    for (db, view), text in latest.items():
        for read in plain_references(text, db) if text else ():
            links += [(a, b) for a in by_lower.get((db.lower(), view.lower()), []) if members[a] == "VIEW" for b in by_lower.get(read, [])]
    top = plain_groups(members, links)
    sizes = Counter(top.values())
    expected = {(*m, members[m], ".".join(top[m]), sizes[top[m]]) for m in members}
    found = [tuple(r) for r in planning_jobs.move_groups(spark, str(data_root() / folder)).collect()]
    assert len(found) == len(expected) and set(found) == expected and max(sizes.values()) > 2


def test_made_up_groups(spark):
    tables = spark.createDataFrame([
        ("b", "outer", "MANAGED", "s3://x/a"), ("b", "mid", "EXTERNAL", "s3://x/a/m"), ("a", "deep", "EXTERNAL", "s3://x/a/m/d"), ("b", "near", "EXTERNAL", "s3://x/ab"),
        ("c", "same1", "EXTERNAL", "s3://y"), ("c", "same2", "EXTERNAL", "s3://y"), ("d", "V1", "VIEW", None), ("d", "v2", "VIEW", ""), ("d", "alone", "VIEW", None),
        ("e", "none", "MANAGED", ""), ("e", "void", "MANAGED", "")], "database string, tableName string, type string, location string")
    views = spark.createDataFrame([("d", "v1", "SELECT * FROM D.V2 JOIN nowhere.t", 2), ("d", "v1", "SELECT * FROM d.alone", 1), ("d", "v2", "SELECT * FROM `B`.`Near` JOIN v1", 1),
                                   ("d", "alone", None, 1), ("e", "none", "SELECT * FROM e.void", 1)], "database string, viewName string, definition string, exported_at int")
    found = {r.tableName: (r.group_name, r.group_size) for r in groups.move_groups(tables, views).collect()}
    assert found == {**dict.fromkeys(("outer", "mid", "deep"), ("a.deep", 3)), **dict.fromkeys(("near", "V1", "v2"), ("b.near", 3)),
                     **dict.fromkeys(("same1", "same2"), ("c.same1", 2)), "alone": ("d.alone", 1), "none": ("e.none", 1), "void": ("e.void", 1)}
    assert groups.move_groups(tables.limit(0), views.limit(0)).isEmpty()


def test_components_of_chains_stars_and_circles(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 40)] + [(1, 2), (2, 3), (3, 1), (3, 3), (5, 5), (2, 1)]
    found = {r.id: r.group for r in graphs.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: g for i, g in plain_groups({i for p in pairs for i in p}, pairs).items() if i != g}


def test_missing_locations(spark):
    rows = [("a", "t1", "EXTERNAL", "s3://x/raw/one/t"), ("b", "t2", "EXTERNAL", "s3://x/raw/two"), ("a", "t3", "MANAGED", "s3://y/Raw/t"), ("a", "t4", "MANAGED", "hdfs:/warehouse/a/t4"),
            ("a", "t5", "EXTERNAL", "hdfs:/data/t5"), ("a", "t6", "EXTERNAL", "s3://z"), ("c", "t7", "EXTERNAL", "s3://z/deep/er"), ("a", "t8", "EXTERNAL", "s3://known/t8"), ("a", "v", "VIEW", ""), ("a", "e", "MANAGED", "")]
    tables = spark.createDataFrame([(*r, "parquet") for r in rows], "database string, tableName string, type string, location string, provider string")
    there = spark.createDataFrame([("known", "s3://known/"), ("DATA", "s3://elsewhere")], "name string, url string")
    found = {r.url: r for r in planning.plan_missing_locations(tables, there).collect()}
    assert {u: (r.databases, r.n_tables) for u, r in found.items()} == {
        "s3://x/raw": (["a", "b"], 2), "s3://y/Raw": (["a"], 1), "hdfs:/data": (["a"], 1), "s3://z": (["a", "c"], 2)}
    names = [r.name.lower() for r in found.values()]
    assert len({*names, "known", "data"}) == 6 and all(r.name.startswith(u.rsplit("/", 1)[-1]) for u, r in found.items()) and found["s3://z"].name == "z"
    after = storage.location_coverage(tables.filter("location LIKE '%//%' OR location LIKE 'hdfs:/data%'"), there.unionByName(spark.createDataFrame([(r.name, u) for u, r in found.items()], there.schema)))
    assert after.count() == 7 and after.filter("NOT covered").isEmpty()
    assert {r.url for r in planning.plan_missing_locations(tables, there, depth=2).collect()} >= {"s3://x/raw/one", "s3://x/raw/two", "s3://z"}


def test_deepest_location_at_every_depth(spark):
    """Locations at few, alternating or all depths are found by paths of every length."""
    path = "s3://b/1/2/3/4/5"
    cuts = [path.rsplit("/", k)[0] for k in range(6)] + ["s3:/"]
    paths = spark.createDataFrame([(c + end,) for c in cuts for end in ("", "/x", "x")] + [(None,), ("",)], "path string")
    for mask in (0, 4, 21, 42, 51, 63):
        places = [c for k, c in enumerate(cuts) if mask >> k & 1]
        owners = storage.location_owners(spark.createDataFrame([(p, p) for p in places], "name string, url string"))
        for include_self in (True, False):
            found = Counter((r.path, r["_url"]) for r in storage.attach_deepest_left(paths, "path", owners, include_self).collect())
            assert found == Counter((p, max((c for c in places if p is not None and (p.startswith(c + "/") or include_self and p == c)), key=len, default=None))
                                    for (p,) in paths.collect()), (places, include_self)


def test_principals_with_the_same_grants_share_a_stand_in(spark):
    members = spark.range(1000).select(F.concat(F.lit("u"), "id").alias("member"), F.concat(F.lit("g"), F.col("id") % 3).alias("group_name"))
    members = members.unionByName(spark.createDataFrame([("u0", "idle"), ("u5", "g0")], members.schema))
    grants = spark.createDataFrame([("g0",), ("g1",), ("u7",), ("account users",)], "principal string")
    who = access.stand_ins(members.select(F.col("member").alias("principal")), members, grants).collect()
    classes = {}
    for r in who:
        classes.setdefault(r.stand_in, set()).add(int(r.principal[1:]))
    # g2 has no grants, so u5 counts as a member of g0 alone.
    expected = [{7}, {5, *range(0, 1000, 3)}, set(range(1, 1000, 3)) - {7}, set(range(2, 1000, 3)) - {5}]
    assert len(who) == 1000 and sorted(map(sorted, classes.values())) == sorted(map(sorted, expected))
