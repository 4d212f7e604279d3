"""Hand-built cases for the parsing, coverage and grant rules, including the odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from tableshift.operators import access as acc
from tableshift.operators import inventory as inv
from tableshift.operators import planning as plan
from tableshift.operators import storage as st
from tableshift.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 6, 1, 0, 0)


def info(db, table, typ="EXTERNAL", provider="parquet", location=None, serde=None, comment=None,
         parts=None, cols=(("id", "long", True),), created="Tue May 09 10:11:12 UTC 2023", extra=()):
    lines = [f"Catalog: legacy", f"Database: {db}", f"Table: {table}", f"Created Time: {created}",
             "Last Access: UNKNOWN", f"Type: {typ}"]
    if provider is not None:
        lines.append(f"Provider: {provider}")
    if comment is not None:
        lines.append(f"Comment: {comment}")
    if location is not None:
        lines.append(f"Location: {location}")
    if serde is not None:
        lines.append(f"Serde Library: {serde}")
    if parts:
        lines.append("Partition Columns: [" + ", ".join(f"`{p}`" for p in parts) + "]")
    lines.extend(extra)
    lines.append("Schema: root")
    for name, t, nullable in cols:
        lines.append(f" |-- {name}: {t} (nullable = {'true' if nullable else 'false'})")
    return "\n".join(lines) + "\n"


def listing(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["table_listing"])


def test_parsing_rules(spark):
    rows = [
        # A comment that mentions labels mid-line must not win over the real fields.
        ("d", "t1", False, info("d", "t1", comment="Old Location: nowhere Type: VIEW",
                                location="s3://lake/d/t1/"), T0),
        ("d", "t2", False, info("d", "t2", provider="hive", serde="org.apache.hadoop.hive.ql.io.orc.OrcSerde",
                                location="s3://lake/d/t2"), T0),
        ("d", "t3", False, info("d", "t3", provider="hive",
                                serde="org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe",
                                location="s3://lake/d/t3"), T0),
        ("d", "t4", False, info("d", "t4", provider="hive",
                                serde="org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe",
                                location="s3://lake/d/t4"), T0),
        ("d", "v", False, info("d", "v", typ="VIEW", provider=None, created="not a date"), T0),
        ("d", "gone", False, None, T0),                       # unreadable detail
        ("", "tmp", True, info("", "tmp", typ="VIEW", provider=None), T0),
        # Listed twice: the later run wins; an exact repeat changes nothing.
        ("d", "t5", False, info("d", "t5", location="s3://lake/d/old"), T0),
        ("d", "t5", False, info("d", "t5", location="s3://lake/d/new"), T0 + dt.timedelta(days=1)),
        ("d", "t5", False, info("d", "t5", location="s3://lake/d/new"), T0 + dt.timedelta(days=1)),
    ]
    t = {r.tableName: r for r in inv.current_tables(listing(spark, rows)).collect()}
    assert set(t) == {"t1", "t2", "t3", "t4", "v", "t5"}
    assert (t["t1"].type, t["t1"].location) == ("EXTERNAL", "s3://lake/d/t1")
    assert (t["t2"].provider, t["t2"].provider_uncertain) == ("ORC", False)
    assert (t["t3"].provider, t["t3"].provider_uncertain) == ("parquet", False)
    assert (t["t4"].provider, t["t4"].provider_uncertain) == ("parquet", True)
    assert (t["v"].provider, t["v"].location, t["v"].created_at) == ("", "", None)
    assert t["t1"].created_at == dt.datetime(2023, 5, 9, 10, 11, 12)
    assert t["t1"].last_access == "UNKNOWN"
    assert t["t5"].location == "s3://lake/d/new"


def test_empty_listing_and_empty_filter(spark):
    empty = listing(spark, [])
    assert inv.current_tables(empty).count() == 0
    schemas = spark.createDataFrame([("d", "legacy", None, None, T0)], SCHEMAS["schema_listing"])
    counts = {r.metric: r.n for r in inv.inventory_counts(schemas, empty, []).collect()}
    assert counts == {"schemas": 1, "schemas_filtered": 1, "tables": 0, "detail_rows": 0, "off_root": 0}
    assert inv.union_results([], SCHEMAS["table_listing"]).count() == 0


def test_column_lines_keep_nested_fields_with_their_column(spark):
    cols = (("a", "struct", True), ("b: odd", "decimal(18,2)", False), ("p", "string", True))
    text = info("d", "t", parts=["p"], cols=cols).replace(
        " |-- b: odd", " |    |-- x: long (nullable = true)\n |-- b: odd")
    rows = [("d", "t", False, text, T0)]
    tables = inv.current_tables(listing(spark, rows), keep_information=True)
    got = [tuple(r) for r in inv.column_inventory(tables).orderBy("position").collect()]
    assert got == [("d", "t", 1, "a", "struct", True, False),
                   ("d", "t", 2, "b: odd", "decimal(18,2)", False, False),
                   ("d", "t", 3, "p", "string", True, True)]


def test_routes(spark):
    rows = [("d", n, False, info("d", n, typ=typ, location=loc, provider=prov), T0) for n, typ, loc, prov in [
        ("root", "MANAGED", "hdfs:/warehouse/d.db/root", "parquet"),
        ("mnt", "MANAGED", "s3://mnt/d/mnt", "delta"),
        ("ext", "EXTERNAL", "s3://lake/d/ext", "avro"),
        ("view", "VIEW", None, None)]]
    tables = inv.current_tables(listing(spark, rows))
    in_place = {r.tableName: r.route for r in plan.route_tables(tables).collect()}
    assert in_place == {"root": "CLONE_TABLE", "mnt": "EXTERNALIZE", "ext": "REGISTER", "view": "SKIP"}
    copy = {r.tableName: (r.route, r.status) for r in plan.migration_plan(tables, prefer="copy").collect()}
    assert copy == {"root": ("CLONE_TABLE", "DRY_RUN"), "mnt": ("CLONE_TABLE", "DRY_RUN"),
                    "ext": ("CLONE_PATH", "UNSUPPORTED"), "view": ("SKIP", "SKIPPED")}


def test_file_attribution_by_whole_segments(spark):
    tables = spark.createDataFrame([
        ("legacy", "a", "db_1", "parquet", "s3://b/db_1", "EXTERNAL"),
        ("legacy", "b", "db_10", "parquet", "s3://b/db_10", "EXTERNAL"),
        ("legacy", "a", "outer", "parquet", "s3://b/nest", "EXTERNAL"),
        ("legacy", "a", "inner", "parquet", "s3://b/nest/in", "MANAGED"),
        ("legacy", "z", "same2", "parquet", "s3://b/same", "EXTERNAL"),
        ("legacy", "y", "same1", "parquet", "s3://b/same", "EXTERNAL"),
    ], "catalog string, database string, tableName string, provider string, location string, type string")
    files = spark.createDataFrame([
        ("s3://b/db_1/x.parquet", 1), ("s3://b/db_10/x.parquet", 2), ("s3://b/db_1", 3),
        ("s3://b/nest/x.parquet", 4), ("s3://b/nest/in/dt=1/x.parquet", 5),
        ("s3://b/nest/in/_delta_log/0.json", 6), ("s3://b/nest/in/.tmp/x.parquet", 7),
        ("s3://b/same/x.parquet", 8), ("s3://c/nowhere.parquet", 9),
    ], "path string, length long").withColumn("modificationTime", F.lit(T0))
    got = {r.path: (r.database, r.tableName) for r in st.files_by_table(files, tables).collect()}
    assert got == {"s3://b/db_1/x.parquet": ("a", "db_1"), "s3://b/db_10/x.parquet": ("b", "db_10"),
                   "s3://b/nest/x.parquet": ("a", "outer"),
                   "s3://b/nest/in/dt=1/x.parquet": ("a", "inner"),
                   "s3://b/same/x.parquet": ("y", "same1")}
    detail = {r.tableName: (r.num_files, r.size_bytes) for r in st.table_detail(tables, files).collect()}
    assert detail["inner"] == (1, 5) and detail["same2"] == (0, 0)


def grants_log(spark, rows):
    """Made-up grant events: (seq, action, principal, type, securable, privileges)."""
    full = [(seq, T0 + dt.timedelta(seconds=seq), a, p, t, s, privs, "admin-svc", T0)
            for seq, a, p, t, s, privs in rows]
    return spark.createDataFrame(full, SCHEMAS["grant_log"])


def test_grant_revoke_rules(spark):
    log = grants_log(spark, [
        (1, "GRANT", "u", "TABLE", "legacy.d.t", ["SELECT", " modify "]),
        (2, "REVOKE", "u", "TABLE", "legacy.d.t", ["SELECT"]),
        (3, "GRANT", "u", "TABLE", "legacy.d.t", ["select"]),
        (3, "GRANT", "u", "TABLE", "legacy.d.t", ["select"]),        # redelivered
        (4, "GRANT", "g", "SCHEMA", "legacy.d", ["USE_SCHEMA", "SELECT", "OWN", ""]),
        (6, "REVOKE", "g", "TABLE", "legacy.d.t", ["SELECT"]),      # revoke of something never granted
        (7, "REVOKE", "x", "TABLE", "legacy.d.t", ["SELECT"]),
        (5, "GRANT", "x", "TABLE", "legacy.d.t", ["SELECT"]),        # arrives late, smaller seq
    ])
    got = {(r.principal, r.securable, r.privilege): r.granted_seq for r in acc.current_grants(log).collect()}
    assert got == {("u", "legacy.d.t", "SELECT"): 3, ("u", "legacy.d.t", "MODIFY"): 1,
                   ("g", "legacy.d", "USE SCHEMA"): 4, ("g", "legacy.d", "SELECT"): 4}
    as_of = {(r.principal, r.privilege) for r in acc.current_grants(log, T0 + dt.timedelta(seconds=2)).collect()}
    assert as_of == {("u", "MODIFY")}


def test_access_decisions(spark):
    log = grants_log(spark, [
        (1, "GRANT", "account users", "CATALOG", "legacy", ["USE CATALOG"]),
        (2, "GRANT", "g", "SCHEMA", "legacy.d", ["USE SCHEMA", "SELECT"]),
        (3, "REVOKE", "u", "TABLE", "legacy.d.t", ["SELECT"]),       # table revoke under a schema grant
        (4, "GRANT", "w", "TABLE", "legacy.d.t", ["SELECT"]),
        (5, "GRANT", "h", "SCHEMA", "legacy.d", ["USE SCHEMA", "SELECT"]),
    ])
    members = spark.createDataFrame([("u", "g"), ("u", "g"), ("n", "outer"), ("outer", "h"), ("h", "outer")],
                                    "member string, group_name string")
    known = spark.createDataFrame([("legacy", "d", "t")], "catalog string, database string, tableName string")
    reqs = spark.createDataFrame([
        (1, T0, "u", "SELECT", "t", "legacy", "d", None),
        (2, T0, "u", "MODIFY", "`D`.`T`", None, None, None),
        (3, T0, "w", "SELECT", "legacy.d.t", None, None, None),
        (4, T0, "u", "SELECT", "legacy.d.missing", None, None, None),
        (5, T0, "n", "SELECT", "d.t", "legacy", None, None),
        (6, T0, "u", "SELECT", "t", None, None, None),                # resolves to legacy.default.t
    ], SCHEMAS["access_requests"])
    resolved = acc.resolve_names(reqs, known)
    grants = acc.current_grants(log)
    one = {r.request_id: r.decision for r in
           acc.check_table_access(resolved, grants, acc.membership_edges(members)).collect()}
    assert one == {1: "ALLOWED", 2: "NO_PRIVILEGE", 3: "NO_USE_SCHEMA", 4: "NO_SUCH_OBJECT",
                   5: "NO_USE_SCHEMA", 6: "NO_SUCH_OBJECT"}
    nested = {r.request_id: r.decision for r in
              acc.check_table_access(resolved, grants, acc.transitive_group_membership(members)).collect()}
    assert nested[5] == "ALLOWED"
    assert all(nested[k] == "ALLOWED" for k in one if one[k] == "ALLOWED")
    closure = {(r.member, r.group_name): r.depth for r in acc.transitive_group_membership(members).collect()}
    assert closure == {("u", "g"): 1, ("n", "outer"): 1, ("outer", "h"): 1, ("h", "outer"): 1,
                       ("n", "h"): 2, ("outer", "outer"): 2, ("h", "h"): 2}


def test_file_access_by_longest_location(spark):
    locs = spark.createDataFrame([
        ("root", "s3://raw/", "c", "o", T0, None), ("db_1", "s3://raw/db_1", "c", "o", T0, None),
        ("db_10", "s3://raw/db_10/", "c", "o", T0, None)], SCHEMAS["ext_locations"])
    log = grants_log(spark, [(1, "GRANT", "account users", "EXTERNAL LOCATION", "db_1", ["READ FILES"]),
                             (2, "GRANT", "u", "EXTERNAL LOCATION", "root", ["WRITE_FILES"])])
    reqs = spark.createDataFrame([
        (1, T0, "u", "READ FILES", None, None, None, "s3://raw/db_1/t/x"),
        (2, T0, "u", "READ FILES", None, None, None, "s3://raw/db_10/t/x"),
        (3, T0, "u", "WRITE FILES", None, None, None, "s3://raw/other"),
        (4, T0, "u", "READ FILES", None, None, None, "s3://elsewhere/x"),
        (5, T0, "u", "READ FILES", None, None, None, "s3://raw/db_1"),
    ], SCHEMAS["access_requests"])
    got = {r.request_id: (r.location_name, r.decision) for r in
           acc.check_file_access(reqs, locs, acc.current_grants(log),
                                 spark.createDataFrame([], "member string, group_name string")).collect()}
    assert got == {1: ("db_1", "ALLOWED"), 2: ("db_10", "NO_PRIVILEGE"), 3: ("root", "ALLOWED"),
                   4: (None, "NO_LOCATION"), 5: ("db_1", "ALLOWED")}


def test_owner_with_nested_owners(spark):
    """A table at a bucket root that holds other tables, one of them inside another."""
    rows = [("legacy", "d", "root", "parquet", "s3://b", "EXTERNAL")]
    rows += [("legacy", "d", f"t{i}", "parquet", f"s3://b/t{i}", "EXTERNAL") for i in range(5)]
    rows += [("legacy", "d", "deep", "parquet", "s3://b/t1/deep", "MANAGED")]
    tables = spark.createDataFrame(rows, "catalog string, database string, tableName string, provider string, "
                                         "location string, type string")
    files = spark.createDataFrame([("s3://b/x.parquet", 1), ("s3://b/t1/x.parquet", 2),
                                   ("s3://b/t1/deep/x.parquet", 3), ("s3://b/t4/y/z.parquet", 4)],
                                  "path string, length long").withColumn("modificationTime", F.lit(T0))
    got = {r.path: r.tableName for r in st.files_by_table(files, tables).collect()}
    assert got == {"s3://b/x.parquet": "root", "s3://b/t1/x.parquet": "t1",
                   "s3://b/t1/deep/x.parquet": "deep", "s3://b/t4/y/z.parquet": "t4"}


def test_running_total_by_ranges_matches_brute_force(spark):
    from tableshift.operators import attempts as att
    import random
    rng = random.Random(5)
    rows = [(f"d{rng.randint(0, 3)}", f"t{i}", "REGISTER", rng.choice([0, 0, 5, 10, 10, 1000, rng.randint(1, 99)]), 1)
            for i in range(60)]
    df = spark.createDataFrame(rows, "database string, tableName string, route string, size_bytes long, num_files long")
    for n_ranges in (1, 7, 200):
        got = {(r.database, r.tableName): (r.bytes_before, r.wave) for r in att.wave_plan(df, 100, n_ranges).collect()}
        ordered = sorted(rows, key=lambda r: (-r[3], r[0], r[1]))
        acc, want = 0, {}
        for d, t, _, size, _ in ordered:
            want[(d, t)] = (acc, acc // 100 + 1)
            acc += size
        assert got == want, n_ranges
