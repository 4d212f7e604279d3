"""Moving real tables: verified copies, registration, externalization, dry runs and failures."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tableshift.operators import inventory as inv
from tableshift.operators import movement as mv
from tableshift.operators import planning as plan
from tableshift.sources.catalog import list_tables

ROWS = [
    # A partition column that is not last, NULLs, a repeated row, decimals, maps, structs, arrays.
    (1, "2024-01-01", decimal.Decimal("10.50"), {"a": 1}, ("x", 0.5), ["p", "q"], dt.datetime(2024, 1, 1, 1, 2, 3, 456789)),
    (1, "2024-01-01", decimal.Decimal("10.50"), {"a": 1}, ("x", 0.5), ["p", "q"], dt.datetime(2024, 1, 1, 1, 2, 3, 456789)),
    (2, None, None, None, None, [], None),
    (3, "2024-01-02", decimal.Decimal("-0.01"), {}, (None, None), [None], dt.datetime(2024, 1, 2)),
]
SCHEMA = ("id bigint, dt string, amount decimal(18,2), m map<string,int>, "
          "s struct<src:string,score:double>, tags array<string>, ts timestamp_ntz")


@pytest.fixture()
def source_catalog(spark, tmp_path):
    """Build a small source catalog: managed (root and mounted), external, a view, and a listed but
    missing table."""
    tag = tmp_path.name.replace("-", "_")[-20:]
    cat = f"src{tag}"
    spark.sql(f"CREATE DATABASE `{cat}__sales` LOCATION '{tmp_path}/root/sales'")
    spark.sql(f"CREATE DATABASE `{cat}__mnt` LOCATION '{tmp_path}/mnt/mnt'")
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.partitionBy("dt").saveAsTable(f"`{cat}__sales`.orders")
    df.drop("m").write.parquet(f"{tmp_path}/ext/events")
    spark.sql(f"CREATE TABLE `{cat}__sales`.events USING parquet LOCATION '{tmp_path}/ext/events'")
    df.write.saveAsTable(f"`{cat}__mnt`.ledger")
    spark.sql(f"CREATE VIEW `{cat}__sales`.v AS SELECT id FROM `{cat}__sales`.orders")
    spark.createDataFrame([(5,)], "id bigint").write.saveAsTable(f"`{cat}__sales`.gone")
    listing, report = list_tables(spark, cat, ["sales", "mnt", "missing"])
    listing = listing.cache()
    listing.count()
    spark.sql(f"DROP TABLE `{cat}__sales`.gone")  # listed, then dropped: its move must fail alone
    return cat, listing, report, tmp_path


def test_listing_adapter_reports_failing_schema(source_catalog):
    _, listing, report, _ = source_catalog
    assert {r.database_name for r in report.collect()} == {"missing"}
    names = {(r.database, r.tableName) for r in listing.filter("not isTemporary").collect()}
    assert {("sales", "orders"), ("sales", "events"), ("mnt", "ledger"), ("sales", "v")} <= names


def test_dry_run_writes_nothing_and_real_run_moves_each_table(spark, source_catalog):
    cat, listing, _, tmp_path = source_catalog
    dest = cat.replace("src", "dst")
    tables = inv.current_tables(listing, keep_information=True)
    p = plan.migration_plan(tables, dest, f"file:{tmp_path}/root/", "in_place")
    routes = {(r.database, r.tableName): r.route for r in p.collect()}
    assert routes[("sales", "orders")] == "CLONE_TABLE"
    assert routes[("mnt", "ledger")] == "EXTERNALIZE"
    assert routes[("sales", "events")] == "REGISTER"
    assert routes[("sales", "v")] == "SKIP"
    before = {d.name for d in spark.catalog.listDatabases()}
    assert all(not n.startswith(dest) for n in before)

    spark.sql(f"CREATE DATABASE `{dest}_logs` LOCATION '{tmp_path}/logs'")
    log_name = f"`{dest}_logs`.attempts"
    report = {(r.database, r.tableName): r.status
              for r in mv.migrate(p, dest_catalog=dest, source_catalog=cat,
                                  external_root=f"{tmp_path}/external", attempt_log=log_name).collect()}
    assert report[("sales", "orders")] == "Complete"
    assert report[("mnt", "ledger")] == "Complete"
    assert report[("sales", "events")] == "Complete"
    assert report[("sales", "v")] == "SKIPPED"
    assert report[("sales", "gone")] != "Complete" and len(report[("sales", "gone")]) <= 200

    src_orders = spark.table(f"`{cat}__sales`.orders")
    assert mv.copies_equal(src_orders, spark.table(f"`{dest}__sales`.orders"))
    assert spark.table(f"`{dest}__sales`.events").count() == len(ROWS)
    ext = spark.catalog.getTable(f"`{dest}__mnt`.ledger")
    assert ext.tableType == "EXTERNAL"
    assert mv.copies_equal(spark.table(f"`{cat}__mnt`.ledger"), spark.table(f"`{dest}__mnt`.ledger"))
    # Sources are untouched and the attempt log holds one row per attempted table.
    assert src_orders.count() == len(ROWS)
    log = spark.table(log_name)
    assert log.count() == 4
    assert log.filter(F.col("error") == "Complete").count() == 3


def test_multiset_difference_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame(ROWS, SCHEMA)
    b = spark.createDataFrame(ROWS[1:], SCHEMA)
    diff = mv.multiset_difference(a, b).collect()
    assert len(diff) == 1 and diff[0]["_surplus"] == 1 and diff[0]["id"] == 1
    assert mv.copies_equal(a, spark.createDataFrame(list(reversed(ROWS)), SCHEMA))


def test_clone_replaces_earlier_copy_and_keeps_partitions(spark, tmp_path):
    spark.sql(f"CREATE DATABASE cl_{tmp_path.name[-8:]} LOCATION '{tmp_path}/db'")
    db = f"cl_{tmp_path.name[-8:]}"
    src = spark.createDataFrame(ROWS, SCHEMA)
    src.write.partitionBy("dt").saveAsTable(f"{db}.src")
    spark.createDataFrame([(9,)], "id bigint").write.saveAsTable(f"{db}.dst")
    n = mv.clone_table(spark, f"{db}.src", f"{db}.dst")
    assert n == len(ROWS)
    assert mv._partition_columns(spark, f"{db}.dst") == ["dt"]
    assert mv.copies_equal(spark.table(f"{db}.src"), spark.table(f"{db}.dst"))


def test_register_discovers_partitions(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).drop("m").write.partitionBy("dt").parquet(f"{tmp_path}/p")
    spark.sql(f"CREATE DATABASE rg_{tmp_path.name[-8:]}")
    name = f"rg_{tmp_path.name[-8:]}.t"
    assert mv.register_external(spark, name, "parquet", f"{tmp_path}/p")
    assert spark.table(name).count() == len(ROWS)
    assert not mv.register_external(spark, name, "parquet", f"{tmp_path}/p")


def test_insert_by_name_with_partition_column_not_last(spark, tmp_path):
    db = f"ins_{tmp_path.name[-8:]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    df = spark.createDataFrame(ROWS, SCHEMA)
    mv.create_partitioned_table(spark, f"{db}.t", df.schema, ["dt"])
    mv.create_partitioned_table(spark, f"{db}.t", df.schema, ["dt"])  # exists: nothing happens
    mv.insert_rows(df, f"{db}.t")
    mv.insert_rows(df, f"{db}.t")
    back = spark.table(f"{db}.t").select(*df.columns)
    assert mv.copies_equal(back, df.unionByName(df))


def test_clone_path_keeps_microseconds_of_json(spark, tmp_path):
    from tableshift.sources.files import TEXT_OPTIONS
    df = spark.createDataFrame(ROWS, SCHEMA).select("id", "ts", "amount")
    df.write.options(**TEXT_OPTIONS).json(f"{tmp_path}/j")
    db = f"cp_{tmp_path.name[-8:]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    mv.clone_path(spark, "json", f"{tmp_path}/j", f"{db}.t", schema=df.schema)
    assert mv.copies_equal(df, spark.table(f"{db}.t"))
    with pytest.raises(ValueError):
        mv.clone_path(spark, "delta", f"{tmp_path}/j", f"{db}.u")


def test_one_two_and_three_part_names_read_the_same_table(spark, tmp_path):
    from tableshift.sources.catalog import resolve_table_name, table_scan
    cat = f"scan{tmp_path.name[-8:]}"
    spark.sql(f"CREATE DATABASE `{cat}__s` LOCATION '{tmp_path}/s'")
    spark.createDataFrame(ROWS, SCHEMA).write.saveAsTable(f"`{cat}__s`.t")
    forms = [table_scan(spark, "t", cat, "s"), table_scan(spark, "s.t", cat),
             table_scan(spark, f"`{cat}`.`s`.`t`")]
    for df in forms:
        assert mv.copies_equal(df, forms[0]) and df.count() == len(ROWS)
    assert resolve_table_name("t") == "`legacy__default`.`t`"
    assert resolve_table_name("`a.b`.c", "k") == "`k__a.b`.`c`"


def test_reports_are_written_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(mv, "REPORT_CHUNK", 2)
    plan = spark.createDataFrame([(str(i), f"SELECT {i}") for i in range(5)] + [("bad", "SELEC 1")],
                                 "k string, statement string")
    report = {r.k: r.error for r in mv.apply_statements(plan, ["k"]).collect()}
    assert len(report) == 6 and report["3"] == "Complete" and report["bad"] != "Complete"


def test_apply_sync_registers_updates_and_never_drops_destination_only(spark, tmp_path):
    dest = f"syn{tmp_path.name[-8:]}"
    df = spark.createDataFrame(ROWS, SCHEMA).drop("m")
    df.write.parquet(f"{tmp_path}/new")
    df.limit(1).write.parquet(f"{tmp_path}/moved")
    spark.sql(f"CREATE DATABASE `{dest}__s` LOCATION '{tmp_path}/dest'")
    # An external entry at an old location, a managed entry, and a destination-only table.
    spark.sql(f"CREATE TABLE `{dest}__s`.upd USING parquet LOCATION '{tmp_path}/new'")
    df.write.saveAsTable(f"`{dest}__s`.mgd")
    df.write.saveAsTable(f"`{dest}__s`.only")
    actions = spark.createDataFrame([
        ("s", "created", "CREATE", f"{tmp_path}/new", None, "parquet", None),
        ("s", "upd", "UPDATE", f"{tmp_path}/moved", f"{tmp_path}/new", "parquet", "EXTERNAL"),
        ("s", "mgd", "UPDATE", f"{tmp_path}/moved", "x", "parquet", "MANAGED"),
        ("s", "only", "DEST_ONLY", None, "y", None, "MANAGED"),
        ("s", "same", "UNCHANGED", "z", "z", "parquet", "EXTERNAL"),
    ], "database string, tableName string, action string, source_location string, dest_location string, "
       "provider string, dest_type string")
    report = {r.tableName: r.error for r in mv.apply_sync(actions, dest_catalog=dest).collect()}
    assert set(report) == {"created", "upd", "mgd"}
    assert report["created"] == "Complete" and report["upd"] == "Complete"
    assert report["mgd"] != "Complete"                      # a managed entry is never dropped
    assert spark.table(f"`{dest}__s`.created").count() == len(ROWS)
    assert spark.table(f"`{dest}__s`.upd").count() == 1     # re-registered at the new location
    assert spark.table(f"`{dest}__s`.mgd").count() == len(ROWS)
    assert spark.table(f"`{dest}__s`.only").count() == len(ROWS)
