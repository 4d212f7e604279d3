"""Copies by path keep the types, names and partition values that the source table declares."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from tableshift.operators import movement as mv
from tableshift.operators.fingerprints import fingerprint
from tableshift.sources.files import path_scan

FLAT = "id long, ts timestamp_ntz, `odd: name` decimal(18,2), day date, note string, code string"
NESTED = "id long, st struct<x:int,z:array<struct<y:double>>>, m map<string,array<long>>, ts timestamp_ntz, note string, code string"
MOMENT = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)


def rows(nested):
    middle = [((1, [(0.5,), None]), {"a": [1, None]}, MOMENT), (None, None, None)] if nested else [
        (MOMENT, decimal.Decimal("1.10"), dt.date(2024, 1, 2)), (None, None, None)]
    return [(1, *middle[0], "x", "007"), (1, *middle[0], "x", "007"), (2, *middle[1], None, "1e3"), (3, *middle[0], "é", None)]


def information(spark, name):
    return spark.sql(f"SHOW TABLE EXTENDED IN {name.split('.')[0]} LIKE '{name.split('.')[1]}'").first()["information"]


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("declared")
    spark.sql(f"CREATE DATABASE declared LOCATION '{folder}'")
    return folder


def test_wildcards_in_a_path_are_taken_literally(spark, tmp_path):
    for name in ("part [1] {a,b}*", "part 1 a"):
        spark.range(len(name)).write.parquet(f"{tmp_path}/{name}")
    assert path_scan(spark, "parquet", f"{tmp_path}/part [1] {{a,b}}*").count() == 15


def test_fingerprint_finds_every_kind_of_difference(spark):
    schema = "a string, b string, s struct<x:int,y:int>, l array<array<int>>, m map<string,int>, d double"
    base = [("x", None, (1, None), [[1], [2]], {"k": 1, "j": 2}, 0.0), (None, "x", None, [], None, float("nan")), ("r", "r", (1, 2), None, {}, 1.5)]
    df = spark.createDataFrame(base, schema)
    same = spark.createDataFrame([*base[1:], ("x", None, (1, None), [[1], [2]], {"j": 2, "k": 1}, -0.0)], schema).repartition(3)
    assert fingerprint(df) == fingerprint(same)
    changed = [[(None, "x", *base[0][2:]), *base[1:]], base[:2], [*base, base[2]], [("x", None, (None, 1), *base[0][3:]), *base[1:]],
               [("x", None, (1, None), [[1, 2]], *base[0][4:]), *base[1:]], [*base[:2], ("r", "r", (1, 2), [], {}, 1.5)],
               [*base[:2], ("r", "r", (1, 2), None, None, 1.5)], [(*base[0][:4], {"k": 2, "j": 1}, 0.0), *base[1:]]]
    assert len({fingerprint(spark.createDataFrame(r, schema)) for r in [base, *changed]}) == 1 + len(changed)
    # Two copies of one row don't cancel out against two of another.
    twice = [spark.range(2).select(F.lit(x).alias("v")) for x in (1, 2)]
    assert fingerprint(twice[0]) != fingerprint(twice[1]) and fingerprint(df.limit(0)) == (0, 0, 0)


def test_externalized_table_takes_the_name(spark, tmp_path):
    cat = "ext" + tmp_path.name[-8:].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{cat}__mnt` LOCATION '{tmp_path}/mnt'")
    df = spark.range(20).selectExpr("id", "id % 3 AS p")
    df.write.partitionBy("p").saveAsTable(f"`{cat}__mnt`.ledger")
    plan = spark.createDataFrame([("mnt", "ledger"), ("mnt", "lost")], "database string, tableName string")
    report = {r["tableName"]: r["error"] for r in mv.externalize_tables(plan, catalog=cat, external_root=f"{tmp_path}/out").collect()}
    assert report["ledger"] == "Complete" and report["lost"] != "Complete"
    assert spark.catalog.getTable(f"`{cat}__mnt`.ledger").tableType == "EXTERNAL"
    assert mv.copies_equal(df, spark.table(f"`{cat}__mnt`.ledger")) and spark.catalog.tableExists(f"`{cat}__mnt`.ledger__managed")
    spark.sql(f"DROP TABLE `{cat}__mnt`.ledger")
    assert spark.read.parquet(f"{tmp_path}/out/mnt/ledger").count() == 20
