"""The running catalog measured from its files, with tables and schemas that fail."""

from pyspark.sql import functions as F

from tableshift.operators import live


def test_inventory_measures_files_and_reports_failures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "FOLDERS_PER_JOB", 3)
    db = "live_" + tmp_path.name[-8:].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{db}` LOCATION '{tmp_path}/db'")
    df = spark.range(100).selectExpr("id", "id % 4 AS p")
    df.write.partitionBy("p").saveAsTable(f"`{db}`.parts")
    spark.sql(f"CREATE VIEW `{db}`.v AS SELECT * FROM `{db}`.parts")
    for name in ("kept", "lost", "also_lost"):
        df.coalesce(1).write.orc(f"{tmp_path}/{name}")
        spark.sql(f"CREATE TABLE `{db}`.{name} USING orc LOCATION '{tmp_path}/{name}'")
    for name in ("lost", "also_lost"):
        (tmp_path / name).rename(tmp_path / f"moved_{name}")
    spark.sql(f"CREATE TABLE `{db}`.same USING orc LOCATION '{tmp_path}/kept'")
    out = live.live_inventory(spark, [db, "no_such`schema"], save=True, save_prefix=f"`{db}`.", files_path=str(tmp_path / "files"))
    rows = {(r.database, r.tableName): r for r in out.collect()}
    assert len(rows) == out.count() == 7
    files = [p for p in (tmp_path / "db" / "parts").rglob("*.parquet")]
    parts = rows[db, "parts"]
    assert (parts.type, parts.provider, parts.status, parts.error) == ("MANAGED", "parquet", "Complete", None)
    assert (parts.num_files, parts.size_bytes) == (len(files), sum(f.stat().st_size for f in files))
    assert tuple(rows[db, "v"])[2:] == ("VIEW", "", None, None, "Complete", None)
    # Two tables over one folder: the first by name holds the file.
    assert [rows[db, t].num_files for t in ("kept", "same")] == [1, 0]
    for key in ((db, "lost"), (db, "also_lost"), ("no_such`schema", "")):
        assert rows[key].status == "FAILED" and 0 < len(rows[key].error) <= 200 and rows[key].num_files is None
    listing = spark.read.parquet(str(tmp_path / "files"))
    assert listing.columns == ["path", "length", "modificationTime"] and listing.count() == len(files) + 1
    assert spark.table(f"`{db}`.table_metadata").count() == 6 and spark.table(f"`{db}`.database_metadata").count() == 1
    assert spark.table(f"`{db}`.table_detail_metadata").agg(F.sum("num_files")).first()[0] == len(files) + 1


def test_schema_without_tables_gives_no_rows(spark, tmp_path):
    db = "bare_" + tmp_path.name[-8:].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{db}` LOCATION '{tmp_path}/db'")
    assert live.live_inventory(spark, [db]).count() == 0


def test_sources_go_only_once_their_copy_is_proven_equal(spark, tmp_path):
    tag = tmp_path.name[-8:].replace("-", "_")
    source, dest = f"rs{tag}", f"rd{tag}"
    for cat in (source, dest):
        spark.sql(f"CREATE DATABASE `{cat}__d` LOCATION '{tmp_path}/{cat}'")
    df = spark.range(30).selectExpr("id", "id % 3 AS p")
    for name, copy in (("same", df), ("changed", df.withColumn("id", F.when(F.col("id") == 7, 8).otherwise(F.col("id")))), ("flat", df), ("fewer", df.limit(29))):
        df.write.partitionBy("p").saveAsTable(f"`{source}__d`.{name}")
        copy.write.partitionBy(*([] if name == "flat" else ["p"])).saveAsTable(f"`{dest}__d`.{name}")
    df.write.saveAsTable(f"`{source}__d`.holder")
    inside = next((tmp_path / source).glob("holder"))
    df.write.parquet(f"{inside}/copy")
    spark.sql(f"CREATE TABLE `{dest}__d`.holder USING parquet LOCATION '{inside}/copy'")
    moved = spark.createDataFrame([("d", n) for n in ("same", "changed", "flat", "fewer", "holder", "gone")], "database string, tableName string")
    rows = {r.tableName: r for r in live.movement.retire_sources(moved, source, dest).collect()}
    assert rows["same"].error == "Complete" and rows["same"].equal and (rows["same"].source_rows, rows["same"].dest_rows) == (30, 30)
    assert not spark.catalog.tableExists(f"`{source}__d`.same") and spark.table(f"`{dest}__d`.same").count() == 30
    for name in ("changed", "flat", "fewer", "holder"):
        assert rows[name].error != "Complete" and spark.table(f"`{source}__d`.{name}").count() == 30
        assert rows[name].equal == (name == "holder")
    assert rows["gone"].equal is None and rows["gone"].error != "Complete"
