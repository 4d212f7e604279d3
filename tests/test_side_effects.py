"""Side effects of real runs: quarantine tables, statement reports, partitioned path copies."""

from pyspark.sql import functions as F

from tableshift.operators import movement as mv
from tableshift.plans import access_jobs, planning_jobs
from tests.oracle import data_root


def test_grant_quarantine_writes_failing_raw_rows(spark, tmp_path):
    root = str(data_root() / "odd")
    summary = access_jobs.grant_log_quarantine(spark, root, quarantine_path=str(tmp_path / "q"),
                                               passed_path=str(tmp_path / "ok"))
    failed = spark.read.parquet(str(tmp_path / "q"))
    passed = spark.read.parquet(str(tmp_path / "ok"))
    total = spark.read.parquet(f"{root}/grant_log.parquet").count()
    assert failed.count() == summary.agg(F.sum("n_copies")).first()[0]
    assert failed.count() + passed.count() == total
    assert "reason" not in passed.columns


def test_listing_quarantine_writes_failing_raw_rows(spark, tmp_path):
    root = str(data_root() / "odd")
    summary = planning_jobs.listing_quarantine(spark, root, quarantine_path=str(tmp_path / "q"))
    raw = spark.read.parquet(str(tmp_path / "q"))
    assert raw.count() == summary.agg(F.sum("n_rows")).first()[0]
    assert raw.columns == spark.read.parquet(f"{root}/table_listing.parquet").columns


def test_statements_are_reported_one_by_one(spark):
    plan = spark.createDataFrame([("a", "CREATE DATABASE IF NOT EXISTS stmt_ok_db"),
                                  ("b", "GRANT SELECT ON TABLE no_such_table TO `someone`")],
                                 "k string, statement string")
    report = {r.k: r.error for r in mv.apply_statements(plan, ["k"]).collect()}
    assert report["a"] == "Complete"
    assert report["b"] != "Complete" and 0 < len(report["b"]) <= 200


def test_clone_path_keeps_partition_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id long, p string")
    df.write.partitionBy("p").parquet(str(tmp_path / "src"))
    db = f"cpp_{tmp_path.name[-8:]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    mv.clone_path(spark, "parquet", str(tmp_path / "src"), f"{db}.t", ["p"])
    assert mv._partition_columns(spark, f"{db}.t") == ["p"]
    assert mv.copies_equal(df, spark.table(f"{db}.t").select("id", "p"))


def test_real_runs_write_their_reports(spark, tmp_path):
    root = str(data_root() / "odd")
    dest = f"rep{tmp_path.name[-8:]}"
    plan = spark.createDataFrame([(dest, "new_one", "CREATE"), (dest, "old_one", "EXISTS")],
                                 "catalog_name string, database_name string, action string")
    report = {r.database_name: r.error for r in mv.create_schemas(plan).collect()}
    assert report == {"new_one": "Complete"}
    assert spark.catalog.databaseExists(f"{dest}__new_one")
    planning_jobs.create_missing_schemas(spark, root, dest_catalog=dest, dry_run=False,
                                         report_path=str(tmp_path / "schemas"))
    assert spark.read.parquet(str(tmp_path / "schemas")).columns == ["catalog_name", "database_name", "error"]
    planning_jobs.plan_external_locations(spark, root, dry_run=False, report_path=str(tmp_path / "locs"))
    locs = spark.read.parquet(str(tmp_path / "locs")).collect()
    # Spark has no external-location objects: every creation is reported, none stops the run.
    assert locs and all(r.error != "Complete" and len(r.error) <= 200 for r in locs)


def test_saving_over_a_folder_that_the_catalog_has_forgotten(spark, tmp_path):
    db = f"forgot_{tmp_path.name[-8:]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    (tmp_path / "db" / "kept").mkdir(parents=True)
    (tmp_path / "db" / "kept" / "old").write_text("left behind by an earlier session")
    for n in (3, 5):
        mv.save_rows(spark.range(n), f"{db}.kept")
        assert spark.table(f"{db}.kept").count() == n
    assert (tmp_path / "db" / "kept" / "old").exists()
