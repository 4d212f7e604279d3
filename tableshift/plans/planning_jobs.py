"""Jobs that plan a migration: routes, per-route work lists, syncs, schema and location creation.

In a dry run (the default) these jobs only return their plan. With ``dry_run=False`` they hand the
plan to :mod:`tableshift.operators.movement`, which runs one Spark job per table and records a
report row for each; the returned plan rows are the same either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators import groups
from tableshift.operators import history as hist
from tableshift.operators import inventory as inv
from tableshift.operators import planning as plan
from tableshift.operators import views
from tableshift.operators.movement import save_rows
from tableshift.sources import read_table

# Objects whose drop is assessed by default: one whole schema and one table inside it (named twice
# on purpose, so the report shows each object once), plus a schema that does not exist.
DEFAULT_DROP_TARGETS = ("clickstream", "clickstream.events_raw", "no_such_schema")
DEFAULT_CREDENTIAL = "migration-credential"


def _tables(spark: SparkSession, root: str, keep_information: bool = False) -> DataFrame:
    return inv.current_tables(read_table(spark, root, "table_listing"), keep_information)


def _run(report_fn, plan_df: DataFrame, dry_run: bool, report_path: str | None = None, **kw):
    """Unless ``dry_run``, execute the plan with the named mover and save its report.

    The report goes to ``report_path``, or else to a table named after the mover, as ``clone_tables_report``.
    """
    if not dry_run:
        from tableshift.operators import movement
        movement.save_rows(getattr(movement, report_fn)(plan_df, **kw), report_fn + "_report", report_path)


def migrate_catalog(spark: SparkSession, root: str, dest_catalog: str = "modern",
                    root_prefix: str = "hdfs:/warehouse/", prefer: str = "in_place",
                    dry_run: bool = True, attempt_log: str | None = "move_attempts") -> DataFrame:
    """Route every inventory table to one path (register, externalize, copy) and move it.

    Returns one row per table. In a real run the status is the outcome reported by the mover and
    one row per attempted table is appended to the ``attempt_log`` table.
    """
    p = plan.migration_plan(_tables(spark, root, keep_information=True), dest_catalog, root_prefix, prefer)
    cols = ["database", "tableName", "route", "source_name", "dest_name", "status"]
    if dry_run:
        return p.select(*cols)
    from tableshift.operators import movement
    return movement.migrate(p, dest_catalog=dest_catalog, attempt_log=attempt_log).select(*cols)


def register_external_tables(spark: SparkSession, root: str, dest_catalog: str = "modern",
                             dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """External source tables to register in the destination over their files (no copy)."""
    p = plan.register_plan(_tables(spark, root), read_table(spark, root, "dest_listing"))
    _run("register_tables", p, dry_run, report_path, dest_catalog=dest_catalog)
    return p.select("database", "tableName", "provider", "type", "location", "action")


def clone_managed_tables(spark: SparkSession, root: str, dest_catalog: str = "modern",
                         dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """Managed source tables to copy into independent managed destination tables."""
    p = plan.clone_managed_plan(_tables(spark, root, keep_information=True),
                                read_table(spark, root, "dest_listing"), dest_catalog)
    _run("clone_tables", p, dry_run, report_path, dest_catalog=dest_catalog)
    return p


def clone_external_paths(spark: SparkSession, root: str, dest_catalog: str = "modern",
                         dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """External tables whose files are copied, read by format and path, into managed tables."""
    p = plan.clone_path_plan(_tables(spark, root, keep_information=True))
    _run("clone_paths", p, dry_run, report_path, dest_catalog=dest_catalog)
    return p.select("database", "tableName", "provider", "location", "action")


def externalize_mounted_tables(spark: SparkSession, root: str, root_prefix: str = "hdfs:/warehouse/",
                               dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """Managed tables stored outside the root file system, to be turned into external tables."""
    p = plan.externalize_plan(_tables(spark, root), root_prefix)
    _run("externalize_tables", p, dry_run, report_path)
    return p


def migrate_views(spark: SparkSession, root: str, dest_catalog: str = "modern",
                  dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """The order in which the source's views can be recreated, and what blocks the others."""
    p = views.view_plan(read_table(spark, root, "view_definitions"), read_table(spark, root, "dest_listing"))
    if not dry_run:
        save_rows(views.create_views(p, dest_catalog), "create_views_report", report_path)
    return p.drop("definition")


def create_missing_schemas(spark: SparkSession, root: str, dest_catalog: str = "modern",
                           dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """Source schemas holding tables, marked CREATE when the destination lacks them."""
    p = plan.missing_schemas(_tables(spark, root), read_table(spark, root, "dest_listing"), dest_catalog)
    _run("create_schemas", p, dry_run, report_path)
    return p


def plan_external_locations(spark: SparkSession, root: str, credential: str = DEFAULT_CREDENTIAL,
                            dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """One external location per source schema, named after it, on one credential."""
    p = plan.plan_external_locations(read_table(spark, root, "schema_listing"),
                                     read_table(spark, root, "ext_locations"), credential)
    _run("create_locations", p, dry_run, report_path)
    return p


def plan_missing_locations(spark: SparkSession, root: str, depth: int = 1, credential: str = DEFAULT_CREDENTIAL,
                           dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """External locations for the tables that no location reaches, since these cannot be registered in the destination."""
    p = plan.plan_missing_locations(_tables(spark, root), read_table(spark, root, "ext_locations"), depth)
    _run("create_locations", p.select(F.col("name").alias("database_name"), F.col("url").alias("database_location"),
                                      F.lit(credential).alias("credential"), F.lit("CREATE").alias("action")), dry_run, report_path)
    return p


def move_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tables and views in groups that no migration wave should tear apart."""
    return groups.move_groups(_tables(spark, root), read_table(spark, root, "view_definitions"))


def sync_tables_job(spark: SparkSession, root: str, dry_run: bool = True,
                    dest_catalog: str = "modern", report_path: str | None = None) -> DataFrame:
    """Per-table comparison of source and destination, with the sync action for each."""
    a = plan.sync_actions(_tables(spark, root, keep_information=True), read_table(spark, root, "dest_listing"))
    _run("apply_sync", a, dry_run, report_path, dest_catalog=dest_catalog)
    return a.select("database", "tableName", "action", "source_location", "dest_location")


def sync_schemas_job(spark: SparkSession, root: str, schemas=None, dry_run: bool = True,
                     dest_catalog: str = "modern", report_path: str | None = None) -> DataFrame:
    """Per schema, how many tables take each sync action.

    A real run writes its outcome per table to ``report_path`` if given.
    """
    a = plan.sync_actions(_tables(spark, root, keep_information=True), read_table(spark, root, "dest_listing"))
    counts = plan.sync_schema_counts(a, read_table(spark, root, "schema_listing"), schemas)
    if not dry_run:
        chosen = inv.filter_schemas(read_table(spark, root, "schema_listing").select("name").distinct(), schemas)
        _run("apply_sync", a.join(chosen.withColumnRenamed("name", "database"), "database", "left_semi"), dry_run,
             report_path, dest_catalog=dest_catalog)
    return counts


def drop_impact(spark: SparkSession, root: str, targets=DEFAULT_DROP_TARGETS) -> DataFrame:
    """What dropping the named tables or whole schemas would remove."""
    return plan.drop_impact(_tables(spark, root), targets)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Column differences between source tables and their destination copies."""
    source = _tables(spark, root, keep_information=True)
    dest = inv.latest_per_table(read_table(spark, root, "dest_listing").select(
        "database", "tableName", "information", "listed_at"))
    return plan.schema_drift(inv.column_inventory(source), inv.column_inventory(dest), source, dest)


def inventory_changes(spark: SparkSession, root: str,
                      cutoff: dt.datetime = dt.datetime(2025, 1, 7)) -> DataFrame:
    """Field-by-field differences between a table's listing before and after ``cutoff``."""
    return hist.listing_changes(read_table(spark, root, "table_listing"), cutoff)


def table_inventory_history(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """History of table versions across listing runs (a new version when attributes change).

    The listing is merged into the saved history at ``history_path`` (a fresh folder under the
    shared checkpoint folder by default); merging the same listing again changes nothing.
    """
    from tableshift.session import new_work_dir
    path = history_path or new_work_dir(spark, "history")
    hist.upsert_history(read_table(spark, root, "table_listing"), path)
    return hist.read_history(spark, path)


def listing_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Listing rows that cannot enter the inventory, with the first failing check.

    The failing raw rows are kept unchanged, at ``quarantine_path`` or else as table ``table_listing_quarantine``.
    """
    listing = read_table(spark, root, "table_listing")
    save_rows(hist.quarantined_rows(listing), "table_listing_quarantine", quarantine_path)
    return hist.listing_quarantine(listing)

