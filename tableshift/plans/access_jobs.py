"""Jobs that analyse grants, owners, memberships and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.functions.privileges import ALL_USERS
from tableshift.operators import access as acc
from tableshift.operators import inventory as inv
from tableshift.operators.joins import join_large, join_small, materialize
from tableshift.operators.movement import save_rows
from tableshift.sources import read_table

# Objects whose direct grants are listed by default: the source catalog, its busiest schema and table.
DEFAULT_SHOW_TARGETS = (("CATALOG", "legacy"), ("SCHEMA", "legacy.clickstream"),
                        ("TABLE", "legacy.clickstream.events_raw"))
# Principals whose effective privileges are expanded by default.
DEFAULT_PRINCIPALS = ("analysts", "user1@corp.example")
TABLE_NAME = ["catalog", "database", "tableName"]
# Requests for one table beyond which its distinct principals are estimated by a sketch.
SKETCHED_REQUESTS = 20_000


def _grants(spark: SparkSession, root: str, as_of=None, reuse: bool = False) -> DataFrame:
    """Grants in force; with ``reuse`` computed once for jobs that consult them several times."""
    g = acc.current_grants(read_table(spark, root, "grant_log"), as_of)
    return materialize(g) if reuse else g


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return acc.membership_edges(read_table(spark, root, "memberships"))


def known_objects(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased names of every table in the source inventory and the destination listing."""
    src = acc.object_keys(inv.current_tables(read_table(spark, root, "table_listing")), "legacy")
    dst = acc.object_keys(read_table(spark, root, "dest_listing"), "modern")
    return materialize(src.unionByName(dst).distinct())


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return acc.resolve_names(read_table(spark, root, "access_requests"), known_objects(spark, root))


def _decisions(spark: SparkSession, root: str, nested: bool = False) -> DataFrame:
    edges = (acc.transitive_group_membership(read_table(spark, root, "memberships"))
             if nested else _edges(spark, root))
    return acc.check_table_access(_resolved(spark, root), _grants(spark, root), edges)


def refresh_current_grants(spark: SparkSession, root: str, table_name: str = "grants") -> DataFrame:
    """Reduce the grant and revoke log to the grants in force and save them as table ``table_name``."""
    out = materialize(_grants(spark, root), "grants")
    save_rows(out, table_name)
    return out


def grants_as_of(spark: SparkSession, root: str,
                 as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Grants in force at a past moment (events up to ``as_of``; arrival time is irrelevant)."""
    return _grants(spark, root, as_of)


def show_grants(spark: SparkSession, root: str, targets=DEFAULT_SHOW_TARGETS) -> DataFrame:
    """Grants in force made directly on the given (securable_type, securable) targets."""
    return acc.show_grants(_grants(spark, root), targets)


def dangling_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants in force on source schemas or tables that the inventory no longer holds."""
    g = _grants(spark, root)
    schema_listing = read_table(spark, root, "schema_listing")
    tables = inv.build_catalog_inventory(schema_listing, read_table(spark, root, "table_listing"))
    live_tables = tables.select(F.concat(F.lit("legacy."), "database", F.lit("."), "tableName").alias("securable"))
    live_schemas = schema_listing.select(F.concat(F.lit("legacy."), "name").alias("securable"))
    t = g.filter(F.col("securable_type") == "TABLE").join(live_tables.distinct(), "securable", "left_anti")
    s = g.filter(F.col("securable_type") == "SCHEMA").join(live_schemas.distinct(), "securable", "left_anti")
    return t.unionByName(s).select(*acc.GRANT_COLUMNS)


def migrate_grants(spark: SparkSession, root: str, dest_catalog: str = "modern",
                   dry_run: bool = True, report_path: str | None = None) -> DataFrame:
    """Grants on source objects present in the destination, renamed, with GRANT statements.

    Unless ``dry_run``, each statement is applied, and its outcome (see ``movement.apply_statements``) is
    written to ``report_path``, or else saved as table ``migrate_grants_report``.
    """
    out = acc.migrate_grants(_grants(spark, root), read_table(spark, root, "dest_listing"),
                             dest_catalog=dest_catalog)
    if not dry_run:
        from tableshift.operators import movement
        report = movement.apply_statements(out, ["principal", "securable_type", "securable", "privilege"])
        save_rows(report, "migrate_grants_report", report_path)
    return out


def _both_catalogs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    """Grants of the source and of the destination, moved tables and memberships."""
    moved = join_large(inv.current_tables(read_table(spark, root, "table_listing")).select("database", "tableName"),
                       read_table(spark, root, "dest_listing"), ["database", "tableName"], "left_semi")
    return _grants(spark, root), acc.current_grants(read_table(spark, root, "dest_grant_log")), moved, _edges(spark, root)


def grant_parity_after_migration(spark: SparkSession, root: str) -> DataFrame:
    """Privileges on moved tables that a principal lost or gained in the destination, to prove that access
    survived the move."""
    return acc.grant_parity(*_both_catalogs(spark, root))


def lost_privileges_per_schema(spark: SparkSession, root: str) -> DataFrame:
    """How many privileges on its moved tables principals lost, per schema."""
    return acc.count_lost_privileges(*_both_catalogs(spark, root))


def effective_privileges(spark: SparkSession, root: str, principals=DEFAULT_PRINCIPALS) -> DataFrame:
    """Privileges of chosen principals on every source object, with the grant each comes from."""
    tables = inv.current_tables(read_table(spark, root, "table_listing"))
    return acc.effective_privileges(_grants(spark, root), tables, _edges(spark, root), principals)


def current_owners(spark: SparkSession, root: str) -> DataFrame:
    """Creator and current owner of each object after transfers."""
    return acc.current_owners(read_table(spark, root, "ownership_log"))


def audit_grant_authority(spark: SparkSession, root: str) -> DataFrame:
    """Grant events by someone neither admin nor owner at the time, or naming unknown privileges."""
    return acc.audit_grant_authority(read_table(spark, root, "grant_log"),
                                     read_table(spark, root, "ownership_log"),
                                     read_table(spark, root, "memberships"))


def grant_log_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None,
                         passed_path: str | None = None) -> DataFrame:
    """Malformed grant events per seq with the first failing check and the number of raw copies.

    The failing raw rows are kept with their reason, the other events unchanged, ready to update the grants table: at
    ``quarantine_path`` and ``passed_path``, or else as tables ``grant_log_quarantine`` and ``grant_log_passed``.
    """
    log = read_table(spark, root, "grant_log")
    passed, failed = acc.split_grant_log(log)
    save_rows(failed, "grant_log_quarantine", quarantine_path)
    save_rows(passed, "grant_log_passed", passed_path)
    return acc.grant_log_quarantine(log)


def transitive_group_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every group each principal belongs to, directly or through other groups, with the chain length."""
    return acc.transitive_group_membership(read_table(spark, root, "memberships"))


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Complete partial table names in the request log and flag unknown tables."""
    return _resolved(spark, root).select("request_id", "catalog", "database", "tableName", "known")


def access_check_batch(spark: SparkSession, root: str) -> DataFrame:
    """Allow or deny each logged table request and name the first missing requirement."""
    return _decisions(spark, root).select("request_id", "principal", "action", "catalog", "database",
                                          "tableName", "decision")


def nested_access_check(spark: SparkSession, root: str) -> DataFrame:
    """Table decisions counting membership through nested groups."""
    return _decisions(spark, root, nested=True).select(
        "request_id", "principal", "action", "catalog", "database", "tableName", "decision")


def check_file_access(spark: SparkSession, root: str) -> DataFrame:
    """Decide file requests against the external location covering each path."""
    return acc.check_file_access(read_table(spark, root, "access_requests"),
                                 read_table(spark, root, "ext_locations"), _grants(spark, root),
                                 _edges(spark, root))


def denied_requests_daily(spark: SparkSession, root: str) -> DataFrame:
    """Table access decisions per day and reason."""
    d = _decisions(spark, root)
    return (d.groupBy(F.to_date("ts").alias("day"), "decision")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("principal").alias("n_principals")))


def top_requested_tables(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested known tables."""
    agg = acc.complete_names(read_table(spark, root, "access_requests")).groupBy(*TABLE_NAME).agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("principal").alias("n_principals"))
    agg = join_small(agg, known_objects(spark, root), TABLE_NAME, "left_semi")
    order = [F.col("n_requests").desc(), "catalog", "database", "tableName"]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "catalog", "database", "tableName", "n_requests", "n_principals")


def readable_tables_per_principal(spark: SparkSession, root: str) -> DataFrame:
    """How many inventory tables each principal of the request log may read."""
    principals = read_table(spark, root, "access_requests").select("principal")
    tables = inv.current_tables(read_table(spark, root, "table_listing"))
    return acc.readable_table_counts(principals, tables, _grants(spark, root, reuse=True), _edges(spark, root))


def unused_grants(spark: SparkSession, root: str) -> DataFrame:
    """Table grants in force to individual principals who never requested that table."""
    g = _grants(spark, root).filter(F.col("securable_type") == "TABLE")
    groups = read_table(spark, root, "memberships").select(F.col("group_name").alias("principal")).distinct()
    individual = g.filter(F.col("principal") != ALL_USERS).join(groups, "principal", "left_anti")
    used = _resolved(spark, root).select(
        "principal", F.concat_ws(".", "catalog", "database", "tableName").alias("securable")).distinct()
    return individual.join(used, ["principal", "securable"], "left_anti").select(*acc.GRANT_COLUMNS)


def redundant_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants that can be revoked or left behind, since a broader grant gives the same access."""
    return acc.redundant_grants(_grants(spark, root), _edges(spark, root))


def approx_distinct_readers_per_table(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct principals per known table (HyperLogLog++), exact request counts.

    A sketch takes as much room as thousands of principals. Only tables with more than :data:`SKETCHED_REQUESTS`
    requests are worth one, and the principals of all others are counted one by one.
    """
    asked = acc.complete_names(read_table(spark, root, "access_requests")).select(*TABLE_NAME, "principal")
    pairs = asked.groupBy(*TABLE_NAME, "principal").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy(*TABLE_NAME).agg(F.count("principal").alias("approx_principals"), F.sum("n").alias("n_requests"))
    totals = materialize(join_small(totals, known_objects(spark, root), TABLE_NAME, "left_semi"), "request-counts")
    busy = totals.filter(F.col("n_requests") > SKETCHED_REQUESTS)
    sketched = asked.join(F.broadcast(busy.select(*TABLE_NAME)), TABLE_NAME, "left_semi").groupBy(*TABLE_NAME).agg(
        F.approx_count_distinct("principal", rsd).alias("approx_principals"), F.count(F.lit(1)).alias("n_requests"))
    return totals.filter(F.col("n_requests") <= SKETCHED_REQUESTS).unionByName(sketched)


def approx_heavy_request_tables(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Names typed in at least ``share`` of all table requests, with their counts.

    One pass over the request log: counts combine map-side per name, and the total is the sum of
    the per-name counts, so the log is not read twice. The counts are exact, which meets the
    one-sided error bound of a heavy-hitter sketch.
    """
    names = (read_table(spark, root, "access_requests").filter(F.col("name").isNotNull())
             .select(F.lower(F.replace(F.col("name"), F.lit("`"), F.lit(""))).alias("name")))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("est_requests"))
    counts = materialize(counts)
    total = counts.agg(F.sum("est_requests")).first()[0] or 0
    return counts.filter(F.col("est_requests") >= F.lit(share * total))
