"""What stands between a finished migration and the switch to the destination: who still reads files by path, which
sources can be dropped, and whose objects they become."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.functions import listing as L
from tableshift.functions import paths as P
from tableshift.functions.names import qualified_name, quote_ident
from tableshift.operators import access, attempts, storage
from tableshift.operators import inventory as inv
from tableshift.operators import planning as plan
from tableshift.operators.joins import join_large, join_small, materialize

KEY = ["database", "tableName"]
# Routes after which the destination has files of its own.
COPY_ROUTES = ("CLONE_TABLE", "EXTERNALIZE", "CLONE_PATH")


def _placed(tables: DataFrame) -> DataFrame:
    """Tables with a location; an empty one holds nothing."""
    return tables.filter(F.col("location") != "")


def direct_path_access(requests: DataFrame, tables: DataFrame, root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """Requests by path per principal, table and action, with the table's route and the latest request.

    A path belongs to the table with the longest location that holds it. Files of tables with route REGISTER stay where
    they are; jobs that read the others by path miss what is written after the move.
    """
    routed = plan.route_tables(_placed(inv.filter_physical(tables)), root_prefix)
    # Many requests name the same path, so they are counted before their paths are matched.
    paths = requests.filter("path IS NOT NULL").groupBy("principal", "action", "path").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts"))
    found = storage.attach_deepest(paths, "path", storage.table_owners(routed, ["route"]), include_self=True)
    return (found.groupBy("principal", F.col("_owner.database").alias("database"), F.col("_owner.tableName").alias("tableName"), "action",
                          F.col("_owner.route").alias("route"))
            .agg(F.sum("n").alias("n_requests"), F.max("ts").alias("last_at"))
            .select("principal", *KEY, "action", "route", "n_requests", "last_at"))


def _within(paths: DataFrame, path: str, tables: DataFrame) -> DataFrame:
    """Each row of ``paths`` with every table whose location equals or holds its ``path``."""
    above = paths.select("*", F.inline(P.prefixes(F.col(path), include_self=True))).drop("depth").withColumnRenamed("prefix", "location")
    return join_small(above, tables.select("location", *KEY), ["location"])


def last_uses(requests: DataFrame, tables: DataFrame, known_objects: DataFrame) -> DataFrame:
    """Latest request of each table (last_used), by name or for a path in its location."""
    by_path = requests.filter("path IS NOT NULL").groupBy("path").agg(F.max("ts").alias("ts"))
    by_name = requests.filter("name IS NOT NULL").groupBy("name", "current_catalog", "current_schema").agg(F.max("ts").alias("ts"))
    named = access.resolve_names(by_name, known_objects).filter("known AND catalog = 'legacy'").groupBy(
        F.col("database").alias("_db"), F.col("tableName").alias("_table")).agg(F.max("ts").alias("ts"))
    by_name = join_large(tables, named, (F.lower("database") == F.col("_db")) & (F.lower("tableName") == F.col("_table")))
    uses = by_name.select(*KEY, "ts").unionByName(_within(by_path, "path", _placed(tables)).select(*KEY, "ts"))
    return uses.groupBy(*KEY).agg(F.max("ts").alias("last_used"))


def source_drop_plan(tables: DataFrame, dest_listing: DataFrame, move_attempts: DataFrame, requests: DataFrame,
                     known_objects: DataFrame, unused_since: Column) -> DataFrame:
    """Whether each source table can be dropped, by the first reason against it.

    NOT_MOVED: the destination lacks it, or no real run completed it. FILES_NEEDED: it is managed, so that a drop deletes
    its files, and another table of the source or destination lies in its location. STILL_USED: requested at or after
    ``unused_since``. Otherwise DROP.
    """
    physical = materialize(inv.filter_physical(tables).select(*KEY, "type", "location"), "drop-candidates")
    dest = inv.latest_per_table(dest_listing.select(*KEY, "information", "listed_at"))
    places = tables.select(*[F.col(k).alias(f"other_{k}") for k in KEY], F.col("location").alias("url")).unionByName(
        dest.select(L.trim_one_slash(L.label_value("information", "Location")).alias("url")), allowMissingColumns=True).filter(F.col("url") != "")
    managed = _placed(physical.filter("type = 'MANAGED'"))
    needed = _within(places, "url", managed).filter(
        "NOT (database <=> other_database AND tableName <=> other_tableName)").select(*KEY).distinct().withColumn("_needed", F.lit(True))
    done = attempts.real_attempts(move_attempts).filter("error = 'Complete'").select(*KEY).distinct()
    moved = join_large(plan.dest_keys(dest_listing), done, KEY, "left_semi").withColumn("_moved", F.lit(True))
    decision = (F.when(F.col("_moved").isNull(), F.lit("NOT_MOVED")).when(F.col("_needed"), F.lit("FILES_NEEDED"))
                .when(F.col("last_used") >= unused_since, F.lit("STILL_USED")).otherwise(F.lit("DROP")))
    found = physical
    for facts in (moved, needed, last_uses(requests, physical, known_objects)):
        found = join_large(found, facts, KEY, "left")
    return found.select(*KEY, "type", decision.alias("decision"), "last_used")


def owner_transfers(ownership_log: DataFrame, dest_listing: DataFrame, dest_catalog: str = "modern") -> DataFrame:
    """Moved schemas and tables whose owner differs from the source's present one, with the statement that sets it."""
    dest = inv.latest_per_table(dest_listing.select(*KEY, "information", "listed_at"))
    tables = dest.select(F.lit("TABLE").alias("securable_type"), *KEY, L.label_value("information", "Owner").alias("dest_owner"))
    schemas = dest.select(F.lit("SCHEMA").alias("securable_type"), "database").distinct()
    moved = tables.unionByName(schemas, allowMissingColumns=True)
    owners = access.current_owners(ownership_log).select("securable_type", F.col("securable").alias("source"), F.col("owner").alias("source_owner"))
    named = moved.withColumn("source", F.concat_ws(".", F.lit("legacy"), *KEY)).join(owners, ["securable_type", "source"])
    parts = [F.lit(dest_catalog), F.col("database"), F.col("tableName")]
    name = F.when(F.col("tableName").isNull(), qualified_name(*parts[:2])).otherwise(qualified_name(*parts))
    return named.filter(~F.col("source_owner").eqNullSafe(F.col("dest_owner"))).select(
        "securable_type", F.concat_ws(".", *parts).alias("securable"), "dest_owner", "source_owner",
        F.concat(F.lit("ALTER "), "securable_type", F.lit(" "), name, F.lit(" OWNER TO "), quote_ident("source_owner")).alias("statement"))


def changed_copies(tables: DataFrame, data_files: DataFrame, move_attempts: DataFrame) -> DataFrame:
    """Copied tables with the source files written since their last copy began: number, bytes and what to do.

    A table that was registered last shares its files with the source and has no row. Failed, unfinished and dry attempts
    made no copy, so they count for nothing.
    """
    last = F.max_by(F.struct("route", F.col("started_at").alias("copied_at")), F.struct("started_at", "attempt_id"))
    copies = (attempts.real_attempts(move_attempts).filter("error = 'Complete'").groupBy(*KEY).agg(last.alias("_l"))
              .select(*KEY, "_l.*").filter(F.col("route").isin(*COPY_ROUTES)))
    physical = inv.filter_physical(tables)
    copied = materialize(join_large(physical.select(*KEY), copies, KEY), "copied-tables")
    late = (join_small(storage.files_by_table(data_files, physical), copied.select(*KEY, "copied_at"), KEY)
            .filter("modificationTime >= copied_at").groupBy(*KEY).agg(F.count(F.lit(1)).alias("new_files"), F.sum("length").alias("new_bytes")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_files", "new_bytes")]
    return join_large(copied, late, KEY, "left").select(
        *KEY, "route", "copied_at", *counts, F.when(F.col("new_files") > 0, F.lit("COPY_AGAIN")).otherwise(F.lit("UP_TO_DATE")).alias("action"))


def cutover_breakages(allowed: DataFrame, dest_grants: DataFrame, group_edges: DataFrame, dest_listing: DataFrame,
                      dest_catalog: str = "modern") -> DataFrame:
    """Requests that the source allows and the destination would refuse, with the reason.

    ``allowed`` has principal, action, database, tableName and ts of each request.
    """
    asked = ["principal", *KEY, "action"]
    there = access.object_keys(dest_listing, dest_catalog).distinct().withColumn("known", F.lit(True))
    uses = allowed.groupBy(*asked).agg(F.count(F.lit(1)).alias("n_requests"), F.max("ts").alias("last_at")).withColumn("catalog", F.lit(dest_catalog))
    replayed = materialize(join_small(uses, there, ["catalog", *KEY], "left").withColumn("known", F.coalesce("known", F.lit(False))), "replayed-requests")
    return (access.check_table_access(replayed, dest_grants, group_edges).filter("decision <> 'ALLOWED'")
            .select(*asked, F.col("decision").alias("reason"), "n_requests", "last_at"))


def schema_readiness(schemas: DataFrame, **obstacles: DataFrame) -> DataFrame:
    """Per schema (column database), how many rows of each obstacle name it, and whether there are none at all.

    An obstacle with a column ``n_rows`` is counted already, and each of its rows stands for that many.
    """
    none = F.lit(None).cast("string")
    found = schemas.select("database", none.alias("kind"), F.lit(0).cast("bigint").alias("n")).distinct()
    for kind, rows in obstacles.items():
        n = F.col("n_rows") if "n_rows" in rows.columns else F.lit(1)
        found = found.unionByName(rows.select("database", F.lit(kind).alias("kind"), n.cast("bigint").alias("n")))
    counts = found.groupBy("database").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in obstacles], F.max(F.col("kind").isNull()).alias("_listed"))
    return counts.filter("_listed").select("database", *obstacles, (F.greatest(*obstacles) == 0).alias("ready"))
