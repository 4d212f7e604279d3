"""Migration planning: which route each table takes and what a sync or schema creation would do.

Planning is pure: every operator here returns a plan DataFrame and writes nothing. The movement
module executes plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.functions import listing as L
from tableshift.functions import paths as P
from tableshift.functions.names import qualified_name
from tableshift.operators import inventory as inv
from tableshift.operators import storage
from tableshift.operators.joins import join_large, join_small, materialize
from tableshift.sources.files import READABLE_FORMATS

ROUTES = ("CLONE_TABLE", "EXTERNALIZE", "REGISTER", "CLONE_PATH", "SKIP")


def route_column(root_prefix: str = "hdfs:/warehouse/", prefer: str = "in_place", copy_formats: Iterable[str] = ()) -> Column:
    """Route of a table from its type and location.

    ``in_place`` keeps data where it is when it can: managed tables under the root are cloned,
    managed tables elsewhere are turned external, external tables are registered. ``copy`` copies
    everything into managed tables. Views are skipped either way. External tables of ``copy_formats`` (lower case)
    are always copied, which turns them into Parquet.
    """
    t = F.col("type")
    if prefer == "in_place":
        return (F.when((t == "MANAGED") & F.col("location").startswith(root_prefix), F.lit("CLONE_TABLE"))
                .when(t == "MANAGED", F.lit("EXTERNALIZE"))
                .when((t == "EXTERNAL") & F.lower("provider").isin(*copy_formats), F.lit("CLONE_PATH"))
                .when(t == "EXTERNAL", F.lit("REGISTER"))
                .otherwise(F.lit("SKIP")))
    if prefer == "copy":
        return (F.when(t == "MANAGED", F.lit("CLONE_TABLE"))
                .when(t == "EXTERNAL", F.lit("CLONE_PATH"))
                .otherwise(F.lit("SKIP")))
    raise ValueError(f"prefer must be 'in_place' or 'copy', not {prefer!r}")


def route_tables(tables: DataFrame, root_prefix: str = "hdfs:/warehouse/",
                 prefer: str = "in_place", copy_formats: Iterable[str] = ()) -> DataFrame:
    return tables.withColumn("route", route_column(root_prefix, prefer, copy_formats))


def route_counts_by_provider(tables: DataFrame, root_prefix: str = "hdfs:/warehouse/",
                             prefer: str = "in_place") -> DataFrame:
    """How many tables take each route, by normalized provider ('' for views)."""
    return (route_tables(tables, root_prefix, prefer)
            .groupBy("route", "provider").agg(F.count(F.lit(1)).alias("n_tables")))


def readable_by_path(provider: Column) -> Column:
    return F.lower(provider).isin(*READABLE_FORMATS)


def qualified_names(tables: DataFrame, source_catalog: str = "legacy",
                    dest_catalog: str = "modern") -> DataFrame:
    """Add quoted source and destination names; only the catalog part changes."""
    return tables.withColumns({
        "source_name": qualified_name(F.lit(source_catalog), F.col("database"), F.col("tableName")),
        "dest_name": qualified_name(F.lit(dest_catalog), F.col("database"), F.col("tableName")),
    })


def migration_plan(tables: DataFrame, dest_catalog: str = "modern",
                   root_prefix: str = "hdfs:/warehouse/", prefer: str = "in_place",
                   copy_formats: Iterable[str] = ()) -> DataFrame:
    """Route, names and a dry-run status for every inventory table.

    Status is SKIPPED for views, UNSUPPORTED where the data cannot be moved faithfully (a 'hive'
    table of uncertain format, or a path copy of a format Spark does not read), else DRY_RUN.
    """
    planned = qualified_names(route_tables(tables, root_prefix, prefer, copy_formats), dest_catalog=dest_catalog)
    status = (F.when(F.col("route") == "SKIP", F.lit("SKIPPED"))
              .when(F.col("provider_uncertain"), F.lit("UNSUPPORTED"))
              .when((F.col("route") == "CLONE_PATH") & ~readable_by_path(F.col("provider")),
                    F.lit("UNSUPPORTED"))
              .otherwise(F.lit("DRY_RUN")))
    return planned.withColumn("status", status)


def dest_keys(dest_listing: DataFrame) -> DataFrame:
    """Distinct (database, tableName) of the destination listing."""
    return dest_listing.select("database", "tableName").distinct()


def mark_existing(plan: DataFrame, dest_listing: DataFrame, present: str, absent: str) -> DataFrame:
    """Add ``action``: ``present`` where the destination already lists the table, else ``absent``."""
    marks = dest_keys(dest_listing).withColumn("_in_dest", F.lit(True))
    return (plan.join(marks, ["database", "tableName"], "left")
            .withColumn("action", F.when(F.col("_in_dest"), F.lit(present)).otherwise(F.lit(absent)))
            .drop("_in_dest"))


def register_plan(tables: DataFrame, dest_listing: DataFrame) -> DataFrame:
    ext = tables.filter(F.col("type") == "EXTERNAL").select(
        "database", "tableName", "provider", "type", "location")
    return mark_existing(ext, dest_listing, "EXISTS", "CREATE")


def clone_managed_plan(tables_with_info: DataFrame, dest_listing: DataFrame,
                       dest_catalog: str = "modern") -> DataFrame:
    managed = qualified_names(inv.filter_managed(tables_with_info), dest_catalog=dest_catalog)
    managed = managed.withColumn("partition_columns", L.partition_columns("information"))
    planned = mark_existing(managed, dest_listing, "REPLACE", "CREATE")
    return planned.select("database", "tableName", "source_name", "dest_name", "partition_columns",
                          "action")


def clone_path_plan(tables: DataFrame) -> DataFrame:
    """External tables to copy by path: COPY when Spark reads the format faithfully, else UNSUPPORTED.

    The description text is kept if present: copies take their schema and partitioning from it.
    """
    ext = tables.filter(F.col("type") == "EXTERNAL")
    action = (F.when(~F.col("provider_uncertain") & readable_by_path(F.col("provider")), F.lit("COPY"))
              .otherwise(F.lit("UNSUPPORTED")))
    extra = ["information"] if "information" in ext.columns else []
    return ext.select("database", "tableName", "provider", "location", action.alias("action"), *extra)


def externalize_plan(tables: DataFrame, root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    return inv.filter_off_root(tables, root_prefix).select("database", "tableName", "location")


def missing_schemas(tables: DataFrame, dest_listing: DataFrame, dest_catalog: str = "modern") -> DataFrame:
    """Per source schema holding tables: CREATE when the destination lacks it, else EXISTS."""
    src = tables.select(F.col("database").alias("database_name")).distinct()
    dst = dest_listing.select(F.col("database").alias("database_name")).distinct().withColumn(
        "_in_dest", F.lit(True))
    return (src.join(dst, "database_name", "left")
            .select(F.lit(dest_catalog).alias("catalog_name"), "database_name",
                    F.when(F.col("_in_dest"), F.lit("EXISTS")).otherwise(F.lit("CREATE")).alias("action")))


def plan_external_locations(schema_listing: DataFrame, ext_locations: DataFrame,
                            credential: str) -> DataFrame:
    """One location per schema, named after it; EXISTS when the name is taken, NO_LOCATION without URL."""
    schemas = inv.latest_schemas(schema_listing)
    taken = ext_locations.select(F.col("name")).distinct().withColumn("_taken", F.lit(True))
    loc = F.col("locationUri")
    return (schemas.join(taken, "name", "left")
            .select(F.col("name").alias("database_name"), loc.alias("database_location"),
                    F.lit(credential).alias("credential"),
                    F.when(F.col("_taken"), F.lit("EXISTS"))
                    .when(loc.isNull() | (loc == ""), F.lit("NO_LOCATION"))
                    .otherwise(F.lit("CREATE")).alias("action")))


def plan_missing_locations(tables: DataFrame, ext_locations: DataFrame, depth: int = 1,
                           root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """External locations that would cover every table to be registered in place which none covers yet.

    A table's folder is its location cut after ``depth`` segments below scheme and bucket. Folders inside another one merge
    into it. Returns url, name, databases (sorted) and n_tables. A location is named after the last segment of its url; where that
    name is taken or would be given twice, whatever its case, a hash of the url follows it.
    """
    in_place = route_tables(inv.filter_physical(tables), root_prefix).filter(F.col("route").isin("REGISTER", "EXTERNALIZE") & (F.col("location") != ""))
    bare = storage.location_coverage(in_place, ext_locations).filter(~F.col("covered"))
    top = F.regexp_extract("location", rf"^(?:[^/:]+:)?(?://[^/]*)?(?:/+[^/]+){{0,{int(depth)}}}", 0)
    placed = materialize(bare.select("database", top.alias("folder")).groupBy("folder", "database").agg(F.count(F.lit(1)).alias("n")), "folders")
    folders = placed.select("folder").distinct()
    around = folders.select("folder", F.inline(P.prefixes("folder", include_self=True)))
    outer = join_small(around, folders.select(F.col("folder").alias("prefix")), ["prefix"]).groupBy("folder").agg(F.min_by("prefix", "depth").alias("url"))
    planned = materialize(join_small(placed, outer, ["folder"]).groupBy("url").agg(
        F.sort_array(F.collect_set("database")).alias("databases"), F.sum("n").alias("n_tables"))
        .withColumn("segment", F.substring_index("url", "/", -1)), "locations")
    names = planned.select(F.lower("segment").alias("key")).unionByName(ext_locations.select(F.lower("name").alias("key")))
    taken = names.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    named = join_small(planned.withColumn("key", F.lower("segment")), taken, ["key"], "left")
    name = F.when(F.col("uses").isNull(), F.col("segment")).otherwise(F.concat_ws("_", "segment", F.md5("url")))
    return named.select("url", name.alias("name"), "databases", "n_tables")


def sync_actions(source_with_info: DataFrame, dest_listing: DataFrame) -> DataFrame:
    """Compare source and destination table by table and pick one sync action for each.

    The first that applies: DEST_ONLY (no source row; reported, never dropped), NOT_EXTERNAL,
    CREATE (no destination row), UPDATE (provider, location or column list differ), UNCHANGED.
    """
    src = source_with_info.select(
        "database", "tableName", F.col("type").alias("s_type"), F.col("provider").alias("s_provider"),
        F.col("location").alias("s_location"),
        L.columns_text("information").alias("s_columns"), F.lit(True).alias("s_present"))
    dest = inv.parse_table_info(inv.latest_per_table(dest_listing.select(
        "database", "tableName", "information", "listed_at")))
    dst = dest.select(
        "database", "tableName", F.col("type").alias("d_type"), F.col("provider").alias("d_provider"),
        F.col("location").alias("d_location"),
        L.columns_text("information").alias("d_columns"), F.lit(True).alias("d_present"))
    both = src.join(dst, ["database", "tableName"], "full_outer")
    differs = (~F.col("s_provider").eqNullSafe(F.col("d_provider"))
               | ~F.col("s_location").eqNullSafe(F.col("d_location"))
               | ~F.col("s_columns").eqNullSafe(F.col("d_columns")))
    action = (F.when(F.col("s_present").isNull(), F.lit("DEST_ONLY"))
              .when(F.col("s_type") != "EXTERNAL", F.lit("NOT_EXTERNAL"))
              .when(F.col("d_present").isNull(), F.lit("CREATE"))
              .when(differs, F.lit("UPDATE"))
              .otherwise(F.lit("UNCHANGED")))
    return both.select("database", "tableName", action.alias("action"),
                       F.col("s_location").alias("source_location"),
                       F.col("d_location").alias("dest_location"),
                       F.col("s_provider").alias("provider"), F.col("d_type").alias("dest_type"))


def sync_schema_counts(actions: DataFrame, schema_listing: DataFrame,
                       schemas: Iterable[str] | None = None) -> DataFrame:
    chosen = inv.filter_schemas(schema_listing.select("name").distinct(), schemas).select(
        F.col("name").alias("database"))
    return (actions.join(chosen, "database", "left_semi")
            .groupBy("database", "action").agg(F.count(F.lit(1)).alias("n_tables")))


def drop_impact(tables: DataFrame, targets: Iterable[str]) -> DataFrame:
    """What dropping the named tables (``db.table``) or whole schemas (``db``) would remove."""
    spark = tables.sparkSession
    rows = []
    for t in targets:
        db, sep, name = t.partition(".")
        rows.append((db, name if sep else None))
    tgt = spark.createDataFrame(rows, "t_db string, t_name string")
    # A target names either one table or a whole schema; both are equi-joins on the database,
    # and the target list is a small parameter, so it is broadcast.
    hit = tables.join(F.broadcast(tgt), (tables["database"] == tgt["t_db"])
                      & (tgt["t_name"].isNull() | (tables["tableName"] == tgt["t_name"])), "left_semi")
    effect = (F.when(F.col("type") == "MANAGED", F.lit("DELETE_FILES"))
              .when(F.col("type") == "EXTERNAL", F.lit("KEEP_FILES"))
              .otherwise(F.lit("REMOVE_VIEW")))
    return hit.select("database", "tableName", "type", "location", effect.alias("effect"))


def schema_drift(source_columns: DataFrame, dest_columns: DataFrame, source_tables: DataFrame,
                 dest_tables: DataFrame) -> DataFrame:
    """Column differences between tables present on both sides (position changes alone are ignored).

    The tables themselves say what is present, so a copy without any column shows all of them as removed.
    """
    keys = ["database", "tableName"]
    common = join_large(source_tables.select(*keys).distinct(), dest_tables.select(*keys).distinct(), keys)
    s = join_large(source_columns, common, keys, "left_semi").select(
        *keys, "column_name", F.col("data_type").alias("source_type"), F.col("nullable").alias("s_null"))
    d = join_large(dest_columns, common, keys, "left_semi").select(
        *keys, "column_name", F.col("data_type").alias("dest_type"), F.col("nullable").alias("d_null"))
    j = s.join(d, keys + ["column_name"], "full_outer")
    change = (F.when(F.col("source_type").isNull(), F.lit("ADDED"))
              .when(F.col("dest_type").isNull(), F.lit("REMOVED"))
              .when((F.col("source_type") != F.col("dest_type")) | (F.col("s_null") != F.col("d_null")),
                    F.lit("TYPE_CHANGED")))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, "column_name", "change", "source_type", "dest_type"))
