"""Inventory of a source catalog built from its schema and table listings.

A listing holds one text description per table and run. The operators here deduplicate runs, parse
the description into columns and derive per-schema and per-column views of it. Everything is a narrow
projection except the per-table deduplication, which is one hash-partitioned aggregation with map-side
combining, so repeated listings shrink before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions import listing as L

INVENTORY_COLUMNS = [
    "catalog", "database", "tableName", "type", "provider", "provider_uncertain", "location",
    "serde_library", "created_time", "last_access", "created_at", "listed_at",
]

PHYSICAL_TYPES = ("MANAGED", "EXTERNAL")


def exclude_temporary(listing: DataFrame) -> DataFrame:
    """Drop temporary views (which a listing repeats once per schema listed)."""
    return listing.filter(~F.col("isTemporary"))


def usable_listing(listing: DataFrame) -> DataFrame:
    """Rows that can enter the inventory: not temporary and with a readable description."""
    return exclude_temporary(listing).filter(F.col("information").isNotNull())


def latest_per_table(listing: DataFrame, keys=("database", "tableName")) -> DataFrame:
    """Per table, the row of the latest run (rows equal in key and listed_at are copies).

    ``max_by`` over the run time is combined map-side, so repeated runs of one table collapse
    before the shuffle.
    """
    keep = [c for c in listing.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col("listed_at")).alias("_r")
    return (listing.groupBy(*keys).agg(latest)
            .select(*[F.col(k) for k in keys], *[F.col("_r." + c).alias(c) for c in keep]))


def parse_table_info(df: DataFrame, info: str = "information") -> DataFrame:
    """Add the parsed fields of the description (all in one projection)."""
    i = F.col(info)
    raw_provider = L.label_value(i, "Provider")
    serde = L.label_value(i, "Serde Library")
    created_time = L.label_value(i, "Created Time")
    return df.withColumns({
        "catalog": L.label_value(i, "Catalog"),
        "type": L.label_value(i, "Type"),
        "raw_provider": raw_provider,
        "provider": L.normalized_provider(raw_provider, serde),
        "provider_uncertain": L.provider_uncertain(raw_provider, serde),
        "location": L.trim_one_slash(L.label_value(i, "Location")),
        "serde_library": serde,
        "created_time": created_time,
        "last_access": L.label_value(i, "Last Access"),
        "created_at": L.created_at(created_time),
    })


def current_tables(table_listing: DataFrame, keep_information: bool = False,
                   extra_columns: dict | None = None) -> DataFrame:
    """Parsed inventory of every table and view, one row per (database, tableName), no schema filter.

    Descriptions are parsed before deduplication, so only the narrow parsed fields (not the long
    description text) are shuffled, unless ``keep_information`` asks for the text itself.
    ``extra_columns`` adds further expressions over ``information`` computed before the shuffle.
    """
    rows = parse_table_info(usable_listing(table_listing).select(
        "database", "tableName", "information", "listed_at"))
    extras = dict(extra_columns or {})
    if keep_information:
        extras["information"] = F.col("information")
    rows = rows.withColumns(extras) if extras else rows
    keep = [c for c in INVENTORY_COLUMNS if c not in ("database", "tableName")] + list(extras)
    cur = latest_per_table(rows.select("database", "tableName", *keep))
    return cur.select(*INVENTORY_COLUMNS, *extras)


def latest_schemas(schema_listing: DataFrame) -> DataFrame:
    """Per schema name, the row of its latest listing run."""
    return latest_per_table(schema_listing, keys=("name",))


def filter_schemas(schemas: DataFrame, names: Iterable[str] | DataFrame | None) -> DataFrame:
    """Keep the named schemas; an empty list keeps all of them.

    ``names`` may also be a DataFrame with a ``name`` column (a long list kept on the cluster),
    applied as a semi-join.
    """
    if isinstance(names, DataFrame):
        return schemas.join(names.select("name").distinct(), "name", "left_semi")
    names = list(names or [])
    if not names:
        return schemas
    return schemas.filter(F.col("name").isin(names))


def build_catalog_inventory(schema_listing: DataFrame, table_listing: DataFrame,
                            schemas: Iterable[str] | None = None,
                            keep_information: bool = False) -> DataFrame:
    """Inventory restricted to tables whose schema is listed and passes the schema filter."""
    chosen = filter_schemas(latest_schemas(schema_listing), schemas).select(
        F.col("name").alias("database"))
    tables = current_tables(table_listing, keep_information)
    # The schema list is tiny next to the tables, so this semi-join is broadcast by the planner.
    return tables.join(chosen, "database", "left_semi").select(tables.columns)


def filter_physical(tables: DataFrame) -> DataFrame:
    """Managed and external tables (views dropped)."""
    return tables.filter(F.col("type").isin(*PHYSICAL_TYPES))


def filter_managed(tables: DataFrame) -> DataFrame:
    return tables.filter(F.col("type") == "MANAGED")


def filter_off_root(tables: DataFrame, root_prefix: str) -> DataFrame:
    """Managed tables stored outside the root file system (an empty location counts as outside)."""
    return filter_managed(tables).filter(~F.col("location").startswith(root_prefix))


def schema_inventory(schema_listing: DataFrame, table_listing: DataFrame) -> DataFrame:
    """One row per listed schema with its comment, location and number of tables (0 when empty)."""
    counts = current_tables(table_listing).groupBy("database").agg(F.count(F.lit(1)).alias("n_tables"))
    schemas = latest_schemas(schema_listing)
    return (schemas.join(counts, schemas["name"] == counts["database"], "left")
            .select(schemas["catalog"], schemas["name"].alias("database"), "description",
                    F.col("locationUri").alias("location"),
                    F.coalesce(F.col("n_tables"), F.lit(0)).cast("bigint").alias("n_tables")))


def column_inventory(tables_with_info: DataFrame) -> DataFrame:
    """One row per top-level column of each table: position, name, type, nullability, partition flag.

    The column tree is split and filtered inside each row, so no shuffle is needed and the position
    follows text order.
    """
    # Both arrays are computed once per table before the explode; computed alongside the
    # generator, the partition list would be evaluated once per column line instead.
    arrays = tables_with_info.select(
        "database", "tableName", L.top_level_column_lines("information").alias("lines"),
        L.partition_columns("information").alias("parts"))
    df = arrays.select("database", "tableName", "parts", F.posexplode("lines").alias("pos", "line"))
    df = df.withColumn("_c", L.column_parts(F.col("line")))
    return df.select(
        "database", "tableName",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("_c.name").alias("column_name"),
        F.col("_c.type").alias("data_type"),
        F.col("_c.nullable").alias("nullable"),
        F.array_contains("parts", F.col("_c.name")).alias("is_partition"))


def strip_schema_section(table_listing: DataFrame) -> DataFrame:
    """Each listing row's description without its column tree (NULL stays NULL)."""
    return table_listing.select("database", "tableName", "listed_at",
                                L.header_text("information").alias("header"))


def preview(df: DataFrame, keys: list[str], n: int = 4) -> DataFrame:
    """A repeatable first ``n`` rows, ordered by ``keys`` (a top-k, so no global sort)."""
    return df.orderBy(*keys).limit(n)


def inventory_counts(schema_listing: DataFrame, table_listing: DataFrame,
                     schemas: Iterable[str] | None = None,
                     root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """The five counts an inventory run reports, as (metric, n) rows, always all present."""
    names = schema_listing.select("name").distinct()
    filtered = filter_schemas(names, schemas)
    tables = build_catalog_inventory(schema_listing, table_listing, schemas)
    schema_counts = names.agg(F.count(F.lit(1)).alias("n")).select(F.lit("schemas").alias("metric"), "n")
    filtered_counts = filtered.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("schemas_filtered").alias("metric"), "n")
    # One pass over the inventory yields the three table-level counts.
    table_counts = tables.agg(
        F.count(F.lit(1)).alias("tables"),
        F.count(F.when(F.col("type").isin(*PHYSICAL_TYPES), 1)).alias("detail_rows"),
        F.count(F.when((F.col("type") == "MANAGED") & ~F.col("location").startswith(root_prefix), 1))
        .alias("off_root"),
    ).selectExpr("stack(3, 'tables', tables, 'detail_rows', detail_rows, 'off_root', off_root) "
                 "as (metric, n)")
    return (schema_counts.unionByName(filtered_counts).unionByName(table_counts)
            .select("metric", F.col("n").cast("bigint").alias("n")))


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty typed frame, so that an empty input list still yields a result with a schema."""
    return spark.createDataFrame([], schema)


def union_results(frames: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; an empty list gives an empty typed frame."""
    if not frames:
        if schema is None:
            raise ValueError("a schema is needed to build the result of an empty union")
        from pyspark.sql import SparkSession as _S
        return empty_like(_S.getActiveSession(), schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
