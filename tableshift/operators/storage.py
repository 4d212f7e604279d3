"""Storage analysis: attribute listed files to the table or location that holds them.

A location covers a path when the path equals it or continues it with '/' (whole segments, case
sensitive, one trailing '/' of the location ignored). When several cover a path, the longest wins.

It is found by binary search over the few depths at which locations exist. A path is cut at the middle depth
and looked up: if a location lies at that prefix or below it, the search goes on among deeper ones, otherwise among
shallower ones. Every lookup is an equi-join that leaves each path one row, so paths are neither multiplied nor
regrouped, and those under no location stay in the result. With D depths, log2(D) + 1 joins suffice. They go through
``join_small``: the table looked up is broadcast once a count proves it small, otherwise both sides are shuffled once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.functions import listing as L
from tableshift.functions import paths as P
from tableshift.operators.joins import join_small, materialize


class Owners(NamedTuple):
    """Locations prepared for :func:`attach_deepest`.

    ``lookup`` has each prefix at which a search goes on among deeper locations (``_prefix``), with the deepest location that
    covers it (``_found``: url and owner, null if there is none). ``depths`` are the segment counts of all locations.
    """

    lookup: DataFrame
    depths: list[int]
    n_prefixes: int


def _looked_up(depths: list[int]) -> dict[int, list[int]]:
    """For a location of each depth, the depths at which the search for it must succeed."""
    found = {}
    for target, depth in enumerate(depths):
        low, high, found[depth] = 0, len(depths), [depth]
        while (middle := (low + high) // 2) != target:
            if middle < target:
                found[depth].append(depths[middle])
                low = middle + 1
            else:
                high = middle
    return found


def _cut(path: str, depth: Column) -> Column:
    """The first ``depth`` segments of a path."""
    return F.call_function("substring_index", F.col(path), F.lit("/"), depth)


def owners_by_url(owners: DataFrame, url: Column, payload: list[str], order: list[str]) -> Owners:
    """Owners ready to be looked up by path; of equal trimmed urls the smallest by ``order`` counts.

    The owner of a path will be a struct of the ``order`` and ``payload`` fields.
    """
    fields = list(dict.fromkeys(order + payload))
    trimmed = owners.select(L.trim_one_slash(url).alias("_url"), F.struct(*fields).alias("_o"))
    owned = materialize(trimmed.filter(F.col("_url").isNotNull()).groupBy("_url").agg(F.min("_o").alias("_owner")), "owners")
    depths = _depths(owned, "_url")
    if not depths:
        return Owners(owned.select(F.col("_url").alias("_prefix"), F.struct("_url", "_owner").alias("_found")), [], 0)
    steps = F.create_map(*[x for depth, above in _looked_up(depths).items() for x in (F.lit(depth), F.array(*map(F.lit, above)))])
    cut = (owned.select("_url", F.explode(F.element_at(steps, P.segment_count("_url"))).alias("_depth"))
           .select(_cut("_url", F.col("_depth")).alias("_prefix")).distinct())
    above = cut.select("_prefix", F.inline(P.prefixes("_prefix", include_self=True))).withColumnRenamed("prefix", "_url")
    covering = join_small(above.filter(F.col("depth").isin(depths)), owned, ["_url"], "left")
    deepest = F.max_by(F.struct("_url", "_owner"), F.when(F.col("_owner").isNotNull(), F.col("depth")))
    lookup = materialize(covering.groupBy("_prefix").agg(deepest.alias("_found")), "prefixes")
    return Owners(lookup, depths, lookup.count())


def _depths(df: DataFrame, url: str) -> list[int]:
    """Distinct segment counts of urls: at most the deepest path depth, a few dozen."""
    return sorted(r[0] for r in df.select(P.segment_count(url)).distinct().collect())


def attach_deepest_left(items: DataFrame, path: str, owners: Owners, include_self: bool,
                        broadcast_rows: int | None = None) -> DataFrame:
    """Every item once, with ``_url`` and ``_owner`` of the deepest location covering it, or nulls.

    Without ``include_self`` a location does not cover a path equal to it.
    """
    low, high = F.col("_low"), F.col("_high")
    found = items.withColumns({
        "_longest": P.segment_count(path) - F.lit(0 if include_self else 1), "_low": F.lit(0), "_high": F.lit(len(owners.depths)),
        "_best": F.lit(None).cast(owners.lookup.schema["_found"].dataType)})
    lookup = owners.lookup.withColumn("_hit", F.lit(True))
    for _ in range(len(owners.depths).bit_length()):
        middle = F.shiftright(low + high, 1)
        depth = F.get(F.array(*map(F.lit, owners.depths)), middle)
        probed = found.withColumn("_prefix", F.when((low < high) & (depth <= F.col("_longest")), _cut(path, depth)))
        found = join_small(probed, lookup, ["_prefix"], "left", max_rows=broadcast_rows, small_rows=owners.n_prefixes).withColumns({
            "_low": F.when(F.col("_hit"), middle + 1).otherwise(low), "_high": F.when(F.col("_hit"), high).otherwise(middle),
            "_best": F.coalesce("_found", "_best")}).drop("_prefix", "_found", "_hit")
    return found.select(*[F.col(f"`{c}`") for c in items.columns], "_best._url", "_best._owner")


def attach_deepest(items: DataFrame, path: str, owners: Owners, include_self: bool,
                   broadcast_rows: int | None = None) -> DataFrame:
    """Like :func:`attach_deepest_left`, without the items that no location covers."""
    return attach_deepest_left(items, path, owners, include_self, broadcast_rows).filter(F.col("_url").isNotNull())


def is_data_file(path: Column, location: Column) -> Column:
    """False when any segment below ``location`` starts with '_' or '.' (logs, markers, hidden files)."""
    rel = F.substring(path, F.length(location) + 2, 1 << 30)
    return ~F.exists(F.split(rel, "/", -1), lambda s: s.startswith("_") | s.startswith("."))


def table_owners(physical_tables: DataFrame, payload: list[str]) -> Owners:
    """Physical tables keyed by location; equal locations go to the smallest (database, tableName)."""
    return owners_by_url(physical_tables.filter(F.col("location").isNotNull()), F.col("location"),
                         payload, ["database", "tableName"])


def files_by_table(data_files: DataFrame, physical_tables: DataFrame,
                   broadcast_rows: int | None = None) -> DataFrame:
    """Data files with the table that holds them: database, tableName, location, path, length, ...

    Files outside every table, and non-data files (logs, markers), are dropped.
    """
    return files_by_owner(data_files, table_owners(physical_tables, ["location"]), broadcast_rows)


def files_by_owner(data_files: DataFrame, owners: Owners, broadcast_rows: int | None = None) -> DataFrame:
    """:func:`files_by_table` for tables prepared by :func:`table_owners`, for use with many listings."""
    j = attach_deepest(data_files, "path", owners, include_self=False, broadcast_rows=broadcast_rows)
    j = j.select("path", "length", "modificationTime",
                 F.col("_owner.database").alias("database"),
                 F.col("_owner.tableName").alias("tableName"),
                 F.col("_url").alias("location"))
    return j.filter(is_data_file(F.col("path"), F.col("location")))


def table_detail(physical_tables: DataFrame, data_files: DataFrame,
                 broadcast_rows: int | None = None) -> DataFrame:
    """Storage detail per physical table (tables without files get 0 files, 0 bytes)."""
    per = (files_by_table(data_files, physical_tables, broadcast_rows)
           .groupBy("database", "tableName")
           .agg(F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("size_bytes"),
                F.max("modificationTime").alias("last_modified")))
    t = physical_tables.select("catalog", "database", "tableName", F.col("provider").alias("format"),
                               "location", *[c for c in ("type",) if c in physical_tables.columns])
    return (t.join(per, ["database", "tableName"], "left")
            .select("catalog", "database", "tableName", "format", "location",
                    F.coalesce("num_files", F.lit(0)).cast("bigint").alias("num_files"),
                    F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
                    "last_modified", *[c for c in ("type",) if c in physical_tables.columns]))


def partition_of(path: Column, location: Column) -> Column:
    """The 'name=value' folders between a table location and a file, joined by '/'."""
    rel = F.substring(path, F.length(location) + 2, 1 << 30)
    segs = F.split(rel, "/", -1)
    folders = F.slice(segs, 1, F.size(segs) - 1)
    return F.array_join(F.filter(folders, lambda s: s.contains("=")), "/")


def file_class(path: Column) -> Column:
    """Format class of a data file from the end of its name."""
    p = path
    return (F.when(p.endswith(".parquet"), F.lit("parquet"))
            .when(p.endswith(".orc"), F.lit("orc"))
            .when(p.endswith(".csv"), F.lit("csv"))
            .when(p.endswith(".json"), F.lit("json"))
            .when(p.endswith(".avro"), F.lit("avro"))
            .otherwise(F.lit("unknown")))


def location_owners(ext_locations: DataFrame) -> Owners:
    """External locations keyed by trimmed url; equal urls go to the smallest name."""
    return owners_by_url(ext_locations, F.col("url"), ["name"], ["name"])


def location_coverage(physical_tables: DataFrame, ext_locations: DataFrame,
                      broadcast_rows: int | None = None) -> DataFrame:
    """Each physical table with the longest external location covering it (NULL when none)."""
    j = attach_deepest_left(physical_tables, "location", location_owners(ext_locations), include_self=True,
                            broadcast_rows=broadcast_rows)
    return j.select("database", "tableName", "location", F.col("_owner.name").alias("location_name"),
                    F.col("_owner.name").isNotNull().alias("covered"))


def orphan_files(data_files: DataFrame, physical_tables: DataFrame, ext_locations: DataFrame,
                 broadcast_rows: int | None = None) -> DataFrame:
    """Files under no table location (markers and logs included), with the location holding them."""
    placed = attach_deepest_left(data_files, "path", table_owners(physical_tables, []), True, broadcast_rows)
    orphans = placed.filter(F.col("_url").isNull()).select(data_files.columns)
    j = attach_deepest_left(orphans, "path", location_owners(ext_locations), include_self=True,
                            broadcast_rows=broadcast_rows)
    return j.select("path", "length", "modificationTime", F.col("_owner.name").alias("location_name"))


def nested_pairs(owned_items: DataFrame, key_cols: list[str], url: str,
                 broadcast_rows: int | None = None) -> DataFrame:
    """Ordered pairs (a, b) of different items where b's url equals a's or lies inside it.

    Expands each url into its prefixes (self included) at depths where urls end, and equi-joins them to the
    other items' urls; the output is the set of containment pairs itself, never all pairs of a group.
    """
    a = owned_items.select(*[F.col(c).alias("a_" + c) for c in key_cols], F.col(url).alias("a_url"))
    b = owned_items.select(*[F.col(c).alias("b_" + c) for c in key_cols], F.col(url).alias("b_url"),
                           F.inline(P.prefixes(F.col(url), include_self=True)))
    b = b.filter(F.col("depth").isin(_depths(owned_items, url))).withColumnRenamed("prefix", "a_url")
    j = join_small(b, a, ["a_url"], max_rows=broadcast_rows)
    same = F.col("a_url") == F.col("b_url")
    distinct_items = ~F.struct(*[F.col("a_" + c) for c in key_cols]).eqNullSafe(
        F.struct(*[F.col("b_" + c) for c in key_cols]))
    return j.filter(distinct_items).withColumn("_same", same).drop("depth")


def location_storage_summary(physical_tables: DataFrame, data_files: DataFrame, ext_locations: DataFrame,
                             broadcast_rows: int | None = None) -> DataFrame:
    """Per external location: tables, files and bytes for which it is the longest covering location.

    Every listed file counts (markers and logs included), so the figures are what moving or
    re-permissioning the location touches. Locations covering nothing get zeros.
    """
    owned = location_owners(ext_locations)
    files = attach_deepest(data_files.select("path", "length"), "path", owned, include_self=True,
                           broadcast_rows=broadcast_rows)
    per_files = files.groupBy(F.col("_owner.name").alias("name")).agg(
        F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("size_bytes"))
    tables = attach_deepest(physical_tables.select("database", "tableName", "location"), "location", owned,
                            include_self=True, broadcast_rows=broadcast_rows)
    per_tables = tables.groupBy(F.col("_owner.name").alias("name")).agg(F.count(F.lit(1)).alias("n_tables"))
    locs = ext_locations.select("name", "url")
    return (locs.join(per_tables, "name", "left").join(per_files, "name", "left")
            .select("name", "url", F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
                    F.coalesce("num_files", F.lit(0)).cast("bigint").alias("num_files"),
                    F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes")))
