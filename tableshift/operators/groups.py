"""Tables and views that must move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators import inventory as inv
from tableshift.operators import storage
from tableshift.operators.graphs import components
from tableshift.operators.joins import join_large, join_small, materialize
from tableshift.operators.views import latest_definitions, references

KEY = ["database", "tableName"]


def _reads(members: DataFrame, view_definitions: DataFrame) -> DataFrame:
    """Links (a, b) from each view to every member that its latest definition reads, whatever the case of names."""
    read = latest_definitions(view_definitions).select(
        F.lower("database").alias("_db"), F.lower("viewName").alias("_name"), F.explode(references("definition", "database")).alias("_r"))
    named = members.select("type", F.lower("database").alias("_db"), F.lower("tableName").alias("_name"), F.struct(*KEY).alias("id"))
    views = named.filter("type = 'VIEW'").select("_db", "_name", F.col("id").alias("a"))
    found = join_small(read, views, ["_db", "_name"]).select("a", F.lower("_r.database").alias("_db"), F.lower("_r.name").alias("_name"))
    return join_small(found, named.select("_db", "_name", F.col("id").alias("b")), ["_db", "_name"]).select("a", "b")


def _shared_storage(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect all tables whose storage is the same or nested.

    Each table is linked with the first one at its own location and with the first one at the nearest location around it. Locations
    further out are reached through that one, so the links grow with the tables and not with the pairs that overlap.
    """
    placed = inv.filter_physical(members).filter("location <> ''").select(*KEY, "location")
    owners = storage.table_owners(placed, [])
    links = [storage.attach_deepest(placed, "location", owners, include_self).select(F.struct(*KEY).alias("a"), F.struct(*[f"_owner.{k}" for k in KEY]).alias("b"))
             for include_self in (True, False)]
    return links[0].unionByName(links[1])


def move_groups(tables: DataFrame, view_definitions: DataFrame) -> DataFrame:
    """Each table and view with the group it has to move with: its group_name and group_size.

    A view belongs with what it reads, and tables belong together if their files overlap; both hold over any number of
    steps. A group is named after its first member by database and name. A member without links is a group of its own.
    """
    members = materialize(tables.select(*KEY, "type", "location"), "members")
    groups = components(_reads(members, view_definitions).unionByName(_shared_storage(members)))
    placed = materialize(join_large(members.withColumn("id", F.struct(*KEY)), groups, "id", "left").select(*KEY, "type", F.coalesce("group", "id").alias("group")), "groups")
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return join_small(placed, sizes, ["group"]).select(*KEY, "type", F.concat_ws(".", "group.database", "group.tableName").alias("group_name"), "group_size")
