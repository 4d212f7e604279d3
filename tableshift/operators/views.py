"""Order views so that each is created after everything it reads, and create them in another catalog."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.operators import inventory as inv
from tableshift.operators.joins import materialize
from tableshift.operators.movement import create_report, ensure_database, physical_name
from tableshift.operators.planning import dest_keys

_QUOTED = "`(?:[^`]|``)*+`"
_STRING = r"""(?:'[^'\\]*+(?:(?:\\.|'')[^'\\]*+)*+'|"[^"\\]*+(?:(?:\\.|"")[^"\\]*+)*+")"""
_COMMENT = r"(?:--[^\n]*+|/\*.*?\*/)"
_PART = f"(?:{_QUOTED}|[0-9A-Za-z_]++)"
_GAP = rf"(?:\s|{_COMMENT})"
# Texts in which FROM names no table are matched first, and so passed over. The same expression works in
# Spark and in Python. Group 1 is what stands before a table's name, group 2 the name.
_REFERENCE = (rf"(?is){_STRING}|{_COMMENT}|{_QUOTED}|\bdistinct\s+from\b|\b(?:extract|trim|substring|substr|overlay)\s*\((?:[^()'\"]|{_STRING})*+"
              rf"|(\b(?:from|join){_GAP}++)(?!(?:lateral|select|values)\b)({_PART}(?:\s*+\.\s*+{_PART})*+)(?!\s*\()")
# Names given to subqueries in a WITH clause.
_NAMED = rf"(?is)(?:\bwith|,)\s+(?:recursive\s+)?({_PART})\s*+(?:\([^()]*\)\s*+)?as\s*\("


def _plain(name: Column) -> Column:
    """A name part in lower case, without its backticks."""
    bare = F.when(name.startswith("`"), F.replace(F.substring(name, F.lit(2), F.length(name) - 2), F.lit("``"), F.lit("`"))).otherwise(name)
    return F.lower(bare)


def references(definition: str, database: str) -> Column:
    """Distinct tables and views that a query reads, as (database, name), from two columns: its text and
    the schema that names without one belong to.

    These are the names after FROM and JOIN outside strings and comments; a catalog part is dropped.
    """
    names = F.filter(F.regexp_extract_all(F.col(definition), F.lit(_REFERENCE), F.lit(2)), lambda n: n != "")
    parts = F.transform(names, lambda n: F.transform(F.regexp_extract_all(n, F.lit(f"({_PART})"), F.lit(1)), _plain))
    own = F.transform(F.regexp_extract_all(F.col(definition), F.lit(_NAMED), F.lit(1)), _plain)
    tables = F.filter(parts, lambda p: (F.size(p) > 1) | ~F.array_contains(own, p[0]))
    return F.array_distinct(F.transform(tables, lambda p: F.struct(
        F.when(F.size(p) > 1, F.element_at(p, -2)).otherwise(F.col(database)).alias("database"), F.element_at(p, -1).alias("name"))))


def move_references(definition: str, database: str, catalog: str) -> str:
    """The query with every table it reads taken from ``catalog``; all other text stays as it is."""
    def plain(name: str) -> str:
        return (name[1:-1].replace("``", "`") if name.startswith("`") else name).lower()

    own = {plain(n) for n in re.findall(_NAMED, definition)}

    def moved(match: re.Match) -> str:
        parts = [plain(p) for p in re.findall(_PART, match[2] or "")]
        if not parts or (len(parts) == 1 and parts[0] in own):
            return match[0]
        return match[1] + physical_name(catalog, *([database, *parts][-2:]))

    return re.sub(_REFERENCE, moved, definition)


def latest_definitions(view_definitions: DataFrame) -> DataFrame:
    """The latest exported definition of each view: database, viewName and definition."""
    dated = view_definitions.select("database", "viewName", "definition", F.col("exported_at").alias("listed_at"))
    return inv.latest_per_table(dated, keys=("database", "viewName")).drop("listed_at")


def view_plan(view_definitions: DataFrame, dest_listing: DataFrame) -> DataFrame:
    """The step in which each view can be created, and what keeps the others back.

    ``view_definitions`` has database, viewName, definition and exported_at; the latest export counts.
    Views that read only what the destination has come in step 1, each other one step after the last view
    it needs. A view in a circle, without a definition or in need of something that is nowhere
    has no step. Returns database, viewName, step, action (CREATE or BLOCKED), missing (sorted names that are neither
    in the destination nor exported) and definition. The number of joins grows with the longest chain of views.
    """
    views = materialize(latest_definitions(view_definitions).withColumn("view", F.struct("database", F.col("viewName").alias("name"))).withColumn("reads", references("definition", "database")), "views")
    there = dest_keys(dest_listing).select(F.struct("database", F.col("tableName").alias("name")).alias("need"))
    exported = views.select(F.col("view").alias("need"), F.lit(True).alias("exported"))
    needs = materialize(views.select("view", F.explode("reads").alias("need")).join(there, "need", "left_anti").join(exported, "need", "left"), "view-needs")
    missing = needs.filter("exported IS NULL").groupBy("view").agg(
        F.sort_array(F.collect_set(F.concat_ws(".", "need.database", "need.name"))).alias("missing"))
    waiting = materialize(needs.select("view", "need"), "view-waits")
    placed = ready = materialize(views.filter("definition IS NOT NULL").select("view").join(waiting, "view", "left_anti").withColumn("step", F.lit(1)), "view-steps")
    step = 1
    while not ready.isEmpty():
        step += 1
        still = materialize(waiting.join(ready.select(F.col("view").alias("need")), "need", "left_anti"), "view-waits")
        ready = materialize(waiting.select("view").distinct().join(still, "view", "left_anti").withColumn("step", F.lit(step)), "view-steps")
        waiting, placed = still, placed.unionByName(ready)
    return views.join(placed, "view", "left").join(missing, "view", "left").select(
        "database", "viewName", "step", F.when(F.col("step").isNull(), F.lit("BLOCKED")).otherwise(F.lit("CREATE")).alias("action"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"), "definition")


def create_views(plan: DataFrame, dest_catalog: str = "modern") -> DataFrame:
    """Create the planned views step by step, each reading from ``dest_catalog``; existing ones are replaced.

    Returns database, viewName and error: Complete or the first 200 characters of what went wrong.
    """
    spark = plan.sparkSession
    plan = materialize(plan.filter("action = 'CREATE'"), "view-plan")

    def create(r) -> None:
        ensure_database(spark, dest_catalog, r.database)
        spark.sql(f"CREATE OR REPLACE VIEW {physical_name(dest_catalog, r.database, r.viewName)} AS {move_references(r.definition, r.database, dest_catalog)}")

    steps = plan.agg(F.max("step")).first()[0] or 0
    report = create_report(plan.limit(0), create, ("database", "viewName"))
    for step in range(1, steps + 1):
        report = report.unionByName(create_report(plan.filter(F.col("step") == step), create, ("database", "viewName")))
    return report
