"""Listing runs over time: quarantine of unusable rows, changes after a restart, version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.functions import listing as L
from tableshift.functions import ntz_literal
from tableshift.operators import inventory as inv
from tableshift.operators.joins import materialize

KEY = ["database", "tableName"]
TRACKED = ["type", "provider", "location", "owner", "columns"]


def tracked_fields(df: DataFrame) -> DataFrame:
    """Add the attributes whose change opens a new table version (plus last_access)."""
    parsed = inv.parse_table_info(df)
    return parsed.withColumns({
        "owner": L.label_value(F.col("information"), "Owner"),
        "columns": L.columns_text(F.col("information")),
    })


def listing_quarantine(table_listing: DataFrame) -> DataFrame:
    """Per (database, tableName, listed_at) failing a check: reason and number of raw rows.

    Checks in order: NULL_INFORMATION, TEMPORARY, NO_TYPE, NAME_MISMATCH, SUPERSEDED (a later
    usable row exists for the same table).
    """
    i = F.col("information")
    latest = (inv.usable_listing(table_listing).groupBy(*KEY)
              .agg(F.max("listed_at").alias("_latest")))
    j = table_listing.join(latest, KEY, "left")
    table_line = L.label_value(i, "Table")
    db_line = L.label_value(i, "Database")
    name_mismatch = ((L.has_label(i, "Table") & (table_line != F.col("tableName")))
                     | (L.has_label(i, "Database") & (db_line != F.col("database"))))
    reason = (F.when(i.isNull(), F.lit("NULL_INFORMATION"))
              .when(F.col("isTemporary"), F.lit("TEMPORARY"))
              .when(~L.has_label(i, "Type"), F.lit("NO_TYPE"))
              .when(name_mismatch, F.lit("NAME_MISMATCH"))
              .when(F.col("_latest") > F.col("listed_at"), F.lit("SUPERSEDED")))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("database", "tableName", "listed_at")
            .agg(F.first("reason").alias("reason"), F.count(F.lit(1)).alias("n_rows")))


def quarantined_rows(table_listing: DataFrame) -> DataFrame:
    """The raw listing rows that fail a check, unchanged."""
    bad = listing_quarantine(table_listing).select("database", "tableName", "listed_at")
    return table_listing.join(bad, ["database", "tableName", "listed_at"], "left_semi").select(*table_listing.columns)


def listing_changes(table_listing: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """For tables listed before and after ``cutoff``: one row per differing field, old and new value."""
    usable = inv.usable_listing(table_listing).select("database", "tableName", "information", "listed_at")
    c = ntz_literal(cutoff)
    before = inv.latest_per_table(usable.filter(F.col("listed_at") < c))
    after = inv.latest_per_table(usable.filter(F.col("listed_at") >= c))
    fields = ["type", "provider", "location", "last_access", "owner", "columns"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        t = tracked_fields(df)
        return t.select(*KEY, F.map_from_arrays(F.array(*[F.lit(f) for f in fields]),
                                                F.array(*[F.col(f) for f in fields])).alias(tag))

    j = side(before, "_old").join(side(after, "_new"), KEY)
    out = j.select(*KEY, F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"), "_old", "_new")
    out = out.select(*KEY, "field", F.element_at("_old", F.col("field")).alias("old_value"),
                     F.element_at("_new", F.col("field")).alias("new_value"))
    return out.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _attr_struct() -> Column:
    return F.struct(*[F.col(c) for c in TRACKED])


def _observations(table_listing: DataFrame) -> DataFrame:
    """What each table looked like each time it was listed: one row per table and listing time."""
    rows = (inv.usable_listing(table_listing).select("database", "tableName", "information", "listed_at")
            .dropDuplicates(["database", "tableName", "listed_at"]))
    return tracked_fields(rows).select(*KEY, "listed_at", *TRACKED)


def _versions(observations: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("listed_at")
    t = observations.withColumn("_prev", F.lag(_attr_struct()).over(w))
    starts = t.filter(F.col("_prev").isNull() | (F.col("_prev") != _attr_struct()))
    w2 = Window.partitionBy(*KEY).orderBy("valid_from")
    v = starts.select(*KEY, F.col("listed_at").alias("valid_from"), *TRACKED)
    v = v.withColumn("valid_to", F.lead("valid_from").over(w2))
    return v.select(*KEY, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                    "type", "provider", "location", "owner")


def table_history(table_listing: DataFrame) -> DataFrame:
    """Versions per table: a version opens at the first run and whenever a tracked attribute changes.

    Runs per table are few, so the per-table window is small; the shuffle is by table key.
    """
    return _versions(_observations(table_listing))


# --------------------------------------------------------------------------------------------
# Saved history, added to batch by batch
# --------------------------------------------------------------------------------------------

OBSERVATION_SCHEMA = ("database string, tableName string, listed_at timestamp_ntz, type string, provider string, "
                      "location string, owner string, columns string")


def upsert_history(table_listing: DataFrame, path: str) -> bool:
    """Add listing rows to the history saved at ``path``; returns whether any of them was new.

    Saved are the observations, from which :func:`read_history` derives the versions. Batches may
    therefore come late, in any order, for other tables or with equal times. An observation that is
    saved already is skipped, so a batch merged again changes nothing; saved files are never rewritten.
    """
    from tableshift.session import path_exists
    spark, rows = table_listing.sparkSession, _observations(table_listing)
    started = path_exists(spark, path)
    if started:
        saved = spark.read.schema(OBSERVATION_SCHEMA).parquet(path).select(*KEY, "listed_at")
        rows = rows.join(saved, [*KEY, "listed_at"], "left_anti").select(*rows.columns)
    rows = materialize(rows, "new-observations")
    changed = not rows.isEmpty()
    if changed or not started:
        rows.write.mode("append").parquet(path)
    return changed


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Versions of every table over all batches saved at ``path``."""
    return _versions(spark.read.schema(OBSERVATION_SCHEMA).parquet(path))
