"""Streaming jobs over the grant log, the request log and the storage file listing.

Every job takes a ``work`` folder holding its checkpoint and outputs; running it again with the same
folder resumes from the checkpoint. Without ``work`` a fresh folder under the shared checkpoint root
is used (a run from scratch). Each job processes what is available and returns its result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions import ntz_literal
from tableshift.operators import access as acc
from tableshift.operators import inventory as inv
from tableshift.operators import storage as st
from tableshift.session import new_work_dir
from tableshift.sources import read_table
from tableshift.streaming.io import (add_by_key, batch_folder_writer, read_batches, read_keyed, read_stream,
                                     run_to_end, upsert_by_key)

N_BUCKETS = 16
# Events up to 30 days late count; keys that carry the start of their day are up to a day older than the event.
LATENESS = "31 days"


def _with_event_instant(df: DataFrame, col: str = "event_time") -> DataFrame:
    """Add ``_wm``: the UTC wall-clock ``col`` as an instant, which watermarks require."""
    utc_wall = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(col))
    return df.withColumn("_wm", utc_wall.cast("timestamp"))


def _utc_date(ts_col) -> F.Column:
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts_col.cast("timestamp_ntz")))


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return (work or new_work_dir(spark, name)).rstrip("/")


def _start(df: DataFrame, checkpoint: str, fn, mode: str = "update", trigger_once: bool = True):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


# --------------------------------------------------------------------------------------------
# Grants in force, kept current
# --------------------------------------------------------------------------------------------

_STATE_SCHEMA = T.StructType([
    T.StructField("principal", T.StringType()), T.StructField("securable_type", T.StringType()),
    T.StructField("securable", T.StringType()), T.StructField("privilege", T.StringType()),
    T.StructField("granted_seq", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("granted_at", T.TimestampNTZType()),
])


def grant_stream_current_grants(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep the grants-in-force table current as grant events stream in.

    A streaming aggregation keeps, per (principal, securable_type, securable, privilege), the event
    with the largest seq; its state lives in the checkpoint. Each micro-batch upserts the keys it
    changed (absolute values) into the saved decision table, so late events never override a larger
    seq and redelivered events change nothing. Grants in force are the decisions that are GRANTs.
    """
    w = _work(spark, work, "grant-stream")
    keys = ["principal", "securable_type", "securable", "privilege"]
    events = acc.privilege_events(read_stream(spark, root, "grant_log"))
    latest = events.groupBy(*keys).agg(
        F.max("seq").alias("granted_seq"),
        F.max_by("action", "seq").alias("action"),
        F.max_by("event_time", "seq").alias("granted_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, f"{w}/decisions", batch, keys, N_BUCKETS)

    run_to_end(_start(latest, f"{w}/checkpoint", upsert))
    state = read_keyed(spark, f"{w}/decisions", _STATE_SCHEMA)
    return state.filter(F.col("action") == "GRANT").select(*acc.GRANT_COLUMNS)


# --------------------------------------------------------------------------------------------
# Access decisions for streaming requests
# --------------------------------------------------------------------------------------------

_DECISION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("principal", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("catalog", T.StringType()),
    T.StructField("database", T.StringType()), T.StructField("tableName", T.StringType()),
    T.StructField("decision", T.StringType()),
])


def access_decision_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Decide table requests as they arrive, against the grants in force over the whole log.

    The grants, memberships and known objects are static inputs, computed once and cached; each
    micro-batch of requests is decided with the batch decision logic and appended into its own batch
    folder, so a restart neither repeats nor loses a decision.
    """
    w = _work(spark, work, "access-stream")
    grants = acc.current_grants(read_table(spark, root, "grant_log")).cache()
    edges = acc.membership_edges(read_table(spark, root, "memberships")).cache()
    src = acc.object_keys(inv.current_tables(read_table(spark, root, "table_listing")), "legacy")
    dst = acc.object_keys(read_table(spark, root, "dest_listing"), "modern")
    known = src.unionByName(dst).distinct().cache()

    def decide(batch: DataFrame) -> DataFrame:
        resolved = acc.resolve_names(batch, known)
        return acc.check_table_access(resolved, grants, edges).select(*_DECISION_SCHEMA.fieldNames())

    requests = read_stream(spark, root, "access_requests").filter(F.col("name").isNotNull())
    run_to_end(_start(requests, f"{w}/checkpoint", batch_folder_writer(f"{w}/decisions", decide), mode="append"))
    return read_batches(spark, f"{w}/decisions", _DECISION_SCHEMA)


# --------------------------------------------------------------------------------------------
# Storage detail from streaming file listings
# --------------------------------------------------------------------------------------------

_DETAIL_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()), T.StructField("tableName", T.StringType()),
    T.StructField("num_files", T.LongType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])


def file_listing_stream_detail(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-table storage totals maintained incrementally as file listings arrive.

    Each micro-batch of listed files is attributed to tables with the batch attribution logic
    (longest covering location, whole segments, data files only) against the static inventory, and
    its per-table counts, bytes and latest change are added to the saved detail table. Every detail
    row records the last micro-batch added to it, so a batch replayed after a restart is skipped and
    no file is counted twice.
    """
    w = _work(spark, work, "files-stream")
    tables = inv.filter_physical(inv.current_tables(read_table(spark, root, "table_listing")))
    owners = st.table_owners(tables, ["location"])

    def add(batch: DataFrame, batch_id: int) -> None:
        s2 = batch.sparkSession
        per = (st.files_by_owner(batch, owners).groupBy("database", "tableName")
               .agg(F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("size_bytes"),
                    F.max("modificationTime").alias("last_modified")))
        add_by_key(s2, f"{w}/detail", per, ["database", "tableName"], batch_id, N_BUCKETS)

    run_to_end(_start(read_stream(spark, root, "data_files"), f"{w}/checkpoint", add, mode="append"))
    return read_keyed(spark, f"{w}/detail", _DETAIL_SCHEMA)


# --------------------------------------------------------------------------------------------
# Grant audit alerts
# --------------------------------------------------------------------------------------------

_AUDIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("actor", T.StringType()), T.StructField("securable_type", T.StringType()),
    T.StructField("securable", T.StringType()), T.StructField("not_authorized", T.BooleanType()),
    T.StructField("unknown_privileges", T.ArrayType(T.StringType())),
])


def grant_audit_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Flag unauthorized or malformed grant events as they arrive, however late.

    Each micro-batch is audited against the static ownership log and memberships and appended into its
    own batch folder. An event delivered again raises the same alert again, so only the few alerts are
    reduced to one per seq when they are read; the stream itself keeps no state.
    """
    w = _work(spark, work, "audit-stream")
    ownership = read_table(spark, root, "ownership_log").cache()
    memberships = read_table(spark, root, "memberships").cache()

    def audit(batch: DataFrame) -> DataFrame:
        return acc.audit_grant_authority(batch, ownership, memberships).select(
            *_AUDIT_SCHEMA.fieldNames())

    run_to_end(_start(read_stream(spark, root, "grant_log"), f"{w}/checkpoint",
                      batch_folder_writer(f"{w}/alerts", audit), mode="append"))
    return read_batches(spark, f"{w}/alerts", _AUDIT_SCHEMA).dropDuplicates(["seq"])


# --------------------------------------------------------------------------------------------
# Grant events per day
# --------------------------------------------------------------------------------------------

_DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("action", T.StringType()),
    T.StructField("n_events", T.LongType()), T.StructField("n_principals", T.LongType()),
])


def _day_keys(events: DataFrame) -> DataFrame:
    """Two keyed rows per event (with ``_wm``): the event itself and its (day, action, principal).

    Deduplicating these keys and counting them per (day, action) gives the distinct events and the
    distinct principals with two counts, without keeping a set of principals per day in state.
    ``_key_time`` is the event time for event keys and the day start for principal keys, so every
    copy of a key carries the same time and the watermark can expire it.
    """
    day_start = F.window("_wm", "1 day").start
    return (events.withColumn("_day_start", day_start)
            .select("_wm", "action", "_day_start", F.explode(F.array(
                F.struct(F.lit("e").alias("kind"), F.col("seq").cast("string").alias("k"),
                         F.col("_wm").alias("_key_time")),
                F.struct(F.lit("p").alias("kind"), F.col("principal").alias("k"),
                         F.col("_day_start").alias("_key_time")))).alias("_x"))
            .select("action", "_day_start", "_x.kind", "_x.k", "_x._key_time"))


def _per_day(keys: DataFrame) -> DataFrame:
    """Distinct events and principals per UTC day and action, from deduplicated day keys."""
    agg = keys.groupBy(F.window("_key_time", "1 day").alias("w"), "action").agg(
        F.count(F.when(F.col("kind") == "e", 1)).alias("n_events"),
        F.count(F.when(F.col("kind") == "p", 1)).alias("n_principals"))
    return agg.select(_utc_date(F.col("w.start")).alias("day"), "action", "n_events", "n_principals")


def grant_events_per_day_stream(spark: SparkSession, root: str, work: str | None = None,
                                flush_at_end: bool = True) -> DataFrame:
    """Grant and revoke events per day of event time, tolerating events up to 30 days late.

    Events are deduplicated by seq and principals by (day, action) within the watermark, both counted
    per (day window, action), and each day is appended once the watermark has passed it, i.e. once
    it is final. The state store keeps
    open days; a restart resumes from the checkpoint without double counting. For a finite input,
    ``flush_at_end`` adds the days still open at the end, computed from the rows after the last
    final day.
    """
    w = _work(spark, work, "grant-days")
    keys = (_day_keys(_with_event_instant(read_stream(spark, root, "grant_log")))
            .withWatermark("_key_time", LATENESS)
            .dropDuplicates(["kind", "k", "action", "_key_time"]))
    days = _per_day(keys)
    run_to_end(_start(days, f"{w}/checkpoint", batch_folder_writer(f"{w}/days"), mode="append"))
    final = read_batches(spark, f"{w}/days", _DAY_SCHEMA)
    if not flush_at_end:
        return final
    last = final.agg(F.max("day")).first()[0]
    tail = read_table(spark, root, "grant_log")
    if last is not None:
        tail = tail.filter(F.col("event_time") >= ntz_literal(last + dt.timedelta(days=1)))
    open_days = _per_day(_day_keys(_with_event_instant(tail)).dropDuplicates(["kind", "k", "action", "_key_time"]))
    return final.unionByName(open_days)

