"""Declared schemas of the raw exports, so that no job depends on schema inference.

Each export is one Parquet table (a file or a folder of files) named after the frame it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()

_LISTING = T.StructType([
    T.StructField("database", _S), T.StructField("tableName", _S),
    T.StructField("isTemporary", T.BooleanType()), T.StructField("information", _S),
    T.StructField("listed_at", _TS),
])

_GRANTS = T.StructType([
    T.StructField("seq", _L), T.StructField("event_time", _TS), T.StructField("action", _S),
    T.StructField("principal", _S), T.StructField("securable_type", _S), T.StructField("securable", _S),
    T.StructField("privileges", T.ArrayType(_S)), T.StructField("actor", _S),
    T.StructField("ingested_at", _TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "schema_listing": T.StructType([
        T.StructField("name", _S), T.StructField("catalog", _S), T.StructField("description", _S),
        T.StructField("locationUri", _S), T.StructField("listed_at", _TS),
    ]),
    "table_listing": _LISTING,
    "dest_listing": _LISTING,
    "data_files": T.StructType([
        T.StructField("path", _S), T.StructField("length", _L), T.StructField("modificationTime", _TS),
    ]),
    "ext_locations": T.StructType([
        T.StructField("name", _S), T.StructField("url", _S), T.StructField("credential", _S),
        T.StructField("owner", _S), T.StructField("created_at", _TS), T.StructField("comment", _S),
    ]),
    "memberships": T.StructType([T.StructField("member", _S), T.StructField("group_name", _S)]),
    "grant_log": _GRANTS,
    "dest_grant_log": _GRANTS,
    "ownership_log": T.StructType([
        T.StructField("seq", _L), T.StructField("event_time", _TS), T.StructField("securable_type", _S),
        T.StructField("securable", _S), T.StructField("owner", _S),
    ]),
    "access_requests": T.StructType([
        T.StructField("request_id", _L), T.StructField("ts", _TS), T.StructField("principal", _S),
        T.StructField("action", _S), T.StructField("name", _S), T.StructField("current_catalog", _S),
        T.StructField("current_schema", _S), T.StructField("path", _S),
    ]),
    "move_attempts": T.StructType([
        T.StructField("attempt_id", _L), T.StructField("run_id", _S), T.StructField("started_at", _TS),
        T.StructField("ended_at", _TS), T.StructField("database", _S), T.StructField("tableName", _S),
        T.StructField("route", _S), T.StructField("dry_run", T.BooleanType()), T.StructField("error", _S),
        T.StructField("rows_copied", _L),
    ]),
    "view_definitions": T.StructType([
        T.StructField("database", _S), T.StructField("viewName", _S), T.StructField("definition", _S),
        T.StructField("exported_at", _TS),
    ]),
    "legacy_ledger": T.StructType([
        T.StructField("row_id", _L), T.StructField("region", _S),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("attrs", T.StructType([T.StructField("source", _S),
                                             T.StructField("score", T.DoubleType())])),
        T.StructField("tags", T.ArrayType(_S)), T.StructField("updated_at", _TS),
        T.StructField("note", _S),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of one export under a folder of exports."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Stored bytes per task when a small export is spread (compressed Parquet; text expands several-fold).
SPREAD_BYTES = 64 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame that arrives in fewer splits than the session has cores.

    An export written as one small file is read as a single split, which would leave text parsing
    and path expansion to one task. It is spread round-robin over about one task per
    :data:`SPREAD_BYTES` of stored data (by the optimizer's size estimate, no job needed), never
    more than the cores, so a tiny table stays in one task even on a very large cluster. A large
    export already arrives in many splits and is returned unchanged. Filters and column pruning
    still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= cores:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    target = min(cores, max(1, -(-size // SPREAD_BYTES)))
    return df.repartition(target) if target > splits else df


def read_table(spark: SparkSession, root: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read one export with its declared schema (no inference, no extra listing pass)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return spread(df) if spread_small else df
