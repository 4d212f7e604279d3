"""Thin adapter from a live Spark catalog to the listing frames the jobs consume.

Catalog calls run on the driver, so this adapter makes one listing call per schema (never one per
table) and everything after it is a distributed job over the listing. Tables of catalog ``c`` and
schema ``s`` live in the session catalog as database ``c__s`` (Spark's session catalog has a single
namespace level); the listing reports them under the logical schema name ``s``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions import ntz_literal
from tableshift.functions.names import quote_ident_py
from tableshift.session import new_work_dir
from tableshift.sources.tables import SCHEMAS


# Schemas whose listings are gathered before they are written as one file.
LISTING_CHUNK = 50


def _physical_schema(catalog: str | None, schema: str) -> str:
    return quote_ident_py(schema if catalog is None else f"{catalog}__{schema}")


def list_schemas(spark: SparkSession, catalog: str | None) -> DataFrame:
    """Schemas of ``catalog`` as (name, catalog, description, locationUri, listed_at).

    None takes all schemas of the running catalog under their own names.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    prefix = "" if catalog is None else f"{catalog}__"
    rows = [(d.name[len(prefix):], catalog or d.catalog, d.description, d.locationUri, now)
            for d in spark.catalog.listDatabases() if d.name.startswith(prefix)]
    return spark.createDataFrame(rows, SCHEMAS["schema_listing"])


def list_tables(spark: SparkSession, catalog: str | None, schemas: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Table listing of ``catalog`` (one ``SHOW TABLE EXTENDED`` per schema) and a report of failures.

    The listing is written as it comes in, so it shows the tables as they were, however many there are.
    A schema that cannot be listed does not stop the others; it appears in the report with the
    first 200 characters of its error.
    """
    names = list(schemas) if schemas is not None else [r.name for r in list_schemas(spark, catalog).toLocalIterator()]
    now, path = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), new_work_dir(spark, "listing")
    spark.createDataFrame([], SCHEMAS["table_listing"]).write.parquet(path)
    parts, failures = [], []
    for name in names:
        try:
            df = spark.sql(f"SHOW TABLE EXTENDED IN {_physical_schema(catalog, name)} LIKE '*'")
            parts.append(df.select(
                F.when(F.col("isTemporary"), F.lit("")).otherwise(F.lit(name)).alias("database"),
                "tableName", "isTemporary", "information",
                ntz_literal(now).alias("listed_at")))
        except Exception as e:  # a schema that fails to list is reported, the rest continue
            failures.append((catalog, name, str(e)[:200]))
        if len(parts) == LISTING_CHUNK:
            reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("append").parquet(path)
            parts = []
    if parts:
        reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("append").parquet(path)
    report = spark.createDataFrame(failures, "catalog_name string, database_name string, error string")
    return spark.read.schema(SCHEMAS["table_listing"]).parquet(path), report


def resolve_table_name(name: str, current_catalog: str | None = None, current_schema: str | None = None) -> str:
    """Session-catalog name of a one-, two- or three-part table name (backticks allowed).

    One part takes catalog and schema from the current ones, two parts take the catalog; a missing
    current catalog means ``legacy`` and a missing current schema ``default``.
    """
    parts = [p.strip("`") for p in _split_name(name)]
    if len(parts) == 1:
        parts = [current_catalog or "legacy", current_schema or "default"] + parts
    elif len(parts) == 2:
        parts = [current_catalog or "legacy"] + parts
    catalog, schema, table = parts[-3:]
    return f"{quote_ident_py(catalog + '__' + schema)}.{quote_ident_py(table)}"


def _split_name(name: str) -> list[str]:
    """Split a dotted name, keeping dots inside backticks."""
    parts, cur, quoted = [], "", False
    for ch in name:
        if ch == "`":
            quoted = not quoted
        if ch == "." and not quoted:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


def table_scan(spark: SparkSession, name: str, current_catalog: str | None = None,
               current_schema: str | None = None) -> DataFrame:
    """All rows of a table named with one, two or three parts; every spelling reads the same table."""
    return spark.table(resolve_table_name(name, current_catalog, current_schema))
