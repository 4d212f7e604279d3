"""Execute migration plans: copy, register and externalize tables, one Spark job per table.

This module is where migration changes catalogs and table storage. Every mover follows the same
discipline:

* A dry run writes nothing (callers skip this module entirely).
* Copies go to a staged table first; the stage is compared with its source as a multiset of rows, by
  fingerprints that need no shuffle of the rows, before any existing destination is dropped and the stage
  renamed. If the swap fails the stage is kept.
* A source is never changed or dropped.
* One failing table does not stop the others: each is reported as ``Complete`` or the first 200
  characters of its error.

Plans are iterated on the driver with ``toLocalIterator`` (one small metadata row per table); table
data flows only between executors and storage. Tables run concurrently on a bounded thread pool,
since each table is an independent Spark job.

Spark's session catalog has one level of namespaces, so a table ``catalog.schema.table`` is stored as
``catalog__schema.table`` (see :func:`physical_name`).
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions.declared import declared_partitions, declared_schema, storage_options
from tableshift.functions.names import quote_ident_py
from tableshift.operators.fingerprints import fingerprint
from tableshift.sources.files import is_readable_format, path_scan
from tableshift.sources.tables import SCHEMAS

ERROR_CHARS = 200
COMPLETE = "Complete"


def physical_name(catalog: str, database: str, table: str | None = None) -> str:
    """Quoted session-catalog name of ``catalog.database[.table]``."""
    db = quote_ident_py(f"{catalog}__{database}")
    return db if table is None else f"{db}.{quote_ident_py(table)}"


def short_error(e: BaseException) -> str:
    return str(e)[:ERROR_CHARS]


def ensure_database(spark: SparkSession, catalog: str, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{_sql_str(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {physical_name(catalog, database)}{loc}")


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


# --------------------------------------------------------------------------------------------
# Single-table operations
# --------------------------------------------------------------------------------------------

def save_snapshot(df: DataFrame, name: str, enabled: bool = False) -> None:
    """Overwrite a saved inventory table when ``enabled``.

    Where the catalog no longer knows a table whose folder is still there, the rows go to a fresh folder.
    """
    if not enabled:
        return
    try:
        df.write.mode("overwrite").saveAsTable(name)
    except PySparkException as e:
        if e.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        df.write.mode("overwrite").option("path", _permanent_root(df.sparkSession)).saveAsTable(name)


def save_rows(df: DataFrame, name: str, path: str | None = None) -> None:
    """Keep the rows of one run: written to ``path`` if given, else as table ``name`` in place of the last run's."""
    if path:
        df.write.parquet(path)
    else:
        save_snapshot(df, name, enabled=True)


def create_partitioned_table(spark: SparkSession, name: str, schema: T.StructType, by: list[str],
                             fmt: str = "parquet") -> None:
    """Create a managed table partitioned by ``by``; does nothing if it exists."""
    spark.createDataFrame([], schema).write.mode("ignore").format(fmt).partitionBy(*by).saveAsTable(name)


def insert_rows(df: DataFrame, name: str) -> None:
    """Append rows by column name (partition columns sit last in the stored table)."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name)


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between ``a`` and ``b``, with ``_surplus``.

    ``_surplus`` is (copies in ``a``) - (copies in ``b``); the frame is empty exactly when the two
    are equal as multisets. Rows are grouped on all columns, so NULLs compare equal, decimals
    exactly, structs and arrays field by field and timestamps to the microsecond. One aggregation
    with map-side combining does the whole comparison.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_n"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_n"))))
    return (tagged.groupBy(*cols).agg(F.sum("_n").alias("_surplus"))
            .filter(F.col("_surplus") != 0))


def copies_equal(a: DataFrame, b: DataFrame) -> bool:
    """Whether both frames hold the same rows equally often, compared by column name."""
    return fingerprint(a) == fingerprint(b.select(*[quote_ident_py(c) for c in a.columns]))


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def clone_table(spark: SparkSession, source: str, dest: str, partition_columns: Iterable[str] | None = None) -> int:
    """Independent managed copy of ``source`` at ``dest``, replacing any earlier copy.

    Stage, verify, drop, rename. Returns the number of rows copied.
    """
    src = spark.table(source)
    parts = list(partition_columns) if partition_columns is not None else _partition_columns(spark, source)
    stage = _stage_name(dest)
    src.write.partitionBy(*parts).saveAsTable(stage)
    return _verify_and_swap(spark, src, stage, dest, parts)


def _stage_name(dest: str) -> str:
    db, _, table = dest.rpartition(".")
    t = table.strip("`").replace("``", "`")
    return f"{db}.{quote_ident_py(t + '__stage_' + uuid.uuid4().hex[:8])}"


def _verify_and_swap(spark: SparkSession, src: DataFrame, stage: str, dest: str, parts: list[str]) -> int:
    if parts:
        spark.sql(f"ALTER TABLE {stage} RECOVER PARTITIONS")
    copied = fingerprint(spark.table(stage).select(*[quote_ident_py(c) for c in src.columns]))
    if copied != fingerprint(src):
        raise RuntimeError(f"copy of {dest} differs from its source; staged copy kept as {stage}")
    spark.sql(f"DROP TABLE IF EXISTS {dest}")
    spark.sql(f"ALTER TABLE {stage} RENAME TO {dest}")
    if parts:
        spark.sql(f"ALTER TABLE {dest} RECOVER PARTITIONS")
    return copied.n_rows


def clone_path(spark: SparkSession, provider: str, location: str, dest: str,
               partition_columns: Iterable[str] = (), schema=None, information: str | None = None) -> int:
    """Copy files read by format and path into a managed table (converting to Parquet).

    ``information`` is the source table's description; the schema, partition columns and storage options
    it declares are used where they are not given. CSV and JSON files hold no types, so without
    any schema they are refused instead of being copied with guessed ones.
    """
    if not is_readable_format(provider):
        raise ValueError(f"UNSUPPORTED format {provider!r}")
    schema = schema or declared_schema(information)
    if schema is None and provider.lower() in ("csv", "json"):
        raise ValueError(f"{provider} files need a declared schema")
    parts = list(partition_columns) or declared_partitions(information)
    src = path_scan(spark, provider, location, schema=schema, options=storage_options(information))
    stage = _stage_name(dest)
    src.write.partitionBy(*parts).saveAsTable(stage)
    return _verify_and_swap(spark, src, stage, dest, parts)


def register_external(spark: SparkSession, dest: str, provider: str, location: str, information: str | None = None) -> bool:
    """Expose files at ``location`` as table ``dest`` without copying; nothing if it exists.

    The table gets the schema, partition columns and storage options that ``information``, the source
    table's description, declares. Without it they are guessed from the files.
    Partitions are discovered so that a registered partitioned table is not empty.
    Returns whether a table was created.
    """
    if spark.catalog.tableExists(dest):
        return False
    schema = declared_schema(information)
    if schema is None:
        spark.catalog.createTable(dest, path=location, source=provider)
    else:
        options = ", ".join(f"'{_sql_str(k)}' '{_sql_str(v)}'" for k, v in storage_options(information).items())
        parts = ", ".join(map(quote_ident_py, declared_partitions(information)))
        spark.sql(f"CREATE TABLE {dest} ({schema.toDDL()}) USING {quote_ident_py(provider)}"
                  + (f" OPTIONS ({options})" if options else "") + (f" PARTITIONED BY ({parts})" if parts else "")
                  + f" LOCATION '{_sql_str(location)}'")
    if _partition_columns(spark, dest):
        spark.sql(f"ALTER TABLE {dest} RECOVER PARTITIONS")
    return True


def externalize_table(spark: SparkSession, name: str, dest: str, location: str) -> int:
    """Copy managed table ``name`` to an external table ``dest`` whose files live at ``location``.

    The copy is verified before ``dest`` is replaced. The managed source is left as it is, so
    repointing its location in place (which would still delete files on drop) never happens. To give the
    copy the name of the source, see :func:`swap_names`.
    """
    src = spark.table(name)
    parts = _partition_columns(spark, name)
    stage = _stage_name(dest)
    src.write.option("path", location).partitionBy(*parts).saveAsTable(stage)
    return _verify_and_swap(spark, src, stage, dest, parts)


def swap_names(spark: SparkSession, managed: str, external: str, aside: str) -> None:
    """Give the ``external`` table the name of the ``managed`` one, which is kept under the name ``aside``.

    If the second renaming fails, the first is undone.
    """
    spark.sql(f"ALTER TABLE {managed} RENAME TO {aside}")
    try:
        spark.sql(f"ALTER TABLE {external} RENAME TO {managed}")
    except Exception:
        spark.sql(f"ALTER TABLE {aside} RENAME TO {managed}")
        raise


# --------------------------------------------------------------------------------------------
# Plans
# --------------------------------------------------------------------------------------------

REPORT_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()), T.StructField("tableName", T.StringType()),
    T.StructField("route", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows_copied", T.LongType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])


# Plan rows handled per chunk: the driver holds at most this many report tuples at a time.
REPORT_CHUNK = 10_000


def _for_each(spark: SparkSession, rows: Iterable, work: Callable[[object], tuple], parallelism: int,
              schema) -> DataFrame:
    """Run ``work`` for every plan row on a bounded thread pool; return the report rows.

    Rows are taken in chunks of :data:`REPORT_CHUNK`; each chunk's report is appended to a report
    table in the shared checkpoint folder, so the driver never holds the whole report.
    """
    from tableshift.session import new_work_dir
    out = new_work_dir(spark, "report")
    wrote = False
    chunk: list = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        def flush() -> None:
            nonlocal wrote
            if chunk:
                spark.createDataFrame(list(pool.map(work, chunk)), schema).write.mode("append").parquet(out)
                wrote = True
                chunk.clear()
        for r in rows:
            chunk.append(r)
            if len(chunk) >= REPORT_CHUNK:
                flush()
        flush()
    if not wrote:
        return spark.createDataFrame([], schema)
    return spark.read.schema(spark.createDataFrame([], schema).schema).parquet(out)


def _timed(fn: Callable[[], int | None]) -> tuple[str, int | None, dt.datetime, dt.datetime]:
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        n = fn()
        status = COMPLETE
    except Exception as e:  # one table's failure is its report row, never the run's end
        n, status = None, short_error(e)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return status, n, start, end


def _permanent_root(spark: SparkSession) -> str:
    """A fresh folder for files that outlive the run: under the warehouse, never among checkpoints."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/external/{uuid.uuid4().hex[:12]}"


def migrate(plan: DataFrame, dest_catalog: str = "modern", source_catalog: str = "legacy",
            external_root: str | None = None, parallelism: int = 4,
            attempt_log: str | None = None, run_id: str | None = None) -> DataFrame:
    """Move every table of a migration plan by its route; return the plan with real statuses.

    ``plan`` has database, tableName, route, provider, location, status (DRY_RUN, SKIPPED or
    UNSUPPORTED) and optionally ``information``. Rows marked SKIPPED or UNSUPPORTED keep that
    status. With ``attempt_log`` one row per attempted table is appended to that table as soon as the
    attempt ends, so a run that is stopped leaves a record of what it did.
    """
    spark = plan.sparkSession
    external_root = external_root or _permanent_root(spark)
    run_id, logging = run_id or "run-" + uuid.uuid4().hex[:12], threading.Lock()
    # Only tables read by path need their description, for the schema that it declares.
    information = F.when(F.col("route").isin("REGISTER", "CLONE_PATH"), F.col("information")) if "information" in plan.columns else F.lit(None)
    todo = plan.filter(F.col("status") == "DRY_RUN").select(
        "database", "tableName", "route", "provider", "location", information.cast("string").alias("information"))

    def move(r) -> tuple:
        src = physical_name(source_catalog, r.database, r.tableName)
        dest = physical_name(dest_catalog, r.database, r.tableName)

        def run() -> int | None:
            ensure_database(spark, dest_catalog, r.database)
            if r.route == "CLONE_TABLE":
                return clone_table(spark, src, dest)
            if r.route == "EXTERNALIZE":
                return externalize_table(spark, src, dest, f"{external_root}/{r.database}/{r.tableName}")
            if r.route == "REGISTER":
                register_external(spark, dest, r.provider, r.location, r.information)
                return None
            if r.route == "CLONE_PATH":
                return clone_path(spark, r.provider, r.location, dest, information=r.information)
            raise ValueError(f"unknown route {r.route}")

        status, n, start, end = _timed(run)
        outcome = (r.database, r.tableName, r.route, status, n, start, end)
        if attempt_log:
            with logging:  # appends to one table must not overlap
                record_attempts(spark.createDataFrame([outcome], REPORT_SCHEMA), attempt_log, run_id)
        return outcome

    report = _for_each(spark, todo.toLocalIterator(), move, parallelism, REPORT_SCHEMA)
    outcome = report.select("database", "tableName", F.col("status").alias("_outcome"))
    return (plan.join(outcome, ["database", "tableName"], "left")
            .withColumn("status", F.coalesce("_outcome", "status")).drop("_outcome"))


def copy_again(changed: DataFrame, tables: DataFrame, dest_catalog: str = "modern", attempt_log: str | None = None) -> DataFrame:
    """Replace the copies of ``changed`` (database, tableName, route) by new ones; return database, tableName and error.

    External copies get a folder of their own, so that the earlier copy stays readable until the new one is verified.
    """
    plan = tables.join(changed.select("database", "tableName", "route"), ["database", "tableName"]).withColumn("status", F.lit("DRY_RUN"))
    fresh = f"{_permanent_root(tables.sparkSession)}/copy-{uuid.uuid4().hex[:12]}"
    done = migrate(materialize(plan, "copies-to-renew"), dest_catalog, external_root=fresh, attempt_log=attempt_log)
    return done.select("database", "tableName", F.col("status").alias("error"))


RETIRED_SCHEMA = "database string, tableName string, error string, dest_type string, source_rows long, dest_rows long, equal boolean"


def retire_sources(moved: DataFrame, source_catalog: str = "legacy", dest_catalog: str = "modern", parallelism: int = 4) -> DataFrame:
    """Drop the source of every moved table (database, tableName) once its destination is proven equal.

    Equal means the same column names and types, partition columns and rows. A source whose destination differs
    or keeps files inside a managed source's folder stays. Returns one row per table: error (Complete or the first 200
    characters), dest_type, source_rows, and dest_rows and equal as read from the destination after the drop.
    """
    spark = moved.sparkSession

    def state(name: str) -> tuple:
        table = spark.table(name)
        return {f.name: f.dataType for f in table.schema}, _partition_columns(spark, name), fingerprint(table.select(*sorted(map(quote_ident_py, table.columns))))

    def folder(name: str) -> str:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
        return rows[-1]["data_type"].rstrip("/") + "/"

    def retire(r) -> tuple:
        source, dest = (physical_name(c, r.database, r.tableName) for c in (source_catalog, dest_catalog))
        found: dict = {}

        def run() -> None:
            before = found["before"] = state(source)
            if state(dest) != before:
                raise RuntimeError(f"{dest} differs from its source, which is kept")
            if spark.catalog.getTable(source).tableType == "MANAGED" and folder(dest).startswith(folder(source)):
                raise RuntimeError(f"{dest} lies in the folder of its source, which is kept")
            spark.sql(f"DROP TABLE {source}")
            spark.catalog.refreshTable(dest)

        error = _timed(run)[0]
        status, _, _, _ = _timed(lambda: found.update(after=state(dest), type=spark.catalog.getTable(dest).tableType))
        before, after = found.get("before"), found.get("after")
        return (r.database, r.tableName, error if error != COMPLETE else status, found.get("type"), before and before[2].n_rows,
                after and after[2].n_rows, None if None in (before, after) else before == after)

    return _for_each(spark, moved.select("database", "tableName").toLocalIterator(), retire, parallelism, RETIRED_SCHEMA)


def record_attempts(report: DataFrame, attempt_log: str, run_id: str, dry_run: bool = False) -> None:
    """Append one attempt row per reported table (same columns as the attempt log)."""
    spark = report.sparkSession
    base = 0
    if spark.catalog.tableExists(attempt_log):
        base = spark.table(attempt_log).agg(F.coalesce(F.max("attempt_id"), F.lit(-1))).first()[0] + 1
    rows = report.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("attempt_id"), F.lit(run_id).alias("run_id"),
        "started_at", "ended_at", "database", "tableName", "route", F.lit(dry_run).alias("dry_run"),
        F.col("status").alias("error"), "rows_copied")
    rows.select(*[f.name for f in SCHEMAS["move_attempts"].fields]).write.mode("append").saveAsTable(attempt_log)


def create_report(todo: DataFrame, work: Callable[[object], object], keys=("database", "tableName"),
                  parallelism: int = 4) -> DataFrame:
    """Do ``work`` for every row; return its ``keys`` and ``error``: Complete or the first 200 characters of what went wrong."""
    spark = todo.sparkSession

    def one(r) -> tuple:
        status, _, _, _ = _timed(lambda: work(r))
        return tuple(getattr(r, k) for k in keys) + (status,)

    schema = ", ".join(f"{k} string" for k in keys) + ", error string"
    return _for_each(spark, todo.toLocalIterator(), one, parallelism, schema)


def register_tables(plan: DataFrame, dest_catalog: str = "modern") -> DataFrame:
    spark = plan.sparkSession

    def work(r):
        ensure_database(spark, dest_catalog, r.database)
        register_external(spark, physical_name(dest_catalog, r.database, r.tableName), r.provider, r.location)

    return create_report(plan.filter(F.col("action") == "CREATE"), work)


def clone_tables(plan: DataFrame, dest_catalog: str = "modern", source_catalog: str = "legacy") -> DataFrame:
    spark = plan.sparkSession

    def work(r):
        ensure_database(spark, dest_catalog, r.database)
        clone_table(spark, physical_name(source_catalog, r.database, r.tableName),
                    physical_name(dest_catalog, r.database, r.tableName), r.partition_columns)

    return create_report(plan, work)


def clone_paths(plan: DataFrame, dest_catalog: str = "modern") -> DataFrame:
    spark = plan.sparkSession
    unsupported = plan.filter(F.col("action") != "COPY").select(
        "database", "tableName", F.lit("UNSUPPORTED").alias("error"))

    def work(r):
        ensure_database(spark, dest_catalog, r.database)
        clone_path(spark, r.provider, r.location, physical_name(dest_catalog, r.database, r.tableName), information=r.information)

    return create_report(plan.filter(F.col("action") == "COPY"), work).unionByName(unsupported)


def externalize_tables(plan: DataFrame, catalog: str = "legacy", external_root: str | None = None) -> DataFrame:
    """Turn each managed table into an external one of the same name; the managed one stays as ``<name>__managed``."""
    spark = plan.sparkSession
    external_root = external_root or _permanent_root(spark)

    def work(r):
        name = physical_name(catalog, r.database, r.tableName)
        ext = physical_name(catalog, r.database, r.tableName + "__external")
        if spark.catalog.getTable(name).tableType != "MANAGED":
            raise RuntimeError(f"{name} is not managed; it is left as it is")
        externalize_table(spark, name, ext, f"{external_root}/{r.database}/{r.tableName}")
        swap_names(spark, name, ext, physical_name(catalog, r.database, r.tableName + "__managed"))

    return create_report(plan, work)


def create_schemas(plan: DataFrame) -> DataFrame:
    spark = plan.sparkSession
    return create_report(plan.filter(F.col("action") == "CREATE"),
                         lambda r: ensure_database(spark, r.catalog_name, r.database_name),
                         keys=("catalog_name", "database_name"))


def create_locations(plan: DataFrame) -> DataFrame:
    """External locations are a catalog-service object Spark does not have; each CREATE row is
    reported with the error Spark gives, and the run continues."""
    spark = plan.sparkSession

    def work(r):
        spark.sql(f"CREATE EXTERNAL LOCATION IF NOT EXISTS {quote_ident_py(r.database_name)} "
                  f"URL '{_sql_str(r.database_location)}' WITH (STORAGE CREDENTIAL {quote_ident_py(r.credential)})")

    return create_report(plan.filter(F.col("action") == "CREATE"), work, keys=("database_name", "database_location"))


def apply_sync(actions: DataFrame, dest_catalog: str = "modern") -> DataFrame:
    """Register CREATE tables; drop and re-register UPDATE tables whose destination entry is external.

    DEST_ONLY tables are reported by the plan and never dropped.
    """
    spark = actions.sparkSession

    def work(r):
        ensure_database(spark, dest_catalog, r.database)
        dest = physical_name(dest_catalog, r.database, r.tableName)
        if r.action == "UPDATE":
            # The saved listing may be old: the live table decides whether a drop keeps the files.
            live = spark.catalog.getTable(dest).tableType if spark.catalog.tableExists(dest) else "EXTERNAL"
            if r.dest_type != "EXTERNAL" or live != "EXTERNAL":
                raise RuntimeError(f"destination {dest} is not external; it is left as it is")
            # Register under another name first, so that a failure leaves the old entry in place.
            fresh = physical_name(dest_catalog, r.database, f"{r.tableName}__sync_{uuid.uuid4().hex[:8]}")
            register_external(spark, fresh, r.provider, r.source_location)
            spark.sql(f"DROP TABLE IF EXISTS {dest}")
            spark.sql(f"ALTER TABLE {fresh} RENAME TO {dest}")
            return
        register_external(spark, dest, r.provider, r.source_location)

    return create_report(actions.filter(F.col("action").isin("CREATE", "UPDATE")), work)


def apply_statements(plan: DataFrame, keys: list[str], statement: str = "statement") -> DataFrame:
    """Run each row's SQL statement; report Complete or the first 200 characters of its error.

    Statements the session does not support (e.g. GRANT on a catalog without access control)
    are reported as failures, row by row, and the run continues.
    """
    spark = plan.sparkSession
    return create_report(plan.select(*keys, statement), lambda r: spark.sql(getattr(r, statement)), keys=tuple(keys))
