"""Work on the running catalog: measure its tables from the files that are really there, and move them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableshift.operators import inventory as inv
from tableshift.operators import movement, storage
from tableshift.operators import planning as plan
from tableshift.operators.joins import materialize
from tableshift.operators.movement import save_snapshot, short_error
from tableshift.session import new_work_dir
from tableshift.sources.catalog import list_schemas, list_tables
from tableshift.sources.files import literal_path
from tableshift.sources.tables import SCHEMAS

# Tables whose folders one Spark job lists. The names of their files are all that the driver holds at a time.
FOLDERS_PER_JOB = 64


def _batches(rows: Iterable[Row], size: int) -> Iterator[list[Row]]:
    rows = iter(rows)
    while batch := list(islice(rows, size)):
        yield batch


def list_files(tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List the files now stored under each table's ``location``, folders of partitions included.

    Returns the listing (path, length and modificationTime, each file once) and the tables whose storage
    can't be read (database, tableName and error, its first 200 characters). Folders with many partitions are
    listed by the executors. Where a job over several tables fails, its halves are tried again until
    only the tables at fault are left out. Files whose name or folder begins with '_' or '.' are no data.
    """
    spark, path = tables.sparkSession, new_work_dir(tables.sparkSession, "live-files")
    spark.createDataFrame([], SCHEMAS["data_files"]).write.parquet(path)
    failures: list[tuple] = []

    def measure(batch: list[Row]) -> None:
        try:
            if not all(r.location for r in batch):
                raise ValueError("the table has no location")
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([literal_path(r.location) for r in batch])
            # The wall clock in UTC, whatever the session's time zone.
            changed = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
            files.select("path", "length", changed.alias("modificationTime")).write.mode("append").parquet(path)
        except Exception as e:  # storage that can't be read is reported, the rest continue
            if len(batch) == 1:
                failures.append((batch[0].database, batch[0].tableName, short_error(e)))
                return
            measure(batch[:len(batch) // 2])
            measure(batch[len(batch) // 2:])

    for batch in _batches(tables.select("database", "tableName", "location").toLocalIterator(), FOLDERS_PER_JOB):
        measure(batch)
    # Tables may lie inside each other, and then list the same files.
    listing = spark.read.schema(SCHEMAS["data_files"]).parquet(path).dropDuplicates(["path"])
    return listing, spark.createDataFrame(failures, "database string, tableName string, error string")


def move_catalog(spark: SparkSession, source_catalog: str, dest_catalog: str, root_prefix: str, schemas: Iterable[str] = (),
                 copy_formats: Iterable[str] = (), external_root: str | None = None, attempt_log: str | None = None) -> DataFrame:
    """Really move the tables of a running catalog, then drop the sources whose destination holds every row.

    Tables go by the route of :func:`tableshift.operators.planning.route_column`. Returns one row per table: database,
    tableName, route, status (Complete, FAILED, SKIPPED or UNSUPPORTED), error (first 200 characters), dest_type, source_rows,
    dest_rows and equal. The last four are null where nothing was moved. A table that fails keeps its source.
    """
    listing, _ = list_tables(spark, source_catalog, list(schemas) or None)
    planned = plan.migration_plan(inv.current_tables(listing, keep_information=True), dest_catalog, root_prefix, copy_formats=copy_formats)
    moved = materialize(movement.migrate(materialize(planned, "move-plan"), dest_catalog, source_catalog, external_root, attempt_log=attempt_log), "moved")
    key = ["database", "tableName"]
    proof = movement.retire_sources(moved.filter(F.col("status") == movement.COMPLETE), source_catalog, dest_catalog)
    error = F.coalesce(F.nullif("error", F.lit(movement.COMPLETE)), F.when(~F.col("status").isin(movement.COMPLETE, "SKIPPED", "UNSUPPORTED"), F.col("status")))
    return moved.join(proof, key, "left").select(
        *key, "route", F.when(error.isNull(), F.col("status")).otherwise(F.lit("FAILED")).alias("status"), error.alias("error"),
        "dest_type", "source_rows", "dest_rows", "equal")


def live_inventory(spark: SparkSession, schemas: Iterable[str] = (), catalog: str | None = None, save: bool = False,
                   save_prefix: str = "", files_path: str | None = None) -> DataFrame:
    """One row per table and view of the running catalog, with its files measured.

    ``schemas`` names those to look at, none means all. Returns database, tableName, type, provider (lower
    case, '' for views), num_files, size_bytes, status and error. Status is ``Complete``, or ``FAILED`` with the
    error where the storage can't be read; a schema that can't be listed gives one such row with an empty
    tableName. A catalog without tables gives no rows.

    The measured files are written as a storage listing, to ``files_path`` if given. With ``save`` the
    schemas, tables and storage details are saved as ``database_metadata``, ``table_metadata`` and
    ``table_detail_metadata`` behind ``save_prefix``.
    """
    listing, unlisted = list_tables(spark, catalog, list(schemas) or None)
    tables = materialize(inv.current_tables(listing), "live-tables")
    physical = inv.filter_physical(tables)
    files, failed = list_files(physical)
    path = files_path or new_work_dir(spark, "live-listing")
    files.write.parquet(path)
    detail = materialize(storage.table_detail(physical, spark.read.schema(SCHEMAS["data_files"]).parquet(path)), "live-details")
    if save:
        chosen = inv.filter_schemas(list_schemas(spark, catalog), schemas)
        for name, frame in (("database_metadata", chosen), ("table_metadata", tables), ("table_detail_metadata", detail)):
            save_snapshot(frame, save_prefix + name, enabled=True)
    key = ["database", "tableName"]
    measured = F.when(F.col("error").isNull(), F.lit("Complete")).otherwise(F.lit("FAILED"))
    rows = (tables.select(*key, "type", F.lower("provider").alias("provider"))
            .join(detail.select(*key, "num_files", "size_bytes"), key, "left").join(failed, key, "left")
            .select(*key, "type", "provider", *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("num_files", "size_bytes")],
                    measured.alias("status"), "error"))
    missing = unlisted.select(F.col("database_name").alias("database"), F.lit("").alias("tableName"), F.lit("FAILED").alias("status"), "error")
    return rows.unionByName(missing, allowMissingColumns=True)
