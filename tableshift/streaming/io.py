"""Stream sources and restart-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.session import path_exists
from tableshift.sources.tables import SCHEMAS, table_path

BUCKET = "bucket"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an export: its folder when it is one, else the single file ``<name>.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def batch_folder_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function appending each micro-batch as ``path/batch=<id>``.

    Writing with overwrite into the batch's own folder makes a replayed batch (after a failure
    between the write and the checkpoint commit) replace its earlier output instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows appended by :func:`batch_folder_writer` (without the batch column)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def upsert_by_key(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], n_buckets: int) -> None:
    """Upsert rows holding absolute values into a keyed Parquet table at ``path``.

    The table is partitioned into ``n_buckets`` hash buckets of the key; only buckets touched by a
    change are rewritten (dynamic partition overwrite), after being staged next to the table so that
    the table is never read and overwritten by the same job.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")
    ch = changes.withColumn(BUCKET, bucket).persist()
    try:
        if path_exists(spark, path):
            current = spark.read.parquet(path)
            touched = ch.select(BUCKET).distinct()
            keep = (current.join(touched, BUCKET, "left_semi")
                    .join(ch.select(*keys), keys, "left_anti"))
            content = keep.unionByName(ch.select(*current.columns))
        else:
            content = ch
        from tableshift.session import new_work_dir
        stage = new_work_dir(spark, "upsert-stage")
        content.write.parquet(stage)
        (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(path))
    finally:
        ch.unpersist()


def add_by_key(spark: SparkSession, path: str, partial: DataFrame, keys: list[str], batch_id: int,
               n_buckets: int) -> None:
    """Add one micro-batch's per-key totals (counts and sums added, latest time kept) to the keyed
    table at ``path``; keys whose stored ``last_batch`` is already ``batch_id`` or later are skipped,
    which makes replaying a batch harmless."""
    if path_exists(spark, path):
        cur = spark.read.parquet(path).select(*keys, "num_files", "size_bytes", "last_modified", "last_batch")
        j = partial.join(cur.withColumnsRenamed({"num_files": "_n", "size_bytes": "_b", "last_modified": "_m"}),
                         keys, "left")
        j = j.filter(F.col("last_batch").isNull() | (F.col("last_batch") < batch_id))
        merged = j.select(*keys,
                          (F.col("num_files") + F.coalesce("_n", F.lit(0))).alias("num_files"),
                          (F.col("size_bytes") + F.coalesce("_b", F.lit(0))).alias("size_bytes"),
                          F.greatest("last_modified", "_m").alias("last_modified"))
    else:
        merged = partial
    upsert_by_key(spark, path, merged.withColumn("last_batch", F.lit(batch_id).cast("long")), keys, n_buckets)


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def run_to_end(query) -> None:
    """Process everything available now, then stop (for finite inputs and scheduled runs)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
