"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text ever seen, with the batch that brought it. A new batch is
reduced to one row per digest, kept where a sort-merge anti-join finds no such digest in the index, and
appended. The index side of that join is never shuffled or sorted again; only digests travel, not texts.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.joins import join_hot, materialize
from tableshift.session import new_work_dir
from tableshift.sources.tables import read_table


def text_digest(text) -> F.Column:
    """SHA-256 of the text with A-Z lower-cased and nothing else changed; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(F.encode(folded, "UTF-8"), 256))


def create_index(spark: SparkSession, name: str | None = None, buckets: int | None = None,
                 path: str | None = None) -> str:
    """Create an empty digest index and return its table name.

    ``name`` defaults to a fresh one, ``path`` to a fresh folder beside the session's checkpoints and
    ``buckets`` to the session's number of shuffle partitions. Choose them so that a bucket stays within a
    few GB as the index grows; a digest takes about 40 bytes.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = name or f"text_index_{uuid.uuid4().hex[:12]}"
    empty = spark.createDataFrame([], "digest binary, keep_id bigint, batch string")
    (empty.write.format("parquet").option("path", path or new_work_dir(spark, "text-index"))
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(name))
    return name


def _buckets(spark: SparkSession, index: str) -> int:
    described = spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'")
    return int(described.first()["data_type"])


def add_batch(docs: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """Deduplicate a batch against the index and within itself, and add its new texts to the index.

    Returns one row per row of ``docs``: doc_id, digest, keep_id (the document that stays for this text),
    group_size (rows of this batch with this text) and is_new (whether the index lacked the text). Of
    equal texts in a batch the largest doc_id stays; a text that an earlier batch brought keeps that
    batch's document. Null texts count as empty and equal each other; a null doc_id stays only when its
    text has no other id. Columns other than doc_id and text are ignored. An empty batch changes nothing.

    Name a batch to be able to try it again: added once more under its name, its texts are as new as the first time.
    """
    spark, buckets = docs.sparkSession, _buckets(docs.sparkSession, index)
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    named, batch = batch is not None, batch or uuid.uuid4().hex
    known = spark.table(index)
    fresh = materialize(groups.join(known.filter(F.col("batch") != batch).hint("merge"), "digest", "left_anti"), "new-texts")
    missing = fresh.join(known.filter(F.col("batch") == batch).hint("merge"), "digest", "left_anti") if named else fresh
    (missing.select("digest", "keep_id", F.lit(batch).alias("batch")).repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    spark.catalog.refreshTable(index)
    old = (groups.join(fresh.select("digest"), "digest", "left_anti").drop("keep_id")
           .join(spark.table(index), "digest").select("digest", "keep_id", "group_size", F.lit(False).alias("is_new")))
    decided = fresh.select("digest", "keep_id", "group_size", F.lit(True).alias("is_new")).unionByName(old)
    return join_hot(digests, decided, "digest").select("doc_id", "digest", "keep_id", "group_size", "is_new")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which document of equal text stays, and how many share the text."""
    docs = read_table(spark, root, "documents")
    index = create_index(spark)
    found = materialize(add_batch(docs, index), "exact-duplicates")
    spark.sql(f"DROP TABLE {index}")
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
