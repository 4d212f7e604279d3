"""Reports over the migration attempt log (one row per table per run)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.operators import planning as plan
from tableshift.operators.joins import materialize

KEY = ["database", "tableName"]


def real_attempts(move_attempts: DataFrame) -> DataFrame:
    return move_attempts.filter(~F.col("dry_run"))


def status_of(error) -> Column:
    e = F.col(error) if isinstance(error, str) else error
    return (F.when(e == "Complete", F.lit("Complete")).when(e.isNull(), F.lit("INCOMPLETE"))
            .otherwise(F.lit("FAILED")))


def latest_attempts(move_attempts: DataFrame) -> DataFrame:
    """Per table, its latest real attempt (by start time, then attempt id) and its attempt count."""
    order = F.struct("started_at", "attempt_id")
    latest = F.max_by(F.struct("run_id", "route", "error"), order)
    return (real_attempts(move_attempts).groupBy(*KEY)
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts"),
                 F.max(F.col("error") == "Complete").alias("_done"))
            .select(*KEY, "_l.run_id", "_l.route", "_l.error", "attempts", "_done"))


def status_report(move_attempts: DataFrame) -> DataFrame:
    """Each attempted table's latest outcome: Complete, FAILED (error cut to 200 chars) or INCOMPLETE."""
    l = latest_attempts(move_attempts)
    status = status_of("error")
    err = F.when(status == "FAILED", F.substring("error", 1, 200))
    return l.select(*KEY, "run_id", "route", status.alias("status"), err.alias("error"),
                    F.col("attempts").cast("bigint").alias("attempts"))


def failure_causes(move_attempts: DataFrame) -> DataFrame:
    """Failed tables by cause: how many, by which routes, and when the last of them failed.

    Errors that differ only in the table they name have one cause. It is the error's words with '?' for every one that holds
    the name of the table or its schema.
    """
    last = F.max_by(F.struct("route", "error", "started_at"), F.struct("started_at", "attempt_id"))
    failed = real_attempts(move_attempts).groupBy(*KEY).agg(last.alias("_l")).select(*KEY, "_l.*").filter(status_of("error") == "FAILED")
    words = F.filter(F.split("error", r"[ \t\r\n]+"), lambda w: w != "")

    def names_table(word: Column) -> Column:
        return F.coalesce(reduce(Column.__or__, [(F.col(k) != "") & F.contains(word, F.col(k)) for k in KEY]), F.lit(False))

    cause = F.array_join(F.transform(words, lambda w: F.when(names_table(w), F.lit("?")).otherwise(w)), " ")
    return failed.groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("n_tables"), F.sort_array(F.collect_set("route")).alias("routes"), F.max("started_at").alias("last_at"))


def worklist(tables: DataFrame, root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """Inventory tables that need moving (in-place route other than SKIP)."""
    return (plan.route_tables(tables, root_prefix, "in_place").filter(F.col("route") != "SKIP")
            .select(*KEY, "route"))


def remaining(tables: DataFrame, move_attempts: DataFrame, root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """Worklist tables a previous real run did not complete, with attempts and the last error."""
    l = latest_attempts(move_attempts).select(*KEY, F.col("attempts"), F.col("error").alias("last_error"),
                                              "_done")
    j = worklist(tables, root_prefix).join(l, KEY, "left")
    return (j.filter(F.col("_done").isNull() | ~F.col("_done"))
            .select(*KEY, "route", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_error"))


def progress(tables: DataFrame, move_attempts: DataFrame, root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """Tables per (schema, route, status), PENDING for those never really attempted."""
    s = status_report(move_attempts).select(*KEY, "status")
    j = worklist(tables, root_prefix).join(s, KEY, "left")
    return (j.withColumn("status", F.coalesce("status", F.lit("PENDING")))
            .groupBy("database", "route", "status").agg(F.count(F.lit(1)).alias("n_tables")))


def running_total(df: DataFrame, value: str, order: list, name: str, n_ranges: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row in the global ``order``.

    A global running sum without a single-task window: rows are range-partitioned by the order into
    ``n_ranges`` contiguous ranges, each range's total is computed, the totals' prefix sums (one per
    range, a small bounded list) give each range's offset, and a window inside each range adds the
    local running sum. ``order`` must make the order total (end with unique keys).
    """
    # Written once: range borders are sampled, so a second run of the plan could draw other ones.
    ranged = materialize(df.repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id()))
    totals = sorted((r["_range"], r["_t"]) for r in
                    ranged.groupBy("_range").agg(F.sum(value).alias("_t")).collect())
    offsets, acc = {}, 0
    for rid, t in totals:
        offsets[rid] = acc
        acc += t or 0
    offset_map = F.create_map(*[x for rid, off in offsets.items() for x in (F.lit(rid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    from pyspark.sql import Window
    w = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(w), F.lit(0))
    return (ranged.withColumn(name, (F.element_at(offset_map, F.col("_range")) + local).cast("bigint"))
            .drop("_range"))


def wave_plan(pending: DataFrame, wave_bytes: int, n_ranges: int = 64) -> DataFrame:
    """Cut tables still to move into waves of about ``wave_bytes``, largest tables first.

    A table joins wave ``floor(bytes of all larger tables / wave_bytes)``. A wave exceeds the budget by less
    than the size of its last table.
    """
    order = [F.col("size_bytes").desc(), F.col("database").asc(), F.col("tableName").asc()]
    ranked = running_total(pending, "size_bytes", order, "bytes_before", n_ranges)
    return ranked.withColumn("wave", (F.floor(F.col("bytes_before") / F.lit(wave_bytes)) + 1).cast("int"))
