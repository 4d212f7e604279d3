"""Jobs over the migration attempt log: status, what is left, and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators import attempts as att
from tableshift.operators import inventory as inv
from tableshift.sources import read_table


def migration_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest outcome of each really attempted table."""
    return att.status_report(read_table(spark, root, "move_attempts"))


def resume_migration(spark: SparkSession, root: str, root_prefix: str = "hdfs:/warehouse/",
                     dry_run: bool = True, dest_catalog: str = "modern",
                     attempt_log: str | None = "move_attempts") -> DataFrame:
    """Tables still to move after a stop, with their retry history; moves them unless dry run."""
    tables = inv.current_tables(read_table(spark, root, "table_listing"), keep_information=True)
    attempts = read_table(spark, root, "move_attempts")
    if attempt_log and not dry_run and spark.catalog.tableExists(attempt_log):
        attempts = attempts.unionByName(spark.table(attempt_log))  # what earlier restarts moved
    rest = att.remaining(tables, attempts, root_prefix)
    if not dry_run:
        from tableshift.operators import movement
        from tableshift.operators import planning as plan
        p = plan.migration_plan(tables.join(rest.select("database", "tableName"),
                                            ["database", "tableName"], "left_semi"),
                                dest_catalog, root_prefix, "in_place")
        movement.migrate(p, dest_catalog=dest_catalog, attempt_log=attempt_log)
    return rest


def migration_progress(spark: SparkSession, root: str, root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """Tables complete, failed, unfinished or pending per schema and route."""
    tables = inv.current_tables(read_table(spark, root, "table_listing"))
    return att.progress(tables, read_table(spark, root, "move_attempts"), root_prefix)


def migration_wave_plan(spark: SparkSession, root: str, wave_bytes: int = 1 << 40,
                        root_prefix: str = "hdfs:/warehouse/") -> DataFrame:
    """Tables still to move, largest first, cut into waves of about ``wave_bytes`` (default 1 TiB).

    Sizes come from the storage file listing; the global largest-first running total is computed
    range by range, never in a single task.
    """
    from pyspark.sql import functions as F

    from tableshift.operators import storage as st
    from tableshift.operators.joins import materialize
    tables = materialize(inv.current_tables(read_table(spark, root, "table_listing")))
    rest = att.remaining(tables, read_table(spark, root, "move_attempts"), root_prefix)
    detail = st.table_detail(inv.filter_physical(tables), read_table(spark, root, "data_files"))
    pending = rest.join(detail.select("database", "tableName", "size_bytes", "num_files"),
                        ["database", "tableName"], "left").withColumns({
        "size_bytes": F.coalesce("size_bytes", F.lit(0)).cast("bigint"),
        "num_files": F.coalesce("num_files", F.lit(0)).cast("bigint")})
    plan = att.wave_plan(pending.select("database", "tableName", "route", "size_bytes", "num_files"), wave_bytes)
    return plan.select("wave", "database", "tableName", "route", "size_bytes", "num_files", "bytes_before")
