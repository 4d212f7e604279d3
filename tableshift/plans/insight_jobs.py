"""Open-ended jobs: predicted copy durations and access anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators import access as acc
from tableshift.operators import attempts as att
from tableshift.operators import insights as ins
from tableshift.operators import inventory as inv
from tableshift.operators import storage as st
from tableshift.operators.joins import materialize
from tableshift.sources import read_table

# With fewer completed moves than this, predictions are mean durations instead of a fitted model's.
MIN_TRAINING_ROWS = 10


def copy_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit durations of past moves on size, file count and route; predict them for pending tables."""
    tables = inv.current_tables(read_table(spark, root, "table_listing"))
    detail = st.table_detail(inv.filter_physical(tables), read_table(spark, root, "data_files"))
    detail = materialize(detail)
    attempts = read_table(spark, root, "move_attempts")
    # The model stages each pass over the training rows; materialise them once.
    training = materialize(ins.duration_training_set(attempts, detail))
    pending = att.remaining(tables, attempts).join(detail.select("database", "tableName", "size_bytes", "num_files"),
                                                   ["database", "tableName"])
    cols = ["database", "tableName", "route", "size_bytes", "num_files", "predicted_seconds"]
    if training.limit(MIN_TRAINING_ROWS).count() < MIN_TRAINING_ROWS:
        by_route = training.groupBy("route").agg(F.avg("duration_s").alias("_of_route"))
        overall = training.agg(F.avg("duration_s")).first()[0]
        return (pending.join(F.broadcast(by_route), "route", "left")
                .withColumn("predicted_seconds", F.coalesce("_of_route", F.lit(overall).cast("double"))).select(*cols))
    model = ins.fit_duration_model(training)
    return ins.predict_durations(model, pending).select(*cols)


def access_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each principal's day of table requests against its own history and its peers.

    Requests are resolved from their names (no inventory is read, so every name counts as a
    table) and judged against the grants in force; denials feed the score.
    """
    requests = read_table(spark, root, "access_requests").filter(F.col("name").isNotNull())
    memberships = read_table(spark, root, "memberships")
    resolved = acc.resolve_names(requests, spark.createDataFrame([], "catalog string, database string, tableName string"))
    resolved = resolved.withColumn("known", F.lit(True))
    grants = acc.current_grants(read_table(spark, root, "grant_log"))
    decided = acc.check_table_access(resolved, grants, acc.membership_edges(memberships))
    return ins.anomaly_scores(ins.daily_activity(decided), memberships)
