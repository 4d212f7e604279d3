"""Open-ended analyses: how long moves take, and which principals access data unusually."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableshift.functions.privileges import ALL_USERS
from tableshift.operators import access as acc

KEY = ["database", "tableName"]


# --------------------------------------------------------------------------------------------
# Copy duration model
# --------------------------------------------------------------------------------------------

def duration_training_set(move_attempts: DataFrame, detail: DataFrame) -> DataFrame:
    """Completed real attempts with their duration in seconds and the table's size and file count."""
    done = move_attempts.filter(~F.col("dry_run") & (F.col("error") == "Complete") & F.col("ended_at").isNotNull())
    secs = (F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1e6
    return (done.select(*KEY, "route", secs.alias("duration_s"))
            .join(detail.select(*KEY, "size_bytes", "num_files"), KEY)
            .filter(F.col("duration_s") >= 0))


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns({"_log_size": F.log1p(F.col("size_bytes").cast("double")),
                           "_log_files": F.log1p(F.col("num_files").cast("double"))})


def fit_duration_model(training: DataFrame):
    """Linear model of log duration on log size, log file count and route (one-hot).

    Durations span orders of magnitude, so the fit is in log space; Spark ML solves it with a
    distributed normal-equation pass over the training rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    data = _features(training).withColumn("_label", F.log1p("duration_s"))
    stages = [StringIndexer(inputCol="route", outputCol="_route_i", handleInvalid="keep"),
              OneHotEncoder(inputCols=["_route_i"], outputCols=["_route_v"], handleInvalid="keep"),
              VectorAssembler(inputCols=["_log_size", "_log_files", "_route_v"], outputCol="_x"),
              LinearRegression(featuresCol="_x", labelCol="_label", predictionCol="_pred",
                               regParam=1e-6, solver="normal")]
    return Pipeline(stages=stages).fit(data)


def predict_durations(model, pending: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to rows with route, size_bytes and num_files."""
    scored = model.transform(_features(pending))
    return scored.withColumn("predicted_seconds", F.greatest(F.expm1("_pred"), F.lit(0.0))).drop(
        "_log_size", "_log_files", "_route_i", "_route_v", "_x", "_pred")


# --------------------------------------------------------------------------------------------
# Access anomaly scores
# --------------------------------------------------------------------------------------------

def daily_activity(decided: DataFrame) -> DataFrame:
    """Per (principal, day): requests, distinct tables, tables never requested before, denials."""
    table = F.concat_ws(".", "catalog", "database", "tableName")
    r = decided.select("principal", F.to_date("ts").alias("day"), table.alias("_t"),
                       (F.col("decision") != "ALLOWED").alias("_denied"))
    first_seen = r.groupBy("principal", "_t").agg(F.min("day").alias("_first"))
    daily = r.groupBy("principal", "day").agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("_t").alias("n_tables"),
        F.count(F.when(F.col("_denied"), 1)).alias("n_denied"))
    new = (first_seen.groupBy("principal", F.col("_first").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_new_tables")))
    return (daily.join(new, ["principal", "day"], "left")
            .withColumn("n_new_tables", F.coalesce("n_new_tables", F.lit(0)).cast("bigint")))


def anomaly_scores(daily: DataFrame, memberships: DataFrame, history_days: int = 30) -> DataFrame:
    """Score each principal-day against its own recent history and against its peers that day.

    * ``z_self``: volume against the principal's previous ``history_days`` active days.
    * ``z_peer``: volume against the members of the principal's groups active that day (all
      principals for those in no group); the highest group z counts.
    * ``denied_share`` and ``new_table_share`` weigh denials and first-time tables.

    ``score`` = max(z_self, 0) + max(z_peer, 0) + 3 * denied_share + 2 * new_table_share.
    Windows and joins are over (principal, day) aggregates, one row per active day, so a principal
    with a huge request volume costs no more than any other.
    """
    n = F.col("n_requests").cast("double")
    hist = Window.partitionBy("principal").orderBy("day").rowsBetween(-history_days, -1)
    d = daily.withColumns({"_mean_self": F.avg(n).over(hist), "_sd_self": F.stddev_pop(n).over(hist)})
    z_self = F.when(F.col("_mean_self").isNull(), F.lit(0.0)).otherwise(
        (n - F.col("_mean_self")) / (F.coalesce("_sd_self", F.lit(0.0)) + 1.0))
    d = d.withColumn("z_self", z_self)

    groups = acc.membership_edges(memberships).select(F.col("member").alias("principal"), F.col("group_name").alias("_g"))
    with_groups = (d.join(groups, "principal", "left")
                   .withColumn("_g", F.coalesce("_g", F.lit(ALL_USERS))))
    peer = with_groups.groupBy("_g", "day").agg(F.avg("n_requests").alias("_mean_peer"),
                                               F.stddev_pop("n_requests").alias("_sd_peer"))
    zp = (with_groups.join(peer, ["_g", "day"])
          .withColumn("_z", (F.col("n_requests") - F.col("_mean_peer")) / (F.coalesce("_sd_peer", F.lit(0.0)) + 1.0))
          .groupBy("principal", "day").agg(F.max("_z").alias("z_peer")))
    out = d.join(zp, ["principal", "day"], "left").withColumn("z_peer", F.coalesce("z_peer", F.lit(0.0)))
    out = out.withColumns({
        "denied_share": F.col("n_denied") / n,
        "new_table_share": F.col("n_new_tables") / F.col("n_tables").cast("double"),
    })
    score = (F.greatest("z_self", F.lit(0.0)) + F.greatest("z_peer", F.lit(0.0))
             + 3 * F.col("denied_share") + 2 * F.col("new_table_share"))
    return out.select("principal", "day", "n_requests", "n_tables", "n_new_tables", "n_denied",
                      F.round("z_self", 6).alias("z_self"), F.round("z_peer", 6).alias("z_peer"),
                      F.round(score, 6).alias("score"))
