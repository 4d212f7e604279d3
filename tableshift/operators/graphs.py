"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators.joins import join_large, materialize


def _settled(edges: DataFrame) -> bool:
    """Whether every link leads straight to the end of its component: no id has two ends or is itself an end."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up")))
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("n")).filter("ups > 1 OR (ups = 1 AND n > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Every linked id with ``group``, the smallest id it is connected to over links (a, b), for all but these smallest ids.

    Ids may be of any type that can be ordered. Alternates joining larger and smaller neighbours to the smallest one
    until every link leads to the smallest id of its component. Without links the result is empty.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = join_large(both, least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_large(large, least, "a")
        small = small.select("a", F.col("m").alias("b")).unionByName(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialize(small.distinct(), "stars")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
