"""Exact top-k search by inner product with a uniform threshold, in three phases.

The components of a vector are cut into a few slices. First, every block of candidates lists for each
query its best candidates by single slices, with their full scores; the k-th best of these over all blocks
is a safe cutoff, as the true k-th score cannot be lower. Second, the cutoffs go back to the blocks. A
candidate at or above the cutoff must reach its even share in at least one slice, so only those are
collected. Third, the scores of the collected candidates are computed in full and ranked.

Queries and candidates meet as blocks of vectors, never as pairs of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.operators.joins import materialize
from tableshift.sources.tables import read_table

# Vectors in a block of candidates and in a block of queries. Both bound the memory of a task.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
# Slices a vector's components are cut into.
SLICES = 4


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Gather vectors of one length into blocks: dim, ids and the vectors one after the other."""
    per = F.greatest(F.lit(1), F.ceil(F.col("n") / rows))
    lengths = vectors.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).select("dim", per.cast("long").alias("parts"))
    dealt = vectors.join(F.broadcast(lengths), "dim").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    rows_ = F.sort_array(F.collect_list(F.struct("id", "vector")))
    return (dealt.groupBy("dim", "part").agg(rows_.alias("rows"))
            .select("dim", F.col("part").alias(name), F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_values")))


def _matrix(values, dim: int, most: float) -> np.ndarray:
    """Vectors as rows; floats while every sum of products stays exact in them, else integers."""
    return np.asarray(values, np.int64 if most ** 2 * dim >= 2 ** 53 else np.float64).reshape(-1, dim)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, the query itself excepted.

    ``vectors`` has id and vector (whole numbers as array<long>). Returns query_id, rank, id and score,
    ties to the smaller id. Only vectors of a query's own length are compared with it. Null, empty or
    partly null vectors take no part. Scores must fit a 64-bit integer. Repeated rows count as rows of
    their own, but none with the query's id is its candidate.
    """
    usable = vectors.filter(F.size("vector") > 0).filter(~F.exists("vector", lambda x: x.isNull())).withColumn("dim", F.size("vector"))
    usable = materialize(usable.select("id", "dim", "vector", is_query.alias("is_query")), "vectors")
    most = float(usable.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0] or 0)
    candidates = materialize(_blocks(usable.drop("is_query"), BLOCK_ROWS, "block"), "vector-blocks")
    queries = materialize(_blocks(usable.filter("is_query").drop("is_query").distinct(), QUERY_ROWS, "query"), "query-blocks")
    spread = candidates.join(queries.select("dim", "query"), "dim")

    def products(row) -> Iterator[tuple]:
        dim = int(row.dim)
        x, q = _matrix(row.block_values, dim, most), _matrix(row.query_values, dim, most)
        cuts = np.array_split(np.arange(dim), min(SLICES, dim))
        own = np.asarray(row.query_ids)[:, None] == np.asarray(row.block_ids)[None]
        return np.asarray(row.query_ids), np.asarray(row.block_ids), own, q, x, cuts

    def first_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, ids, own, q, x, cuts = products(row)
                listed = np.zeros(own.shape, bool)
                for cut in cuts:
                    part = np.where(own, -np.inf, q[:, cut] @ x[:, cut].T)
                    best = np.argpartition(-part, min(k, len(ids)) - 1, axis=1)[:, :k]
                    np.put_along_axis(listed, best, True, axis=1)
                a, b = np.nonzero(listed & ~own)
                yield pd.DataFrame({"query_id": query_ids[a], "id": ids[b], "score": np.einsum("ij,ij->i", q[a], x[b]).astype(np.int64)})

    def enough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, ids, own, q, x, cuts = products(row)
                known = dict(zip(row.cut_ids, row.cut_scores)) if row.cut_ids is not None else {}
                cutoff = np.array([known.get(i, -np.inf) for i in query_ids], np.float64)
                share = (cutoff / len(cuts))[:, None]
                reached = np.zeros(own.shape, bool)
                for cut in cuts:
                    reached |= q[:, cut] @ x[:, cut].T >= share
                a, b = np.nonzero(reached & ~own)
                for at in range(0, max(len(a), 1), 1 << 18):
                    i, j = a[at:at + (1 << 18)], b[at:at + (1 << 18)]
                    score = np.einsum("ij,ij->i", q[i], x[j]).astype(np.int64)
                    keep = score >= cutoff[i]
                    yield pd.DataFrame({"query_id": query_ids[i[keep]], "id": ids[j[keep]], "score": score[keep]})

    schema = "query_id long, id long, score long"
    pairs = spread.join(queries, ["dim", "query"])
    lists = materialize(pairs.mapInPandas(first_lists, schema), "first-lists")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    cutoffs = lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k)
    of_query = queries.select("dim", "query", F.explode("query_ids").alias("query_id")).distinct()
    cutoffs = of_query.join(cutoffs, "query_id").groupBy("dim", "query").agg(
        F.collect_list(F.struct("query_id", "score")).alias("c")).select("dim", "query", F.col("c.query_id").alias("cut_ids"), F.col("c.score").alias("cut_scores"))
    found = pairs.join(cutoffs, ["dim", "query"], "left").mapInPandas(enough, schema)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every 50th embedding, components taken as floor(256 x)."""
    vectors = read_table(spark, root, "embeddings").filter(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = top_k(vectors.select(F.col("vec_id").alias("id"), whole.alias("vector")), F.col("id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(range(1, len(q.v) + 1), lambda i: q.v[i] * c.v[i])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s QUALIFY rank <= 5
"""
