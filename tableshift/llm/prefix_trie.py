"""Trie of all conversation prefixes, to see what a prefix cache would save.

A ROLLUP over columns that hold the first turn, the second and so on aggregates the prefixes of every length at
once. Longer conversations go on in further blocks of columns, each keyed by the node that the block before it
ended in. That node is known beforehand as a sum of hashes over all earlier turns, so no block waits for another.
A second ROLLUP over the nodes sums up subtrees; sums of later blocks reach the earlier ones by doubling jumps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.operators.joins import join_hot, materialize

# Turns that one block of columns holds.
COLUMNS = 8
_TURNS = [f"turn_{k + 1}" for k in range(COLUMNS)]


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.bitwiseXOR, columns)


def _step(half: int, depth: Column, turn: Column) -> Column:
    """What a turn at a depth adds to one half of its node's 128-bit key; nothing where there is no turn."""
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(half), depth.cast("int"), turn)).otherwise(F.lit(0).cast("long"))


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("int").alias("depth"), a.alias("a"), b.alias("b"))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every conversation and :data:`COLUMNS` turns: conv_id, length (turns of the conversation),
    block, start (node before the block), finish (node after it) and the turns as (id, bytes)."""
    content = F.concat_ws("\n", F.length(F.coalesce("role", F.lit(""))), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.lit(1).alias("is_turn"), "turn", F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("id"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(0).alias("is_turn")), allowMissingColumns=True)
    rows = rows.filter("conv_id IS NOT NULL")
    of_one = Window.partitionBy("conv_id")
    so_far = of_one.orderBy("is_turn", F.col("turn").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", F.sum("is_turn").over(so_far).cast("int"))
    place = F.greatest(F.col("depth") - 1, F.lit(0))
    wide = rows.withColumn("block", F.floor(place / COLUMNS).cast("int")).groupBy("conv_id", "block").agg(
        F.max("depth").alias("depth"), *[F.bit_xor(_step(h, F.col("depth"), F.col("id"))).alias(n) for h, n in enumerate("ab")],
        *[F.max(F.when((place % COLUMNS == k) & (F.col("is_turn") == 1), F.struct("id", "bytes"))).alias(t) for k, t in enumerate(_TURNS)])
    before = of_one.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    a, b = (F.coalesce(F.bit_xor(n).over(before), F.lit(0).cast("long")) for n in "ab")
    return wide.select("conv_id", "block", F.max("depth").over(of_one).alias("length"), "depth", "a", "b", a.alias("a0"), b.alias("b0"), *_TURNS).select(
        "conv_id", "block", "length", _node(F.col("block") * COLUMNS, F.col("a0"), F.col("b0")).alias("start"),
        _node(F.col("depth"), F.col("a").bitwiseXOR(F.col("a0")), F.col("b").bitwiseXOR(F.col("b0"))).alias("finish"), *_TURNS)


def _roll_up(rows: DataFrame, aggregates: str) -> DataFrame:
    """Aggregate the rows below every prefix: start, turns, node, last (its last turn) and the aggregates."""
    found = rows.sparkSession.sql(
        f"SELECT start, {', '.join(_TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{rows}} GROUP BY start, ROLLUP({', '.join(_TURNS)})", rows=rows)
    # A conversation that ended before a column has no prefix there. A later block starts with a node that the
    # block before it has already.
    found = found.withColumn("last", F.get(F.array(*_TURNS), F.col("level") - 1)).filter("last IS NOT NULL OR (level = 0 AND start.depth = 0)")
    key = [_sum([F.col(f"start.{n}")] + [_step(h, F.col("start.depth") + k + 1, F.col(f"{t}.id")) for k, t in enumerate(_TURNS)]) for h, n in enumerate("ab")]
    return found.withColumn("node", _node(F.col("start.depth") + F.col("level"), *key))


def _later_blocks(nodes: DataFrame) -> DataFrame | None:
    """Sums over all that follows each node at which a block ends and another starts: node, leaves and saved."""
    later = nodes.filter("start.depth > 0").groupBy("start").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    ends = nodes.filter(F.col("level") == COLUMNS).select("node", F.when(F.col("start.depth") > 0, F.col("start")).alias("up"))
    at = materialize(later.withColumnRenamed("start", "node").join(ends, "node"), "trie-blocks")
    if at.isEmpty():
        return None
    while not (moving := at.filter("up IS NOT NULL")).isEmpty():
        # Each sum covers a number of blocks below its node; handing it up by as many blocks doubles that number.
        gained = moving.groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = join_hot(moving.select("node", "up"), at.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", "next")
        at = materialize(at.join(gained, "node", "left").join(further, "node", "left").select(
            "node", F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]), "trie-blocks")
    return at.select("node", "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node that each conversation ends in.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, which have no turns.
    Turns follow in the order of ``turn``, nulls first, and those with the same one in the order of a hash.
    Null roles and texts count as empty. Rows without a conv_id take no part. Without conversations there are
    no nodes, otherwise one root of depth 0.

    Nodes: node (key), conv_id (smallest one that starts with the prefix), depth, parent_conv_id (that of the
    parent, null at the root), n_convs, n_children, n_leaves (nodes without children in the subtree, itself
    included) and saved_bytes (bytes of last texts that need no second processing, over the subtree).
    Ends: conv_id and node.
    """
    blocks = materialize(_blocks(turns, conversations), "trie-turns")
    found = _roll_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id, max(length) AS longest")
    nodes = materialize(found.select(
        "start", *_TURNS, "level", "node", "n_convs", "conv_id", (F.col("longest") == F.col("node.depth")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("last.bytes", F.lit(0))).alias("saved"),
        F.when(F.col("node.depth") > 0, _node(F.col("node.depth") - 1, *[
            F.col(f"node.{n}").bitwiseXOR(_step(h, F.col("node.depth"), F.col("last.id"))) for h, n in enumerate("ab")])).alias("parent")), "trie-nodes")
    values = nodes.select("start", *_TURNS, "leaves", "saved")
    later = _later_blocks(nodes)
    if later is not None:
        values = values.unionByName(nodes.select("start", *_TURNS, "node").join(later, "node").drop("node"))
    below = _roll_up(values, "sum(leaves) AS n_leaves, sum(saved) AS saved_bytes").select("node", "n_leaves", "saved_bytes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = nodes.select("node", "conv_id")
    parents = join_hot(nodes.filter("parent IS NOT NULL").select("node", "parent"),
                       known.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("parent")
    trie = (nodes.select("node", "conv_id", F.col("node.depth").cast("long").alias("depth"), "n_convs")
            .join(below, "node").join(children, "node", "left").join(parents, "node", "left"))
    ends = blocks.filter("finish.depth = length").select("conv_id", F.col("finish").alias("node"))
    return trie.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                       "n_leaves", "saved_bytes"), ends


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids of each node, joined by commas: node and ends_sha256.

    The ids stream through their task in order, so a node may have any number of them.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_, state = None, None
        for batch in batches:
            done = []
            keys = batch[["depth", "a", "b"]].apply(tuple, axis=1) if len(batch) else []
            for key, ids in batch["conv_id"].groupby(keys, sort=False):
                text = ",".join(map(str, ids))
                if key == open_:
                    state.update(f",{text}".encode())
                    continue
                if state:
                    done.append((*open_, state.hexdigest()))
                open_, state = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
        if state:
            yield pd.DataFrame([(*open_, state.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])

    rows = ends.select("node.*", "conv_id").repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
    return rows.mapInPandas(digest, "depth int, a long, b long, ends_sha256 string").select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")


def describe_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end in each."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(digest_ids(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
