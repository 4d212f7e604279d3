"""Near-duplicate groups by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of keys are made from few minhashes, and
every pair of a key from the first and one from the second forms a hash table: 8 + 8 keys make 64 tables, so
the minhashes computed grow with the square root of the tables. Only keys that two documents share enter the
pairing. Documents that meet in a table are compared on their full sets. Instead of all pairs of a table,
each document first meets one centre per table; documents found alike merge, and only pairs that still lie
in different groups are compared in the end, so that no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.words import distinct, mix, window_hashes, word_hashes
from tableshift.operators.graphs import components
from tableshift.operators.joins import join_large, materialize, sift
from tableshift.sources.tables import read_table

# Keys in each small collection, and minhashes in a key. A pair at similarity 0.8 is missed by all
# 64 tables with a probability of 0.0006.
KEYS, KEY_HASHES = 8, 2
# Bits of the parity sketch, which rules out most unlike pairs without their sets.
PARITY_BITS = 1024

# Shingles whose minhashes are computed at once, so that long texts need no more memory.
PART = 2048

# Documents of one table in a block that is compared at once.
BLOCK_ROWS = 4096

_FACTORS = mix(np.arange(1, 2 * KEYS * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words, A-Z as a-z; a shorter text is one shingle."""
    found = word_hashes((text or "").encode(), fold_case=True)
    return distinct(window_hashes(found, min(words, max(len(found), 1))))


def sketch(shingles: np.ndarray) -> tuple[list[int], list[int]]:
    """Both small collections of keys of a set."""
    parts = (shingles[k:k + PART] for k in range(0, len(shingles), PART))
    least = np.min([(_FACTORS[:, None] * part).min(axis=1) for part in parts], axis=0).reshape(2, KEYS, KEY_HASHES)
    keys = mix(least[..., 0] + mix(least[..., 1])).view(np.int64)
    return keys[0].tolist(), keys[1].tolist()


def parity(shingles: np.ndarray) -> list[int]:
    """One bit for each of so many classes of shingles: whether the set holds an odd number of the class.

    The bits in which two sketches differ never exceed the shingles in which the two sets differ.
    """
    odd = np.bincount((shingles >> np.uint64(20)).view(np.int64) & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _shared(sketches: DataFrame, side: str) -> DataFrame:
    """Places of the keys of one collection that at least two documents share."""
    keys = sketches.select("id", F.posexplode(side).alias("place", "key"))
    common = keys.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return keys.join(common, ["place", "key"]).groupBy("id").agg(F.collect_list(F.struct("place", "key")).alias(side))


def _same(a: Column, b: Column) -> Column:
    """Whether two sets have a similarity of at least 0.8."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= 80 * (F.size(a) + F.size(b) - both)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """First place at which the rows of two arrays of keys agree."""
    return (a == b).argmax(axis=1)


def _across_groups(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of one table (a, b, na, nb) that lie in different groups and may be similar by their parity sketches.

    ``placed`` has table, the places l and r of its two keys, id, n and group; ``sketches`` has id, left, right
    and parity. Tables are compared in blocks: members are dealt into parts of about :data:`BLOCK_ROWS`, and
    each two parts meet in one task, so a table of any size is spread out. A pair that shares several tables
    is told by the first of them alone.
    """
    sizes = placed.groupBy("table").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.count(F.lit(1)).alias("size")).filter("g < h")
    open_ = materialize(placed.join(sizes.select("table", F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("parts")), "table"), "open-tables")
    bundles = max(1, open_.agg(F.sum("parts")).first()[0] or 0) // (2 * BLOCK_ROWS) + 1
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (open_.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .join(sketches.select("id", "left", "right", "parity"), "id")
             .select("id", "n", "group", "left", "right", "parity", "l", "r", "own", "other", F.xxhash64("table", F.least("own", "other"), F.greatest("own", "other")).alias("block")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", kind="stable")
        bits = np.stack(rows["parity"].to_numpy()).view(np.uint64)
        left, right = np.stack(rows["left"].to_numpy()), np.stack(rows["right"].to_numpy())
        ids, n, group, block, l, r, own, other = (rows[c].to_numpy() for c in ("id", "n", "group", "block", "l", "r", "own", "other"))
        found, edges = [np.zeros((0, 4), np.int64)], np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *edges], [*edges, len(block)]):
            names, times = np.unique(group[start:end], return_counts=True)
            few = start + np.flatnonzero(group[start:end] != names[times.argmax()])  # every pair has one of these
            for at in range(0, len(few), 16):
                a = few[at:at + 16]
                differ = np.bitwise_count(bits[a][:, None] ^ bits[None, start:end]).sum(-1, dtype=np.int64)
                i, j = np.nonzero((differ * 9 <= n[a][:, None] + n[None, start:end]) & (group[a][:, None] != group[None, start:end]))
                i, j = a[i], start + j
                # Two members of one part meet again in its blocks with other parts.
                new = (_first_shared(left[i], left[j]) == l[i]) & (_first_shared(right[i], right[j]) == r[i]) & ((own[i] != own[j]) | (other[i] == own[i]))
                i, j = i[new], j[new]
                found.append(np.column_stack([np.maximum(ids[i], ids[j]), np.minimum(ids[i], ids[j]),
                                              np.where(ids[i] > ids[j], n[i], n[j]), np.where(ids[i] > ids[j], n[j], n[i])]))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b", "na", "nb"])

    return dealt.groupBy(F.pmod("block", F.lit(bundles)).alias("bundle")).applyInPandas(compare, "a long, b long, na long, nb long")


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_shingles and component_id, the smallest doc_id reachable
    over links between documents whose shingle sets have a similarity of at least 0.8.

    Documents without words have n_shingles 0 and are linked with nothing. Repeated rows are equal sets and
    so fall into one group; other columns are ignored.
    """
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, words)
                left, right = sketch(s) if len(s) else ([], [])
                rows.append((doc_id, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, left, right, parity(s)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "left", "right", "parity"])

    schema = "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>, parity array<long>"
    told = materialize(docs.select("doc_id", "text").mapInPandas(sketches, schema), "sketches")
    first = told.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"))
    one = materialize(first.join(told, (first["digest"] == told["digest"]) & (first["id"] == told["doc_id"]))
                      .select("id", first["digest"], "n_shingles", "left", "right", "parity").dropDuplicates(["id", "digest"]), "distinct-sets")
    tables = (_shared(one, "left").join(_shared(one, "right"), "id")
              .select("id", F.explode("left").alias("l"), "right").select("id", "l", F.explode("right").alias("r"))
              .select("id", F.col("l.place").alias("l"), F.col("r.place").alias("r"), F.xxhash64("l.place", "l.key", "r.place", "r.key").alias("table")))
    tables = materialize(tables, "tables")
    met = tables.groupBy("table").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("table")
    tables = materialize(tables.join(met, "table").join(one.select("id", F.col("n_shingles").alias("n")), "id"), "tables")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [shingle_set(t, words).view(np.int64) for t in batch["text"]]})

    # Few texts are compared with others, and only these are shuffled.
    needed = materialize(tables.select(F.col("id").alias("doc_id")).distinct(), "compared")
    texts, _ = sift(docs.select("doc_id", "text"), needed, "doc_id")
    full = materialize(join_large(texts, needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInPandas(sets, "id long, shingles array<long>"), "shingle-sets")
    odd_bits = one.select("id", "parity", "n_shingles")

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        near = (pairs.join(odd_bits.toDF("a", "pa", "na"), "a").join(odd_bits.toDF("b", "pb", "nb"), "b")
                .filter(F.aggregate(F.zip_with("pa", "pb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x) * 9
                        <= F.col("na") + F.col("nb")).select("a", "b"))
        return (near.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b")
                .filter(_same(F.col("sa"), F.col("sb"))).select("a", "b"))

    links = None
    group = one.select("id", F.col("id").alias("group"))
    for turn in range(3):
        placed = tables.join(group, "id")
        if turn < 2:  # a centre for each table: every document meets it
            order = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
            centre = placed.groupBy("table").agg(F.min(F.struct(order.alias("o"), "id", "group", "n")).alias("c"))
            pairs = placed.join(centre, "table").select(F.col("id").alias("a"), F.col("c.id").alias("b"), F.col("group").alias("ga"),
                                                        F.col("c.group").alias("gb"), F.col("n").alias("na"), F.col("c.n").alias("nb"))
        else:
            pairs = _across_groups(placed, one).select("a", "b", "na", "nb", F.lit(0).alias("ga"), F.lit(1).alias("gb"))
        fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * 80
        pairs = pairs.filter(F.col("ga") != F.col("gb")).filter(fits)
        if turn == 0:  # at first only the centre that a document meets most often
            pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).groupBy("a").agg(F.max(F.struct("n", "b")).alias("m")).select("a", "m.b")
        found = materialize(alike(pairs.select("a", "b").distinct()), "alike")
        merged = components(found if links is None else links.unionByName(found))
        links = merged.select(F.col("id").alias("a"), F.col("group").alias("b"))
        group = materialize(one.select("id").join(merged, "id", "left").select("id", F.coalesce("group", "id").alias("group")), "groups")
    owner = one.select("digest", "id").join(group, "id").select("digest", "group")
    return told.join(owner, "digest", "left").select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words; the smallest doc_id stays."""
    found = near_duplicates(read_table(spark, root, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
