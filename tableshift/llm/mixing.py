"""Mixing sources to target weights.

Each source is one long stream of words, cut into blocks of a fixed length. The mix is a row of output
shards with a fixed number of slots. Every shard draws how many of its slots each source gets from a
multinomial distribution; the slots of a source are numbered through all shards, and a pseudorandom
permutation of the source's blocks, a new one for each repetition, says which block a slot holds. Blocks
then meet the documents they cut through in a join on (source, block). Only counts per source reach the
driver. Documents stand in the streams by a hash of their content, wherever they lie in the input. So
everything follows from the documents and the seed, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.llm.words import WORD_PATTERN, mix, word_runs
from tableshift.llm.rows import keyed_rows
from tableshift.operators.joins import materialize
from tableshift.sources.tables import read_table

# Words in a block: one training sequence of common length.
BLOCK_WORDS = 2048
# Slots in an output shard (about two million words).
SHARD_SLOTS = 1024
# A source is repeated at most this often.
MAX_REPEATS = 3
# Documents of one source whose positions one task adds up.
CHUNK_ROWS = 20_000


def count_words(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def default_weights(n: int) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in order."""
    return [1.0 + k % 3 for k in range(n)]


def content_hash() -> Column:
    """Place of a document among the others of its source; only equal documents share one."""
    return F.xxhash64("doc_id", "text")


def share_out(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split the total of ``sizes`` by weight, no source above ``max_repeats`` times its size.

    What a source cannot take is shared among the others by weight, again until none is above.
    """
    limits, targets = [max_repeats * s for s in sizes], [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [k for k, s in enumerate(sizes) if s and weights[k] > 0]
    while open_:
        rate = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * rate > limits[k]]
        for k in full or open_:
            targets[k] = float(limits[k]) if full else weights[k] * rate
            left -= targets[k]
        open_ = [k for k in open_ if k not in set(full)] if full else []
    return targets


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 applied to ``index``: a Feistel network, walked until in range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out, todo = np.uint64((1 << half) - 1), index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo[todo] = out[todo] >= size
    return out.astype(np.int64)


def _starts(sizes: DataFrame, rows: int) -> DataFrame:
    """Add ``start``, the position of each document in its source's stream of words.

    Positions are summed within chunks of a source and then over the chunks, so that a source with a
    third of all documents is spread over many tasks.
    """
    chunks = max(64, rows // CHUNK_ROWS)
    dealt = sizes.withColumn("chunk", F.pmod(F.xxhash64("place"), F.lit(chunks)))
    total = dealt.groupBy("source_no", "chunk").agg(F.sum("size").alias("in_chunk"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    total = total.select("source_no", "chunk", F.coalesce(F.sum("in_chunk").over(before), F.lit(0)).alias("chunk_start"))
    within = Window.partitionBy("source_no", "chunk").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("in_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(total, ["source_no", "chunk"])
            .withColumn("start", F.col("chunk_start") + F.col("in_start")).drop("chunk", "chunk_start", "in_start"))


def _slots(spark: SparkSession, sizes: list[int], targets: list[float], block_words: int, shard_slots: int,
           seed: int) -> DataFrame:
    """The slots of the mix: shard, source_no, repeat, block and the words taken from the block's start."""
    schema = "shard long, source_no int, repeat int, block long, take long"
    wanted = np.round(targets).astype(np.int64)
    size = np.array(sizes, np.int64)
    full, short = size // block_words, size % block_words
    blocks = full + (short > 0)
    repeats = wanted // np.maximum(size, 1)
    rest = wanted - repeats * size
    quota = repeats * blocks + -(-rest // block_words)
    total = int(quota.sum())
    if not total:
        return spark.createDataFrame([], schema)
    shards, odds = -(-total // shard_slots), quota / total

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                slots = min(shard_slots, total - shard * shard_slots)
                drawn = np.random.default_rng([seed, int(shard)]).multinomial(slots, odds)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(drawn)), "n": drawn})

    drawn = materialize(spark.range(shards).mapInPandas(draw, "shard long, source_no int, n long"), "mix-draws")
    got = np.zeros(len(size), np.int64)
    for r in drawn.groupBy("source_no").agg(F.sum("n").alias("n")).collect():
        got[r["source_no"]] = r["n"]
    # Slots that a source drew beyond its quota go to the sources that drew too few, in order.
    over, under = np.cumsum(np.maximum(got - quota, 0)), np.cumsum(np.maximum(quota - got, 0))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, n, first in batch[["shard", "source_no", "n", "first"]].itertuples(index=False):
                number, owner = np.arange(first, first + n), np.full(n, source)
                spare = number >= quota[source]
                if spare.any():
                    rank = number[spare] - quota[source] + over[source] - max(got[source] - quota[source], 0)
                    to = np.searchsorted(under, rank, side="right")
                    owner[spare] = to
                    number[spare] = got[to] + rank - (under[to] - (quota[to] - got[to]))
                repeat, index = np.divmod(number, blocks[owner])
                block, take = index.copy(), np.full(n, block_words)
                for s, e in set(zip(owner.tolist(), repeat.tolist())):
                    # A source's last, shorter block always comes last, so that n slots hold n full blocks.
                    own = (owner == s) & (repeat == e) & (index < full[s])
                    block[own] = permute(index[own], int(full[s]), seed * 1_000_003 + s * 101 + e)
                last = (repeat == repeats[owner]) & (index == -(-rest[owner] // block_words) - 1)
                take[last] = rest[owner[last]] - index[last] * block_words
                yield pd.DataFrame({"shard": shard, "source_no": owner, "repeat": repeat, "block": block, "take": take})

    numbered = drawn.filter("n > 0").withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return numbered.mapInPandas(fill, schema)


def mix_plan(sizes: DataFrame, weights=default_weights, block_words: int = BLOCK_WORDS,
             shard_slots: int = SHARD_SLOTS, max_repeats: float = MAX_REPEATS,
             seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Say which words of which documents make up the mix.

    ``sizes`` has row (unique), source and size (words), and may have place, by which documents are put in
    order before row. ``weights`` gives one weight per source from
    their number, sources ordered by code point with null last. Sources are few: one row each goes to the
    driver. Returns the sources (source, source_no, source_size, target) and the pieces of the mix: shard,
    repeat, block, row, first_word and n_words. Documents without words have no piece; without any words
    the mix is empty.
    """
    spark = sizes.sparkSession
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    totals = [r["size"] for r in found]
    targets = share_out(totals, weights(len(found)), max_repeats)
    sources = spark.createDataFrame([(r["source"], k, r["size"], t) for k, (r, t) in enumerate(zip(found, targets))],
                                    "source string, source_no int, source_size long, target double")
    numbered = (sizes.filter("size > 0")
                .join(F.broadcast(sources.select(F.col("source").alias("of"), "source_no")), F.col("source").eqNullSafe(F.col("of")))
                .select("row", "source_no", "size", F.col("place" if "place" in sizes.columns else "row").alias("place")))
    placed = _starts(numbered, sum(r["rows"] for r in found))
    b = F.lit(block_words)
    cut = (placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
           .withColumn("from", F.greatest("start", F.col("block") * b))
           .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * b)))
    slots = _slots(spark, totals, targets, block_words, shard_slots, seed)
    end = F.least("to", F.col("block") * b + F.col("take"))
    pieces = (cut.join(slots, ["source_no", "block"]).filter(end > F.col("from"))
              .select("shard", "repeat", "block", "row", (F.col("from") - F.col("start")).alias("first_word"),
                      (end - F.col("from")).alias("n_words")))
    return sources, pieces


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: the columns of ``docs``, each row one stretch of words that the mix takes.

    A document taken whole appears unchanged, once for each repetition. Where a block boundary cuts one,
    its text is the taken stretch, from the first character of its first word to the last of its last.
    ``docs`` has doc_id, text and source; n_chars, if there, is counted anew. Other columns are copied.
    """
    free = "_" * (1 + max(len(c) for c in docs.columns))  # no column of the documents has such a name
    row_id, taken_pieces = f"{free}row", f"{free}pieces"
    keyed = keyed_rows(docs, row_id)
    sizes = keyed.select(F.col(row_id).alias("row"), "source", content_hash().alias("place"), count_words(F.col("text")).alias("size"))
    _, pieces = mix_plan(materialize(sizes, "mix-sizes"), **options)
    taken = pieces.groupBy(F.col("row").alias(row_id), "repeat").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(taken_pieces)).drop("repeat")

    @F.pandas_udf("array<string>")
    def stretches(text: pd.Series, pieces: pd.Series) -> pd.Series:
        out = []
        for t, parts in zip(text, pieces):
            runs = []
            for p in parts:
                if runs and runs[-1][1] == p["first_word"]:
                    runs[-1][1] += p["n_words"]
                else:
                    runs.append([p["first_word"], p["first_word"] + p["n_words"]])
            out.append(word_runs(t, runs))
        return pd.Series(out)

    mixed = keyed.join(taken, row_id).withColumn("text", F.explode(stretches("text", taken_pieces)))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3 in turn: the words taken from each document."""
    docs = read_table(spark, root, "documents")
    sizes = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", content_hash().alias("place"),
                                    count_words(F.col("text")).alias("size")), "mix-sizes")
    sources, pieces = mix_plan(sizes)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (sizes.join(F.broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
            .join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
