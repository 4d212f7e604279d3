"""Join helpers that keep broadcasts behind a proven size bound and shuffle each side once otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast after its size has been counted. Spark's driver holds every broadcast table, and
# a job may hold several at a time, so this stays far below what fits once.
BROADCAST_ROWS = 50_000


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether a count proves ``df`` to hold at most ``max_rows`` rows (default :data:`BROADCAST_ROWS`);
    the count stops just past the bound."""
    bound = BROADCAST_ROWS if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when a count proves it at most ``max_rows`` rows; else let the join shuffle.

    Counting costs one pass over a side that is small by construction (parameters, locations,
    distinct keys); beyond the bound the join falls back to a shuffle.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int | None = None, small_rows: int | None = None) -> DataFrame:
    """Join a large frame with a frame expected to be much smaller, safely under key skew.

    If ``small`` is proven small it is broadcast: no shuffle of ``big`` at all. Otherwise each side is shuffled once, as a
    sort-merge join. Adaptive execution splits the rows of ``big`` that gather in one partition, such as those of a hot key.
    The join is named explicitly because compressed files look small enough to broadcast long after their rows are not.
    ``on`` is a list of column names or a join condition over the two frames; ``how`` is inner,
    left, left_semi or left_anti (where rows of ``big`` can be split). ``small_rows`` passes an
    already known row count of ``small`` instead of counting it again.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join_small keeps the rows of the big side only; got how={how!r}")
    bound = BROADCAST_ROWS if max_rows is None else max_rows
    fits = small_rows <= bound if small_rows is not None else is_small(small, max_rows)
    return big.join(F.broadcast(small) if fits else small.hint("merge"), on, how)


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two frames of which neither is known to be small: each is shuffled once, and none is ever broadcast.

    Left to itself, the planner takes the size of compressed files for that of their rows, and so sends
    hundreds of thousands of rows through Spark's driver.
    """
    return left.join(right.hint("merge"), on, how)


# A key with more than one row in this many counts as hot, so that there are never more hot keys than this.
HOT_SHARE = 1000


def join_hot(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a ``table`` of any size that has each ``key`` once, however many rows share a key.

    The few hot keys and their entries in the table are broadcast, at most :data:`HOT_SHARE` of each. All
    other rows shuffle by key. ``rows`` is read several times and should be a written table.
    """
    total = rows.count()
    hot = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") * HOT_SHARE > total).select(key), "hot-keys")
    few = F.broadcast(table.join(F.broadcast(hot), key, "left_semi"))
    busy = rows.join(F.broadcast(hot), key, "left_semi").join(few, key, how)
    return busy.unionByName(rows.join(F.broadcast(hot), key, "left_anti").join(table, key, how))


# Bits of the filter in :func:`sift`. Its table has at most one row for 64 of them, so the broadcast stays near 10 MB.
FILTER_BITS = 1 << 24


def sift(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Part ``rows`` into those whose ``key`` may be in ``keys`` and those whose key surely isn't, without a shuffle.

    Only the first part then has to be joined with ``keys``, so that wide rows without a match stay where they are. Each key
    sets one bit of a broadcast table of bounded size. The more keys there are, the more rows land in the first part by
    chance. ``keys`` is read for both parts and should be a written table.
    """
    def place(df: DataFrame) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(df[key]), F.lit(FILTER_BITS))
        return F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")

    word, at = place(keys)
    bits = keys.select(word.alias("_word"), at.alias("_at")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _at))").alias("_bits"))
    word, at = place(rows)
    found = (word == F.col("_word")) & (F.getbit("_bits", at) == 1)
    return rows.join(F.broadcast(bits), found, "left_semi"), rows.join(F.broadcast(bits), found, "left_anti")


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute a frame that several branches of a plan reuse, once.

    The rows are written as a Parquet table in a fresh folder under the shared checkpoint folder
    and read back: one job, lineage cut, and the result survives the loss of any executor.
    """
    from tableshift.session import new_work_dir
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
