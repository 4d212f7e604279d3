"""Best-fit packing of documents into training sequences under conflicts.

A pack never holds two documents of one duplicate cluster, nor more than a few of one source. Documents
are dealt into groups of bounded size, and each group is packed by itself, longest first. Open packs are
ordered by the room they have left; the search starts at the least room that fits and goes on to the next
until it finds a pack without conflict. Each pack carries bitmaps of the sources and clusters it holds.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.mixing import count_words
from tableshift.llm.words import word_runs
from tableshift.llm.rows import keyed_rows
from tableshift.operators.joins import materialize
from tableshift.sources.tables import read_table

# Words in a pack.
CAPACITY = 2048
# Documents of one source in a pack, at most.
PER_SOURCE = 4
# Rows in a group packed by one task, which bounds its memory and time.
GROUP_ROWS = 8192


class _Packs:
    """Open packs by the room left in them."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.by_room: dict[int, list[list[int]]] = defaultdict(list)  # [pack, sources, clusters]
        self.rooms = 0  # bit r is set while some pack has room r

    def place(self, size: int, source: int, cluster: int) -> int:
        """Put an item into the tightest pack without conflict, or into a new one; return the pack."""
        ahead = self.rooms >> size
        room = size - 1
        while ahead:
            step = (ahead & -ahead).bit_length()
            room, ahead = room + step, ahead >> step
            for k, (_, sources, clusters) in enumerate(packs := self.by_room[room]):
                if not (sources & source or clusters & cluster):
                    pack = packs.pop(k)
                    if not packs:
                        self.rooms &= ~(1 << room)
                    return self._keep(pack, room - size, source, cluster)
        self.count += 1
        return self._keep([self.count - 1, 0, 0], self.capacity - size, source, cluster)

    def _keep(self, pack: list[int], room: int, source: int, cluster: int) -> int:
        pack[1] |= source
        pack[2] |= cluster
        if room:
            self.by_room[room].append(pack)
            self.rooms |= 1 << room
        return pack[0]


def pack_group(sizes: list[int], sources: list, clusters: list, capacity: int,
               per_source: int) -> list[tuple[int, int, int, int]]:
    """Pack items; returns (pack, item, first, n) for each piece of an item.

    An item longer than a pack fills packs of its own, and its rest is packed like any other item. Items
    of size 0 have no piece.
    """
    packs, out, rests = _Packs(capacity), [], []
    for k, size in enumerate(sizes):
        for first in range(0, size - capacity + 1, capacity):
            out.append((packs.place(capacity, 0, 0), k, first, capacity))
        if size % capacity:
            rests.append((size % capacity, k, size - size % capacity))
    repeated = {c: 1 << n for n, c in enumerate(c for c, times in Counter(clusters).items() if times > 1)}
    lane, bits = Counter(), {}
    for size, k, first in sorted(rests, key=lambda r: (-r[0], r[1])):
        # Each source has ``per_source`` bits, dealt in turn; two items on one bit never share a pack.
        bit = bits.setdefault((sources[k], lane[sources[k]] % per_source), 1 << len(bits))
        lane[sources[k]] += 1
        out.append((packs.place(size, bit, repeated.get(clusters[k], 0)), k, first, size))
    return out


def pack_documents(docs: DataFrame, size: str, source: str, cluster: str, capacity: int = CAPACITY,
                   per_source: int = PER_SOURCE) -> DataFrame:
    """Pack the rows of ``docs``; all its columns come back with pack_id, first_word and n_words.

    ``size``, ``source`` and ``cluster`` name its columns with the words of a row, its source and its
    duplicate cluster. Rows longer than ``capacity`` come back once for each piece. Null sources are one
    source, null clusters conflict with nothing, rows without words are left out as there is nothing to
    pack. Repeated rows are packed as often as they occur. Leave texts out of ``docs``: columns are copied to
    every piece of a row, :func:`packed_sequences` adds the texts afterwards. ``docs`` should be read from a table, so that
    a task that runs again deals its rows as before.
    """
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    schema = "_group long, pack_id long, first_word long, n_words long, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([size, "_row"], ascending=[False, True]).reset_index(drop=True)
        named = [None if pd.isna(s) else s for s in group[source]]
        alone = [("alone", k) if pd.isna(c) else c for k, c in enumerate(group[cluster])]
        found = pack_group(group[size].tolist(), named, alone, capacity, per_source)
        pack_no, item, first, n = np.array(found, np.int64).reshape(-1, 4).T
        out = group.iloc[item].reset_index(drop=True)
        return out.assign(pack_id=(key[0] << 24) + pack_no, first_word=first, n_words=n)[columns]

    columns = ["_group", "pack_id", "first_word", "n_words", *docs.columns]
    row = F.monotonically_increasing_id()
    dealt = docs.filter(F.col(size) > 0).withColumn("_row", row).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, schema).drop("_group")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _texts(text: pd.Series, pieces: pd.Series) -> pd.Series:
    return pd.Series([word_runs(t, [(p["first_word"], p["first_word"] + p["n_words"]) for p in parts])
                      for t, parts in zip(text, pieces)], dtype=object)


def packed_sequences(docs: DataFrame, cluster: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Pack documents (doc_id, text, source) and return their texts: pack_id, doc_id, source, first_word,
    n_words and the packed text. Rows equal in ``cluster`` never share a pack.

    Only sizes are packed; each text then meets all its pieces at once and is cut in one pass.
    """
    row = "_" * (1 + max(len(c) for c in docs.columns))  # no column of the documents has such a name
    keyed = keyed_rows(docs, row).select("doc_id", "text", "source", F.col(cluster).alias("cluster"), F.col(row).alias("row"))
    sizes = materialize(keyed.select("row", "source", "cluster", count_words(F.col("text")).alias("size")), "pack-sizes")
    pieces = (pack_documents(sizes, "size", "source", "cluster", capacity).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words", "pack_id"))).alias("piece")))
    return (keyed.join(pieces, "row").withColumn("text", _texts("text", "piece"))
            .select("doc_id", "source", F.explode(F.arrays_zip("piece", "text")).alias("p"))
            .select("p.piece.pack_id", "doc_id", "source", "p.piece.first_word", "p.piece.n_words", "p.text"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents; equal texts never share a pack. One row for each piece of a document."""
    docs = read_table(spark, root, "documents")
    sized = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                    F.xxhash64("text").alias("cluster")), "pack-sizes")
    packed = pack_documents(sized, "size", "source", "cluster")
    return packed.select("pack_id", "doc_id", "source", "cluster", "first_word", "n_words")
