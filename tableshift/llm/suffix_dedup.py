"""Removal of long byte strings that occur more than once, by sorting suffixes.

Only suffixes that can begin a repeat are sorted. Winnowed anchors tell where that may be: equal strings have
equal anchors. Neighbouring suffixes with one anchor travel as a single stretch of text, which holds their
common parts once. Where a whole stretch occurs again, all its suffixes repeat. The other stretches are
exchanged by anchor; each task sorts their suffixes, and the common prefix of neighbours in that order tells
which begin a repeat. An anchor with very many different stretches, as a passage in many documents makes, would
not fit in a task: its stretches are spread over all tasks, and what begins a suffix in several tasks is found by
one hash from each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.winnowing import anchors, gathered, merged_spans
from tableshift.llm.words import prefix_sums, range_hash
from tableshift.operators.joins import materialize
from tableshift.sources.tables import read_table

# Bytes in an anchor. Longer ones are shared by chance less often, shorter ones are fewer.
ANCHOR_BYTES = 64
# Stretches sorted together, about 70 suffixes each.
SORT_ROWS = 2000
# Different stretches that an anchor may have for them to be sorted in one task.
ANCHOR_ROWS = 500


def suffix_places(texts: list[bytes], counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and, for the first ``count`` suffixes of each text, the number of the
    text, the suffix's place in it and its place in those bytes."""
    count = np.array(counts)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.frombuffer(b"".join(texts), np.uint8), owner, place, np.cumsum([0, *map(len, texts)])[owner] + place


def repeats_in_order(texts: list[bytes], counts: list[int], length: int) -> list[tuple[int, int] | None]:
    """For each text, the first and last of its first ``count`` suffixes that share ``length`` bytes with
    another suffix of any text; None if none does."""
    data, owner, place, start = suffix_places(texts, counts)
    suffixes = np.ones((len(owner), length + 1), np.uint8)  # a last 1 keeps zero bytes at the end significant
    suffixes[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[start]
    order = np.argsort(suffixes.view(f"S{length + 1}").ravel(), kind="stable")
    ranked = suffixes.view(f"S{length + 1}").ravel()[order]
    same = ranked[1:] == ranked[:-1]
    hit = np.zeros(len(owner), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    found: list[tuple[int, int] | None] = [None] * len(texts)
    if not hit.any():
        return found
    which, first = np.unique(owner[hit], return_index=True)
    last = np.append(first[1:], hit.sum()) - 1
    for k, a, b in zip(which, place[hit][first], place[hit][last]):
        found[k] = (int(a), int(b))
    return found


def repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Stretches of UTF-8 bytes covered by strings of ``length`` bytes that also start anywhere else.

    ``docs`` has doc_id and text. Returns doc_id and spans, an ordered array of (first, n) in bytes, for
    documents that have any. Strings never cross documents; a repeat within one document counts. Null and
    short texts have none. Repeated rows are copies of each other, so their long texts repeat as a whole;
    rows without doc_id are left out.
    """
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                first, n, anchor, stretch = anchors(np.frombuffer((text or "").encode(), np.uint8), prefix_sums, length, ANCHOR_BYTES)
                if len(first):
                    yield {"doc_id": doc_id, "first": first, "n": n, "anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64)}

    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    found = materialize(texts.mapInPandas(gathered(seeds), "doc_id long, first long, n int, anchor long, stretch long"), "suffix-seeds")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1").select("anchor")
    matched = materialize(found.join(shared, "anchor"), "suffix-matches")
    stretches = matched.groupBy("stretch", "anchor", "n").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("doc_id", "first")).alias("at"))
    stretches = materialize(stretches.select("stretch", "anchor", "n", "uses", "at.doc_id", "at.first"), "stretches")
    twice = stretches.filter("uses > 1").select("stretch")
    whole = matched.join(twice, "stretch").select("doc_id", "first", (F.col("n") + length - 1).cast("long").alias("n"))
    # Anchors with several stretches, one of which occurs once: only a part of it may repeat.
    edges = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("uses").alias("least")).filter("kinds > 1 AND least = 1")
    edges = edges.select("anchor", (F.col("kinds") > ANCHOR_ROWS).alias("crowded"))
    open_ = materialize(stretches.join(edges, "anchor"), "open-stretches")
    groups = max(1, open_.count() // SORT_ROWS)
    wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "crowded", "first", "n", "uses")).alias("stretches"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, parts in zip(batch["doc_id"], batch["text"], batch["stretches"]):
                data = text.encode()
                for p in parts:
                    part = p["anchor"] + (doc_id + p["first"] if p["crowded"] else 0)
                    rows.append((part % groups, p["crowded"], doc_id, p["first"], p["n"], p["uses"], data[p["first"]:p["first"] + p["n"] + length - 1]))
            yield pd.DataFrame(rows, columns=["part", "crowded", "doc_id", "first", "n", "uses", "bytes"])

    def sort(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        whole_ = part["bytes"].str.len() == part["n"] + length - 1
        part = part[whole_]
        spread = part[part["crowded"]]
        ends = repeats_in_order(part["bytes"].tolist(), part["n"].tolist(), length) if len(part) else []
        rows = [(d, f + e[0], e[1] - e[0] + length, 0) for d, f, u, e in zip(part["doc_id"], part["first"], part["uses"], ends) if e and u == 1]
        sorted_ = pd.DataFrame(rows, columns=["doc_id", "first", "n", "start"])
        if spread.empty:
            return sorted_
        data, owner, place, at = suffix_places(spread["bytes"].tolist(), spread["n"].tolist())
        start, one = np.unique(range_hash(prefix_sums(data), at, at + length).view(np.int64), return_index=True)
        first = spread["first"].to_numpy()[owner[one]] + place[one]
        counted = pd.DataFrame({"doc_id": spread["doc_id"].to_numpy()[owner[one]], "first": first, "n": 0, "start": start})
        return pd.concat([sorted_, counted]) if rows else counted

    # All suffixes of a stretch hold its anchor, so those from the first to the last repeat cover one span.
    sliced = texts.join(wanted, "doc_id").mapInPandas(cut, "part long, crowded boolean, doc_id long, first long, n int, uses long, bytes binary")
    partly = materialize(sliced.groupBy("part").applyInPandas(sort, "doc_id long, first long, n long, start long"), "sorted-suffixes")
    # Rows without a length are suffixes of crowded anchors, one for each different start in a task.
    counted = partly.filter("n = 0")
    twice = counted.groupBy("start").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1").select("start")
    counted = counted.join(twice, "start").select("doc_id", "first", F.lit(length).cast("long").alias("n"))
    spans = whole.unionByName(partly.filter("n > 0").drop("start")).unionByName(counted).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("spans"))
    return spans.withColumn("spans", merged_spans("spans"))


def drop_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes of each document."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, bytes binary")
    def rest(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, parts in zip(text, spans):
            data, kept, at = (t or "").encode(), [], 0
            parts = [] if parts is None else parts
            for p in parts:
                kept.append(data[at:p["first"]])
                at = p["first"] + p["n"]
            left = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(left), len(parts), left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "bytes"])

    joined = docs.select("doc_id", "text").join(repeated_bytes(docs, length), "doc_id", "left")
    return joined.select("doc_id", rest("text", "spans").alias("r")).select("doc_id", "r.*")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of strings of 200 bytes that occur more than once."""
    kept = drop_repeated_bytes(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes", 256).alias("kept_sha256"))
