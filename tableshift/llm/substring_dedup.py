"""Removal of passages that repeat between documents, by seed and extend.

Winnowing picks from every stretch of words the sequence of four with the smallest hash as its anchor, so two
equal passages have equal anchors. Documents are joined on anchors that several of them share. A match is
extended both ways over all windows that the anchor stands for: where the whole stretch is equal, one
comparison settles it; at the edges of a repeat, window by window. Only hashes and places travel, and a
passage is compared with its first occurrence, never with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.winnowing import anchors, gathered, merged_spans
from tableshift.llm.words import range_hash, sequence_sums, word_hashes, word_spans
from tableshift.operators.joins import materialize
from tableshift.sources.tables import read_table

# Words in an anchor.
ANCHOR_WORDS = 4


def repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Maximal passages of ``docs`` (doc_id, text) that a document with a smaller doc_id has as well.

    Returns doc_id and spans, an ordered array of (first, n) in words without overlaps, for documents that
    have any. Every word of a span is covered by ``window`` equal words in a row. Documents with fewer words,
    null texts and rows without doc_id have none; repeated rows of one doc_id do not count against each other.
    """
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                first, n, anchor, stretch = anchors(word_hashes((text or "").encode()), sequence_sums, window, ANCHOR_WORDS)
                if len(first):
                    yield {"doc_id": doc_id, "first": first.astype(np.int32), "n": n.astype(np.int16), "anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64)}

    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    found = materialize(texts.mapInPandas(gathered(seeds), "doc_id long, first int, n short, anchor long, stretch long"), "seeds")
    shared = (found.groupBy("anchor").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
              .filter("earliest < latest").drop("latest"))
    matched = materialize(found.join(shared, "anchor"), "seed-matches")
    leaders = matched.groupBy("stretch").agg(F.min("doc_id").alias("leader"))
    extended = matched.join(leaders, "stretch")
    whole = extended.filter("doc_id > leader").select("doc_id", "first", (F.col("n") + window - 1).alias("n"))
    # First occurrences of a stretch whose anchor an earlier document has too: parts of them may repeat.
    edges = extended.filter("doc_id = leader AND doc_id > earliest").select("anchor").distinct()
    partly = (extended.filter("doc_id = leader").join(edges, "anchor", "left_semi").groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "n")).alias("stretches")))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text, stretches in zip(batch["doc_id"], batch["text"], batch["stretches"]):
                words = word_hashes((text or "").encode())
                first, n = np.array([(s["first"], s["n"]) for s in stretches]).T
                at = np.unique(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
                at = at[at + window <= len(words)]
                yield {"doc_id": doc_id, "first": at.astype(np.int32), "words": range_hash(sequence_sums(words), at, at + window).view(np.int64)}

    single = materialize(texts.join(partly, "doc_id").mapInPandas(gathered(windows), "doc_id long, first int, words long"), "edge-windows")
    earliest = single.groupBy("words").agg(F.min("doc_id").alias("leader"))
    single = single.join(earliest, "words").filter("doc_id > leader").select("doc_id", "first", F.lit(window).alias("n"))
    spans = whole.unionByName(single).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("spans"))
    return spans.withColumn("spans", merged_spans("spans"))


def drop_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining words of each document, joined by single spaces."""
    @F.pandas_udf("n_words long, n_removed long, text string")
    def rest(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, parts in zip(text, spans):
            data = (t or "").encode()
            starts, ends = word_spans(np.frombuffer(data, np.uint8))
            keep = np.ones(len(starts), bool)
            for p in parts if parts is not None else ():
                keep[p["first"]:p["first"] + p["n"]] = False
            rows.append((len(starts), int((~keep).sum()), b" ".join(data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    joined = docs.select("doc_id", "text").join(repeated_words(docs, window), "doc_id", "left")
    return joined.select("doc_id", rest("text", "spans").alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier document has."""
    kept = drop_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
