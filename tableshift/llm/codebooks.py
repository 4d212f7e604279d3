"""Vector compression: every part of a vector becomes the number of the nearest entry of that part's codebook.

The codebooks are fitted by Lloyd's method with members that stay where they are. Parts are written once,
grouped by position, entry and a salt that splits big groups. In each round the groups of an entry sum up their
resident members, and only the parts that now lie nearer to another entry are shuffled to its groups. A part has
left a group as soon as one codebook since its arrival puts it elsewhere, so nothing written is ever rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.joins import join_small, materialize
from tableshift.sources.tables import read_table

ENTRIES, PARTS, ROUNDS = 16, 8, 6
# Parts whose distances are computed at once, which bounds the memory of a task.
STEP_ROWS = 1 << 16

_MEMBERS = "position int, entry int, salt int, arrived int, members array<long>"


def cut(vectors: pd.Series, parts: int) -> np.ndarray:
    """Vectors of one length as an array by vector, part and place; zeros fill up the last part."""
    rows = np.stack(vectors.to_numpy()).astype(np.int64)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts))).reshape(len(rows), parts, -1)


def nearest_entry(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each member, ties to the first, and the squared distance to it."""
    found, distance = np.zeros(len(members), np.int64), np.zeros(len(members), np.int64)
    most = max(float(np.abs(a).max(initial=0)) for a in (members, entries))
    number = np.float64 if 4 * members.shape[1] * most ** 2 < 2 ** 53 else np.int64  # floats while they are exact
    book = entries.astype(number)
    for at in range(0, len(members), STEP_ROWS):
        some = members[at:at + STEP_ROWS].astype(number)
        apart = (book ** 2).sum(axis=1) - 2 * (some @ book.T)
        best = apart.argmin(axis=1)
        found[at:at + STEP_ROWS] = best
        distance[at:at + STEP_ROWS] = apart[np.arange(len(some)), best] + np.einsum("ij,ij->i", some, some)
    return found, distance


def _residents(members: np.ndarray, entry: int, books: list[np.ndarray]) -> np.ndarray:
    """The members that every one of the codebooks assigns to ``entry``."""
    for entries in books:
        members = members[nearest_entry(members, entries)[0] == entry]
    return members


def _groups(batch: pd.DataFrame, width: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Position, entry, round of arrival and members of the groups in a batch of rows."""
    for (position, entry, arrived), rows in batch.groupby(["position", "entry", "arrived"])["members"]:
        yield position, entry, arrived, np.concatenate(rows.to_list()).reshape(-1, width)


def _rows(members: list[tuple[int, np.ndarray, np.ndarray]], salts: int, arrived: int) -> pd.DataFrame:
    """New members, given as position, their entries and values, as one row for each position and entry.

    One task sends all it has for an entry to one salt, so a task that runs again deals its members as before.
    """
    salt, rows = TaskContext.get().partitionId() % salts, {}
    for position, entries, values in members:
        for entry in np.unique(entries):
            rows.setdefault((position, int(entry)), []).append(values[entries == entry].ravel())
    return pd.DataFrame([(*key, salt, arrived, np.concatenate(found)) for key, found in rows.items()],
                        columns=["position", "entry", "salt", "arrived", "members"])


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array by part, entry and place, fitted to all ``vectors`` (id, vector as array<long>).

    The parts of the vectors with the smallest ids are the first entries; with fewer vectors there are fewer
    entries, without any the array is empty. An entry moves to the mean of its parts, rounded down; one without
    parts stays. All vectors must have one length, and squared distances must fit a 64-bit integer.
    """
    spark = vectors.sparkSession
    first = [r["vector"] for r in vectors.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    history = [cut(pd.Series(first), parts).transpose(1, 0, 2)]
    width, salts = history[0].shape[2], int(spark.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = cut(batch["vector"], parts)
            yield _rows([(p, nearest_entry(pieces[:, p], history[0][p])[0], pieces[:, p]) for p in range(parts)], salts, 0)

    def settle(moving: DataFrame) -> DataFrame:
        return materialize(moving.repartition("position", "entry", "salt"), "codebook-members")

    groups = settle(vectors.select("vector").mapInPandas(deal, _MEMBERS))
    for turn in range(rounds):
        books = np.stack(history)

        def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                moved = []
                for position, entry, arrived, members in _groups(batch, width):
                    stayed = _residents(members, entry, books[arrived:turn, position])
                    now = nearest_entry(stayed, books[turn, position])[0]
                    moved.append((position, now[now != entry], stayed[now != entry]))
                yield _rows(moved, salts, turn)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((parts, books.shape[2], width + 1), np.int64)
            for batch in batches:
                for position, entry, arrived, members in _groups(batch, width):
                    stayed = _residents(members, entry, books[arrived:turn + 1, position])
                    total[position, entry] += np.append(stayed.sum(axis=0), len(stayed))
            at = np.argwhere(total)
            yield pd.DataFrame({"position": at[:, 0], "entry": at[:, 1], "place": at[:, 2], "total": total[tuple(at.T)]})

        if turn:
            groups = groups.unionByName(settle(groups.mapInPandas(move, _MEMBERS)))
        sums = np.zeros((parts, books.shape[2], width + 1), np.int64)
        found = groups.mapInPandas(add_up, "position int, entry int, place int, total long")
        for r in found.groupBy("position", "entry", "place").agg(F.sum("total").alias("total")).collect():
            sums[r["position"], r["entry"], r["place"]] = r["total"]
        count = sums[:, :, width:]
        history.append(np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books[turn]))
    return history[-1]


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` by ``code``, two hex digits for each part's nearest entry, and ``error``, the squared
    distance to what the code stands for."""
    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    @F.pandas_udf("code string, error long")
    def nearest(vector: pd.Series) -> pd.DataFrame:
        pieces = cut(vector, len(codebooks))
        found = [nearest_entry(pieces[:, p], entries) for p, entries in enumerate(codebooks)]
        codes = np.column_stack([c for c, _ in found]).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(d for _, d in found)})

    return vectors.select(*others, nearest("vector").alias("_found")).select(*others, "_found.code", "_found.error")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, components taken as floor(4096 x), with the error of its label."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096))
    vectors = read_table(spark, root, "embeddings").filter(finite).select(F.col("vec_id").alias("id"), "label", whole.alias("vector"))
    codebooks = fit_codebooks(vectors)
    coded = materialize(encode(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return join_small(coded, by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
