"""Anchors that equal stretches of text have in common, and spans of text found through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.words import range_hash

# Windows looked at together; bounds the memory taken by a very long text.
_SPAN = 1 << 20


def anchors(items: np.ndarray, sums_of: Callable[[np.ndarray], np.ndarray], window: int,
            size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows that have the same anchor.

    The anchor of a window is the sequence of ``size`` items with the smallest hash in it, the first of equal
    ones, so equal windows have equal anchors at equal places. Returns for each stretch its first window, its
    number of windows, the hash of the anchor and the hash of all items of the stretch.
    """
    out, low = [], np.uint64((1 << 21) - 1)
    for at in range(0, max(len(items) - window + 1, 0), _SPAN):
        sums = sums_of(items[at:at + _SPAN + window - 1])
        start = np.arange(len(sums) - size)
        grams = range_hash(sums, start, start + size)
        least, width, want = (grams & ~low) | start.astype(np.uint64), 1, window - size + 1
        while width < want:
            step = min(width, want - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        count = np.diff(np.append(first, len(place)))
        out.append((at + first, count, grams[place[first]], range_hash(sums, first, first + count + window - 1)))
    if not out:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(c) for c in zip(*out))


def gathered(rows_of: Callable[[Iterator[pd.DataFrame]], Iterator[dict]], rows: int = 200_000):
    """Make frames of about ``rows`` rows from the columns that ``rows_of`` yields for each document.

    A column is an array or one value for all rows of the document; the first array tells their number.
    """
    def frame(held: list[dict], sizes: list[int]) -> pd.DataFrame:
        return pd.DataFrame({c: np.concatenate([h[c] for h in held]) if isinstance(held[0][c], np.ndarray)
                             else np.repeat([h[c] for h in held], sizes) for c in held[0]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, sizes, total = [], [], 0
        for columns in rows_of(batches):
            held.append(columns)
            sizes.append(next(len(c) for c in columns.values() if isinstance(c, np.ndarray)))
            total += sizes[-1]
            if total > rows:
                yield frame(held, sizes)
                held, sizes, total = [], [], 0
        if held:
            yield frame(held, sizes)
    return run


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("n", T.LongType())])))
def merged_spans(spans: pd.Series) -> pd.Series:
    """Spans (first, n) in order, overlapping and touching ones as one."""
    out = []
    for parts in spans:
        merged: list[list[int]] = []
        for p in parts:
            if merged and p["first"] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], p["first"] + p["n"])
            else:
                merged.append([p["first"], p["first"] + p["n"]])
        out.append([{"first": int(a), "n": int(b - a)} for a, b in merged])
    return pd.Series(out, dtype=object)
