"""Fingerprints that tell whether two frames hold the same rows, however these are ordered or stored.

Each row becomes two 64-bit hashes. Their sums, with the number of rows, are the fingerprint: parts computed apart add
up to that of the whole, so every task sends one small row and no full row is ever shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Fingerprint(NamedTuple):
    """Number of rows and the sums of both hashes of each."""

    n_rows: int
    first: int
    second: int


def _marked(c: Column, kind: T.DataType) -> Column:
    """The value with null flags and lengths at every level, which a hash alone would pass over."""
    if isinstance(kind, T.StructType):
        return F.struct(c.isNull(), *[_marked(c.getField(f.name), f.dataType) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return F.struct(F.size(c), F.transform(c, lambda x: _marked(x, kind.elementType)))
    if isinstance(kind, T.MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.struct(_marked(e["key"], kind.keyType), _marked(e["value"], kind.valueType)))
        return F.struct(F.size(c), F.array_sort(entries))
    return F.struct(c.isNull(), c)


def hash_sums(*values: Column) -> list[Column]:
    """Aggregates that tell apart multisets of rows, in any order: the sums of two 64-bit hashes of each row's values."""
    return [F.sum(F.xxhash64(F.lit(half), *values).cast("decimal(28,0)")) for half in (1, 2)]


def fingerprint(df: DataFrame) -> Fingerprint:
    """Fingerprint of the rows of ``df`` as a multiset. Column names play no part, their order and types do.

    An empty frame has no rows and sums of 0. Different rows have equal fingerprints with a probability of about 1 in 2^128.
    """
    marked = [_marked(df[f"`{f.name.replace('`', '``')}`"], f.dataType) for f in df.schema.fields]
    n, *both = df.agg(F.count(F.lit(1)), *hash_sums(*marked)).first()
    return Fingerprint(n, *[int(s or 0) for s in both])
