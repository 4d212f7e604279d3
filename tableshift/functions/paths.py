"""Path prefixes at whole-segment boundaries.

A location covers a path when the path equals it or continues it with '/'. Rather than testing every
(path, location) pair, each path is expanded into its ancestor prefixes (one per '/'), which turns the
containment test into an equi-join on the prefix. A path has few segments, so the expansion is small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_count(path) -> Column:
    """Number of '/'-separated parts of a path (so 's3://a/b' has 4: 's3:', '', 'a', 'b')."""
    return F.size(F.split(_c(path), "/", -1))


def prefixes(path, include_self: bool) -> Column:
    """Array of ``struct(prefix, depth)``: the path cut before each '/', shortest first.

    ``depth`` is the number of parts in the prefix. With ``include_self`` the whole path is the last
    entry, so equality counts as coverage too.
    """
    parts = F.split(_c(path), "/", -1)
    n = F.size(parts)
    top = n if include_self else n - 1
    idx = F.sequence(F.lit(1), F.greatest(top, F.lit(1)))
    built = F.transform(idx, lambda i: F.struct(F.array_join(F.slice(parts, 1, i), "/").alias("prefix"),
                                                i.alias("depth")))
    return F.when(top >= 1, built).otherwise(F.array().cast("array<struct<prefix:string,depth:int>>"))
