"""Quoted multi-part names, so that names are never pasted unquoted into SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_ident(c) -> Column:
    """Wrap a name part in backticks, doubling backticks inside it."""
    return F.concat(F.lit("`"), F.replace(_c(c), F.lit("`"), F.lit("``")), F.lit("`"))


def qualified_name(*parts: Column) -> Column:
    """Backticked name parts joined by '.', e.g. ```legacy`.`sales`.`orders```."""
    return F.concat_ws(".", *[quote_ident(p) for p in parts])


def quote_ident_py(name: str) -> str:
    """Python-side twin of :func:`quote_ident` for building statements on the driver."""
    return "`" + name.replace("`", "``") + "`"
