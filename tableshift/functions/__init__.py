"""Column expressions shared by the jobs: listing-text parsing, path prefixes, names and privileges."""

import datetime as _dt

from pyspark.sql import Column as _Column
from pyspark.sql import functions as _F


def ntz_literal(value: _dt.datetime | _dt.date | str) -> _Column:
    """A TIMESTAMP_NTZ literal with the given wall-clock time, independent of any time zone."""
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return _F.lit(text).cast("timestamp_ntz")
