"""Read a table's files by format and path, without a catalog entry."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Formats this library reads by path. Delta, Iceberg and Avro folders are reported as unsupported
# instead of being read as plain files, which would return stale or duplicated rows.
READABLE_FORMATS = ("parquet", "orc", "csv", "json")

# Text formats keep microseconds only when written with these patterns. Without a schema they are needed for reading, too.
TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def is_readable_format(provider: str | None) -> bool:
    return (provider or "").lower() in READABLE_FORMATS


def literal_path(path: str) -> str:
    """The path with its wildcard characters escaped, as readers expand them."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def path_scan(spark: SparkSession, provider: str, location: str, schema=None,
              options: dict | None = None) -> DataFrame:
    """Read every row stored at ``location`` in format ``provider``.

    Parquet and ORC keep their stored types exactly; CSV and JSON need a declared ``schema`` to
    do so. CSV files have no header line unless ``options`` say so, as for tables. Partition folders
    (``col=value``) become columns; their values keep the declared type, so name them in ``schema``. Without
    it, types are guessed and a value such as 007 turns into a number.
    """
    fmt = (provider or "").lower()
    if fmt not in READABLE_FORMATS:
        raise ValueError(f"format {provider!r} cannot be read by path")
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json") and schema is None:
        reader = reader.options(**TEXT_OPTIONS)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(literal_path(location))
