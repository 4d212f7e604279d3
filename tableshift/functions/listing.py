"""Parse the multi-line ``Label: value`` description that a catalog prints for each table.

The description looks like::

    Catalog: legacy
    Database: sales
    Table: orders
    Type: EXTERNAL
    Provider: parquet
    Location: s3://lake/sales/orders
    Partition Columns: [`dt`]
    Schema: root
     |-- id: long (nullable = true)

All parsing is done with JVM regular expressions so it stays inside whole-stage code generation.
Patterns are anchored to the start of a line, so a comment that merely contains ``Location: `` text
never wins over the real field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hive serde classes that decide how a 'hive' table is labelled.
ORC_SERDE = "org.apache.hadoop.hive.ql.io.orc.OrcSerde"
PARQUET_SERDE = "org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe"

SCHEMA_LINE = "Schema: root"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_value(info, label: str) -> Column:
    """Rest of the first line that begins exactly with ``'<label>: '``; '' when absent, NULL for NULL text."""
    return F.regexp_extract(_c(info), "(?:^|\\n)" + label + ": ([^\\n]*)", 1)


def has_label(info, label: str) -> Column:
    """Whether some line begins exactly with ``'<label>: '``."""
    return _c(info).rlike("(?:^|\\n)" + label + ": ")


def trim_one_slash(c) -> Column:
    """Remove one trailing '/' (and only one)."""
    c = _c(c)
    return F.when(c.endswith("/"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def normalized_provider(provider, serde) -> Column:
    """Provider label used for routing: 'hive' reads as 'parquet', and the ORC serde gives 'ORC'."""
    provider, serde = _c(provider), _c(serde)
    return (F.when(serde == F.lit(ORC_SERDE), F.lit("ORC"))
            .when(provider == F.lit("hive"), F.lit("parquet"))
            .otherwise(provider))


def provider_uncertain(provider, serde) -> Column:
    """True for 'hive' tables whose serde is neither ORC nor Parquet (text, JSON, custom...)."""
    provider, serde = _c(provider), _c(serde)
    return (provider == F.lit("hive")) & ~serde.isin(ORC_SERDE, PARQUET_SERDE)


def created_at(created_time) -> Column:
    """Parse ``'Tue May 09 10:11:12 UTC 2023'`` as a UTC wall-clock TIMESTAMP_NTZ; NULL when unreadable."""
    instant = F.try_to_timestamp(F.substring(_c(created_time), 5, 1 << 20),
                                 F.lit("MMM dd HH:mm:ss zzz yyyy"))
    # An instant's wall clock in UTC, independent of the session time zone.
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def columns_text(info) -> Column:
    """All text after the first line that reads exactly ``Schema: root``; '' when there is none."""
    return F.regexp_extract(_c(info), "(?s)(?:^|\\n)" + SCHEMA_LINE + "(?:\\n|$)(.*)", 1)


def header_text(info) -> Column:
    """Text up to, not including, the first newline followed by ``Schema:``; all of it when absent."""
    info = _c(info)
    pos = F.instr(info, "\nSchema:")
    return F.when(pos > 0, info.substr(F.lit(1), pos - 1)).otherwise(info)


def partition_columns(info) -> Column:
    """Names inside backticks on the ``Partition Columns:`` line, in order (doubled backticks undone)."""
    line = label_value(info, "Partition Columns")
    names = F.regexp_extract_all(line, F.lit("`((?:[^`]|``)*)`"), 1)
    return F.transform(names, lambda n: F.replace(n, F.lit("``"), F.lit("`")))


def top_level_column_lines(info) -> Column:
    """Array of the ``' |-- '`` lines of the column tree, top level only, in text order."""
    lines = F.split(columns_text(info), "\n")
    return F.filter(lines, lambda l: l.startswith(" |-- "))


# ' |-- NAME: TYPE (nullable = B)'; the name is greedy so a name containing ': ' still parses.
COLUMN_LINE = "^ \\|-- (.*): (.*) \\(nullable = (true|false)\\)$"
_PREFIX = " |-- "


def _column_body(line: Column) -> Column:
    """'NAME: TYPE' of a well-formed column line (prefix and nullability suffix cut off)."""
    suffix_len = F.when(line.endswith(" (nullable = true)"), F.lit(18)).otherwise(F.lit(19))
    return line.substr(F.lit(len(_PREFIX) + 1), F.length(line) - F.lit(len(_PREFIX)) - suffix_len)


def column_parts(line) -> Column:
    """struct(name, type, nullable) of a column line; '' / '' / false when the line is malformed.

    One regular-expression test per line; the fields are then cut with plain string functions
    (the type is the text after the last ': ', the name everything before it).
    """
    line = _c(line)
    body = _column_body(line)
    col_type = F.substring_index(body, ": ", -1)
    name = body.substr(F.lit(1), F.length(body) - F.length(col_type) - F.lit(2))
    ok = line.rlike(COLUMN_LINE)
    return F.struct(F.when(ok, name).otherwise(F.lit("")).alias("name"),
                    F.when(ok, col_type).otherwise(F.lit("")).alias("type"),
                    (ok & line.endswith(" (nullable = true)")).alias("nullable"))

