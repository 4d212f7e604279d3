"""Privilege names and their normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The privileges a catalog understands; anything else in a grant event is reported as unknown.
KNOWN_PRIVILEGES = (
    "CREATE CATALOG", "CREATE EXTERNAL LOCATION", "CREATE FUNCTION", "CREATE SCHEMA",
    "CREATE TABLE", "CREATE VIEW", "EXECUTE", "MODIFY", "SELECT", "USE CATALOG", "USE SCHEMA",
    "CREATE EXTERNAL TABLE", "READ FILES", "WRITE FILES",
)

# Securable types that a grant event may name.
SECURABLE_TYPES = ("METASTORE", "CATALOG", "SCHEMA", "TABLE", "EXTERNAL LOCATION")

# The group that stands for every principal.
ALL_USERS = "account users"


def normalize_privilege(c) -> Column:
    """Trim, upper-case and read '_' as ' ' (so ' use_schema ' becomes 'USE SCHEMA')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.upper(F.trim(c)), F.lit("_"), F.lit(" "))

