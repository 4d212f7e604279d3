"""Readers for the raw exports the jobs consume, and path-based table scans."""

from tableshift.sources.tables import SCHEMAS, read_table
from tableshift.sources.files import path_scan

__all__ = ["SCHEMAS", "read_table"]
