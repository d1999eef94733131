"""Readers and writers: typed table scans, raw file trees and sinks."""

from starloom.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
