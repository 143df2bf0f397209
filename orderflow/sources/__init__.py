"""Reads and writes: raw landing tables, versioned built tables, extracts."""

from orderflow.sources.raw import RawTables, read_batches, read_raw
from orderflow.sources.store import TableStore, shared_root

__all__ = ["RawTables", "TableStore", "read_batches", "read_raw", "shared_root"]
