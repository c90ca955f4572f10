"""Typed reads of the raw tables and writers for snapshots."""

from dispensary.sources.schemas import RAW_SCHEMAS, TABLE_KEYS, TABLE_NAMES
from dispensary.sources.tables import SchemaMismatch, Tables, read_table, conform_stock
from dispensary.sources.snapshots import new_run_folder, write_snapshot, work_folder

__all__ = [
    "RAW_SCHEMAS", "TABLE_KEYS", "TABLE_NAMES",
    "SchemaMismatch", "Tables", "read_table", "conform_stock",
    "new_run_folder", "write_snapshot", "work_folder",
]
