"""Readers for the raw ledgers and rate table, and the table sinks."""

from tesoro.sources.ledgers import read_ledger, read_table, validate_raw_ledger_schemas
from tesoro.sources.tables import Warehouse, publish_table, publish_view

__all__ = [
    "Warehouse",
    "publish_table",
    "publish_view",
    "read_ledger",
    "read_table",
    "validate_raw_ledger_schemas",
]
