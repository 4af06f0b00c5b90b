"""Readers, block flattening and sinks."""

from ledgerlens.sources.blocks import extract_operations, merge_block_feeds
from ledgerlens.sources.sinks import append_operations, export_json, export_snapshot, write_log_table
from ledgerlens.sources.tables import (
    read_chain_blocks,
    read_operations,
    read_properties_log,
    read_watchlist,
    table_path,
)

__all__ = [
    "append_operations",
    "export_json",
    "export_snapshot",
    "extract_operations",
    "merge_block_feeds",
    "read_chain_blocks",
    "read_operations",
    "read_properties_log",
    "read_watchlist",
    "table_path",
    "write_log_table",
]
