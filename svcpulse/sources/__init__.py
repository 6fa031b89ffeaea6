"""Readers and conformers that produce request-shaped DataFrames."""

from svcpulse.sources.tables import (
    REQUEST_COLUMNS,
    conform,
    read_table,
    read_requests,
    read_valid_requests,
)

__all__ = ["REQUEST_COLUMNS", "conform", "read_table", "read_requests", "read_valid_requests"]
