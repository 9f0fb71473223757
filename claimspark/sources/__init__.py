"""Table sources (Parquet folders with declared schemas) and table sinks."""

from claimspark.sources.tables import (
    ClaimTables,
    scan_changed_on,
    scan_changed_since,
    scan_latest_batch,
    scan_table,
)

__all__ = ["ClaimTables", "scan_changed_on", "scan_changed_since", "scan_latest_batch", "scan_table"]
