"""Reading the raw tables and publishing result tables."""

from larder.sources.tables import SCHEMAS, read_table
from larder.sources.store import new_run_dir, read_current, write_snapshot

__all__ = ["SCHEMAS", "read_table", "new_run_dir", "read_current", "write_snapshot"]
