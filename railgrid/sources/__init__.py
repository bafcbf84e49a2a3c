"""Feed table specs, raw reads, the loaded form and CSV text files."""

from railgrid.sources.feed import FEED, TABLE_NAMES, ForeignKey, TableSpec, spec
from railgrid.sources.loaded import (
    ORDER,
    blank_to_null,
    first_per_key,
    loaded,
    raw_blank_null,
    read_raw,
    table_path,
)

__all__ = [
    "FEED",
    "ORDER",
    "TABLE_NAMES",
    "ForeignKey",
    "TableSpec",
    "blank_to_null",
    "first_per_key",
    "loaded",
    "raw_blank_null",
    "read_raw",
    "spec",
    "table_path",
]
