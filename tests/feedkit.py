"""Build small feeds for tests: each table written as Parquet with pyarrow.

Rows are plain dicts; absent columns are NULL. A table can be split into
several files to exercise table order across files (files by path, then
row position).
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from railgrid.sources.feed import FEED, TABLE_NAMES

_ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(c, _ARROW[t.simpleString()]) for c, t in FEED[name].columns])


def write_table(root: str, name: str, rows: list[dict], chunks: list[int] | None = None) -> str:
    """Write ``rows``; ``chunks`` gives row counts per file for a multi-file table."""
    schema = arrow_schema(name)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    table = pa.table(cols, schema=schema)
    path = os.path.join(root, f"{name}.parquet")
    if not chunks:
        pq.write_table(table, path)
        return path
    os.makedirs(path, exist_ok=True)
    start = 0
    for i, n in enumerate(chunks):
        pq.write_table(table.slice(start, n), os.path.join(path, f"part-{i:05d}.parquet"))
        start += n
    return path


def write_feed(tables: dict[str, list[dict]], chunks: dict[str, list[int]] | None = None) -> str:
    """A fresh feed folder with all ten tables; tables not given are empty."""
    root = tempfile.mkdtemp(prefix="feed-")
    for name in TABLE_NAMES:
        write_table(root, name, tables.get(name, []), (chunks or {}).get(name))
    return root


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
