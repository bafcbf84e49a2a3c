"""Stored feed tables with a commit log, so loads can stop and resume safely.

Layout under a store folder::

    <store>/<table>/load_id=<id>/attempt=<n>/part-*.parquet   rows written by one attempt
    <store>/_commits/part-*.parquet                           one row per finished attempt

A load writes each table's new rows as a fresh attempt folder, then appends
one commit row naming it. Readers only read attempts named in the commit log,
so files left by a job that stopped part-way are invisible, and resuming the
same load_id writes a new attempt instead of deleting anything. Rows are
never updated or deleted.

The store folder must be shared by the whole cluster. When a caller gives
none, :func:`new_store` makes a fresh one under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railgrid.sources.feed import FEED, spec

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("load_id", T.StringType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_inserted", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh local folder; on a
    cluster the setting is required, since a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railgrid-"))
    return sc.getCheckpointDir().rstrip("/")


def new_store(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty store folder under the shared root."""
    return f"{shared_root(spark)}/railgrid-{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder can be read at ``path``."""
    try:
        _ = spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class FeedStore:
    """The stored feed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, log: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log

    def snapshot(self) -> FeedStore:
        """The store as it is now: later commits stay out of sight, so all tables read from it belong together."""
        return FeedStore(self.spark, self.root, self.committed_all())

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self) -> DataFrame:
        if not path_exists(self.spark, self.commit_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)

    def committed_all(self) -> dict[str, list[tuple[str, str, int, int, str]]]:
        """Finished attempts per table: (load_id, attempt, rows_read, rows_inserted, status).

        The commit log holds one small row per (table, load); it is read whole.
        """
        if self.log is not None:
            return self.log
        out: dict[str, list[tuple[str, str, int, int, str]]] = {}
        for r in self.commits().collect():
            out.setdefault(r["table_name"], []).append(
                (r["load_id"], r["attempt"], r["rows_read"], r["rows_inserted"], r["status"])
            )
        return out

    def committed(self, name: str) -> list[tuple[str, str, int, int, str]]:
        return self.committed_all().get(name, [])

    def committed_load(self, name: str, load_id: str, log=None):
        entries = (log if log is not None else self.committed_all()).get(name, [])
        for row in entries:
            if row[0] == load_id:
                return row
        return None

    def attempt_path(self, name: str, load_id: str, attempt: str) -> str:
        return f"{self.table_path(name)}/load_id={load_id}/attempt={attempt}"

    def write_attempt(self, name: str, load_id: str, df: DataFrame) -> str:
        """Write rows as a new attempt of (table, load); returns the attempt id. Not yet visible.

        Feed tables are cast to their declared columns and sorted by key within
        each file, so a reader that filters on the key skips most of it; other
        tables (such as report increments) are written as they are.
        """
        attempt = uuid.uuid4().hex
        if name in FEED:
            df = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec(name).columns]).sortWithinPartitions(*spec(name).key)
        df.write.mode("errorifexists").parquet(self.attempt_path(name, load_id, attempt))
        return attempt

    def commit(self, name: str, load_id: str, attempt: str, rows_read: int, rows_inserted: int, status: str) -> None:
        """Make an attempt visible by appending its row to the commit log."""
        self.commit_many([(name, load_id, attempt, rows_read, rows_inserted, status)])

    def commit_many(self, entries: list[tuple[str, str, str, int, int, str]]) -> None:
        """Commit several attempts with one append, so they become visible together."""
        rows = [(n, lid, att, int(r), int(i), st) for n, lid, att, r, i, st in entries]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commit_path)

    def attempt_rows(self, name: str, load_id: str, attempt: str) -> int:
        return self.spark.read.parquet(self.attempt_path(name, load_id, attempt)).count()

    def read(self, name: str, log=None, schema: T.StructType | str | None = None, order: Sequence[str] = ()) -> DataFrame:
        """The committed rows of a stored table (declared columns for feed tables).

        ``order`` may name two more columns for each row's file and place in it.
        """
        entries = (log if log is not None else self.committed_all()).get(name, [])
        paths = [self.attempt_path(name, load_id, attempt) for load_id, attempt, *_ in entries]
        if name in FEED:
            table = spec(name)
            if not paths:
                return self.spark.createDataFrame([], table.raw_schema).select("*", *(F.lit(None).alias(c) for c in order))
            place = [F.col(f"_metadata.{c}").alias(a) for c, a in zip(("file_path", "row_index"), order, strict=False)]
            return self.spark.read.schema(table.raw_schema).parquet(*paths).select(*table.column_names, *place)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)


class KeyedStore(FeedStore):
    """A store whose large tables are read from bucketed copies in the catalog.

    ``tables`` maps feed tables to catalog tables, such as those that
    ``keyed_layout`` saves. Queries over it group and join on the bucketed
    column without moving rows; all other tables come from the store itself.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, str], log: dict | None = None):
        super().__init__(spark, root, log)
        self.tables = tables

    def snapshot(self) -> KeyedStore:
        return KeyedStore(self.spark, self.root, self.tables, self.committed_all())

    def read(self, name: str, log=None, schema: T.StructType | str | None = None, order: Sequence[str] = ()) -> DataFrame:
        if name not in self.tables:
            return super().read(name, log, schema, order)
        place = [F.col(f"_metadata.{c}").alias(a) for c, a in zip(("file_path", "row_index"), order, strict=False)]
        return self.spark.table(self.tables[name]).select(*spec(name).column_names, *place)
