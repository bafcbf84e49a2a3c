"""Jobs over feeds in the text form in which operators publish them."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.plans.ingest import append_tables, check_not_null
from railgrid.sources.csv_records import file_headers, named_values, read_records
from railgrid.sources.feed import TABLE_NAMES, spec
from railgrid.sources.loaded import ORDER, ORDER_FILE, any_null
from railgrid.sources.store import FeedStore, new_store
from railgrid.sources.text_lines import BAD, check_headers, conversion_counts, read_text_lines, stage_records, stage_tables

LOG = logging.getLogger(__name__)


def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/feed_lines.parquet")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named field of every record in the text files of ``feed_lines``, whatever table they belong to."""
    folder = new_store(spark, "scan")
    read_records(_feed_lines(spark, data_dir)).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    file_headers(records).write.parquet(f"{folder}/headers")
    return named_values(records, spark.read.parquet(f"{folder}/headers"))


def load_text_feed(spark: SparkSession, lines: DataFrame, store_dir: str | None = None, load_id: str | None = None) -> DataFrame:
    """Load a text feed, given as (path, line_id, line), into the stored tables and report per table.

    Nothing is stored if a header lacks a required column or has an unknown
    one, or if a NOT NULL column holds NULL after conversion. Tables without a
    file are skipped with a warning. Reusing a ``load_id`` resumes that load.
    """
    records, headers, present = stage_records(lines)
    check_headers(headers)
    for name in TABLE_NAMES:
        if name not in present:
            LOG.warning("feed table %s has no text file and is skipped", name)
    tables = stage_tables(records, headers, present)
    check_not_null({name: tables[name] for name in present})
    bad = {r.table_name: r.n for r in conversion_counts(tables).groupBy("table_name").agg(F.sum("bad_values").alias("n")).collect()}
    store = FeedStore(spark, store_dir or new_store(spark, "store"))
    counts = append_tables(store, load_id or uuid.uuid4().hex, {name: tables[name].drop(BAD) for name in TABLE_NAMES if name in present})
    report = []
    for name in TABLE_NAMES:
        read, inserted = counts.get(name, (0, 0))
        report.append((name, read, inserted, read - inserted, bad.get(name, 0), "loaded" if name in present else "missing"))
    return spark.createDataFrame(
        report, "table_name string, rows_read long, rows_inserted long, rows_skipped long, bad_values long, status string"
    )


def text_folder_load(spark: SparkSession, feed_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the ``<table>.txt`` files below a folder into stored tables."""
    return load_text_feed(spark, read_text_lines(spark, feed_dir), store_dir)


def feed_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text feed of ``feed_lines`` into fresh stored tables."""
    return load_text_feed(spark, _feed_lines(spark, data_dir))


def load_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number column: how many values a load of the text feed stores as NULL because they don't convert."""
    return conversion_counts(staged_feed(_feed_lines(spark, data_dir)))


def staged_feed(lines: DataFrame) -> dict[str, DataFrame]:
    """All feed tables of a text feed, read and converted."""
    records, headers, present = stage_records(lines)
    check_headers(headers)
    return stage_tables(records, headers, present)


def compare_releases(table: DataFrame, name: str, newest: str) -> DataFrame:
    """One table's keys by what became of them: added, removed, changed or unchanged in the newest release."""
    key = spec(name).key
    others = [c for c in spec(name).column_names if c not in key]
    row = F.struct(*ORDER, F.struct(*others).alias("row"))
    new = F.startswith(F.col(ORDER_FILE), F.lit(f"{newest}/"))
    rows = table.where(~any_null(key))
    both = rows.groupBy(*key).agg(F.min(F.when(new, row)).alias("new"), F.min(F.when(~new, row)).alias("old"))
    kept = F.col("new").isNotNull() & F.col("old").isNotNull()
    same = F.col("new.row").eqNullSafe(F.col("old.row"))
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(kept & ~same).alias("changed"),
        F.count_if(kept & same).alias("unchanged"),
    ).select(F.lit(name).alias("table_name"), "*")


def feed_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed per table between the last two releases; a release is the first folder of a file's path."""
    lines = _feed_lines(spark, data_dir)
    release = F.substring_index("path", "/", 1)
    names = lines.where(F.contains("path", F.lit("/"))).select(release.alias("release")).distinct()
    last = [r.release for r in names.orderBy(F.desc("release")).take(2)]
    tables = staged_feed(lines.where(F.contains("path", F.lit("/")) & release.isin(last)))
    return reduce(DataFrame.unionByName, [compare_releases(tables[name], name, last[0] if last else "") for name in TABLE_NAMES])
