"""Structured Streaming loads of feed tables and continuously maintained reports.

A table's files are read as a stream (``readStream`` on the table's folder,
new files picked up as they arrive). Each micro-batch is handled in
``foreachBatch`` with the loader's rules:

* rows keep their table order from the file scan (``_metadata``), so the
  first row per key inside a batch is exact;
* keys already committed by earlier batches are dropped with an anti join;
* new rows, and any report increments derived from them, are written as new
  attempts in a :class:`~railgrid.sources.store.FeedStore` and committed
  together under the id ``<stream>-batch-<n>``.

Structured Streaming's checkpoint records which files each batch read. If
the job stops after a batch's commit but before the checkpoint notes it, the
replayed batch finds its commit and does nothing; if it stops before the
commit, the replay writes a fresh attempt and the partial one stays
invisible. Either way no row is lost or repeated. Reports are the sum of
their committed per-batch increments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions import clock_hour
from railgrid.operators.stations import call_station_map
from railgrid.plans.ingest import new_rows
from railgrid.sources.feed import spec
from railgrid.sources.loaded import ORDER_FILE, ORDER_ROW, align, any_null, loaded, loaded_from_raw, table_path
from railgrid.sources.store import FeedStore, new_store

Increment = tuple[str, Callable[[DataFrame], DataFrame]]


def stream_source(spark: SparkSession, feed_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one table's files, with its table-order columns.

    The table may be a folder of files or a single file; a single file is
    watched through its folder with a file-name filter. All files that wait are
    read as one batch unless ``max_files_per_trigger`` limits it: files of one
    batch are in table order whatever their times, later batches follow.
    """
    path = table_path(feed_dir, name)
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    base = path.rstrip("/").rsplit("/", 1)[-1]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + base):
        stream = reader.option("pathGlobFilter", base).parquet(path.rstrip("/").rsplit("/", 1)[0])
    else:
        stream = reader.parquet(path)
    ordered = stream.select(
        "*", F.col("_metadata.file_path").alias(ORDER_FILE), F.col("_metadata.row_index").alias(ORDER_ROW)
    )
    return align(ordered, spec(name))


def stored_matches(candidates: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """The stored rows a batch's keys could collide with.

    Only the stored table's key columns are read, and matched with the
    batch's distinct keys. Translations are compared
    on all seven columns and keep the full stored table.
    """
    table = spec(name)
    if name == "translations":
        return stored
    keys = candidates.where(~any_null(table.key)).select(*table.key).distinct()
    return stored.select(*table.key).join(keys, list(table.key), "left_semi")


def stream_load(
    spark: SparkSession,
    feed_dir: str,
    name: str,
    store_dir: str,
    increments: Sequence[Increment] = (),
    stream_id: str = "stream",
    max_files_per_trigger: int | None = None,
) -> FeedStore:
    """Run a stream load of one table until every available file is processed.

    ``increments`` are (report name, function of the batch's new rows) pairs;
    each function's result is stored with the batch and committed with it.
    """
    store = FeedStore(spark, store_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_id}-batch-{batch_id:012d}"
        log = store.committed_all()
        if store.committed_load(name, load_id, log) is not None:
            return
        batch = batch.persist()
        try:
            rows_read = batch.count()
            candidates = loaded_from_raw(batch, name)
            fresh = new_rows(candidates, stored_matches(candidates, store.read(name, log), name), name)
            attempt = store.write_attempt(name, load_id, fresh)
            written = store.spark.read.parquet(store.attempt_path(name, load_id, attempt))
            entries = [(name, load_id, attempt, rows_read, written.count(), "loaded")]
            for report, derive in increments:
                inc = store.write_attempt(report, load_id, derive(written))
                entries.append((report, load_id, inc, 0, 0, "increment"))
            store.commit_many(entries)
        finally:
            batch.unpersist()

    query = (
        stream_source(spark, feed_dir, name, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{stream_id}-{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stop_times_stream_load(spark: SparkSession, feed_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream stop_times into the stored table, first row per key wins; returns the stored rows."""
    store = stream_load(spark, feed_dir, "stop_times", store_dir or new_store(spark, "stream"))
    return store.read("stop_times")


def trips_stream_load(spark: SparkSession, feed_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream trips into the stored table; returns the running load report."""
    store = stream_load(spark, feed_dir, "trips", store_dir or new_store(spark, "stream"))
    return (
        store.commits()
        .where(F.col("table_name") == "trips")
        .groupBy("table_name")
        .agg(F.sum("rows_read").cast("bigint").alias("rows_read"), F.sum("rows_inserted").cast("bigint").alias("rows_inserted"))
        .select("table_name", "rows_read", "rows_inserted", (F.col("rows_read") - F.col("rows_inserted")).alias("rows_skipped"))
    )


def _hour_increment(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("departure_time").isNotNull())
        .groupBy(clock_hour("departure_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("departure_count"))
    )


def peak_hour_stream(spark: SparkSession, feed_dir: str, store_dir: str | None = None) -> DataFrame:
    """Departures per clock hour, kept current as stop_times arrives; repeated keys count once."""
    store = stream_load(
        spark, feed_dir, "stop_times", store_dir or new_store(spark, "stream"), [("peak_hour_increments", _hour_increment)]
    )
    increments = store.read("peak_hour_increments", schema="hour_of_day bigint, departure_count bigint")
    return (
        increments.groupBy("hour_of_day")
        .agg(F.sum("departure_count").cast("bigint").alias("departure_count"))
        .orderBy(F.desc("departure_count"), F.asc("hour_of_day"))
    )


def station_hour_stream(spark: SparkSession, feed_dir: str, store_dir: str | None = None) -> DataFrame:
    """Departures per station and clock hour, kept current as stop_times arrives, stops static."""
    stations = call_station_map(loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"]))

    def increment(rows: DataFrame) -> DataFrame:
        per_stop_hour = (
            rows.where(F.col("departure_time").isNotNull() & F.col("stop_id").isNotNull())
            .groupBy("stop_id", clock_hour("departure_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        return (
            per_stop_hour.join(stations, "stop_id")
            .groupBy("station_id", "hour_of_day")
            .agg(F.sum("_n").cast("bigint").alias("departure_count"))
        )

    store = stream_load(
        spark, feed_dir, "stop_times", store_dir or new_store(spark, "stream"), [("station_hour_increments", increment)]
    )
    increments = store.read(
        "station_hour_increments", schema="station_id string, hour_of_day bigint, departure_count bigint"
    )
    return increments.groupBy("station_id", "hour_of_day").agg(
        F.sum("departure_count").cast("bigint").alias("departure_count")
    )
