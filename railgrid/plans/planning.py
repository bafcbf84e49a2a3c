"""Jobs for timetable planners: fewer service calendars, trains needed, and walks between platforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions import service_minutes
from railgrid.operators.stations import call_station_map
from railgrid.plans.reports import feed_active_dates
from railgrid.sources.loaded import Feed, loaded
from railgrid.sources.store import FeedStore, new_store

EARTH_RADIUS_M = 6_371_000
#: Counts whose dates are unpacked together.
ROWS_AT_ONCE = 1_000


def merged_services(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """(service_id, merged_id, active_days, group_size): services that run on exactly the same dates become their least id.

    A service's dates are at most those of the timetable, so they fit one row;
    services are compared by a digest of them. Services that never run stay.
    """
    dates = feed_active_dates(spark, feed_dir).groupBy("service_id").agg(F.array_sort(F.collect_list(F.unix_date("service_date"))).alias("days"))
    digests = dates.select("service_id", F.size("days").cast("bigint").alias("active_days"), F.sha2(F.array_join("days", ","), 256).alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("service_id").alias("merged_id"), F.count("*").alias("group_size"))
    known = [loaded(spark, feed_dir, name, ["service_id"]) for name in ("calendar", "calendar_dates")]
    services = known[0].unionByName(known[1]).where("service_id IS NOT NULL").distinct()
    return services.join(digests, "service_id", "left").join(groups, "digest", "left").select(
        "service_id",
        F.coalesce("merged_id", "service_id").alias("merged_id"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
    )


def service_merge(spark: SparkSession, feed_dir: Feed, store_dir: str | None = None) -> DataFrame:
    """Merge services that run on the same dates; write the calendar tables without the others, and trips that use the merged ones.

    Returns each service with what it becomes and its trips before. Trips whose
    service is NULL or in neither calendar table keep their value.
    """
    store = FeedStore(spark, store_dir or new_store(spark, "merged"))
    plan = store.write_attempt("service_plan", "merge", merged_services(spark, feed_dir))
    merged = spark.read.parquet(store.attempt_path("service_plan", "merge", plan))
    away = merged.where("merged_id <> service_id").select("service_id", "merged_id")
    trips = loaded(spark, feed_dir, "trips")
    tables = {name: loaded(spark, feed_dir, name).join(away, "service_id", "left_anti") for name in ("calendar", "calendar_dates")}
    renamed = trips.join(away, "service_id", "left").withColumn("service_id", F.coalesce("merged_id", "service_id"))
    entries = []
    for name, rows in (tables | {"trips": renamed}).items():
        attempt = store.write_attempt(name, "merge", rows)
        written = store.attempt_rows(name, "merge", attempt)
        entries.append((name, "merge", attempt, written, written, "merged"))
    store.commit_many(entries)
    per_service = trips.groupBy("service_id").agg(F.count("*").alias("trip_count"))
    return merged.join(per_service, "service_id", "left").select(*merged.columns, F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"))


def _timed_trips(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """(service_id, starts_at, start, ends_at, end): trips between stations that end later than they start."""
    calls = loaded(spark, feed_dir, "stop_times", ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"])
    first = F.min(F.struct("stop_sequence", "stop_id", F.col("departure_time").alias("time"))).alias("first")
    last = F.max(F.struct("stop_sequence", "stop_id", F.coalesce("arrival_time", "departure_time").alias("time"))).alias("last")
    ends = calls.where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL").groupBy("trip_id").agg(first, last)
    minutes = ends.select("trip_id", F.col("first.stop_id").alias("first_stop"), service_minutes("first.time").alias("start"),
                          F.col("last.stop_id").alias("last_stop"), service_minutes("last.time").alias("end"))
    stations = call_station_map(loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"]))
    starts, stops = (stations.select(F.col("stop_id").alias(f"{at}_stop"), F.col("station_id").alias(name)) for at, name in (("first", "starts_at"), ("last", "ends_at")))
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "service_id"])
    return minutes.where("end > start").join(trips, "trip_id").join(starts, "first_stop").join(stops, "last_stop").drop("trip_id", "first_stop", "last_stop")


def _trains_by_date(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per station and date: trips begun, and the most that departures are ever ahead of arrivals.

    Rows come sorted by station, minute and change, so arrivals count before
    departures of the same minute. Only the current station's counts are held,
    three for each date.
    """
    station, dates, counts = None, np.zeros(0, np.int64), np.zeros((3, 0), np.int64)

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (dates, counts[0], counts[2])], ["date", "trips", "trains"])

    for batch in batches:
        stations = batch["station_id"].dictionary_encode()
        codes = stations.indices.to_numpy()
        trips, trains = batch["trips"].to_numpy(), batch["trains"].to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(codes)], strict=True):
            name = stations.dictionary[codes[start]].as_py()
            if name != station:
                if len(dates):
                    yield counted()
                station, dates, counts = name, dates[:0], counts[:, :0]
            for at in range(start, end, ROWS_AT_ONCE):
                months = batch["months"].slice(at, min(ROWS_AT_ONCE, end - at))
                row = at + np.repeat(np.arange(len(months)), months.value_lengths().to_numpy())
                packed = months.flatten().to_numpy()
                month, bit = np.nonzero(packed[:, None] >> np.arange(32) & 1)
                day = (packed[month] >> 32) * 32 + bit
                order = np.argsort(day, kind="stable")
                day, row = day[order], row[month[order]]
                first = np.flatnonzero(np.diff(day, prepend=day[0] - 1))
                last = np.append(first[1:], len(day)) - 1
                ahead = np.cumsum(trains[row])
                before = ahead[first] - trains[row[first]]
                most = np.maximum.reduceat(ahead, first) - before

                known = np.union1d(dates, day[first])
                grown = np.zeros((3, len(known)), np.int64)
                grown[:, np.searchsorted(known, dates)] = counts
                here = np.searchsorted(known, day[first])
                grown[2, here] = np.maximum(grown[2, here], grown[1, here] + most)
                grown[1, here] += ahead[last] - before
                grown[0, here] += np.add.reduceat(trips[row], first)
                dates, counts = known, grown
    if len(dates):
        yield counted()


def trains_needed(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """For each service date, its trips and the fewest trains that run them all without moving empty.

    A train goes on from the station where its trip ended. So each station must
    begin the day with as many trains as its departures are ever ahead of its
    arrivals, and these add up. Trips are counted per service, station and
    minute. These counts travel with the service's dates as one bit for each
    day, 32 to a number, so they stay one row however many dates there are.
    """
    changes = F.array(
        F.struct(F.col("starts_at").alias("station_id"), F.col("start").alias("minute"), F.lit(1).alias("trips"), F.lit(1).alias("trains")),
        F.struct(F.col("ends_at").alias("station_id"), F.col("end").alias("minute"), F.lit(0).alias("trips"), F.lit(-1).alias("trains")),
    )
    per_service = _timed_trips(spark, feed_dir).select("service_id", F.inline(changes)).groupBy("service_id", "station_id", "minute")
    date = F.unix_date("service_date").cast("long")
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(pmod(unix_date(service_date), 32) AS INT))")).alias("bits")
    months = feed_active_dates(spark, feed_dir).groupBy("service_id", F.floor(date / 32).alias("month")).agg(bits)
    services = months.groupBy("service_id").agg(F.collect_list(F.shiftleft("month", 32).bitwiseOR(F.col("bits"))).alias("months"))
    totals = [F.sum(c).alias(c) for c in ("trips", "trains")]
    dated = per_service.agg(*totals).join(services, "service_id").select("station_id", "minute", "trips", "trains", "months")
    in_order = dated.repartition("station_id").sortWithinPartitions("station_id", "minute", "trains")
    per_station = in_order.mapInArrow(_trains_by_date, "date long, trips long, trains long").groupBy("date")
    per_date = per_station.agg(F.sum("trips").alias("trips_run"), F.sum("trains").alias("trains_needed"))
    return per_date.select(F.date_from_unix_date(F.col("date").cast("int")).alias("service_date"), "trips_run", "trains_needed")


def walking_links(spark: SparkSession, feed_dir: Feed, most_metres: float = 500) -> DataFrame:
    """Ordered pairs of platforms within walking distance for which no transfer rule exists.

    Platforms are placed in cubes as wide as the distance, by their position in
    space, so neighbours lie in the same or an adjoining cube everywhere on
    earth, at the poles and the date line too. Only such pairs are compared.
    """
    stops = loaded(spark, feed_dir, "stops", ["stop_id", "stop_lat", "stop_lon", "location_type", "parent_station"])
    lat, lon = F.radians("stop_lat"), F.radians("stop_lon")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A little wider than the distance, so that rounding can't move a neighbour two cubes away.
    width = most_metres * 1.001 + 0.001
    platforms = stops.where("stop_id IS NOT NULL AND coalesce(location_type, 0) = 0 AND stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180").select(
        "stop_id", "parent_station", lat.alias("lat"), lon.alias("lon"), *(F.floor(c * EARTH_RADIUS_M / width).alias(k) for k, c in space.items())
    )
    near = platforms
    for k in space:
        near = near.withColumn(k, F.explode(F.sequence(F.col(k) - 1, F.col(k) + 1)))
    a = platforms.select(*space, *(F.col(c).alias(f"from_{c}") for c in ("stop_id", "parent_station", "lat", "lon")))
    b = near.select(*space, *(F.col(c).alias(f"to_{c}") for c in ("stop_id", "parent_station", "lat", "lon")))
    half = [F.pow(F.sin((F.col(f"to_{c}") - F.col(f"from_{c}")) / 2), F.lit(2)) for c in ("lat", "lon")]
    chord = half[0] + F.cos("from_lat") * F.cos("to_lat") * half[1]
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    pairs = a.join(b, list(space)).where("from_stop_id <> to_stop_id").withColumn("distance_m", distance).where(F.col("distance_m") <= most_metres)
    rules = loaded(spark, feed_dir, "transfers", ["from_stop_id", "to_stop_id"]).distinct()
    same = F.coalesce(F.col("from_parent_station") == F.col("to_parent_station"), F.lit(False))
    return pairs.join(rules, ["from_stop_id", "to_stop_id"], "left_anti").select("from_stop_id", "to_stop_id", "distance_m", same.alias("same_station"))
