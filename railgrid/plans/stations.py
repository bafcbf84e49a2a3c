"""Station and platform queries.

Calls are counted per stop_id (or per stop and hour, or per stop and trip)
with a map-side-combined aggregate before they meet the stops table, so the
busiest platform of a hub contributes one row per group to any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgrid.functions import clock_hour, percent_half_up, service_minutes
from railgrid.operators.stations import call_station_map, platform_station_map
from railgrid.sources.loaded import Feed, loaded

STOP_COLUMNS = ["stop_id", "stop_name", "parent_station", "platform_code", "location_type"]


def _stops(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    return loaded(spark, feed_dir, "stops", STOP_COLUMNS)


def station_platform_map(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Each platform with its parent station, one level, as the platform report resolves it."""
    return platform_station_map(_stops(spark, feed_dir))


def departures_by_station_hour(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Departures per station and clock hour, platforms rolled up to their station."""
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "departure_time"])
    per_stop_hour = (
        st.where(F.col("departure_time").isNotNull() & F.col("stop_id").isNotNull())
        .groupBy("stop_id", clock_hour("departure_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_stop_hour.join(call_station_map(_stops(spark, feed_dir)), "stop_id")
        .groupBy("station_id", "hour_of_day")
        .agg(F.sum("_n").cast("bigint").alias("departure_count"))
    )


def busiest_stations(spark: SparkSession, feed_dir: Feed, k: int = 10) -> DataFrame:
    """The ``k`` stations with most calls, with their distinct trips."""
    stops = _stops(spark, feed_dir)
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "trip_id"])
    per_stop_trip = (
        st.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id", "trip_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_station_trip = (
        per_stop_trip.join(call_station_map(stops), "stop_id")
        .groupBy("station_id", "trip_id")
        .agg(F.sum("_n").alias("_n"))
    )
    per_station = per_station_trip.groupBy("station_id").agg(
        F.sum("_n").cast("bigint").alias("call_count"), F.count("trip_id").alias("trip_count")
    )
    top = per_station.orderBy(F.desc("call_count"), F.asc("station_id")).limit(k)
    names = stops.where(F.col("stop_id").isNotNull()).select(
        F.col("stop_id").alias("station_id"), F.col("stop_name").alias("station_name")
    )
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("call_count"), F.asc("station_id")))
    return top.join(names, "station_id", "left").select(
        rank.cast("int").alias("rank"), "station_id", "station_name", "call_count", "trip_count"
    )


def platform_share_by_station(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Each coded platform's share of its station's calls."""
    st = loaded(spark, feed_dir, "stop_times", ["stop_id"])
    per_stop = st.where(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(F.count(F.lit(1)).alias("_n"))
    platforms = platform_station_map(_stops(spark, feed_dir), coded_only=True).select(
        F.col("platform_id").alias("stop_id"), "station_id", "platform_code"
    )
    per_code = (
        per_stop.join(platforms, "stop_id")
        .groupBy("station_id", "platform_code")
        .agg(F.sum("_n").cast("bigint").alias("call_count"))
    )
    # One row per (station, code) reaches this window.
    station_calls = F.sum("call_count").over(Window.partitionBy("station_id"))
    return per_code.select(
        "station_id",
        "platform_code",
        "call_count",
        station_calls.cast("bigint").alias("station_calls"),
    ).select("*", percent_half_up("call_count", "station_calls").alias("share_pct"))


def stops_without_calls(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Platforms and stand-alone stops (location_type 0 or NULL) that no trip calls at."""
    stops = _stops(spark, feed_dir).where(
        F.col("location_type").isNull() | (F.col("location_type") == 0)
    )
    called = (
        loaded(spark, feed_dir, "stop_times", ["stop_id"])
        .where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return stops.join(called, "stop_id", "left_anti").select("stop_id", "stop_name", "parent_station")


def transfer_rules_by_station(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Interchange rules per station of the from-stop and transfer type."""
    per_stop = loaded(spark, feed_dir, "transfers").groupBy(F.col("from_stop_id").alias("stop_id"), "transfer_type").agg(
        F.count(F.lit(1)).alias("_rules"),
        F.count_if(F.col("from_trip_id").isNotNull() & F.col("to_trip_id").isNotNull()).alias("_of_trips"),
        F.min("min_transfer_time").alias("_min"),
        F.max("min_transfer_time").alias("_max"),
    )
    return per_stop.join(call_station_map(_stops(spark, feed_dir)), "stop_id").groupBy("station_id", "transfer_type").agg(
        F.sum("_rules").alias("rule_count"),
        F.sum("_of_trips").alias("trip_level_rules"),
        F.min("_min").alias("min_time"),
        F.max("_max").alias("max_time"),
    )


def stop_headways(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per stop, gaps between consecutive scheduled departures over all trips.

    Departure minutes live in 0..2879, so calls are first counted per
    (stop, minute); the ordered window then runs over at most 2,880 rows per
    stop however many calls a hub platform has. A minute holding two or more
    departures means a gap of 0.
    """
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "departure_time"])
    minutes = service_minutes("departure_time")
    per_minute = (
        st.where(F.col("stop_id").isNotNull() & minutes.isNotNull())
        .groupBy("stop_id", minutes.alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    gap = F.col("_m") - F.lag("_m").over(Window.partitionBy("stop_id").orderBy("_m"))
    with_gap = per_minute.select("stop_id", "_m", "_n", gap.alias("_gap"))
    per_stop = with_gap.groupBy("stop_id").agg(
        F.sum("_n").cast("bigint").alias("departures"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
        F.max("_n").alias("_max_repeat"),
        F.min("_m").alias("_first"),
        F.max("_m").alias("_last"),
    )
    several = F.col("departures") > 1
    return per_stop.select(
        "stop_id",
        "departures",
        F.when(several, F.when(F.col("_max_repeat") > 1, F.lit(0)).otherwise(F.col("_min_gap")))
        .cast("bigint")
        .alias("min_gap"),
        F.when(several, F.coalesce(F.col("_max_gap"), F.lit(0))).cast("bigint").alias("max_gap"),
        F.when(several, (F.col("_last") - F.col("_first")) / (F.col("departures") - 1))
        .cast("double")
        .alias("mean_gap"),
    )


def stop_dwell_times(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per stop: how long trains wait, from calls with a valid arrival and departure.

    dwell = departure minutes minus arrival minutes of one call. Calls with
    either time missing or invalid count in ``calls`` only; a negative dwell
    (departure before arrival) is a timetable error and is counted apart.
    """
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "arrival_time", "departure_time"])
    dwell = service_minutes("departure_time") - service_minutes("arrival_time")
    return (
        st.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(dwell).alias("timed_calls"),
            F.avg(dwell).cast("double").alias("mean_dwell"),
            F.max(dwell).cast("bigint").alias("max_dwell"),
            F.count_if(dwell < 0).cast("bigint").alias("negative_dwells"),
        )
    )
