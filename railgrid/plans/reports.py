"""The operational reports.

Five fixed questions over a loaded feed (peak hour, platform bottlenecks,
morning destinations, service frequency, amenity coverage) plus the readings
that their descriptions suggest: frequency by operating days per week,
amenity coverage counting only explicit "yes" flags, every station's
bottlenecks and peak hour weighted by operating days.

Every constant of these questions is a parameter whose default is the
usual value. Each function takes ``(spark, feed_dir, ...)`` and returns a
lazy DataFrame. Large inputs are always reduced by a grouped aggregate
(which combines map-side) before they meet another table, so a hot stop,
route or service never sends its raw rows through a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgrid.functions import clock_hour, contains_any_ascii_ci, percent_half_up
from railgrid.operators.calendar import active_dates, service_activity
from railgrid.sources.loaded import Feed, blank_to_null, first_values, key_values, loaded, read_raw

CENTRAL_STATION_NAMES = ("Brussels-Central", "Bruxelles-Central", "Brussel-Centraal")

HIGH = "High Frequency"
MEDIUM = "Medium Frequency"
LOW = "Low Frequency/Special"


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result known to be small (hours, classes) in one partition.

    A global sort otherwise samples its input to plan range partitions; for
    a few dozen grouped rows that sampling job costs more than the sort.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def peak_hour(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Departures per clock hour over the whole network.

    Every loaded stop_times row with a departure time counts once, last calls
    included, without weighting by operating days. Times past midnight fold
    back into 0-23 (``25:10:00`` is hour 1). Busiest hour first.
    """
    firsts = first_values(
        spark, feed_dir, "stop_times", {"hour_of_day": clock_hour("departure_time")}, ["departure_time"]
    )
    per_hour = (
        firsts.where(F.col("hour_of_day").isNotNull())
        .groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("departure_count"))
    )
    return sort_small(per_hour, F.desc("departure_count"), F.asc("hour_of_day"))


def stop_call_counts(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """``(stop_id, calls)``: loaded stop_times rows per stop, all calls counted."""
    st = loaded(spark, feed_dir, "stop_times", ["stop_id"])
    return st.where(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(F.count(F.lit(1)).alias("calls"))


def platform_bottlenecks(
    spark: SparkSession,
    feed_dir: Feed,
    names: Sequence[str] = CENTRAL_STATION_NAMES,
    k: int = 3,
) -> DataFrame:
    """The ``k`` busiest platform codes of the station matching ``names``.

    A platform counts when it has a code and its parent station's name
    contains any of ``names`` (ASCII case ignored, one level only). Equal codes
    under several matching stations merge. Ties go to the lower code.
    """
    stops = loaded(spark, feed_dir, "stops", ["stop_id", "stop_name", "parent_station", "platform_code"])
    stations = stops.where(contains_any_ascii_ci("stop_name", names)).select(F.col("stop_id").alias("_station"))
    platforms = (
        stops.where(F.col("platform_code").isNotNull())
        .join(stations, F.col("parent_station") == F.col("_station"), "left_semi")
        .select("stop_id", "platform_code")
    )
    return (
        stop_call_counts(spark, feed_dir)
        .join(platforms, "stop_id")
        .groupBy("platform_code")
        .agg(F.sum("calls").cast("bigint").alias("departure_count"))
        .orderBy(F.desc("departure_count"), F.asc("platform_code"))
        .limit(k)
    )


def morning_destinations(
    spark: SparkSession, feed_dir: Feed, before: str = "12:00:00", k: int = 3
) -> DataFrame:
    """The ``k`` commonest headsigns of trips whose origin call departs before ``before``.

    The origin is the lowest stop_sequence whatever its time; its departure
    is compared as text, so ``7:05:00`` is not before noon. A trip whose
    origin has no time does not count.
    """
    # Per call of the loaded form: whether it departs before the cutoff
    # (NULL without a time); per trip, that flag at the lowest sequence.
    calls = first_values(
        spark,
        feed_dir,
        "stop_times",
        {"_early": F.col("departure_time") < F.lit(before)},
        ["departure_time"],
    ).where(F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull())
    origins = (
        calls.groupBy("trip_id")
        .agg(F.min_by("_early", "stop_sequence").alias("_early"))
        .where(F.col("_early"))
    )
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "trip_headsign"]).where(
        F.col("trip_headsign").isNotNull()
    )
    return (
        origins.join(trips, "trip_id")
        .groupBy("trip_headsign")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), F.asc("trip_headsign"))
        .limit(k)
    )


def _class_shares(classified: DataFrame) -> DataFrame:
    """Count per frequency_category and each count's share of all rows."""
    counts = classified.groupBy("frequency_category").agg(F.count(F.lit(1)).alias("service_count"))
    # At most three grouped rows reach this window.
    total = F.sum("service_count").over(Window.partitionBy())
    shares = counts.select(
        "frequency_category",
        "service_count",
        percent_half_up(F.col("service_count"), total).alias("percentage_share"),
    )
    return sort_small(shares, F.desc("service_count"), F.asc("frequency_category"))


def service_frequency(
    spark: SparkSession,
    feed_dir: Feed,
    high_above: int = 5,
    medium: tuple[int, int] = (2, 4),
) -> DataFrame:
    """Calendar services classed by their number of trips, with each class's share.

    More than ``high_above`` trips is high, ``medium`` (inclusive) is medium,
    everything else (including 0, 1 and, by default, exactly 5) is low. The
    population is the calendar; services known only from trips do not count.
    """
    calendar = loaded(spark, feed_dir, "calendar", ["service_id"])
    per_service = (
        loaded(spark, feed_dir, "trips", ["service_id"])
        .where(F.col("service_id").isNotNull())
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    total = F.coalesce(F.col("_trips"), F.lit(0))
    classified = calendar.join(per_service, "service_id", "left").select(
        F.when(total > high_above, F.lit(HIGH))
        .when(total.between(medium[0], medium[1]), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
        .alias("frequency_category")
    )
    return _class_shares(classified)


def service_frequency_wide_bands(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Service frequency with the wider bands: over 50 trips high, 10 to 50 medium."""
    return service_frequency(spark, feed_dir, high_above=50, medium=(10, 50))


def _route_amenities(
    spark: SparkSession, feed_dir: Feed, exclude: Sequence[str], explicit_only: bool
) -> DataFrame:
    """Per non-excluded route with trips: total trips and amenity tallies.

    Trips are aggregated per route_id before they meet the routes table, so
    the join sees one row per route.
    """
    routes = loaded(spark, feed_dir, "routes", ["route_id", "route_short_name", "route_long_name"])
    kept = routes.where(
        ~F.coalesce(contains_any_ascii_ci("route_short_name", exclude), F.lit(False))
        & ~F.coalesce(contains_any_ascii_ci("route_long_name", exclude), F.lit(False))
    )
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "route_id", "wheelchair_accessible", "bikes_allowed"])
    w = F.coalesce(F.col("wheelchair_accessible"), F.lit(0))
    b = F.coalesce(F.col("bikes_allowed"), F.lit(0))
    if explicit_only:
        wheel = F.count_if(w == 1)
        bike = F.count_if(b == 1)
    else:
        wheel = F.sum(w)
        bike = F.sum(b)
    # trip_id is unique among non-NULL values in loaded form, so a plain count
    # of trip_id equals its distinct count and avoids a distinct aggregate.
    per_route = (
        trips.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count("trip_id").alias("total_trips"),
            wheel.cast("bigint").alias("wheelchair_units"),
            bike.cast("bigint").alias("bike_units"),
            F.count_if((w == 1) | (b == 1)).cast("bigint").alias("either_trips"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    joined = per_route.join(kept, "route_id")
    return joined.select(
        "route_id",
        F.coalesce(F.col("route_short_name"), F.lit("(no_short_name)")).alias("route_short_name"),
        F.coalesce(F.col("route_long_name"), F.lit("(no_long_name)")).alias("route_long_name"),
        "total_trips",
        "wheelchair_units",
        "bike_units",
        "either_trips",
    )


def accessibility_audit(
    spark: SparkSession,
    feed_dir: Feed,
    exclude: Sequence[str] = ("bus",),
    trips_above: int = 5,
    k: int = 15,
) -> DataFrame:
    """Amenity percentages for the ``k`` non-bus routes with most trips.

    Keeps the report's established arithmetic on raw flag values: a NULL
    flag is 0 and any other value is summed as it is, so the "no" code 2 adds
    2 and a route can show 200%. ``either_amenity_pct`` counts trips with a
    flag equal to 1. :func:`lowest_amenity_routes` is the corrected reading.
    """
    r = _route_amenities(spark, feed_dir, exclude, explicit_only=False)
    return (
        r.where(F.col("total_trips") > trips_above)
        .orderBy(F.desc("total_trips"), F.asc("route_id"))
        .limit(k)
        .select(
            "route_short_name",
            "route_long_name",
            "total_trips",
            percent_half_up("wheelchair_units", "total_trips").alias("wheelchair_accessible_pct"),
            percent_half_up("bike_units", "total_trips").alias("bikes_allowed_pct"),
            percent_half_up("either_trips", "total_trips").alias("either_amenity_pct"),
        )
    )


def lowest_amenity_routes(
    spark: SparkSession,
    feed_dir: Feed,
    exclude: Sequence[str] = ("bus",),
    trips_above: int = 5,
    k: int = 15,
) -> DataFrame:
    """Non-bus routes with the lowest share of trips that explicitly offer an amenity.

    A flag counts only when it equals 1, so every share lies in 0-100. The
    counts behind each share are shown. Ties go to the lower route_id.
    """
    r = _route_amenities(spark, feed_dir, exclude, explicit_only=True)
    out = r.where(F.col("total_trips") > trips_above).select(
        "route_id",
        "route_short_name",
        "route_long_name",
        "total_trips",
        F.col("wheelchair_units").alias("wheelchair_trips"),
        F.col("bike_units").alias("bike_trips"),
        "either_trips",
        percent_half_up("wheelchair_units", "total_trips").alias("wheelchair_accessible_pct"),
        percent_half_up("bike_units", "total_trips").alias("bikes_allowed_pct"),
        percent_half_up("either_trips", "total_trips").alias("either_amenity_pct"),
    )
    return out.orderBy(F.asc("either_amenity_pct"), F.asc("route_id")).limit(k)


def feed_calendar(spark: SparkSession, feed_dir: Feed) -> tuple[DataFrame, DataFrame]:
    """The calendar and calendar_dates tables with the columns that say when services run."""
    weekdays = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    return (
        loaded(spark, feed_dir, "calendar", ["service_id", *weekdays, "start_date", "end_date"]),
        loaded(spark, feed_dir, "calendar_dates", ["service_id", "date", "exception_type"]),
    )


def feed_active_dates(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Active dates of every service in the feed (see :mod:`railgrid.operators.calendar`)."""
    return active_dates(*feed_calendar(spark, feed_dir))


def weekly_frequency(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Services classed by the days per week they actually run.

    days_per_week is active dates divided by the Monday-to-Sunday weeks that
    hold any of them, rounded down: 5 or more is high, 2 to 4 medium, else
    low. The population is every service named in calendar or calendar_dates.
    """
    per_service = service_activity(*feed_calendar(spark, feed_dir))
    population = (
        key_values(spark, feed_dir, "calendar", "service_id")
        .unionByName(blank_to_null(read_raw(spark, feed_dir, "calendar_dates", ["service_id"])))
        .where(F.col("service_id").isNotNull())
        .distinct()
    )
    days = F.coalesce(F.call_function("div", F.col("active_dates"), F.col("active_weeks")), F.lit(0))
    classified = population.join(per_service, "service_id", "left").select(
        F.when(days >= 5, F.lit(HIGH)).when(days.between(2, 4), F.lit(MEDIUM)).otherwise(F.lit(LOW)).alias(
            "frequency_category"
        )
    )
    return _class_shares(classified)


def platform_bottlenecks_all_stations(spark: SparkSession, feed_dir: Feed, k: int = 3) -> DataFrame:
    """Every parent station's ``k`` busiest platform codes by calls.

    Calls are counted per stop first; only those per-stop counts are joined
    to the platform map and ranked, so the ranking window sees at most one
    row per (station, code).
    """
    stops = loaded(spark, feed_dir, "stops", ["stop_id", "stop_name", "parent_station", "platform_code"])
    parents = stops.where(F.col("stop_id").isNotNull()).select(
        F.col("stop_id").alias("station_id"), F.col("stop_name").alias("station_name")
    )
    platforms = (
        stops.where(F.col("platform_code").isNotNull())
        .join(parents, F.col("parent_station") == F.col("station_id"))
        .select("stop_id", "station_id", "station_name", "platform_code")
    )
    per_code = (
        stop_call_counts(spark, feed_dir)
        .join(platforms, "stop_id")
        .groupBy("station_id", "platform_code")
        .agg(F.sum("calls").cast("bigint").alias("departure_count"), F.first("station_name").alias("station_name"))
    )
    rank = F.row_number().over(
        Window.partitionBy("station_id").orderBy(F.desc("departure_count"), F.asc("platform_code"))
    )
    return (
        per_code.select("*", rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select("station_id", "station_name", F.col("rank").cast("int"), "platform_code", "departure_count")
    )


def peak_hour_by_operating_days(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Departures per clock hour, each weighted by its service's number of active dates.

    Calls are counted per (trip, hour) before the join with trips, and per
    (service, hour) before the join with date counts, so a busy service sends
    at most 24 rows into it.
    """
    firsts = first_values(
        spark, feed_dir, "stop_times", {"hour_of_day": clock_hour("departure_time")}, ["departure_time"]
    )
    per_trip_hour = (
        firsts.where(F.col("hour_of_day").isNotNull() & F.col("trip_id").isNotNull())
        .groupBy("trip_id", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("_calls"))
    )
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "service_id"]).where(F.col("trip_id").isNotNull())
    dates = service_activity(*feed_calendar(spark, feed_dir))
    per_service_hour = per_trip_hour.join(trips, "trip_id").groupBy("service_id", "hour_of_day").agg(F.sum("_calls").alias("_calls"))
    weighted = (
        per_service_hour.join(dates, "service_id", "left")
        .select("hour_of_day", (F.col("_calls") * F.coalesce(F.col("active_dates"), F.lit(0))).alias("_w"))
    )
    per_hour = weighted.groupBy("hour_of_day").agg(F.sum("_w").cast("bigint").alias("departure_count"))
    return sort_small(per_hour, F.desc("departure_count"), F.asc("hour_of_day"))
