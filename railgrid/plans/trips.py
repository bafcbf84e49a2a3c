"""Trip-level queries: origins, summaries, coverage gaps and per-route tallies.

Per-trip work groups stop_times by trip_id with map-side-combined aggregates
(``min``/``max`` over structs pick the first and last call). Route- and
agency-level tallies aggregate trips per route before joining routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions import percent_half_up, service_minutes, strip_spaces
from railgrid.operators.sequence import with_previous
from railgrid.plans.reports import feed_active_dates
from railgrid.sources.loaded import Feed, key_values, loaded


def _calls(spark: SparkSession, feed_dir: Feed, columns: list[str]) -> DataFrame:
    return loaded(spark, feed_dir, "stop_times", columns).where(F.col("trip_id").isNotNull())


def first_call_per_trip(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Each trip's lowest-sequence call, whatever its times, and its number of calls."""
    st = _calls(spark, feed_dir, ["trip_id", "stop_sequence", "stop_id", "departure_time", "arrival_time"])
    origin = F.when(
        F.col("stop_sequence").isNotNull(),
        F.struct("stop_sequence", "stop_id", "departure_time", "arrival_time"),
    )
    per_trip = st.groupBy("trip_id").agg(F.min(origin).alias("_o"), F.count(F.lit(1)).alias("calls"))
    return per_trip.select(
        "trip_id",
        F.col("_o.stop_sequence").alias("first_sequence"),
        F.col("_o.stop_id").alias("stop_id"),
        F.col("_o.departure_time").alias("departure_time"),
        F.col("_o.arrival_time").alias("arrival_time"),
        "calls",
    )


def _trip_ends(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per trip: calls, first/last sequence, origin departure and final arrival text."""
    st = _calls(spark, feed_dir, ["trip_id", "stop_sequence", "departure_time", "arrival_time"])
    has_seq = F.col("stop_sequence").isNotNull()
    first = F.when(has_seq, F.struct("stop_sequence", "departure_time"))
    last = F.when(has_seq, F.struct("stop_sequence", F.coalesce("arrival_time", "departure_time").alias("t")))
    per_trip = st.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
    )
    return per_trip.select(
        "trip_id",
        "calls",
        F.col("_first.stop_sequence").alias("first_sequence"),
        F.col("_last.stop_sequence").alias("last_sequence"),
        F.col("_first.departure_time").alias("origin_departure"),
        F.col("_last.t").alias("final_arrival"),
    )


def trip_summary(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """One line per trip: calls, sequence range, origin departure, final arrival, duration."""
    ends = _trip_ends(spark, feed_dir)
    return ends.select(
        "*",
        (service_minutes("final_arrival") - service_minutes("origin_departure")).cast("bigint").alias(
            "duration_minutes"
        ),
    )


def time_order_violations(spark: SparkSession, feed_dir: Feed, bucket_width: int = 4096) -> DataFrame:
    """Calls that depart earlier than the trip's previous validly timed call.

    The previous timed call comes from :func:`railgrid.operators.sequence.with_previous`,
    which windows each trip in buckets of ``bucket_width`` sequence numbers,
    so even a trip with an enormous number of calls is spread over tasks.
    """
    st = _calls(spark, feed_dir, ["trip_id", "stop_sequence", "departure_time"])
    minutes = service_minutes("departure_time")
    timed = st.where(minutes.isNotNull() & F.col("stop_sequence").isNotNull()).select(
        "trip_id", "stop_sequence", "departure_time", minutes.alias("_m")
    )
    prev = with_previous(timed, "trip_id", "stop_sequence", ["_m", "departure_time"], bucket_width)
    return prev.where(F.col("_m") < F.col("prev__m")).select(
        "trip_id",
        "stop_sequence",
        "departure_time",
        F.col("prev_stop_sequence").alias("previous_sequence"),
        F.col("prev_departure_time").alias("previous_departure_time"),
    )


def route_trip_counts(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per route: trips, trips with calls, calls and distinct stops served."""
    routes = loaded(spark, feed_dir, "routes", ["route_id", "route_short_name"])
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "route_id"]).where(F.col("route_id").isNotNull())
    trip_totals = trips.groupBy("route_id").agg(F.count(F.lit(1)).alias("_trips"))
    called = _calls(spark, feed_dir, ["trip_id", "stop_id"]).join(trips, "trip_id")
    per_route_stop = called.groupBy("route_id", "stop_id").agg(F.count(F.lit(1)).alias("_n"))
    stop_totals = per_route_stop.groupBy("route_id").agg(
        F.sum("_n").alias("_calls"), F.count("stop_id").alias("_stops")
    )
    # A trips row with a NULL trip_id never has calls, so it never appears here.
    with_calls = trips.join(key_values(spark, feed_dir, "stop_times", "trip_id"), "trip_id", "left_semi")
    called_trips = with_calls.groupBy("route_id").agg(F.count(F.lit(1)).alias("_with_calls"))
    return (
        routes.join(trip_totals, "route_id", "left")
        .join(called_trips, "route_id", "left")
        .join(stop_totals, "route_id", "left")
        .select(
            "route_id",
            "route_short_name",
            F.coalesce("_trips", F.lit(0)).cast("bigint").alias("trip_count"),
            F.coalesce("_with_calls", F.lit(0)).cast("bigint").alias("trips_with_calls"),
            F.coalesce("_calls", F.lit(0)).cast("bigint").alias("call_count"),
            F.coalesce("_stops", F.lit(0)).cast("bigint").alias("stop_count"),
        )
    )


def agency_route_summary(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per operator named by routes (NULL included) and per operator without routes: routes and trips."""
    agency = loaded(spark, feed_dir, "agency", ["agency_id", "agency_name"]).where(F.col("agency_id").isNotNull())
    routes = loaded(spark, feed_dir, "routes", ["route_id", "agency_id"])
    per_route = (
        loaded(spark, feed_dir, "trips", ["route_id"])
        .where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    per_agency = (
        routes.join(per_route, "route_id", "left")
        .groupBy("agency_id")
        .agg(
            F.count(F.lit(1)).alias("route_count"),
            F.coalesce(F.sum("_trips"), F.lit(0)).cast("bigint").alias("trip_count"),
        )
    )
    return per_agency.join(agency, "agency_id", "full").select(
        "agency_id",
        "agency_name",
        F.coalesce("route_count", F.lit(0)).cast("bigint").alias("route_count"),
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
    )


def trip_call_coverage(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Trips without calls, and call groups whose trip is not in trips."""
    trips = loaded(spark, feed_dir, "trips", ["trip_id"]).where(F.col("trip_id").isNotNull())
    per_trip = _calls(spark, feed_dir, ["trip_id"]).groupBy("trip_id").agg(F.count(F.lit(1)).alias("calls"))
    without_calls = trips.join(per_trip, "trip_id", "left_anti").select(
        "trip_id", F.lit("trip_without_calls").alias("kind"), F.lit(0).cast("bigint").alias("calls")
    )
    unknown = per_trip.join(trips, "trip_id", "left_anti").select(
        "trip_id", F.lit("calls_without_trip").alias("kind"), "calls"
    )
    return without_calls.unionByName(unknown)


def headsign_variants(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Headsigns that differ only in case or surrounding spaces."""
    trips = loaded(spark, feed_dir, "trips", ["trip_headsign"]).where(F.col("trip_headsign").isNotNull())
    per_spelling = trips.groupBy(
        F.lower(strip_spaces("trip_headsign")).alias("normalized"), "trip_headsign"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("trip_count"))
        .where(F.col("variants") >= 2)
    )


def block_summary(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per vehicle block: trips chained, first departure and last arrival minute."""
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "block_id"]).where(F.col("block_id").isNotNull())
    ends = _trip_ends(spark, feed_dir).select(
        "trip_id",
        service_minutes("origin_departure").alias("_dep"),
        service_minutes("final_arrival").alias("_arr"),
    )
    joined = trips.join(ends, "trip_id", "left")
    return joined.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.min("_dep").cast("bigint").alias("first_departure_minute"),
        F.max("_arr").cast("bigint").alias("last_arrival_minute"),
        F.count_if(F.col("_dep").isNull() & F.col("_arr").isNull()).cast("bigint").alias("trips_without_times"),
    )


def accessibility_by_agency(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per operator, the share of trips that explicitly allow wheelchairs, bicycles or either."""
    trips = loaded(spark, feed_dir, "trips", ["route_id", "wheelchair_accessible", "bikes_allowed"])
    w = F.col("wheelchair_accessible") == 1
    b = F.col("bikes_allowed") == 1
    per_route = (
        trips.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("_t"),
            F.count_if(w).alias("_w"),
            F.count_if(b).alias("_b"),
            F.count_if(w | b).alias("_e"),
        )
    )
    routes = loaded(spark, feed_dir, "routes", ["route_id", "agency_id"])
    per_agency = (
        per_route.join(routes, "route_id")
        .groupBy("agency_id")
        .agg(
            F.sum("_t").cast("bigint").alias("trips"),
            F.sum("_w").alias("_w"),
            F.sum("_b").alias("_b"),
            F.sum("_e").alias("_e"),
        )
    )
    agency = loaded(spark, feed_dir, "agency", ["agency_id", "agency_name"]).where(F.col("agency_id").isNotNull())
    return per_agency.join(agency, "agency_id", "left").select(
        "agency_id",
        "agency_name",
        "trips",
        percent_half_up("_w", "trips").alias("wheelchair_pct"),
        percent_half_up("_b", "trips").alias("bikes_pct"),
        percent_half_up("_e", "trips").alias("either_pct"),
    )


def transfer_consistency(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Trip-level transfer rules whose trips do not call at the named stops."""
    tr = loaded(spark, feed_dir, "transfers", ["from_stop_id", "to_stop_id", "from_trip_id", "to_trip_id"]).where(
        F.col("from_trip_id").isNotNull() & F.col("to_trip_id").isNotNull()
    )
    wanted = (
        tr.select(F.col("from_trip_id").alias("trip_id"), F.col("from_stop_id").alias("stop_id"))
        .unionByName(tr.select(F.col("to_trip_id").alias("trip_id"), F.col("to_stop_id").alias("stop_id")))
        .distinct()
    )
    calls = _calls(spark, feed_dir, ["trip_id", "stop_id"])
    found = wanted.join(calls, ["trip_id", "stop_id"], "left_semi")
    f_from = found.select(F.col("trip_id").alias("_ft"), F.col("stop_id").alias("_fs"), F.lit(True).alias("from_ok"))
    f_to = found.select(F.col("trip_id").alias("_tt"), F.col("stop_id").alias("_ts"), F.lit(True).alias("to_ok"))
    checked = tr.join(
        f_from, (F.col("from_trip_id") == F.col("_ft")) & (F.col("from_stop_id") == F.col("_fs")), "left"
    ).join(f_to, (F.col("to_trip_id") == F.col("_tt")) & (F.col("to_stop_id") == F.col("_ts")), "left")
    out = checked.select(
        "from_stop_id",
        "to_stop_id",
        "from_trip_id",
        "to_trip_id",
        F.coalesce("from_ok", F.lit(False)).alias("from_ok"),
        F.coalesce("to_ok", F.lit(False)).alias("to_ok"),
    )
    return out.where(~F.col("from_ok") | ~F.col("to_ok"))


def route_stop_patterns(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Distinct ordered stop sequences run on each route, with the trips using each.

    A trip's pattern is the list of its stop_ids ordered by stop_sequence
    (NULL entries kept); only trips on a route in routes, with calls, count.
    The list is built per trip from that trip's calls only.
    """
    routes = loaded(spark, feed_dir, "routes", ["route_id"]).where(F.col("route_id").isNotNull())
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "route_id"]).join(routes, "route_id", "left_semi")
    st = _calls(spark, feed_dir, ["trip_id", "stop_sequence", "stop_id"]).where(F.col("stop_sequence").isNotNull())
    per_trip = st.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("_calls")
    )
    pattern = F.transform("_calls", lambda c: c["stop_id"])
    return (
        per_trip.join(trips, "trip_id")
        .groupBy("route_id", pattern.alias("pattern"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select("route_id", "pattern", F.size("pattern").cast("int").alias("calls"), "trip_count")
    )


def route_service_span(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per route: trips with valid times, first departure, last arrival and the span between.

    Times are minutes after the service day's start, from each trip's origin
    departure and final arrival (as in :func:`trip_summary`); routes whose
    trips have no valid times show NULLs.
    """
    routes = loaded(spark, feed_dir, "routes", ["route_id", "route_short_name"])
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "route_id"]).where(F.col("route_id").isNotNull())
    ends = _trip_ends(spark, feed_dir).select(
        "trip_id",
        service_minutes("origin_departure").alias("_dep"),
        service_minutes("final_arrival").alias("_arr"),
    )
    per_route = (
        trips.join(ends, "trip_id")
        .groupBy("route_id")
        .agg(
            F.count_if(F.col("_dep").isNotNull() & F.col("_arr").isNotNull()).cast("bigint").alias("timed_trips"),
            F.min("_dep").cast("bigint").alias("first_departure_minute"),
            F.max("_arr").cast("bigint").alias("last_arrival_minute"),
        )
    )
    return routes.join(per_route, "route_id", "left").select(
        "route_id",
        "route_short_name",
        F.coalesce("timed_trips", F.lit(0)).cast("bigint").alias("timed_trips"),
        "first_departure_minute",
        "last_arrival_minute",
        (F.col("last_arrival_minute") - F.col("first_departure_minute")).alias("span_minutes"),
    )


def route_service_span_by_date(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per route and service date: trips run, first departure and last arrival in service minutes.

    Trips are summed per route and service before they meet the service's
    dates, so a busy route sends one row per service into that join. Invalid
    times are ignored; such trips still count.
    """
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "route_id", "service_id"]).where(F.col("route_id").isNotNull())
    ends = _trip_ends(spark, feed_dir).select(
        "trip_id", service_minutes("origin_departure").alias("_dep"), service_minutes("final_arrival").alias("_arr")
    )
    per_service = trips.join(ends, "trip_id").groupBy("route_id", "service_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.min("_dep").alias("_dep"), F.max("_arr").alias("_arr")
    )
    dated = per_service.join(feed_active_dates(spark, feed_dir), "service_id")
    return dated.groupBy("route_id", "service_date").agg(
        F.sum("_trips").alias("trips_run"), F.min("_dep").alias("first_departure"), F.max("_arr").alias("last_arrival")
    )
