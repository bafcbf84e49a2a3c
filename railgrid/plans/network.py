"""Network questions: station hierarchy, reachability and journeys.

Station links come from trips: a trip links station a to station b when it
calls at a before b. Trips are first reduced to their distinct station
patterns, so a pattern run by thousands of trips contributes its links once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgrid.functions import service_minutes
from railgrid.operators.graph import bfs_levels, cut_lineage, follow_to_root, reachable_counts
from railgrid.operators.stations import call_station_map
from railgrid.plans.reports import feed_active_dates
from railgrid.sources.loaded import Feed, loaded

#: Bits that hold the number of trips taken, beside an arrival's minute.
TRIPS_BITS = 20


def stop_root_station(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Every stop's top-level station, following parent_station through any number of levels."""
    stops = loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"]).where(F.col("stop_id").isNotNull())
    ids = stops.select(F.col("stop_id").alias("_known"))
    nodes = stops.join(ids, F.col("parent_station") == F.col("_known"), "left").select(
        F.col("stop_id").alias("id"), F.col("_known").alias("next")
    )
    roots = follow_to_root(nodes)
    parents = stops.select(F.col("stop_id").alias("_rid"), F.col("parent_station").alias("_rparent"))
    return roots.join(parents, F.col("root") == F.col("_rid"), "left").select(
        F.col("id").alias("stop_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("_rparent").isNotNull(), F.lit(False)).alias("dangling_parent"),
    )


def _station_calls(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """(trip_id, stop_sequence, station_id) for every call that resolves to a station."""
    st = loaded(spark, feed_dir, "stop_times", ["trip_id", "stop_sequence", "stop_id"]).where(
        F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull() & F.col("stop_id").isNotNull()
    )
    stations = call_station_map(loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"]))
    return st.join(stations, "stop_id").select("trip_id", "stop_sequence", "station_id")


def _ridden_pairs(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Distinct (src, dst) station pairs where some trip calls at src and then at dst, and each station with itself.

    Trips collapse to distinct station patterns first; every call of a pattern
    then meets itself and the calls after it. Each task drops repeated pairs
    before they are shuffled.
    """
    calls = _station_calls(spark, feed_dir)
    patterns = (
        calls.groupBy("trip_id")
        .agg(F.sort_array(F.collect_list(F.struct("stop_sequence", "station_id"))).alias("_c"))
        .select(F.transform("_c", lambda c: c["station_id"]).alias("pattern"))
        .distinct()
    )
    from_each = patterns.select("pattern", F.posexplode("pattern").alias("place", "src"))
    onwards = F.slice("pattern", F.col("place") + 1, F.size("pattern"))
    return from_each.select("src", F.explode(onwards).alias("dst")).distinct()


def one_trip_links(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Distinct (src, dst) station pairs where some trip calls at src before dst, src != dst."""
    return _ridden_pairs(spark, feed_dir).where("src <> dst")


def station_reachability(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per station with calls: stations reachable by one trip, and with any number of changes."""
    pairs = cut_lineage(_ridden_pairs(spark, feed_dir))
    links = pairs.where("src <> dst")
    direct = links.groupBy(F.col("src").alias("station_id")).agg(F.count(F.lit(1)).alias("_direct"))
    total = reachable_counts(links).select(F.col("node").alias("station_id"), F.col("reachable").alias("_all"))
    stations = pairs.where("src = dst").select(F.col("src").alias("station_id"))
    return (
        stations.join(direct, "station_id", "left")
        .join(total, "station_id", "left")
        .select(
            "station_id",
            F.coalesce("_direct", F.lit(0)).cast("bigint").alias("reachable_by_one_trip"),
            F.coalesce("_all", F.lit(0)).cast("bigint").alias("reachable"),
        )
    )


def min_trips_from_station(spark: SparkSession, feed_dir: Feed, origin: str = "H000") -> DataFrame:
    """Fewest trips needed from ``origin`` to each station it can reach, ignoring times."""
    levels = bfs_levels(one_trip_links(spark, feed_dir), origin)
    return levels.select(F.col("node").alias("station_id"), F.col("level").cast("int").alias("trips_needed"))


def _minutes_text(m):
    """Minutes after the service day's start as ``HH:MM:00`` text."""
    return F.format_string("%02d:%02d:00", F.floor(m / 60).cast("int"), (m % 60).cast("int"))


def _dated_calls(spark: SparkSession, feed_dir: Feed, date: str, stations: DataFrame, barred: DataFrame, named: DataFrame) -> DataFrame:
    """All calls of trips that run on ``date``, in its minutes, by trip and in order.

    Columns: trip_id, shift, stop_sequence, station_id, dep, arr, barred, asked.
    ``shift`` tells a trip's service days apart. Trips of the day before are
    still under way after midnight, with 1,440 minutes less. Nobody boards a
    ``barred`` call by its station's own times, and rules between two trips may
    ask when an ``asked`` one arrives.
    """
    day = F.try_to_date(F.lit(date), "yyyyMMdd")
    active = feed_active_dates(spark, feed_dir).where(F.col("service_date").between(F.date_sub(day, 1), day))
    runs = active.select("service_id", (F.datediff("service_date", day) * 1440).alias("shift"))
    barred_at = barred.groupBy("trip_id").agg(F.collect_set("station_id").alias("barred_at"))
    known_at = named.groupBy("trip_id").agg(F.collect_set("station_id").alias("known_at"))
    trips = loaded(spark, feed_dir, "trips", ["trip_id", "service_id"]).join(runs, "service_id").select("trip_id", "shift")
    trips = trips.join(barred_at, "trip_id", "left").join(known_at, "trip_id", "left")
    ruled = barred.select("station_id").distinct().withColumn("ruled", F.lit(True))
    stations = stations.join(ruled, "station_id", "left")
    columns = ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time", "pickup_type", "drop_off_type"]
    calls = loaded(spark, feed_dir, "stop_times", columns).where("stop_sequence IS NOT NULL")
    arrives = service_minutes(F.coalesce("arrival_time", "departure_time"))
    dated = calls.join(trips, "trip_id").join(F.broadcast(stations), "stop_id").select(
        "trip_id",
        "shift",
        "stop_sequence",
        "station_id",
        F.when(~F.col("pickup_type").eqNullSafe(1), service_minutes("departure_time") + F.col("shift")).alias("dep"),
        F.when(~F.col("drop_off_type").eqNullSafe(1), arrives + F.col("shift")).alias("arr"),
        F.coalesce(F.array_contains("barred_at", F.col("station_id")), F.lit(False)).alias("barred"),
        F.coalesce("ruled", F.array_contains("known_at", F.col("station_id")), F.lit(False)).alias("asked"),
    )
    return dated.repartition("trip_id").sortWithinPartitions("trip_id", "shift", "stop_sequence")


def _station_rules(spark: SparkSession, feed_dir: Feed, stations: DataFrame) -> DataFrame:
    """Transfer rules between stations: (station_id, to_id, from_trip_id, to_trip_id, kind, minutes)."""
    columns = ["from_stop_id", "to_stop_id", "from_trip_id", "to_trip_id", "transfer_type", "min_transfer_time"]
    to = stations.select(F.col("stop_id").alias("to_stop_id"), F.col("station_id").alias("to_id"))
    rules = loaded(spark, feed_dir, "transfers", columns).join(stations, F.col("from_stop_id") == F.col("stop_id")).join(to, "to_stop_id")
    minutes = F.ceil(F.col("min_transfer_time") / 60).cast("bigint")
    return rules.select("station_id", "to_id", "from_trip_id", "to_trip_id", F.coalesce("transfer_type", F.lit(0)).alias("kind"), minutes.alias("minutes"))


def earliest_arrival(
    spark: SparkSession,
    feed_dir: Feed,
    origin: str = "H000",
    date: str = "20260316",
    depart_after: str = "08:00:00",
) -> DataFrame:
    """Earliest arrival at every station from ``origin``, leaving at ``depart_after`` on ``date``.

    Trips of services active on ``date`` are used, and those of the day before
    that still run. Nobody boards where pickup_type or alights where
    drop_off_type is 1 (not available), or arrives before the train they boarded
    has left. Transfer rules, with times rounded up to whole minutes:

    * Between two stations they are walks. Type 2 names the time, 0 and 1 take
      none, 3 forbids.
    * A change of trains inside a station takes its longest minimum time.
      Whoever walked there boards at once.
    * A rule that names both trips replaces the station's for these two.

    Each round boards every trip at its first call that can be reached in time,
    offers an arrival at every later call, and walks on from the best arrivals
    so far. Rounds end when they reach nothing new.

    Calls are laid out by trip once. A round brings the times at stations to
    them and takes the best arrivals per station away, so calls never move again.
    """
    stations = call_station_map(loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"]))
    rules = cut_lineage(_station_rules(spark, feed_dir, stations))
    general = rules.where("from_trip_id IS NULL AND to_trip_id IS NULL AND kind <> 3").groupBy("station_id", "to_id")
    general = cut_lineage(general.agg(F.min(F.coalesce("minutes", F.lit(0))).alias("walk"), F.max("minutes").alias("change")))
    walks = general.where("station_id <> to_id").select("station_id", "to_id", "walk")
    change = general.where("station_id = to_id").select("station_id", F.coalesce("change", F.lit(0)).alias("change"))
    paired = rules.where("from_trip_id IS NOT NULL AND to_trip_id IS NOT NULL")
    barred = cut_lineage(paired.where("station_id = to_id").select("station_id", "from_trip_id", F.col("to_trip_id").alias("trip_id")).distinct())
    most_barred = barred.groupBy("station_id", "trip_id").count().agg(F.max("count")).first()[0] or 0
    barred_calls = barred.select("station_id", "trip_id").distinct()
    named = paired.where("kind <> 3").withColumnRenamed("from_trip_id", "trip_id")
    calls = _dated_calls(spark, feed_dir, date, stations, barred, named).persist(StorageLevel.DISK_ONLY)
    bound_calls = named.select(F.col("to_id").alias("station_id"), F.col("to_trip_id").alias("trip_id")).union(barred_calls).distinct()
    bound_calls = cut_lineage(calls.select("trip_id", "shift", "stop_sequence", "station_id", "dep").join(bound_calls, ["station_id", "trip_id"]))

    # The best time at a station by how one came there, and the arrivals of boarded trips that rules may ask for.
    start = F.lit(depart_after)
    best = spark.createDataFrame([(origin, True)], "station_id string, on_foot boolean").select("*", service_minutes(start).alias("at"), F.lit(0).alias("trips"))
    best = cut_lineage(best)
    arrivals, reached = spark.createDataFrame([], "trip_id string, station_id string, at long, trips int"), (0, None)
    while True:
        changed = best.where("NOT on_foot").join(change, "station_id", "left").select(
            "station_id", (F.col("at") + F.coalesce("change", F.lit(0))).alias("ready"), "trips"
        )
        on_foot = best.where("on_foot").select("station_id", F.col("at").alias("ready"), "trips")
        ready = on_foot.unionByName(changed).groupBy("station_id").agg(F.min(F.struct("ready", "trips")).alias("first")).select("station_id", "first.*")

        # Where rules name some earlier trips, the first arrival of any other one counts.
        in_order = Window.partitionBy("station_id").orderBy("at", "trip_id")
        first = arrivals.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= most_barred + 1)
        others = first.select("station_id", F.col("trip_id").alias("from_trip_id"), "at", "trips").join(
            barred_calls, "station_id"
        ).join(barred, ["station_id", "from_trip_id", "trip_id"], "left_anti")
        others = others.join(change, "station_id", "left").select(
            "station_id", "trip_id", (F.col("at") + F.coalesce("change", F.lit(0))).alias("ready"), "trips"
        )
        walked_in = barred_calls.join(on_foot, "station_id").select("station_id", "trip_id", "ready", "trips")
        held = named.join(arrivals, ["trip_id", "station_id"]).select(
            F.col("to_id").alias("station_id"), F.col("to_trip_id").alias("trip_id"),
            (F.col("at") + F.coalesce("minutes", F.lit(0))).alias("ready"), "trips",
        )
        board = F.min(F.struct("stop_sequence", "trips", "dep"))
        bound = bound_calls.join(others.unionByName(walked_in).unionByName(held), ["station_id", "trip_id"]).where("dep >= ready")
        bound = bound.groupBy("trip_id", "shift").agg(board.alias("board"))
        bound = bound.groupBy("trip_id").agg(F.map_from_entries(F.collect_list(F.struct("shift", "board"))).alias("bound"))

        # One row per station is small beside the calls, which stay where they are.
        timed = calls.join(F.broadcast(ready), "station_id", "left").join(bound, "trip_id", "left")
        free = F.when(~F.col("barred") & (F.col("dep") >= F.col("ready")), F.struct("stop_sequence", "trips", "dep"))
        run = Window.partitionBy("trip_id", "shift").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, 0)
        boarded = timed.withColumn("board", F.least(F.first(free, ignorenulls=True).over(run), F.try_element_at("bound", F.col("shift"))))
        later = boarded.where("stop_sequence > board.stop_sequence AND arr >= board.dep")
        # Time and trips in one number, so that arrivals are grouped without sorting them.
        coded = F.shiftleft("arr", TRIPS_BITS) + F.col("board.trips") + 1
        offers = later.groupBy("station_id", F.when(F.col("asked"), F.col("trip_id")).alias("trip_id")).agg(
            F.min(coded).alias("coded"), F.count("*").alias("n"), F.sum("arr").alias("sum")
        )
        trips = F.col("coded").bitwiseAND((1 << TRIPS_BITS) - 1).cast("int")
        offers = cut_lineage(offers.select("trip_id", "station_id", F.shiftright("coded", TRIPS_BITS).alias("at"), trips.alias("trips"), "n", "sum"))
        arrivals = offers.where("trip_id IS NOT NULL").select("trip_id", "station_id", "at", "trips")
        walked = best.join(walks, "station_id").select(F.col("to_id").alias("station_id"), F.lit(True).alias("on_foot"), (F.col("at") + F.col("walk")).alias("at"), "trips")
        by_train = offers.select("station_id", F.lit(False).alias("on_foot"), "at", "trips")
        found = best.unionByName(by_train).unionByName(walked).groupBy("station_id", "on_foot").agg(F.min(F.struct("at", "trips")).alias("new"))
        found = cut_lineage(found.select("station_id", "on_foot", "new.*"))
        improved = not found.exceptAll(best).isEmpty()
        best, before, reached = found, reached, tuple(offers.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("sum")).first())
        if not improved and reached == before:
            break
    calls.unpersist()
    return best.where(F.col("station_id") != origin).groupBy("station_id").agg(F.min(F.struct("at", "trips")).alias("best")).select(
        "station_id",
        F.col("best.at").alias("arrival_minute"),
        _minutes_text(F.col("best.at")).alias("arrival_time"),
        F.col("best.trips").cast("int").alias("trips_used"),
    )
