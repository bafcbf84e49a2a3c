"""Journeys over small invented timetables, with arrivals worked out by hand."""

from __future__ import annotations

from railgrid.plans.network import _dated_calls, earliest_arrival
from tests.feedkit import write_feed

EVERY_DAY = {d: 1 for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")}
SERVICES = [
    {"service_id": "daily", **EVERY_DAY, "start_date": "20260301", "end_date": "20260401"},
    {"service_id": "sunday", "sunday": 1, "start_date": "20260301", "end_date": "20260401"},
]


def journeys(spark, trips: dict[str, list[tuple[str, str]]], rules=(), services=None) -> dict[str, int]:
    """Arrival minutes from A after 08:00 on Monday, 16 March 2026; trips are lists of (station, time)."""
    stations = sorted({station for calls in trips.values() for station, _ in calls} | {s for r in rules for s in r[:2]})
    feed = write_feed({
        "stops": [{"stop_id": s, "location_type": 1} for s in stations],
        "calendar": SERVICES,
        "trips": [{"trip_id": t, "service_id": (services or {}).get(t, "daily")} for t in trips],
        "stop_times": [
            {"trip_id": t, "stop_sequence": i, "stop_id": s, "arrival_time": f"{at}:00", "departure_time": f"{at}:00"}
            for t, calls in trips.items() for i, (s, at) in enumerate(calls)
        ],
        "transfers": [dict(zip(("from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time", "from_trip_id", "to_trip_id"), r, strict=False)) for r in rules],
    })
    return {r.station_id: r.arrival_minute for r in earliest_arrival(spark, feed, "A", "20260316", "08:00:00").collect()}


def test_walkers_don_t_pay_the_station_s_change_time(spark):
    """B needs 15 minutes between trains, but who walks there from A takes the train at 08:10."""
    trips = {"t": [("B", "08:10"), ("C", "08:20")], "later": [("B", "09:10"), ("C", "09:20")]}
    assert journeys(spark, trips, [("A", "B", 2, 300), ("B", "B", 2, 900)]) == {"B": 485, "C": 500}


def test_changes_take_the_station_s_time(spark):
    """The train arrives in B at 08:10, so the one at 08:20 is missed with 15 minutes to change."""
    trips = {"in": [("A", "08:00"), ("B", "08:10")], "t": [("B", "08:20"), ("C", "08:30")], "later": [("B", "08:25"), ("C", "08:35")]}
    assert journeys(spark, trips, [("B", "B", 2, 900)]) == {"B": 490, "C": 515}
    assert journeys(spark, trips) == {"B": 490, "C": 510}


def test_trains_of_the_day_before_still_run(spark):
    """Sunday's train leaves A at 32:10, which is 08:10 on Monday; Monday's own would be a day later."""
    trips = {"night": [("A", "32:10"), ("D", "32:40")], "day": [("A", "09:00"), ("D", "09:30")]}
    assert journeys(spark, trips, services={"night": "sunday"}) == {"D": 520}
    assert journeys(spark, {"night": trips["night"]}, services={"night": "daily"}) == {"D": 520}


def test_rules_between_two_trips_come_before_the_station_s(spark):
    """The connection at B is guaranteed from one train to the other, and forbidden to a third one."""
    trips = {"in": [("A", "08:00"), ("B", "08:10")], "held": [("B", "08:11"), ("C", "08:20")], "barred": [("B", "08:40"), ("D", "08:50")], "next": [("B", "08:50"), ("D", "09:00")]}
    rules = [("B", "B", 2, 900), ("B", "B", 1, None, "in", "held"), ("B", "B", 3, None, "in", "barred")]
    assert journeys(spark, trips, rules) == {"B": 490, "C": 500, "D": 540}


def test_calls_stay_in_place_while_times_are_worked_out(spark):
    """Stored calls are grouped by run without moving them, as every round does."""
    feed = write_feed({
        "stops": [{"stop_id": s, "location_type": 1} for s in "AB"],
        "calendar": SERVICES,
        "trips": [{"trip_id": "t", "service_id": "daily"}],
        "stop_times": [{"trip_id": "t", "stop_sequence": i, "stop_id": s, "departure_time": f"08:0{i}:00"} for i, s in enumerate("AB")],
    })
    rules = spark.createDataFrame([], "station_id string, from_trip_id string, trip_id string")
    stations = spark.createDataFrame([("A", "A"), ("B", "B")], "stop_id string, station_id string")
    calls = _dated_calls(spark, feed, "20260316", stations, rules, rules).persist()
    assert calls.count() == 4  # two calls on each of two service days
    runs = calls.groupBy("trip_id", "shift").count()
    plan = runs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryRelation")[0]
    assert sorted(r["count"] for r in runs.collect()) == [2, 2]
    calls.unpersist()
