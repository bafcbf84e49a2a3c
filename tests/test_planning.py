"""Planning and publishing jobs over small invented feeds, with results worked out by hand or by brute force."""

from __future__ import annotations

import math
import random

import pyarrow as pa

from railgrid.plans import planning
from railgrid.sources.store import FeedStore, new_store
from tests.feedkit import rows, write_feed

DAILY = {d: 1 for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")}


def test_services_with_equal_dates_merge(spark):
    """``b`` lists as exceptions what ``a`` has as a pattern; ``c`` misses a day, ``d`` and ``e`` never run."""
    days = {"start_date": "20260302", "end_date": "20260303"}
    feed = write_feed({
        "calendar": [{"service_id": "a", **DAILY, **days}, {"service_id": "c", **DAILY, **days}, {"service_id": "d", **days}],
        "calendar_dates": [{"service_id": s, "date": d, "exception_type": t} for s, d, t in
                           (("b", "20260302", 1), ("b", "20260303", 1), ("c", "20260303", 2), ("e", "20260302", 2))],
        "trips": [{"trip_id": f"t{i}", "service_id": s} for i, s in enumerate(("b", "b", "c", None, "x"))],
    })
    folder = new_store(spark, "test")
    found = sorted(rows(planning.service_merge(spark, feed, folder)))
    assert found == [("a", "a", 2, 2, 0), ("b", "a", 2, 2, 2), ("c", "c", 1, 1, 1), ("d", "d", 0, 1, 0), ("e", "e", 0, 1, 0)]
    store = FeedStore(spark, folder)
    assert sorted(rows(store.read("trips").select("trip_id", "service_id"))) == [("t0", "a"), ("t1", "a"), ("t2", "c"), ("t3", None), ("t4", "x")]
    assert {r.service_id for r in store.read("calendar_dates").collect()} == {"c", "e"}


def test_trains_go_on_from_where_they_ended(spark):
    """A to B at 8, back at 9 with the same train, and again from A at 9:30 only with a second one; one trip has no time."""
    trips = {"t1": [("A1", "08:00"), ("B", "09:00")], "t2": [("B", "09:00"), ("A", "10:00")], "t3": [("A", "09:30"), ("C", "09:40")],
             "t4": [("A", "10:00"), ("B", "24:10")], "bad": [("A", "x"), ("B", "11:00")], "still": [("A", "11:00"), ("B", "11:00")]}
    feed = write_feed({
        "stops": [{"stop_id": "A1", "parent_station": "A"}, *({"stop_id": s} for s in "ABC")],
        "calendar": [{"service_id": "s", **DAILY, "start_date": "20260302", "end_date": "20260303"}],
        "trips": [{"trip_id": t, "service_id": "s"} for t in trips],
        "stop_times": [{"trip_id": t, "stop_sequence": i, "stop_id": s, "departure_time": f"{at}:00"} for t, calls in trips.items() for i, (s, at) in enumerate(calls)],
    })
    assert [r[1:] for r in rows(planning.trains_needed(spark, feed))] == [(4, 2)] * 2


def metres(a: dict, b: dict) -> float:
    p, q = (math.radians(s["stop_lat"]) for s in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b["stop_lon"] - a["stop_lon"]) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(h, 1)))


def test_walking_links_match_all_pairs(spark):
    """Platforms in a city, at a pole and on both sides of the date line."""
    rng = random.Random(6)
    places = [(50.8 + rng.random() / 50, 4.3 + rng.random() / 50) for _ in range(80)]
    places += [(89.999, lon) for lon in (-180, -60, 10, 170)] + [(10, 179.999), (10, -179.999), (10, 180), (10, -180)]
    stops = [{"stop_id": f"s{i}", "stop_lat": float(y), "stop_lon": float(x), "parent_station": f"p{i % 9}" if i % 5 else None} for i, (y, x) in enumerate(places)]
    odd = [{"stop_id": "far", "stop_lat": 91.0, "stop_lon": 0.0}, {"stop_id": "none"}, {**stops[0], "stop_id": "station", "location_type": 1}]
    rules = [{"from_stop_id": f"s{i}", "to_stop_id": f"s{j}"} for i in range(0, 80, 2) for j in range(80)]
    found = {(r[0], r[1]): r[2:] for r in rows(planning.walking_links(spark, write_feed({"stops": stops + odd, "transfers": rules})))}
    ruled = {(r["from_stop_id"], r["to_stop_id"]) for r in rules}
    expected = {(a["stop_id"], b["stop_id"]): (metres(a, b), a["parent_station"] is not None and a["parent_station"] == b["parent_station"])
                for a in stops for b in stops if a is not b and metres(a, b) <= 500 and (a["stop_id"], b["stop_id"]) not in ruled}
    assert found.keys() == expected.keys() and any(int(k[0][1:]) >= 80 for k in found)
    assert all(abs(found[k][0] - d) < 1e-6 and found[k][1] == same for k, (d, same) in expected.items())


def shared_feed() -> str:
    """Two operators that share a station; one route and what hangs on it belong to nobody known."""
    return write_feed({
        "agency": [{"agency_id": "x"}, {"agency_id": "y"}],
        "routes": [{"route_id": "rx", "agency_id": "x"}, {"route_id": "ry", "agency_id": "y"}, {"route_id": "r?", "agency_id": "z"}],
        "calendar": [{"service_id": "s"}],
        "calendar_dates": [{"service_id": "s", "date": "20260301"}, {"service_id": "u", "date": "20260301"}],
        "trips": [{"trip_id": "tx", "route_id": "rx", "service_id": "s"}, {"trip_id": "ty", "route_id": "ry", "service_id": "s"},
                  {"trip_id": "t?", "route_id": "r?", "service_id": "s"}, {"trip_id": "free"}],
        "stops": [{"stop_id": "A"}, {"stop_id": "A1", "parent_station": "A"}, {"stop_id": "B"}],
        "stop_times": [{"trip_id": t, "stop_sequence": 1, "stop_id": s} for t, s in (("tx", "A1"), ("ty", "A1"), ("ty2", "A1"), ("t?", "B"), ("free", "gone"))]
        + [{"trip_id": "ty", "stop_sequence": 2, "stop_id": "B"}],
        "transfers": [{"from_stop_id": "A1", "to_stop_id": "A"}, {"from_stop_id": "A1", "to_stop_id": "B", "from_trip_id": "ty"}, {"from_stop_id": "A", "to_stop_id": "A", "to_trip_id": "t?"}],
        "feed_info": [{"feed_id": "f"}],
    })


def test_trains_of_random_days_match_a_count_by_hand(spark):
    """Trips of services with different dates, counted over many batches, one row for each service, station and minute."""
    rng = random.Random(8)
    services = {f"s{i}": sorted(rng.sample(range(1, 29), rng.randint(1, 20))) for i in range(5)}
    trips = [(f"s{rng.randrange(5)}", rng.choice("ABC"), at := rng.randrange(60), rng.choice("ABC"), at + rng.randint(1, 30)) for _ in range(80)]
    feed = write_feed({
        "stops": [{"stop_id": s} for s in "ABC"],
        "calendar_dates": [{"service_id": s, "date": f"202602{d:02d}", "exception_type": 1} for s, days in services.items() for d in days],
        "trips": [{"trip_id": f"t{i}", "service_id": t[0]} for i, t in enumerate(trips)],
        "stop_times": [{"trip_id": f"t{i}", "stop_sequence": n, "stop_id": stop, "departure_time": f"{23 + at // 60}:{at % 60:02d}:00"}
                       for i, t in enumerate(trips) for n, (stop, at) in enumerate((t[1:3], t[3:5]))],
    })
    expected = {}
    for day in {d for days in services.values() for d in days}:
        run = [t for t in trips if day in services[t[0]]]
        ahead = [max(0, *(sum((t[1] == s and t[2] <= m) - (t[3] == s and t[4] <= m) for t in run) for m in range(90))) for s in "ABC"]
        if run:
            expected[day] = (len(run), sum(ahead))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert {r[0].day: r[1:] for r in rows(planning.trains_needed(spark, feed))} == expected
    finally:
        spark.conf.set(size, before)


def test_train_counts_are_not_repeated_for_each_date(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([len(batch)]), pa.array([0])], ["date", "trips", "trains"])

    monkeypatch.setattr(planning, "_trains_by_date", count_rows)
    feed = write_feed({
        "stops": [{"stop_id": s} for s in "AB"],
        "calendar": [{"service_id": "s", **DAILY, "start_date": "20260101", "end_date": "20261231"}],
        "trips": [{"trip_id": "t", "service_id": "s"}],
        "stop_times": [{"trip_id": "t", "stop_sequence": i, "stop_id": s, "departure_time": f"0{8 + i}:00:00"} for i, s in enumerate("AB")],
    })
    assert [r[1] for r in rows(planning.trains_needed(spark, feed))] == [2]
