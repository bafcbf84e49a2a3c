"""Iterative graph operators against brute force on small graphs."""

import itertools
import random

from feedkit import rows, write_feed
from pyspark.sql import functions as F

from railgrid.operators import graph
from railgrid.operators.graph import bfs_levels, follow_to_root, reachable_counts, transitive_closure
from railgrid.plans import network


def test_follow_to_root_handles_chains_cycles_and_roots(spark):
    nodes = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", None), ("x", "y"), ("y", "x"), ("z", "x"), ("r", None)],
        "id string, next string",
    )
    got = {r["id"]: (r["root"], r["depth"]) for r in follow_to_root(nodes).collect()}
    assert got == {"a": ("c", 2), "b": ("c", 1), "c": ("c", 0), "x": (None, None), "y": (None, None),
                   "z": (None, None), "r": ("r", 0)}


def _brute_closure(edges):
    reach = set(edges)
    while True:
        extra = {(a, d) for (a, b), (c, d) in itertools.product(reach, edges) if b == c} - reach
        if not extra:
            return reach
        reach |= extra


def test_transitive_closure_and_bfs_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "f"), ("d", "g")]
    df = spark.createDataFrame(edges, "src string, dst string")
    assert set(rows(transitive_closure(df))) == _brute_closure(set(edges))
    levels = dict(rows(bfs_levels(df, "a")))
    assert levels == {"b": 1, "c": 2, "a": 3, "d": 3, "g": 4}


def test_bfs_works_out_its_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(node: str) -> str:
        seen.add(1)
        return node

    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(5)], "src string, dst string")
    levels = bfs_levels(chain.select(F.udf(noted, "string")("src").alias("src"), "dst"), "0")
    assert dict(rows(levels)) == {str(i): i for i in range(1, 6)}
    assert seen.value == 5


def test_reachable_counts_follow_paths_between_components_only(spark, monkeypatch):
    """Two rings of stations, a way from one to the other and a branch: a closure of single stations would have 100 pairs more."""
    ring = lambda name, n: [(f"{name}{i}", f"{name}{(i + 1) % n}") for i in range(n)]
    edges = {*ring("a", 8), *ring("b", 6), ("a3", "b2"), ("b1", "x"), ("x", "y"), ("z", "a0")}
    followed = []
    monkeypatch.setattr(graph, "transitive_closure", lambda e: followed.append(out := transitive_closure(e)) or out)
    got = dict(rows(reachable_counts(spark.createDataFrame(list(edges), "src string, dst string"))))
    closure = _brute_closure(edges)
    assert got == {n: sum(a == n for a, _ in closure) for e in edges for n in e}
    # z, a, b, x and y stand in a row.
    assert followed[0].count() == 10


def test_reachable_counts_match_brute_force_on_a_random_graph(spark):
    draw = random.Random(5)
    edges = {(a, b) for a, b in ((draw.randrange(25), draw.randrange(25)) for _ in range(32)) if a != b}
    closure = _brute_closure(edges)
    got = dict(rows(reachable_counts(spark.createDataFrame(list(edges), "src long, dst long"))))
    assert got == {n: sum(a == n for a, _ in closure) for e in edges for n in e}


def test_stop_root_station_follows_several_levels(spark):
    stops = [
        {"stop_id": "ST", "parent_station": None},
        {"stop_id": "HALL", "parent_station": "ST"},
        {"stop_id": "P1", "parent_station": "HALL"},
        {"stop_id": "P2", "parent_station": "GONE"},
        {"stop_id": "L1", "parent_station": "L2"},
        {"stop_id": "L2", "parent_station": "L1"},
    ]
    got = {r[0]: tuple(r[1:]) for r in rows(network.stop_root_station(spark, write_feed({"stops": stops})))}
    assert got["P1"] == ("ST", 2, False)
    assert got["P2"] == ("P2", 0, True)
    assert got["L1"] == (None, None, False)
    assert got["ST"] == ("ST", 0, False)


def test_reachability_and_fewest_trips(spark):
    stops = [{"stop_id": s} for s in ["A", "B", "C", "D"]]
    calls = []
    for trip, seq in {"t1": ["A", "B"], "t2": ["B", "C"], "t3": ["C", "A"], "t4": ["D", "D"]}.items():
        calls += [{"trip_id": trip, "stop_sequence": i, "stop_id": s} for i, s in enumerate(seq)]
    feed = write_feed({"stops": stops, "stop_times": calls})
    got = {r[0]: (r[1], r[2]) for r in rows(network.station_reachability(spark, feed))}
    assert got == {"A": (1, 3), "B": (1, 3), "C": (1, 3), "D": (0, 0)}
    fewest = dict(rows(network.min_trips_from_station(spark, feed, origin="A")))
    assert fewest == {"B": 1, "C": 2, "A": 3}


def test_earliest_arrival_respects_dates_times_and_changes(spark):
    stops = [{"stop_id": s} for s in ["O", "M", "X"]]
    calendar = [{"service_id": "RUN", "monday": 1, "start_date": "20260105", "end_date": "20260105"},
                {"service_id": "OFF", "tuesday": 1, "start_date": "20260105", "end_date": "20260106"}]
    trips = [{"trip_id": t, "service_id": s} for t, s in [("a", "RUN"), ("b", "RUN"), ("c", "OFF"), ("d", "RUN")]]
    calls = [
        {"trip_id": "a", "stop_sequence": 1, "stop_id": "O", "departure_time": "08:10:00"},
        {"trip_id": "a", "stop_sequence": 2, "stop_id": "M", "arrival_time": "08:30:00"},
        {"trip_id": "b", "stop_sequence": 1, "stop_id": "M", "departure_time": "08:33:00"},
        {"trip_id": "b", "stop_sequence": 2, "stop_id": "X", "arrival_time": "09:00:00"},
        {"trip_id": "d", "stop_sequence": 1, "stop_id": "M", "departure_time": "08:40:00"},
        {"trip_id": "d", "stop_sequence": 2, "stop_id": "X", "arrival_time": "09:10:00"},
        {"trip_id": "c", "stop_sequence": 1, "stop_id": "O", "departure_time": "08:05:00"},
        {"trip_id": "c", "stop_sequence": 2, "stop_id": "X", "arrival_time": "08:20:00"},
    ]
    transfers = [{"from_stop_id": "M", "to_stop_id": "M", "transfer_type": 2, "min_transfer_time": 300}]
    feed = write_feed({"stops": stops, "calendar": calendar, "trips": trips, "stop_times": calls,
                       "transfers": transfers})
    got = {r[0]: (r[1], r[2], r[3]) for r in rows(
        network.earliest_arrival(spark, feed, origin="O", date="20260105", depart_after="08:00:00"))}
    assert got == {"M": (510, "08:30:00", 1), "X": (550, "09:10:00", 2)}
