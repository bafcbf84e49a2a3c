"""Sketch-based statistics stay within their stated error of the exact answers."""

import os

from conftest import data_root
from pyspark.sql import functions as F

from railgrid.plans import approx
from railgrid.sources.loaded import loaded


def test_distinct_trips_per_stop_within_five_percent(spark):
    feed = os.path.join(data_root(), "sf0.01")
    got = approx.approx_distinct_trips_per_stop(spark, feed)
    exact = (
        loaded(spark, feed, "stop_times", ["stop_id", "trip_id"])
        .where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.count_distinct("trip_id").alias("truth"), F.count(F.lit(1)).alias("calls"))
    )
    joined = got.join(exact, "stop_id").collect()
    assert len(joined) == exact.count()
    close = [abs(r["approx_trips"] - r["truth"]) <= 0.05 * r["truth"] for r in joined]
    assert sum(close) >= 0.95 * len(close)
    assert all(r["approx_trips"] <= r["exact_calls"] == r["calls"] for r in joined)


def test_top_headsigns_meet_the_heavy_hitter_bounds(spark):
    for folder in ("sf0.01", "odd"):
        feed = os.path.join(data_root(), folder)
        trips = loaded(spark, feed, "trips", ["trip_headsign"]).where(F.col("trip_headsign").isNotNull())
        n = trips.count()
        truth = {r[0]: r[1] for r in trips.groupBy("trip_headsign").count().collect()}
        got = {r[0]: r[1] for r in approx.approx_top_headsigns(spark, feed).collect()}
        for h, c in truth.items():
            if c > 0.01 * n:
                assert h in got
        for h, c in got.items():
            assert truth[h] >= 0.005 * n
            assert abs(c - truth[h]) <= 0.001 * n


def test_top_headsigns_with_few_counters_still_bounded(spark):
    feed = os.path.join(data_root(), "sf0.01")
    trips = loaded(spark, feed, "trips", ["trip_headsign"]).where(F.col("trip_headsign").isNotNull())
    n = trips.count()
    truth = {r[0]: r[1] for r in trips.groupBy("trip_headsign").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_headsigns(spark, feed, share=0.05, counters=40).collect()}
    for h, c in got.items():
        assert truth[h] - n / 41 <= c <= truth[h]
    for h, c in truth.items():
        if c > 0.05 * n:
            assert h in got
