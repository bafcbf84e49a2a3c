"""Plan shape: built-in operators only, pruned scans, no cartesian products."""

import os
import re

from conftest import data_root

from railgrid.plans import reports, stations, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_peak_hour_reads_only_the_columns_it_needs(spark):
    feed = os.path.join(data_root(), "sf0.001")
    df = reports.peak_hour(spark, feed)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<trip_id:string,stop_sequence:bigint,departure_time:string" in plan
    assert "stop_headsign" not in plan and "shape_dist_traveled" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    feed = os.path.join(data_root(), "sf0.001")
    before = sorted(tuple(r) for r in stations.departures_by_station_hour(spark, feed).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in stations.departures_by_station_hour(spark, feed).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_route_counts_move_calls_only_to_their_trips(spark):
    """No grouping of calls by trip and stop comes before they meet their trips."""
    plan = _plan(trips.route_trip_counts(spark, os.path.join(data_root(), "sf0.001")))
    assert "Exchange hashpartitioning" in plan
    assert not re.search(r"hashpartitioning\(trip_id#\d+, stop_id#", plan)
