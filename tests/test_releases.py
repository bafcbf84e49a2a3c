"""Stores as a source for reports, and successive releases of invented feeds."""

from __future__ import annotations

from collections import Counter

import pytest

from railgrid.plans import network, reports, stations, trips
from tests.feedkit import rows, write_feed


QUERIES = [reports.weekly_frequency, stations.busiest_stations,
           trips.trip_summary, network.stop_root_station]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_files_don_t_shuffle_rows_by_file(spark):
    calls = [{"trip_id": f"t{i % 90}", "stop_sequence": i % 4, "stop_id": "s", "departure_time": f"{i % 24:02d}:00:00"} for i in range(600)]
    feed = write_feed({"stop_times": calls}, {"stop_times": [2] * 300})
    found = reports.peak_hour(spark, feed)
    first = {}
    for c in calls:
        first.setdefault((c["trip_id"], c["stop_sequence"]), int(c["departure_time"][:2]))
    assert dict(rows(found)) == Counter(first.values())
    plan = plan_of(found)
    assert plan.count("Exchange hashpartitioning") == 2 * (2 if "Initial Plan" in plan else 1)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(_file_key" not in plan


RELEASES = {
    "2026-01/a/stops.txt": ["stop_id,stop_name", '1,Gate 5" north', "2,B", "2,C"],
    "2026-01/a/trips.txt": ["trip_id,route_id", "t1,r9"],
    "2026-02/a/stops.txt": ["stop_id,colour", "3,red"],
    "2026-03/a/stops.txt": ["stop_id", "4"],
    "2026-03/a/stop_times.txt": ["trip_id,stop_sequence", "t1,x"],
    "2026-04/a/stops.txt": ["stop_name,stop_id", "changed,1", "D,5"],
}


def feed_lines(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(p, i, line) for p, lines in files.items() for i, line in enumerate(lines)], "path string, line_id long, line string")
