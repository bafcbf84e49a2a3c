"""Stream loads: first row per key across micro-batches, restarts and crashes."""

import os
import shutil
import tempfile

import pytest
from feedkit import rows, write_feed

from railgrid.plans import reports
from railgrid.streaming import loads


def _calls():
    out = []
    for trip in range(6):
        for seq in range(1, 5):
            out.append({"trip_id": f"T{trip}", "stop_sequence": seq, "stop_id": f"P{seq}",
                        "departure_time": f"{6 + trip:02d}:{seq:02d}:00"})
    # Repeats of earlier keys with other values, spread over later files.
    out.append({"trip_id": "T0", "stop_sequence": 1, "stop_id": "Z", "departure_time": "23:00:00"})
    out.append({"trip_id": "T5", "stop_sequence": 4, "stop_id": "Z", "departure_time": "22:00:00"})
    out.append({"trip_id": "T0", "stop_sequence": 1, "stop_id": "Z", "departure_time": "23:00:00"})
    return out


def test_waiting_files_load_in_table_order_whatever_their_times(spark):
    feed = write_feed({"stop_times": _calls()}, chunks={"stop_times": [12, 15]})
    os.utime(f"{feed}/stop_times.parquet/part-00001.parquet", (1_000_000_000, 1_000_000_000))
    hours = loads.peak_hour_stream(spark, feed, tempfile.mkdtemp(prefix="stream-"))
    assert rows(hours) == rows(reports.peak_hour(spark, feed))


def test_trips_stream_report(spark):
    trips = [{"trip_id": "A"}, {"trip_id": "A"}, {"trip_id": None}, {"trip_id": "B"}, {"trip_id": None}]
    feed = write_feed({"trips": trips}, chunks={"trips": [2, 3]})
    got = rows(loads.trips_stream_load(spark, feed, tempfile.mkdtemp(prefix="stream-")))
    assert got == [("trips", 5, 4, 1)]
