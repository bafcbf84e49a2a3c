"""The loader: checks before any write, first-wins appends, resume after a stop, CSV text."""

import os
import tempfile

import pytest
from feedkit import rows, write_feed


def _report(df):
    return {r["table_name"]: (r["rows_read"], r["rows_inserted"], r["rows_skipped"], r["status"]) for r in df.collect()}


def _feed():
    return write_feed(
        {
            "agency": [{"agency_id": "A1", "agency_name": "Rail"}, {"agency_id": "A1", "agency_name": "Rail"}],
            "trips": [
                {"trip_id": "T1", "trip_headsign": "North"},
                {"trip_id": "T1", "trip_headsign": "South"},
                {"trip_id": "T2", "trip_headsign": "East"},
            ],
            "transfers": [{"from_stop_id": "S1", "to_stop_id": "S2", "transfer_type": 0}],
            "feed_info": [{"feed_id": None, "feed_version": "1"}, {"feed_id": "f", "feed_version": "2"}],
            "stop_times": [{"trip_id": "T1", "stop_sequence": 1}, {"trip_id": "T1", "stop_sequence": 1}],
            # Made-up translation rows for the test.
            "translations": [
                {"table_name": "stops", "field_name": "stop_name", "language": "nl", "field_value": None,
                 "translation": "x"},
                {"table_name": "stops", "field_name": "stop_name", "language": "nl", "field_value": "",
                 "translation": "x", "record_id": ""},
            ],
        }
    )


def test_csv_read_binds_columns_by_header_name(spark):
    from railgrid.sources.csv_text import read_feed_csv

    # Made-up CSV text for the test: reordered header with a byte-order mark,
    # an integral decimal and a value that is not a number.
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "trips.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿trip_headsign,trip_id,bikes_allowed\nNorth,T1,1.0\nSouth,T2,abc\n")
    got = rows(read_feed_csv(spark, path, "trips").select("trip_id", "trip_headsign", "bikes_allowed", "route_id"))
    assert got == [("T1", "North", 1, None), ("T2", "South", None, None)]
    with open(os.path.join(folder, "bad.txt"), "w", encoding="utf-8") as fh:
        fh.write("trip_id,colour\nT1,red\n")
    with pytest.raises(ValueError, match="colour"):
        read_feed_csv(spark, os.path.join(folder, "bad.txt"), "trips")
