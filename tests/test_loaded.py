"""The loaded form: '' as NULL, first row per key in table order, NULL keys kept."""

import os
import sys

from feedkit import rows, write_feed, write_table

from railgrid.sources.loaded import loaded


def _st(trip, seq, stop, dep):
    return {"trip_id": trip, "stop_sequence": seq, "stop_id": stop, "departure_time": dep}


def test_first_row_per_key_follows_files_then_rows(spark):
    feed = write_feed(
        {
            "stop_times": [
                _st("T1", 1, "A", "08:00:00"),
                _st("T1", 2, "B", "08:10:00"),
                _st("T1", 1, "Z", "09:00:00"),
                # Second file: a late repeat of an earlier key, and a new key.
                _st("T1", 2, "Y", "09:10:00"),
                _st("T2", 1, "C", ""),
                _st("T2", 1, "D", "10:00:00"),
            ]
        },
        chunks={"stop_times": [3, 3]},
    )
    got = sorted(rows(loaded(spark, feed, "stop_times", ["trip_id", "stop_sequence", "stop_id", "departure_time"])))
    assert got == [("T1", 1, "A", "08:00:00"), ("T1", 2, "B", "08:10:00"), ("T2", 1, "C", None)]


def test_rows_with_null_key_parts_all_stay(spark):
    feed = write_feed(
        {
            "transfers": [
                {"from_stop_id": "A", "to_stop_id": "B", "transfer_type": 2, "min_transfer_time": 60},
                {"from_stop_id": "A", "to_stop_id": "B", "transfer_type": 2, "min_transfer_time": 60},
                {"from_stop_id": "A", "to_stop_id": "B", "from_trip_id": "T1", "to_trip_id": "T2", "transfer_type": 1},
                {"from_stop_id": "A", "to_stop_id": "B", "from_trip_id": "T1", "to_trip_id": "T2", "transfer_type": 0},
                {"from_stop_id": "A", "to_stop_id": "B", "from_trip_id": "", "to_trip_id": "", "transfer_type": 3},
            ]
        }
    )
    got = rows(loaded(spark, feed, "transfers", ["from_trip_id", "transfer_type"]))
    assert sorted(got, key=str) == sorted([(None, 2), (None, 2), ("T1", 1), (None, 3)], key=str)


def test_empty_text_is_null_but_spaces_stay(spark):
    feed = write_feed({"stops": [{"stop_id": "S1", "stop_name": " ", "platform_code": ""}]})
    assert rows(loaded(spark, feed, "stops", ["stop_id", "stop_name", "platform_code"])) == [("S1", " ", None)]


def test_translations_rule(spark):
    # Made-up translation rows for the test.
    base = {"table_name": "stops", "field_name": "stop_name", "language": "nl"}
    feed = write_feed(
        {
            "translations": [
                {**base, "field_value": "Gare", "translation": "Station", "record_id": "S1"},
                {**base, "field_value": "Gare", "translation": "Other", "record_id": "S2"},
                {**base, "field_value": None, "translation": "X"},
                {**base, "field_value": "", "translation": "X", "record_id": ""},
                {**base, "field_value": None, "translation": "Y"},
            ]
        }
    )
    got = rows(loaded(spark, feed, "translations", ["field_value", "translation", "record_id"]))
    assert sorted(got, key=str) == sorted([("Gare", "Station", "S1"), (None, "X", None), (None, "Y", None)], key=str)


def test_hash_path_orders_files_before_rows(spark):
    from railgrid.plans import reports

    # The first copy of key (K, 1) sits at row 3 of the first file; a later
    # copy at row 0 of the second file must not win.
    feed = write_feed(
        {
            "stop_times": [
                _st("A", 1, "S", "05:00:00"),
                _st("B", 1, "S", "05:00:00"),
                _st("C", 1, "S", "05:00:00"),
                _st("K", 1, "S", "08:00:00"),
                _st("K", 1, "S", "09:00:00"),
            ]
        },
        chunks={"stop_times": [4, 1]},
    )
    assert rows(reports.peak_hour(spark, feed)) == [(5, 3), (8, 1)]


def test_many_files_are_numbered_through_a_join(spark):
    from railgrid.plans import reports

    calls = [_st("A", 1, "S", "05:00:00"), _st("B", 1, "S", "05:00:00"), _st("C", 1, "S", "05:00:00"),
             _st("K", 1, "S", "08:00:00"), _st("K", 1, "S", "09:00:00"), _st("K", 1, "S", "10:00:00")]
    feed = write_feed({"stop_times": calls}, chunks={"stop_times": [4, 1, 1]})
    assert rows(reports.peak_hour(spark, feed)) == [(5, 3), (8, 1)]


def test_rows_are_grouped_without_their_file_s_path(spark):
    """A table of two files in a folder with a space in its name: file order counts, but no row carries a path."""
    root = os.path.join(write_feed({}), "my feed é %20")
    os.makedirs(root)
    write_table(root, "stop_times", [_st("T1", 1, "A", "08:00:00"), _st("T1", 1, "B", "07:00:00")], chunks=[1, 1])
    got = loaded(spark, root, "stop_times", ["trip_id", "stop_id"])
    assert rows(got) == [("T1", "A")]
    grouping = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert grouping and not any("_src_file" in line for line in grouping)


def test_only_calls_whose_key_repeats_are_moved(spark, monkeypatch):
    calls = [_st("T1", 1, "A", "08:00:00"), _st("T1", 2, "B", "08:10:00"), _st("T2", 1, "C", ""), _st("T1", 1, "Z", "09:00:00"),
             _st(None, 1, "D", ""), _st("", 1, "E", "")]
    feed = write_feed({"stop_times": calls}, chunks={"stop_times": [2, 4]})
    got = loaded(spark, feed, "stop_times", ["trip_id", "stop_id"])
    assert sorted(rows(got), key=str) == [("T1", "A"), ("T1", "B"), ("T2", "C"), (None, "D"), (None, "E")]
    union, kinds = got._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi"), ("Union", "Join LeftAnti")
    assert union[0].startswith(kinds[0]) and "Aggregate" not in union[0].split(kinds[1])[0]
    # With few places for marks, keys share them, and the rows are the same.
    monkeypatch.setattr(sys.modules[loaded.__module__], "MARKS", 1)
    assert sorted(r[0] for r in rows(loaded(spark, feed, "stop_times", ["stop_id"]))) == ["A", "B", "C", "D", "E"]
