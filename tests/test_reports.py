"""The five reports and their variants on hand-built feeds with the tricky cases."""

from feedkit import rows, write_feed

from railgrid.plans import reports


def _call(trip, seq, stop=None, dep=None, arr=None):
    return {"trip_id": trip, "stop_sequence": seq, "stop_id": stop, "departure_time": dep, "arrival_time": arr}


def test_peak_hour_folds_service_times_and_skips_null(spark):
    feed = write_feed(
        {
            "stop_times": [
                _call("T1", 1, dep="25:10:00"),
                _call("T1", 2, dep="01:00:00"),
                _call("T1", 3, dep="7:05:00"),
                _call("T1", 4, dep="xx"),
                _call("T1", 5, dep=None),
                _call("T1", 6, dep=""),
                # A repeated key with another time does not count again.
                _call("T1", 1, dep="09:00:00"),
            ]
        }
    )
    assert rows(reports.peak_hour(spark, feed)) == [(1, 2), (0, 1), (7, 1)]


def _stops_two_central_stations():
    return [
        {"stop_id": "N0", "stop_name": "Bruxelles-Central", "location_type": 1},
        {"stop_id": "N1", "stop_name": "BRUSSEL-CENTRAAL", "location_type": 1},
        {"stop_id": "N2", "stop_name": "Brüssel-Zentral", "location_type": 1},
        {"stop_id": "P0", "parent_station": "N0", "platform_code": "1"},
        {"stop_id": "P1", "parent_station": "N1", "platform_code": "1"},
        {"stop_id": "P2", "parent_station": "N0", "platform_code": None},
        {"stop_id": "P3", "parent_station": None, "platform_code": "9"},
        {"stop_id": "P4", "parent_station": "N2", "platform_code": "7"},
        {"stop_id": "P5", "parent_station": "N0", "platform_code": " 3"},
    ]


def test_platform_bottlenecks_merge_codes_and_skip_unmatched(spark):
    calls = [_call("T1", 1, "P0"), _call("T2", 1, "P1"), _call("T3", 1, "P2"), _call("T4", 1, "P3"),
             _call("T5", 1, "P4"), _call("T6", 1, "P5")]
    feed = write_feed({"stops": _stops_two_central_stations(), "stop_times": calls})
    assert rows(reports.platform_bottlenecks(spark, feed)) == [("1", 2), (" 3", 1)]


def test_platform_ties_take_lowest_codes(spark):
    stops = [{"stop_id": "N0", "stop_name": "Bruxelles-Central"}] + [
        {"stop_id": f"P{c}", "parent_station": "N0", "platform_code": c} for c in ["4", "2", "3", "1"]
    ]
    calls = [_call(f"T{c}", 1, f"P{c}") for c in ["4", "2", "3", "1"]]
    feed = write_feed({"stops": stops, "stop_times": calls})
    assert rows(reports.platform_bottlenecks(spark, feed)) == [("1", 1), ("2", 1), ("3", 1)]


def test_morning_destinations_use_the_lowest_sequence_and_text_order(spark):
    calls = [
        _call("A", 3, dep="11:59:59"),
        _call("B", 1, dep="12:00:00"),
        _call("C", 1, dep="7:05:00"),
        _call("D", 1, dep="24:10:00"),
        _call("E", 2, dep=None),
        _call("E", 10, dep="08:00:00"),
        _call("F", 1, dep="06:00:00"),
    ]
    trips = [{"trip_id": t, "trip_headsign": "X"} for t in "ABCDE"] + [{"trip_id": "F", "trip_headsign": None}]
    feed = write_feed({"stop_times": calls, "trips": trips})
    assert rows(reports.morning_destinations(spark, feed)) == [("X", 1)]


def test_service_frequency_classes_keep_the_gap_at_five(spark):
    calendar = [{"service_id": f"S{n}"} for n in (0, 1, 2, 4, 5, 6)]
    trips = [{"trip_id": f"S{n}-{i}", "service_id": f"S{n}"} for n in (0, 1, 2, 4, 5, 6) for i in range(n)]
    trips.append({"trip_id": "orphan", "service_id": "S99"})
    feed = write_feed({"calendar": calendar, "trips": trips})
    assert rows(reports.service_frequency(spark, feed)) == [
        ("Low Frequency/Special", 3, 50.0),
        ("Medium Frequency", 2, 33.33),
        ("High Frequency", 1, 16.67),
    ]


def test_accessibility_sums_raw_flags_and_lowest_amenity_counts_ones(spark):
    routes = [
        {"route_id": "R1", "route_short_name": "IC", "route_long_name": "A — B"},
        {"route_id": "R2", "route_short_name": "Bus"},
        {"route_id": "R3", "route_short_name": "L", "route_long_name": "Airbus Works"},
        {"route_id": "R4", "route_short_name": "S1"},
        {"route_id": "R5"},
    ]
    bikes = [1, 1, 1, 0, None, None]
    trips = [{"trip_id": f"R1-{i}", "route_id": "R1", "wheelchair_accessible": 2, "bikes_allowed": b}
             for i, b in enumerate(bikes)]
    trips += [{"trip_id": f"R2-{i}", "route_id": "R2"} for i in range(7)]
    trips += [{"trip_id": f"R3-{i}", "route_id": "R3"} for i in range(7)]
    trips += [{"trip_id": f"R4-{i}", "route_id": "R4"} for i in range(5)]
    trips += [{"trip_id": f"R5-{i}", "route_id": "R5", "wheelchair_accessible": 1} for i in range(6)]
    feed = write_feed({"routes": routes, "trips": trips})
    got = rows(reports.accessibility_audit(spark, feed))
    assert got == [
        ("IC", "A — B", 6, 200.0, 50.0, 50.0),
        ("(no_short_name)", "(no_long_name)", 6, 100.0, 0.0, 100.0),
    ]
    low = rows(reports.lowest_amenity_routes(spark, feed))
    assert low[0] == ("R1", "IC", "A — B", 6, 0, 3, 3, 0.0, 50.0, 50.0)
    assert low[1][0] == "R5"


def test_weekly_frequency_counts_days_per_active_week(spark):
    calendar = [
        # Mon-Fri for two weeks: 5 per week.
        {"service_id": "W", "monday": 1, "tuesday": 1, "wednesday": 1, "thursday": 1, "friday": 1,
         "saturday": 0, "sunday": 0, "start_date": "20260105", "end_date": "20260118"},
        # Weekends only: 2 per week.
        {"service_id": "E", "saturday": 1, "sunday": 1, "start_date": "20260105", "end_date": "20260118"},
        # Invalid range text: no pattern.
        {"service_id": "X", "monday": 1, "start_date": "2026-01-05", "end_date": "20260118"},
        # Every day of one week: 7 per week.
        {"service_id": "H", "monday": 1, "tuesday": 1, "wednesday": 1, "thursday": 1, "friday": 1,
         "saturday": 1, "sunday": 1, "start_date": "20260105", "end_date": "20260111"},
    ]
    dates = [
        # W loses one weekday: 9 dates over 2 weeks gives 4.
        {"service_id": "W", "date": "20260107", "exception_type": 2},
        # D exists only as one added date.
        {"service_id": "D", "date": "20260107", "exception_type": 1},
        {"service_id": "D", "date": "20260108", "exception_type": None},
    ]
    feed = write_feed({"calendar": calendar, "calendar_dates": dates})
    got = rows(reports.weekly_frequency(spark, feed))
    assert got == [("Low Frequency/Special", 2, 40.0), ("Medium Frequency", 2, 40.0), ("High Frequency", 1, 20.0)]


def test_peak_hour_by_operating_days_weights_by_active_dates(spark):
    calendar = [{"service_id": "S", "monday": 1, "start_date": "20260105", "end_date": "20260118"}]
    trips = [{"trip_id": "T1", "service_id": "S"}, {"trip_id": "T2", "service_id": "none"}]
    calls = [_call("T1", 1, dep="08:00:00"), _call("T1", 2, dep="09:00:00"), _call("T2", 1, dep="10:00:00"),
             _call("T3", 1, dep="11:00:00")]
    feed = write_feed({"calendar": calendar, "trips": trips, "stop_times": calls})
    assert rows(reports.peak_hour_by_operating_days(spark, feed)) == [(8, 2), (9, 2), (10, 0)]
