"""Scalar expressions: lenient hours, service times, dates, percentages, text matching."""

from railgrid.functions import (
    clock_hour,
    contains_any_ascii_ci,
    is_valid_time,
    leading_int,
    parse_date,
    percent_half_up,
    service_minutes,
    strip_spaces,
)


def test_clock_hour_reads_leading_integer_of_first_two_characters(spark):
    df = spark.createDataFrame(
        [("25:10:00",), ("7:05:00",), ("24:60:00",), ("--:--",), ("",), (None,), (" 3:00:00",), ("-5:00:00",)],
        "t string",
    )
    got = [r[0] for r in df.select(clock_hour("t")).collect()]
    assert got == [1, 7, 0, 0, 0, None, 3, -5]


def test_leading_int(spark):
    df = spark.createDataFrame([("12ab",), ("  +4",), ("x1",), ("-",)], "t string")
    assert [r[0] for r in df.select(leading_int("t")).collect()] == [12, 4, 0, 0]


def test_service_time_validity_and_minutes(spark):
    df = spark.createDataFrame(
        [("7:05:00",), ("25:10:00",), ("24:60:00",), ("--:--",), ("47:59:59",), ("48:00:00",), (None,), ("07:5:00",)],
        "t string",
    )
    got = df.select(is_valid_time("t"), service_minutes("t")).collect()
    assert [tuple(r) for r in got] == [
        (True, 425),
        (True, 1510),
        (False, None),
        (False, None),
        (True, 47 * 60 + 59),
        (False, None),
        (False, None),
        (False, None),
    ]


def test_parse_date_requires_eight_digits_forming_a_real_date(spark):
    df = spark.createDataFrame([("20260301",), ("2026-03-01",), ("20260230",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert str(got[0]) == "2026-03-01"
    assert got[1:] == [None, None, None, None]


def test_percent_rounds_half_up_from_the_exact_value(spark):
    df = spark.createDataFrame([(201, 20000), (1, 0), (1, 3), (2, 3), (5, 1), (0, 7)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_up("a", "b")).collect()]
    assert got == [1.01, None, 33.33, 66.67, 500.0, 0.0]


def test_contains_any_ignores_ascii_case_only(spark):
    df = spark.createDataFrame(
        [("BRUSSELS-CENTRAL bus terminal",), ("Brüssel-Zentral",), ("xx bruxelles-central",), (None,), ("Omnibus",)],
        "t string",
    )
    names = ["Brussels-Central", "Bruxelles-Central", "Brussel-Centraal"]
    got = [r[0] for r in df.select(contains_any_ascii_ci("t", names)).collect()]
    assert got == [True, False, True, None, False]
    bus = [r[0] for r in df.select(contains_any_ascii_ci("t", ["bus"])).collect()]
    assert bus == [True, False, False, None, True]
    accent = spark.createDataFrame([("ÉTÉ",)], "t string")
    assert accent.select(contains_any_ascii_ci("t", ["été"])).first()[0] is False


def test_strip_spaces_only_removes_outer_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\tx ",)], "t string")
    assert [r[0] for r in df.select(strip_spaces("t")).collect()] == ["a b", "\tx"]


def test_expressions_run_without_python(spark):
    df = spark.createDataFrame([("25:10:00",)], "t string").select(clock_hour("t"), service_minutes("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
