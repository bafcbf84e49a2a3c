"""Randomised checks of the core rules against plain-Python versions."""

import random
from decimal import ROUND_HALF_UP, Decimal

from feedkit import rows, write_feed
from hypothesis import given, settings
from hypothesis import strategies as st

from railgrid.plans import reports
from railgrid.sources.loaded import loaded


def _expected_first_rows(data):
    seen, out = set(), []
    for r in data:
        key = (r["trip_id"], r["stop_sequence"])
        if None in key:
            out.append(r)
        elif key not in seen:
            seen.add(key)
            out.append(r)
    return out


def test_first_row_per_key_matches_a_sequential_scan(spark):
    for seed in range(3):
        rng = random.Random(seed)
        data = []
        for _ in range(300):
            data.append(
                {
                    "trip_id": rng.choice(["T1", "T2", "T3", "", None]),
                    "stop_sequence": rng.choice([1, 2, 3, None]),
                    "stop_id": rng.choice(["A", "B", ""]),
                    "departure_time": rng.choice(["08:00:00", "25:10:00", "7:05:00", "", None]),
                }
            )
        cuts = sorted(rng.sample(range(1, 300), 4))
        chunks = [b - a for a, b in zip([0, *cuts], [*cuts, 300])]
        feed = write_feed({"stop_times": data}, chunks={"stop_times": chunks})
        norm = [{k: (None if v == "" else v) for k, v in r.items()} for r in data]
        expected = _expected_first_rows(norm)
        cols = ["trip_id", "stop_sequence", "stop_id", "departure_time"]
        got = rows(loaded(spark, feed, "stop_times", cols))
        assert sorted(got, key=str) == sorted([tuple(r[c] for c in cols) for r in expected], key=str)
        hours = {}
        for r in expected:
            t = r["departure_time"]
            if t is not None:
                lead = t[:2].lstrip(" ")
                digits = "".join(ch for ch in lead if ch.isdigit())
                h = int(digits) % 24 if digits and lead[0].isdigit() else 0
                hours[h] = hours.get(h, 0) + 1
        got_hours = dict(rows(reports.peak_hour(spark, feed)))
        assert got_hours == hours


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=50, max_size=50))
def test_percent_matches_decimal_half_up(spark, pairs):
    from railgrid.functions import percent_half_up

    pairs = [(min(a, b * 3), b) for a, b in pairs] + [(201, 20000), (1, 8), (5, 8), (1, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(percent_half_up("a", "b")).collect()]
    want = [float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for a, b in pairs]
    assert got == want
