"""The bucketed previous-row operator equals a plain per-group lag."""

import random

from feedkit import rows, write_feed
from pyspark.sql import Window
from pyspark.sql import functions as F

from railgrid.operators.sequence import with_previous
from railgrid.plans import trips


def test_previous_row_matches_plain_lag_across_bucket_edges(spark):
    rng = random.Random(5)
    data = []
    for g in range(4):
        seqs = rng.sample(range(0, 60), 25)
        data += [(f"g{g}", s, rng.randint(0, 100)) for s in seqs]
    df = spark.createDataFrame(data, "g string, seq long, v long")
    plain = df.select(
        "g", "seq", "v",
        F.lag("seq").over(Window.partitionBy("g").orderBy("seq")).alias("p_seq"),
        F.lag("v").over(Window.partitionBy("g").orderBy("seq")).alias("p_v"),
    )
    for width in (1, 3, 7, 1000):
        got = with_previous(df, "g", "seq", ["v"], bucket_width=width).select("g", "seq", "v", "prev_seq", "prev_v")
        assert sorted(rows(got), key=str) == sorted(rows(plain), key=str)


def test_time_order_violations_with_small_buckets(spark):
    calls = [
        {"trip_id": "T", "stop_sequence": s, "departure_time": t}
        for s, t in [(1, "08:00:00"), (2, "08:10:00"), (3, None), (5, "08:05:00"), (9, "xx"), (10, "08:05:00"),
                     (11, "08:04:30"), (20, "09:00:00")]
    ]
    feed = write_feed({"stop_times": calls})
    expected = [("T", 5, "08:05:00", 2, "08:10:00"), ("T", 11, "08:04:30", 10, "08:05:00")]
    for width in (1, 2, 4096):
        got = sorted(rows(trips.time_order_violations(spark, feed, bucket_width=width)))
        assert got == expected
