"""Approximate and sketch-based statistics for very large stop_times tables.

* distinct trips per stop: HyperLogLog++ (``approx_count_distinct``), merged
  map-side, so a hub stop costs one sketch per input split;
* departure quantiles per station: calls are first reduced to a histogram
  per (stop, service minute); minutes only span 0..2879, so the quantile is
  read exactly from at most 2,880 buckets per station;
* heavy-hitter headsigns: Misra-Gries summaries built per partition and
  merged, keeping at most ``counters`` candidates per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgrid.functions import service_minutes
from railgrid.operators.stations import call_station_map
from railgrid.sources.loaded import Feed, loaded


def approx_distinct_trips_per_stop(
    spark: SparkSession, feed_dir: Feed, relative_error: float = 0.02
) -> DataFrame:
    """Exact calls and estimated distinct trips per stop.

    With a relative standard error of 2%, 95% of estimates fall within about
    4% of the truth. An estimate never exceeds the stop's exact call count.
    """
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "trip_id"]).where(F.col("stop_id").isNotNull())
    per_stop = st.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("exact_calls"),
        F.approx_count_distinct("trip_id", rsd=relative_error).alias("_approx"),
    )
    return per_stop.select("stop_id", "exact_calls", F.least("_approx", "exact_calls").cast("bigint").alias("approx_trips"))


def approx_departure_quantiles(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Median and 90th-percentile departure minute per station.

    The value reported for quantile q is the smallest minute whose running
    count reaches ``ceil(q * n)``, read from the station's minute histogram.
    """
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "departure_time"])
    minutes = service_minutes("departure_time")
    per_stop_minute = (
        st.where(F.col("stop_id").isNotNull() & minutes.isNotNull())
        .groupBy("stop_id", minutes.alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stops = loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"])
    per_station_minute = (
        per_stop_minute.join(call_station_map(stops), "stop_id")
        .groupBy("station_id", "_m")
        .agg(F.sum("_n").alias("_n"))
    )
    w = Window.partitionBy("station_id")
    running = per_station_minute.select(
        "station_id",
        "_m",
        F.sum("_n").over(w.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(w).alias("_total"),
    )
    p50 = F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * 0.5), F.col("_m")))
    p90 = F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * 0.9), F.col("_m")))
    return running.groupBy("station_id").agg(
        F.first("_total").cast("bigint").alias("departures"),
        p50.cast("bigint").alias("p50_minute"),
        p90.cast("bigint").alias("p90_minute"),
    )


def approx_top_headsigns(
    spark: SparkSession, feed_dir: Feed, share: float = 0.01, counters: int = 2000
) -> DataFrame:
    """Headsigns above ``share`` of all trips with a headsign, with approximate counts.

    Each partition turns its headsign counts into a Misra-Gries summary of
    ``counters`` entries (each count low by at most n/(counters+1)); summaries
    are summed per headsign and reduced once more. A reported count is at most
    N/(counters+1) below the true one, so every headsign above ``share`` of N
    is kept, and none below ``share - 2/(counters+1)`` of N is.
    """
    trips = loaded(spark, feed_dir, "trips", ["trip_headsign"]).where(F.col("trip_headsign").isNotNull())

    # Kept free of module-level helpers so executors need only pandas.
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            vc = batch["trip_headsign"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > counters:
                ordered = counts.sort_values(ascending=False)
                kept = ordered.iloc[:counters] - ordered.iloc[counters]
                counts = kept[kept > 0]
        if counts is not None and len(counts):
            yield pd.DataFrame({"trip_headsign": counts.index.astype(str), "_c": counts.values.astype("int64")})

    partials = trips.mapInPandas(summarize, "trip_headsign string, _c long")
    merged = partials.groupBy("trip_headsign").agg(F.sum("_c").alias("_c"))
    # Reduce the merged summary once more: subtract its (counters+1)-th
    # largest count. Only counters+1 rows are ordered to find it.
    head = merged.orderBy(F.desc("_c"), F.asc("trip_headsign")).limit(counters + 1)
    stats = head.agg(F.count(F.lit(1)).alias("n"), F.min("_c").alias("low")).first()
    cut = stats["low"] if stats["n"] > counters else 0
    top = merged.where(F.col("_c") > cut).select("trip_headsign", (F.col("_c") - cut).alias("approx_count"))
    total = trips.count()
    threshold = (share - 1.0 / (counters + 1)) * total
    return top.where(F.col("approx_count") > threshold).select(
        "trip_headsign", F.col("approx_count").cast("bigint")
    )
