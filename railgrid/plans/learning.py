"""Models over the feed with Spark ML: amenity flags and station profiles.

Features are built with DataFrame aggregates (per trip, per station) and fed
to ``pyspark.ml`` estimators, which train with distributed passes over the
rows; nothing is collected to the driver except the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions import clock_hour, service_minutes
from railgrid.operators.graph import cut_lineage
from railgrid.operators.stations import call_station_map
from railgrid.sources.loaded import Feed, first_values, loaded

AMENITY_FLAGS = ("wheelchair_accessible", "bikes_allowed")


def trip_features(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per trip: its flags and the features a model can use.

    route_id, agency_id and route_type come from routes; calls, origin hour
    and scheduled duration from the trip's calls; direction_id from trips.
    """
    trips = loaded(
        spark, feed_dir, "trips", ["trip_id", "route_id", "direction_id", "wheelchair_accessible", "bikes_allowed"]
    ).where(F.col("trip_id").isNotNull())
    routes = loaded(spark, feed_dir, "routes", ["route_id", "agency_id", "route_type"])
    departs = {"minute": service_minutes("departure_time")}
    calls = first_values(spark, feed_dir, "stop_times", departs, ["departure_time"]).where("trip_id IS NOT NULL")
    per_trip = calls.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("minute").alias("_first"),
        F.max("minute").alias("_last"),
    )
    return (
        trips.join(routes, "route_id", "left")
        .join(per_trip, "trip_id", "left")
        .select(
            "trip_id",
            F.coalesce("route_id", F.lit("(none)")).alias("route_key"),
            F.coalesce("agency_id", F.lit("(none)")).alias("agency_key"),
            F.coalesce(F.col("route_type").cast("string"), F.lit("(none)")).alias("route_type_key"),
            F.coalesce(F.col("direction_id").cast("double"), F.lit(-1.0)).alias("direction"),
            F.coalesce(F.col("calls").cast("double"), F.lit(0.0)).alias("calls"),
            F.coalesce((F.col("_first") / 60).cast("double"), F.lit(-1.0)).alias("origin_hour"),
            F.coalesce((F.col("_last") - F.col("_first")).cast("double"), F.lit(-1.0)).alias("duration"),
            *AMENITY_FLAGS,
        )
    )


def amenity_pipeline(label: str = "label") -> Pipeline:
    """Indexers, one-hot encoders and a logistic regression over trip features."""
    cats = ["route_key", "agency_key", "route_type_key"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["direction", "calls", "origin_hour", "duration"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def known_examples(features: DataFrame, flag: str) -> DataFrame:
    """Trips whose ``flag`` is known: 1 (yes) gives label 1.0, 2 (no) gives 0.0."""
    return features.where(F.col(flag).isin(1, 2)).withColumn(
        "label", F.when(F.col(flag) == 1, 1.0).otherwise(0.0)
    )


def amenity_flag_prediction(spark: SparkSession, feed_dir: Feed, seed: int = 7) -> DataFrame:
    """Predicted wheelchair and bicycle flags for trips whose flag is unknown (0 or NULL).

    One model per flag is trained on trips with a known flag. Training passes
    over the features many times, so they are worked out once and kept. Output per
    (trip, flag): the predicted code (1 yes, 2 no) and the probability of yes.
    """
    features = cut_lineage(trip_features(spark, feed_dir))
    out = None
    for flag in AMENITY_FLAGS:
        train = known_examples(features, flag)
        model = amenity_pipeline().fit(train)
        unknown = features.where(F.col(flag).isNull() | ~F.col(flag).isin(1, 2))
        scored = model.transform(unknown).select(
            "trip_id",
            F.lit(flag).alias("flag"),
            F.when(F.col("prediction") == 1.0, 1).otherwise(2).cast("bigint").alias("predicted"),
            vector_to_array("probability")[1].alias("probability_yes"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def station_hour_profiles(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per station: departures and the share of them in each clock hour 0-23."""
    st = loaded(spark, feed_dir, "stop_times", ["stop_id", "departure_time"])
    per_stop_hour = (
        st.where(F.col("stop_id").isNotNull() & F.col("departure_time").isNotNull())
        .groupBy("stop_id", clock_hour("departure_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stations = call_station_map(loaded(spark, feed_dir, "stops", ["stop_id", "parent_station"]))
    per_station_hour = per_stop_hour.join(stations, "stop_id").groupBy("station_id", "hour").agg(
        F.sum("_n").alias("_n")
    )
    wide = per_station_hour.groupBy("station_id").pivot("hour", list(range(24))).agg(F.first("_n"))
    hours = [F.coalesce(F.col(str(h)), F.lit(0)) for h in range(24)]
    total = sum(hours[1:], hours[0])
    return wide.select(
        "station_id",
        total.cast("bigint").alias("departures"),
        *[(hours[h] / total).cast("double").alias(f"h{h:02d}") for h in range(24)],
    )


def station_profile_clusters(spark: SparkSession, feed_dir: Feed, k: int = 4, seed: int = 7) -> DataFrame:
    """Stations grouped by k-means on their hourly departure shares.

    Output: station_id, cluster, departures and the station's busiest hour.
    Every pass of k-means reads the profiles, so they are worked out once and kept.
    """
    profiles = cut_lineage(station_hour_profiles(spark, feed_dir))
    cols = [f"h{h:02d}" for h in range(24)]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(profiles)
    n = assembled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    shares = F.array(*[F.struct(F.col(c).alias("share"), F.lit(h).alias("hour")) for h, c in enumerate(cols)])
    return model.transform(assembled).select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        "departures",
        F.array_max(shares)["hour"].cast("int").alias("peak_hour"),
    )
