"""Models: held-out accuracy of the amenity model, and sane station clusters."""

import os

from conftest import data_root
from pyspark.sql import functions as F

from railgrid.plans import learning


def test_amenity_model_beats_the_majority_class_on_held_out_trips(spark):
    feed = os.path.join(data_root(), "sf0.01")
    features = learning.trip_features(spark, feed)
    for flag in learning.AMENITY_FLAGS:
        known = learning.known_examples(features, flag)
        train, test = known.randomSplit([0.8, 0.2], seed=11)
        model = learning.amenity_pipeline().fit(train)
        scored = model.transform(test)
        accuracy = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        share_yes = test.select(F.avg("label")).first()[0]
        majority = max(share_yes, 1 - share_yes)
        assert accuracy >= majority - 0.01, (flag, accuracy, majority)


def test_predictions_cover_exactly_the_unknown_flags(spark):
    feed = os.path.join(data_root(), "sf0.001")
    got = learning.amenity_flag_prediction(spark, feed)
    features = learning.trip_features(spark, feed)
    for flag in learning.AMENITY_FLAGS:
        unknown = features.where(F.col(flag).isNull() | ~F.col(flag).isin(1, 2)).count()
        assert got.where(F.col("flag") == flag).count() == unknown
    assert got.where(~F.col("predicted").isin(1, 2)).count() == 0


def counted_rows(spark, frame, column):
    """``frame`` with ``column`` passed through a function, and the number of rows that went through it so far."""
    seen = spark.sparkContext.accumulator(0)

    def noted(value: float) -> float:
        seen.add(1)
        return value

    return frame.withColumn(column, F.udf(noted, "double")(column)), seen


def test_features_are_worked_out_once_for_all_models(spark, monkeypatch):
    feed = os.path.join(data_root(), "sf0.001")
    features = learning.trip_features(spark, feed)
    counted, seen = counted_rows(spark, features, "calls")
    monkeypatch.setattr(learning, "trip_features", lambda *_: counted)
    learning.amenity_flag_prediction(spark, feed).collect()
    assert seen.value == features.count()


def test_profiles_are_worked_out_once_for_all_passes(spark, monkeypatch):
    feed = os.path.join(data_root(), "sf0.001")
    profiles = learning.station_hour_profiles(spark, feed)
    counted, seen = counted_rows(spark, profiles, "h08")
    monkeypatch.setattr(learning, "station_hour_profiles", lambda *_: counted)
    learning.station_profile_clusters(spark, feed).collect()
    assert seen.value == profiles.count()


def test_station_clusters_cover_every_station_with_departures(spark):
    feed = os.path.join(data_root(), "sf0.001")
    clusters = learning.station_profile_clusters(spark, feed, k=3)
    profiles = learning.station_hour_profiles(spark, feed)
    assert clusters.count() == profiles.count()
    assert clusters.select("cluster").distinct().count() <= 3
    shares = profiles.select(sum(F.col(f"h{h:02d}") for h in range(24)).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)
