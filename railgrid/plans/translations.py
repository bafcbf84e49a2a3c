"""Translated stop names.

A translation applies to a stop when it is for ``stops.stop_name``, its
field_value equals the stop's name exactly, and its record_id is NULL or the
stop's id. Translations are reduced with the loader's rule first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions import percent_half_up
from railgrid.sources.loaded import Feed, loaded


def _stop_name_translations(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    tr = loaded(spark, feed_dir, "translations")
    return tr.where(
        (F.col("table_name") == "stops") & (F.col("field_name") == "stop_name") & F.col("field_value").isNotNull()
    ).select("field_value", "record_id", "language", "translation")


def _applicable(stops: DataFrame, tr: DataFrame) -> DataFrame:
    cond = (F.col("stop_name") == F.col("field_value")) & (
        F.col("record_id").isNull() | (F.col("record_id") == F.col("stop_id"))
    )
    return stops.join(tr, cond)


def stop_name_translations(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Each stop's name in every language offered for it."""
    stops = loaded(spark, feed_dir, "stops", ["stop_id", "stop_name"]).where(
        F.col("stop_id").isNotNull() & F.col("stop_name").isNotNull()
    )
    matches = _applicable(stops, _stop_name_translations(spark, feed_dir))
    per_text = matches.groupBy("stop_id", "language", "stop_name", "translation").agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy("stop_id", "language").agg(
        F.first("stop_name").alias("stop_name"),
        F.min("translation").alias("translated_name"),
        F.count("translation").alias("candidates"),
    )


def translation_coverage(spark: SparkSession, feed_dir: Feed) -> DataFrame:
    """Per language, the share of stations whose name has an applicable translation."""
    stations = loaded(spark, feed_dir, "stops", ["stop_id", "stop_name", "location_type"]).where(
        (F.col("location_type") == 1) & F.col("stop_name").isNotNull()
    )
    tr_all = loaded(spark, feed_dir, "translations", ["table_name", "language"])
    languages = tr_all.where(F.col("table_name") == "stops").select("language").distinct()
    translated = (
        _applicable(stations, _stop_name_translations(spark, feed_dir))
        .groupBy("language", "stop_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("translated"))
    )
    # The station total is one aggregate value, read once.
    n_stations = stations.count()
    return languages.join(translated, "language", "left").select(
        "language",
        F.lit(n_stations).cast("bigint").alias("stations"),
        F.coalesce("translated", F.lit(0)).cast("bigint").alias("translated"),
        percent_half_up(F.coalesce("translated", F.lit(0)), F.lit(n_stations)).alias("coverage_pct"),
    )
