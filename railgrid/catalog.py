"""Every query of the package by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railgrid.plans import (
    approx,
    calendar_reports,
    connections,
    ingest,
    learning,
    network,
    planning,
    publishing,
    quality,
    releases,
    reports,
    stations,
    text_loads,
    translations,
    trips,
)
from railgrid.streaming import loads

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (reports, calendar_reports, stations, trips, translations, quality, ingest, network, approx, learning, loads, text_loads, connections, releases, planning, publishing)

# Public functions of these modules taking (spark, feed_dir) that are queries.
QUERY_NAMES = (
    "peak_hour", "platform_bottlenecks", "morning_destinations", "service_frequency",
    "service_frequency_wide_bands", "accessibility_audit", "lowest_amenity_routes", "weekly_frequency",
    "platform_bottlenecks_all_stations", "peak_hour_by_operating_days",
    "service_active_dates", "daily_trip_counts", "daily_departures", "calendar_exception_summary",
    "service_trip_counts", "coerce_service_dates", "feed_validity_window",
    "station_platform_map", "departures_by_station_hour", "busiest_stations", "platform_share_by_station",
    "stops_without_calls", "transfer_rules_by_station", "stop_headways", "stop_dwell_times",
    "first_call_per_trip", "trip_summary", "time_order_violations", "route_trip_counts", "agency_route_summary",
    "trip_call_coverage", "headsign_variants", "block_summary", "accessibility_by_agency", "transfer_consistency",
    "route_stop_patterns", "route_service_span",
    "stop_name_translations", "translation_coverage",
    "required_columns_check", "not_null_check", "null_key_rows", "duplicate_key_report", "dedupe_stop_times",
    "translations_dedupe", "service_time_parse", "foreign_key_check", "table_stats", "feed_validate",
    "feed_load", "feed_reload_same", "schema_setup", "migrate_transfers", "migrate_translations", "keyed_layout",
    "csv_roundtrip", "csv_scan", "text_folder_load", "feed_text_load", "load_bad_values", "feed_release_changes", "load_and_report", "release_load",
    "feed_quarantine", "agency_feeds", "service_merge", "trains_needed", "walking_links",
    "route_service_span_by_date", "direct_connections", "platform_peak_occupancy",
    "stop_root_station", "station_reachability", "min_trips_from_station", "earliest_arrival",
    "approx_distinct_trips_per_stop", "approx_departure_quantiles", "approx_top_headsigns",
    "amenity_flag_prediction", "station_profile_clusters",
    "stop_times_stream_load", "trips_stream_load", "peak_hour_stream", "station_hour_stream",
)


def query(name: str) -> Query:
    """The query function called ``name``."""
    if name not in QUERY_NAMES:
        raise KeyError(f"unknown query {name!r}")
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
