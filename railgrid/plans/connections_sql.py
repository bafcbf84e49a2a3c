"""DuckDB SQL stating what the connection and platform queries return, used to test the Spark plans."""

from railgrid.plans.loaded_sql import (
    ACTIVE_DATES,
    LOADED_CALENDAR,
    LOADED_CALENDAR_DATES,
    LOADED_STOP_TIMES,
    LOADED_STOPS,
    LOADED_TRIPS,
)
from railgrid.plans.stations_sql import MINUTES_OF

ARRIVES = MINUTES_OF.format(t="arrival_time")
LEAVES = MINUTES_OF.format(t="departure_time")

DIRECT_CONNECTIONS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS},
calls AS (
    SELECT c.trip_id, c.stop_sequence, coalesce(p.stop_id, s.stop_id) AS station, {ARRIVES} AS arr, {LEAVES} AS dep,
           coalesce(pickup_type, 0) != 1 AS boards, coalesce(drop_off_type, 0) != 1 AS alights
    FROM l_stop_times c JOIN l_stops s ON s.stop_id = c.stop_id
    LEFT JOIN (SELECT stop_id FROM l_stops WHERE stop_id IS NOT NULL) p ON p.stop_id = s.parent_station),
links AS (
    SELECT a.trip_id, a.station AS f, b.station AS t, min(b.arr - a.dep) AS minutes
    FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE a.station != b.station AND a.boards AND b.alights AND b.arr >= a.dep
    GROUP BY ALL)
SELECT f AS from_station_id, t AS to_station_id, count(*) AS direct_trips,
       min(minutes)::BIGINT AS fastest_minutes, median(minutes)::DOUBLE AS median_minutes
FROM links GROUP BY ALL
"""

PLATFORM_PEAK_OCCUPANCY_SQL = f"""
WITH {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES}, {LOADED_TRIPS}, {LOADED_STOP_TIMES},
stays AS (
    SELECT trip_id, stop_id, coalesce({ARRIVES}, {LEAVES}) AS b, coalesce({LEAVES}, {ARRIVES}) AS e
    FROM l_stop_times WHERE stop_id IS NOT NULL),
minutes AS (
    SELECT s.stop_id, t.service_id, unnest(range(b::BIGINT, e::BIGINT + 1)) AS m
    FROM stays s JOIN l_trips t ON t.trip_id = s.trip_id WHERE b <= e),
trains AS (
    SELECT m.stop_id, a.service_date + (m // 1440)::INTEGER AS d, m % 1440 AS m, count(*) AS n
    FROM minutes m JOIN active a ON a.service_id = m.service_id GROUP BY ALL)
SELECT stop_id, max(n) AS peak_trains, arg_min(d, (-n, d, m)) AS peak_date, arg_min(m, (-n, d, m))::BIGINT AS peak_minute,
       count_if(n >= 2)::BIGINT AS shared_minutes
FROM trains GROUP BY stop_id
"""
