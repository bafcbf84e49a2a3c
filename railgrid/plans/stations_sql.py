"""DuckDB SQL stating what each station query returns, used to test the Spark plans."""

from railgrid.plans.loaded_sql import LOADED_STOP_TIMES, LOADED_STOPS, LOADED_TRANSFERS
from railgrid.plans.reports_sql import CLOCK_HOUR

# A call's station: the stop's parent when that parent is a stop, else the stop.
CALL_STATION = """call_station AS (
    SELECT s.stop_id, coalesce(p.stop_id, s.stop_id) AS station_id
    FROM l_stops s LEFT JOIN l_stops p ON s.parent_station = p.stop_id
    WHERE s.stop_id IS NOT NULL)"""

# Service-time minutes when the text is a valid H:MM:SS or HH:MM:SS up to hour 47.
MINUTES_OF = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') "
    "AND TRY_CAST(split_part({t}, ':', 1) AS INT) <= 47 "
    "THEN split_part({t}, ':', 1)::BIGINT * 60 + split_part({t}, ':', 2)::BIGINT END"
)

STATION_PLATFORM_MAP_SQL = f"""
WITH {LOADED_STOPS}
SELECT p.stop_id AS platform_id, p.platform_code, p.stop_name AS platform_name,
       s.stop_id AS station_id, s.stop_name AS station_name
FROM l_stops p JOIN l_stops s ON p.parent_station = s.stop_id
"""

DEPARTURES_BY_STATION_HOUR_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS}, {CALL_STATION}
SELECT c.station_id, {CLOCK_HOUR.format(t="st.departure_time")} AS hour_of_day, count(*) AS departure_count
FROM l_stop_times st JOIN call_station c ON c.stop_id = st.stop_id
WHERE st.departure_time IS NOT NULL
GROUP BY 1, 2
"""

BUSIEST_STATIONS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS}, {CALL_STATION},
per_station AS (
    SELECT c.station_id, count(*) AS call_count, count(DISTINCT st.trip_id) AS trip_count
    FROM l_stop_times st JOIN call_station c ON c.stop_id = st.stop_id
    GROUP BY c.station_id)
SELECT (row_number() OVER (ORDER BY call_count DESC, station_id))::INTEGER AS rank, p.station_id,
       s.stop_name AS station_name, call_count, trip_count
FROM per_station p LEFT JOIN l_stops s ON s.stop_id = p.station_id
ORDER BY call_count DESC, p.station_id LIMIT 10
"""

PLATFORM_SHARE_BY_STATION_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS},
per_code AS (
    SELECT s.stop_id AS station_id, p.platform_code, count(*) AS call_count
    FROM l_stop_times st
    JOIN l_stops p ON st.stop_id = p.stop_id
    JOIN l_stops s ON p.parent_station = s.stop_id
    WHERE p.platform_code IS NOT NULL
    GROUP BY 1, 2)
SELECT station_id, platform_code, call_count, station_calls,
       ((20000 * call_count + station_calls) // (2 * station_calls))::DOUBLE / 100 AS share_pct
FROM (SELECT *, (sum(call_count) OVER (PARTITION BY station_id))::BIGINT AS station_calls FROM per_code)
"""

STOPS_WITHOUT_CALLS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS}
SELECT stop_id, stop_name, parent_station FROM l_stops s
WHERE (location_type IS NULL OR location_type = 0)
  AND NOT EXISTS (SELECT 1 FROM l_stop_times st WHERE st.stop_id = s.stop_id)
"""

TRANSFER_RULES_BY_STATION_SQL = f"""
WITH {LOADED_TRANSFERS}, {LOADED_STOPS}, {CALL_STATION}
SELECT c.station_id, t.transfer_type, count(*) AS rule_count,
       count_if(t.from_trip_id IS NOT NULL AND t.to_trip_id IS NOT NULL)::BIGINT AS trip_level_rules,
       min(t.min_transfer_time) AS min_time, max(t.min_transfer_time) AS max_time
FROM l_transfers t JOIN call_station c ON c.stop_id = t.from_stop_id
GROUP BY 1, 2
"""

STOP_HEADWAYS_SQL = f"""
WITH {LOADED_STOP_TIMES},
deps AS (
    SELECT stop_id, {MINUTES_OF.format(t="departure_time")} AS m FROM l_stop_times
    WHERE stop_id IS NOT NULL),
gaps AS (
    SELECT stop_id, m, m - lag(m) OVER (PARTITION BY stop_id ORDER BY m) AS gap
    FROM deps WHERE m IS NOT NULL)
SELECT stop_id, count(*) AS departures, min(gap)::BIGINT AS min_gap, max(gap)::BIGINT AS max_gap,
       CASE WHEN count(*) > 1 THEN (max(m) - min(m)) / (count(*) - 1) END::DOUBLE AS mean_gap
FROM gaps GROUP BY stop_id
"""

STOP_DWELL_TIMES_SQL = f"""
WITH {LOADED_STOP_TIMES},
d AS (
    SELECT stop_id, ({MINUTES_OF.format(t="departure_time")}) - ({MINUTES_OF.format(t="arrival_time")}) AS dwell
    FROM l_stop_times WHERE stop_id IS NOT NULL)
SELECT stop_id, count(*) AS calls, count(dwell) AS timed_calls, avg(dwell)::DOUBLE AS mean_dwell,
       max(dwell)::BIGINT AS max_dwell, coalesce(count_if(dwell < 0), 0)::BIGINT AS negative_dwells
FROM d GROUP BY stop_id
"""
