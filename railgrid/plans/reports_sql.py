"""DuckDB SQL stating what each report returns, used to test the Spark plans.

Each constant is a complete query over the raw feed tables registered under
their names. Percentages use the same exact half-up rounding as the Spark
code: ``(20000 * part + whole) // (2 * whole)`` hundredths.
"""

from railgrid.plans.loaded_sql import (
    ACTIVE_DATES,
    LOADED_CALENDAR,
    LOADED_CALENDAR_DATES,
    LOADED_ROUTES,
    LOADED_STOP_TIMES,
    LOADED_STOPS,
    LOADED_TRIPS,
)

# Leading integer of the first two characters of a time text, mod 24.
CLOCK_HOUR = (
    "(coalesce(TRY_CAST(regexp_extract(substr({t}, 1, 2), '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) % 24)"
)

PEAK_HOUR_SQL = f"""
WITH {LOADED_STOP_TIMES}
SELECT {CLOCK_HOUR.format(t="departure_time")} AS hour_of_day, count(*) AS departure_count
FROM l_stop_times WHERE departure_time IS NOT NULL
GROUP BY 1 ORDER BY departure_count DESC, hour_of_day
"""

PLATFORM_BOTTLENECKS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS}
SELECT p.platform_code, count(*) AS departure_count
FROM l_stop_times st
JOIN l_stops p ON st.stop_id = p.stop_id
JOIN l_stops s ON p.parent_station = s.stop_id
WHERE (regexp_matches(s.stop_name, 'Brussels-Central|Bruxelles-Central|Brussel-Centraal', 'i'))
  AND p.platform_code IS NOT NULL
GROUP BY p.platform_code
ORDER BY departure_count DESC, p.platform_code
LIMIT 3
"""

MORNING_DESTINATIONS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_TRIPS},
origins AS (
    SELECT trip_id, first(departure_time ORDER BY stop_sequence) AS origin_departure
    FROM l_stop_times WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY trip_id)
SELECT t.trip_headsign, count(*) AS trip_count
FROM origins o JOIN l_trips t USING (trip_id)
WHERE o.origin_departure < '12:00:00' AND t.trip_headsign IS NOT NULL
GROUP BY t.trip_headsign
ORDER BY trip_count DESC, t.trip_headsign
LIMIT 3
"""

_SERVICE_FREQUENCY = """
WITH {calendar}, {trips},
counts AS (
    SELECT (SELECT count(*) FROM l_trips t WHERE t.service_id = c.service_id) AS total_trips
    FROM l_calendar c),
classes AS (
    SELECT CASE WHEN total_trips > {high} THEN 'High Frequency'
                WHEN total_trips BETWEEN {lo} AND {hi} THEN 'Medium Frequency'
                ELSE 'Low Frequency/Special' END AS frequency_category
    FROM counts)
SELECT frequency_category, count(*) AS service_count,
       ((20000 * count(*) + (SELECT count(*) FROM classes)) // (2 * (SELECT count(*) FROM classes)))::DOUBLE
           / 100 AS percentage_share
FROM classes GROUP BY frequency_category
ORDER BY service_count DESC, frequency_category
"""

SERVICE_FREQUENCY_SQL = _SERVICE_FREQUENCY.format(
    calendar=LOADED_CALENDAR, trips=LOADED_TRIPS, high=5, lo=2, hi=4
)

SERVICE_FREQUENCY_WIDE_BANDS_SQL = _SERVICE_FREQUENCY.format(
    calendar=LOADED_CALENDAR, trips=LOADED_TRIPS, high=50, lo=10, hi=50
)

_ROUTE_AMENITIES = f"""
WITH {LOADED_TRIPS}, {LOADED_ROUTES},
flags AS (
    SELECT trip_id, route_id, coalesce(wheelchair_accessible, 0) AS w, coalesce(bikes_allowed, 0) AS b
    FROM l_trips),
per_route AS (
    SELECT r.route_id,
           coalesce(r.route_short_name, '(no_short_name)') AS route_short_name,
           coalesce(r.route_long_name, '(no_long_name)') AS route_long_name,
           count(DISTINCT f.trip_id) AS total_trips,
           sum(f.w)::BIGINT AS w_sum, sum(f.b)::BIGINT AS b_sum,
           count_if(f.w = 1)::BIGINT AS w_ones, count_if(f.b = 1)::BIGINT AS b_ones,
           count_if(f.w = 1 OR f.b = 1)::BIGINT AS either_ones
    FROM flags f JOIN l_routes r ON r.route_id = f.route_id
    WHERE NOT coalesce(regexp_matches(r.route_short_name, 'bus', 'i'), false)
      AND NOT coalesce(regexp_matches(r.route_long_name, 'bus', 'i'), false)
    GROUP BY r.route_id, r.route_short_name, r.route_long_name
    HAVING count(DISTINCT f.trip_id) > 5)
"""


def _pct(part: str) -> str:
    return f"(((20000 * {part} + total_trips) // (2 * total_trips))::DOUBLE / 100)"


ACCESSIBILITY_AUDIT_SQL = f"""{_ROUTE_AMENITIES}
SELECT route_short_name, route_long_name, total_trips,
       {_pct("w_sum")} AS wheelchair_accessible_pct,
       {_pct("b_sum")} AS bikes_allowed_pct,
       {_pct("either_ones")} AS either_amenity_pct
FROM per_route ORDER BY total_trips DESC, route_id LIMIT 15
"""

LOWEST_AMENITY_ROUTES_SQL = f"""{_ROUTE_AMENITIES}
SELECT route_id, route_short_name, route_long_name, total_trips,
       w_ones AS wheelchair_trips, b_ones AS bike_trips, either_ones AS either_trips,
       {_pct("w_ones")} AS wheelchair_accessible_pct,
       {_pct("b_ones")} AS bikes_allowed_pct,
       {_pct("either_ones")} AS either_amenity_pct
FROM per_route ORDER BY either_amenity_pct, route_id LIMIT 15
"""

WEEKLY_FREQUENCY_SQL = f"""
WITH {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES},
population AS (
    SELECT DISTINCT service_id FROM (
        SELECT service_id FROM l_calendar UNION ALL SELECT service_id FROM l_calendar_dates)
    WHERE service_id IS NOT NULL),
per_service AS (
    SELECT service_id, count(*) AS n, count(DISTINCT date_trunc('week', service_date)) AS weeks
    FROM active GROUP BY service_id),
classes AS (
    SELECT CASE WHEN coalesce(n // weeks, 0) >= 5 THEN 'High Frequency'
                WHEN coalesce(n // weeks, 0) BETWEEN 2 AND 4 THEN 'Medium Frequency'
                ELSE 'Low Frequency/Special' END AS frequency_category
    FROM population p LEFT JOIN per_service s USING (service_id))
SELECT frequency_category, count(*) AS service_count,
       ((20000 * count(*) + (SELECT count(*) FROM classes)) // (2 * (SELECT count(*) FROM classes)))::DOUBLE
           / 100 AS percentage_share
FROM classes GROUP BY frequency_category
ORDER BY service_count DESC, frequency_category
"""

PLATFORM_BOTTLENECKS_ALL_STATIONS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS},
per_code AS (
    SELECT s.stop_id AS station_id, s.stop_name AS station_name, p.platform_code,
           count(*) AS departure_count
    FROM l_stop_times st
    JOIN l_stops p ON st.stop_id = p.stop_id
    JOIN l_stops s ON p.parent_station = s.stop_id
    WHERE p.platform_code IS NOT NULL
    GROUP BY s.stop_id, s.stop_name, p.platform_code)
SELECT station_id, station_name, rank::INTEGER AS rank, platform_code, departure_count FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station_id ORDER BY departure_count DESC, platform_code) AS rank
    FROM per_code)
WHERE rank <= 3
"""

PEAK_HOUR_BY_OPERATING_DAYS_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_TRIPS}, {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES},
dates AS (SELECT service_id, count(*) AS n FROM active GROUP BY service_id)
SELECT {CLOCK_HOUR.format(t="st.departure_time")} AS hour_of_day,
       sum(coalesce(d.n, 0))::BIGINT AS departure_count
FROM l_stop_times st
JOIN l_trips t ON t.trip_id = st.trip_id
LEFT JOIN dates d ON d.service_id = t.service_id
WHERE st.departure_time IS NOT NULL
GROUP BY 1 ORDER BY departure_count DESC, hour_of_day
"""
