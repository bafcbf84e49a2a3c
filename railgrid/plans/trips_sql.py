"""DuckDB SQL stating what each trip query returns, used to test the Spark plans."""

from railgrid.plans.loaded_sql import (
    ACTIVE_DATES,
    LOADED_AGENCY,
    LOADED_CALENDAR,
    LOADED_CALENDAR_DATES,
    LOADED_ROUTES,
    LOADED_STOP_TIMES,
    LOADED_TRANSFERS,
    LOADED_TRIPS,
)
from railgrid.plans.stations_sql import MINUTES_OF

FIRST_CALL_PER_TRIP_SQL = f"""
WITH {LOADED_STOP_TIMES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY trip_id) AS calls
    FROM l_stop_times WHERE trip_id IS NOT NULL)
SELECT trip_id, stop_sequence AS first_sequence, CASE WHEN stop_sequence IS NOT NULL THEN stop_id END AS stop_id,
       CASE WHEN stop_sequence IS NOT NULL THEN departure_time END AS departure_time,
       CASE WHEN stop_sequence IS NOT NULL THEN arrival_time END AS arrival_time, calls
FROM ranked WHERE rn = 1
"""

_TRIP_ENDS = f"""
WITH {LOADED_STOP_TIMES},
ends AS (
    SELECT trip_id, count(*) AS calls, min(stop_sequence) AS first_sequence, max(stop_sequence) AS last_sequence,
           first(departure_time ORDER BY stop_sequence NULLS LAST) AS origin_departure,
           first(coalesce(arrival_time, departure_time) ORDER BY stop_sequence DESC NULLS LAST) AS final_arrival
    FROM l_stop_times WHERE trip_id IS NOT NULL GROUP BY trip_id)
"""

TRIP_SUMMARY_SQL = f"""{_TRIP_ENDS}
SELECT *, ({MINUTES_OF.format(t="final_arrival")}) - ({MINUTES_OF.format(t="origin_departure")})
    AS duration_minutes
FROM ends
"""

TIME_ORDER_VIOLATIONS_SQL = f"""
WITH {LOADED_STOP_TIMES},
timed AS (
    SELECT trip_id, stop_sequence, departure_time, {MINUTES_OF.format(t="departure_time")} AS m
    FROM l_stop_times WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL),
prev AS (
    SELECT *, lag(m) OVER w AS pm, lag(stop_sequence) OVER w AS previous_sequence,
           lag(departure_time) OVER w AS previous_departure_time
    FROM timed WHERE m IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence))
SELECT trip_id, stop_sequence, departure_time, previous_sequence, previous_departure_time
FROM prev WHERE m < pm
"""

ROUTE_TRIP_COUNTS_SQL = f"""
WITH {LOADED_ROUTES}, {LOADED_TRIPS}, {LOADED_STOP_TIMES}
SELECT r.route_id, r.route_short_name,
       (SELECT count(*) FROM l_trips t WHERE t.route_id = r.route_id) AS trip_count,
       (SELECT count(DISTINCT t.trip_id) FROM l_trips t JOIN l_stop_times st ON st.trip_id = t.trip_id
         WHERE t.route_id = r.route_id) AS trips_with_calls,
       (SELECT count(*) FROM l_trips t JOIN l_stop_times st ON st.trip_id = t.trip_id
         WHERE t.route_id = r.route_id) AS call_count,
       (SELECT count(DISTINCT st.stop_id) FROM l_trips t JOIN l_stop_times st ON st.trip_id = t.trip_id
         WHERE t.route_id = r.route_id) AS stop_count
FROM l_routes r
"""

AGENCY_ROUTE_SUMMARY_SQL = f"""
WITH {LOADED_AGENCY}, {LOADED_ROUTES}, {LOADED_TRIPS},
per_agency AS (
    SELECT r.agency_id, count(*) AS route_count,
           sum((SELECT count(*) FROM l_trips t WHERE t.route_id = r.route_id))::BIGINT AS trip_count
    FROM l_routes r GROUP BY r.agency_id)
SELECT coalesce(p.agency_id, a.agency_id) AS agency_id, a.agency_name,
       coalesce(p.route_count, 0) AS route_count, coalesce(p.trip_count, 0)::BIGINT AS trip_count
FROM per_agency p FULL JOIN (SELECT * FROM l_agency WHERE agency_id IS NOT NULL) a ON a.agency_id = p.agency_id
"""

TRIP_CALL_COVERAGE_SQL = f"""
WITH {LOADED_TRIPS}, {LOADED_STOP_TIMES}
SELECT trip_id, 'trip_without_calls' AS kind, 0::BIGINT AS calls FROM l_trips t
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_stop_times st WHERE st.trip_id = t.trip_id)
UNION ALL
SELECT trip_id, 'calls_without_trip', count(*) FROM l_stop_times st
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_trips t WHERE t.trip_id = st.trip_id)
GROUP BY trip_id
"""

HEADSIGN_VARIANTS_SQL = f"""
WITH {LOADED_TRIPS}
SELECT lower(regexp_replace(trip_headsign, '^ +| +$', '', 'g')) AS normalized,
       count(DISTINCT trip_headsign) AS variants, count(*) AS trip_count
FROM l_trips WHERE trip_headsign IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT trip_headsign) >= 2
"""

BLOCK_SUMMARY_SQL = f"""{_TRIP_ENDS},
timed AS (
    SELECT trip_id, {MINUTES_OF.format(t="origin_departure")} AS dep, {MINUTES_OF.format(t="final_arrival")} AS arr
    FROM ends),
{LOADED_TRIPS}
SELECT t.block_id, count(*) AS trip_count, min(e.dep) AS first_departure_minute,
       max(e.arr) AS last_arrival_minute, count_if(e.dep IS NULL AND e.arr IS NULL)::BIGINT AS trips_without_times
FROM l_trips t LEFT JOIN timed e ON e.trip_id = t.trip_id
WHERE t.block_id IS NOT NULL GROUP BY t.block_id
"""

ACCESSIBILITY_BY_AGENCY_SQL = f"""
WITH {LOADED_AGENCY}, {LOADED_ROUTES}, {LOADED_TRIPS},
per_agency AS (
    SELECT r.agency_id, count(*) AS trips,
           coalesce(count_if(t.wheelchair_accessible = 1), 0) AS w,
           coalesce(count_if(t.bikes_allowed = 1), 0) AS b,
           coalesce(count_if(t.wheelchair_accessible = 1 OR t.bikes_allowed = 1), 0) AS e
    FROM l_trips t JOIN l_routes r ON r.route_id = t.route_id GROUP BY r.agency_id)
SELECT p.agency_id, a.agency_name, p.trips,
       ((20000 * w + trips) // (2 * trips))::DOUBLE / 100 AS wheelchair_pct,
       ((20000 * b + trips) // (2 * trips))::DOUBLE / 100 AS bikes_pct,
       ((20000 * e + trips) // (2 * trips))::DOUBLE / 100 AS either_pct
FROM per_agency p LEFT JOIN (SELECT * FROM l_agency WHERE agency_id IS NOT NULL) a ON a.agency_id = p.agency_id
"""

TRANSFER_CONSISTENCY_SQL = f"""
WITH {LOADED_TRANSFERS}, {LOADED_STOP_TIMES},
checked AS (
    SELECT from_stop_id, to_stop_id, from_trip_id, to_trip_id,
           EXISTS (SELECT 1 FROM l_stop_times s WHERE s.trip_id = t.from_trip_id AND s.stop_id = t.from_stop_id)
               AS from_ok,
           EXISTS (SELECT 1 FROM l_stop_times s WHERE s.trip_id = t.to_trip_id AND s.stop_id = t.to_stop_id)
               AS to_ok
    FROM l_transfers t WHERE from_trip_id IS NOT NULL AND to_trip_id IS NOT NULL)
SELECT * FROM checked WHERE NOT from_ok OR NOT to_ok
"""

ROUTE_STOP_PATTERNS_SQL = f"""
WITH {LOADED_ROUTES}, {LOADED_TRIPS}, {LOADED_STOP_TIMES},
patterns AS (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS pattern FROM l_stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY trip_id)
SELECT t.route_id, p.pattern, len(p.pattern)::INTEGER AS calls, count(*) AS trip_count
FROM patterns p JOIN l_trips t ON t.trip_id = p.trip_id
WHERE t.route_id IN (SELECT route_id FROM l_routes)
GROUP BY t.route_id, p.pattern
"""

ROUTE_SERVICE_SPAN_SQL = f"""{_TRIP_ENDS},
timed AS (
    SELECT trip_id, {MINUTES_OF.format(t="origin_departure")} AS dep, {MINUTES_OF.format(t="final_arrival")} AS arr
    FROM ends),
{LOADED_TRIPS}, {LOADED_ROUTES},
per_route AS (
    SELECT t.route_id, count_if(e.dep IS NOT NULL AND e.arr IS NOT NULL)::BIGINT AS timed_trips,
           min(e.dep)::BIGINT AS first_departure_minute, max(e.arr)::BIGINT AS last_arrival_minute
    FROM l_trips t JOIN timed e ON e.trip_id = t.trip_id
    WHERE t.route_id IS NOT NULL GROUP BY t.route_id)
SELECT r.route_id, r.route_short_name, coalesce(p.timed_trips, 0)::BIGINT AS timed_trips,
       p.first_departure_minute, p.last_arrival_minute,
       p.last_arrival_minute - p.first_departure_minute AS span_minutes
FROM l_routes r LEFT JOIN per_route p ON p.route_id = r.route_id
"""

ROUTE_SERVICE_SPAN_BY_DATE_SQL = f"""{_TRIP_ENDS},
{LOADED_TRIPS}, {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES}
SELECT t.route_id, a.service_date, count(*) AS trips_run,
       min({MINUTES_OF.format(t="origin_departure")})::BIGINT AS first_departure,
       max({MINUTES_OF.format(t="final_arrival")})::BIGINT AS last_arrival
FROM ends e JOIN l_trips t ON t.trip_id = e.trip_id JOIN active a ON a.service_id = t.service_id
WHERE t.route_id IS NOT NULL GROUP BY t.route_id, a.service_date
"""
