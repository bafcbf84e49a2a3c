"""DuckDB SQL stating what each calendar query returns, used to test the Spark plans."""

from railgrid.plans.loaded_sql import (
    ACTIVE_DATES,
    LOADED_CALENDAR,
    LOADED_CALENDAR_DATES,
    LOADED_FEED_INFO,
    LOADED_STOP_TIMES,
    LOADED_TRIPS,
)

# A yyyyMMdd text as a date when it is exactly eight digits forming a real date.
DATE_OF = "CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN try_strptime({t}, '%Y%m%d')::DATE END"

SERVICE_ACTIVE_DATES_SQL = f"""
WITH {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES}
SELECT service_id, service_date, source FROM active
"""

DAILY_TRIP_COUNTS_SQL = f"""
WITH {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES}, {LOADED_TRIPS}
SELECT a.service_date, count(*) AS trip_count, count(DISTINCT t.route_id) AS route_count
FROM l_trips t JOIN active a ON a.service_id = t.service_id
GROUP BY a.service_date
"""

DAILY_DEPARTURES_SQL = f"""
WITH {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {ACTIVE_DATES}, {LOADED_TRIPS}, {LOADED_STOP_TIMES},
per_stop AS (
    SELECT a.service_date, st.stop_id, count(*) AS n
    FROM l_stop_times st
    JOIN l_trips t ON t.trip_id = st.trip_id
    JOIN active a ON a.service_id = t.service_id
    WHERE st.departure_time IS NOT NULL
    GROUP BY a.service_date, st.stop_id)
SELECT service_date, sum(n)::BIGINT AS departure_count,
       ((20000 * max(n) + sum(n)) // (2 * sum(n)))::DOUBLE / 100 AS hot_stop_share_pct
FROM per_stop GROUP BY service_date
"""

CALENDAR_EXCEPTION_SUMMARY_SQL = f"""
WITH {LOADED_CALENDAR_DATES}
SELECT CASE WHEN ({DATE_OF.format(t="date")}) IS NOT NULL THEN substr(date, 1, 6) ELSE 'invalid' END AS month,
       exception_type, count(*) AS exception_rows, count(DISTINCT service_id) AS distinct_services
FROM l_calendar_dates GROUP BY 1, 2
"""

SERVICE_TRIP_COUNTS_SQL = f"""
WITH {LOADED_CALENDAR}, {LOADED_CALENDAR_DATES}, {LOADED_TRIPS},
ids AS (
    SELECT service_id FROM l_calendar UNION SELECT service_id FROM l_calendar_dates
    UNION SELECT service_id FROM l_trips)
SELECT i.service_id,
       (SELECT count(*) FROM l_trips t WHERE t.service_id = i.service_id) AS total_trips,
       EXISTS (SELECT 1 FROM l_calendar c WHERE c.service_id = i.service_id) AS in_calendar,
       EXISTS (SELECT 1 FROM l_calendar_dates d WHERE d.service_id = i.service_id) AS in_calendar_dates
FROM ids i WHERE i.service_id IS NOT NULL
"""

COERCE_SERVICE_DATES_SQL = f"""
WITH {LOADED_CALENDAR},
parsed AS (
    SELECT service_id, start_date AS s_txt, end_date AS e_txt,
           {DATE_OF.format(t="start_date")} AS s, {DATE_OF.format(t="end_date")} AS e
    FROM l_calendar)
SELECT service_id, s AS start_date, e AS end_date, (e - s + 1)::BIGINT AS days_span,
       ((s_txt IS NOT NULL AND s IS NULL)::INTEGER + (e_txt IS NOT NULL AND e IS NULL)::INTEGER)::INTEGER
           AS bad_values
FROM parsed
"""

FEED_VALIDITY_WINDOW_SQL = f"""
WITH {LOADED_FEED_INFO}, {LOADED_CALENDAR},
cal AS (SELECT {DATE_OF.format(t="start_date")} AS s, {DATE_OF.format(t="end_date")} AS e FROM l_calendar),
feed AS (
    SELECT feed_id, feed_version, {DATE_OF.format(t="feed_start_date")} AS feed_start,
           {DATE_OF.format(t="feed_end_date")} AS feed_end
    FROM l_feed_info)
SELECT f.feed_id, f.feed_version, f.feed_start, f.feed_end,
       (SELECT min(s) FROM cal) AS calendar_first, (SELECT max(e) FROM cal) AS calendar_last,
       (SELECT count(*) FROM cal WHERE cal.s < f.feed_start OR cal.e > f.feed_end) AS services_outside
FROM feed f
"""
