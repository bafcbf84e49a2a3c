"""The loaded form of each feed table as DuckDB SQL common table expressions.

These state, independently of the Spark code, what the loader keeps: ``''``
becomes NULL and the first row per primary key in table order survives, while
rows with a NULL key part all stay. Table order is the scan order of the
table (``row_number() OVER ()``). Each constant is a ``name AS (...)``
fragment for a ``WITH`` clause over tables registered under their feed names;
the report SQL beside each query composes them.
"""

LOADED_AGENCY = """l_agency AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY agency_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(agency_id, '') AS agency_id, nullif(agency_name, '') AS agency_name,
                   nullif(agency_url, '') AS agency_url, nullif(agency_timezone, '') AS agency_timezone,
                   nullif(agency_lang, '') AS agency_lang, nullif(agency_phone, '') AS agency_phone,
                   nullif(agency_fare_url, '') AS agency_fare_url, row_number() OVER () AS _o
            FROM agency))
    WHERE _rn = 1 OR agency_id IS NULL)"""

LOADED_ROUTES = """l_routes AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(route_id, '') AS route_id, nullif(agency_id, '') AS agency_id,
                   nullif(route_short_name, '') AS route_short_name,
                   nullif(route_long_name, '') AS route_long_name, nullif(route_desc, '') AS route_desc,
                   route_type, nullif(route_url, '') AS route_url, nullif(route_color, '') AS route_color,
                   nullif(route_text_color, '') AS route_text_color, row_number() OVER () AS _o
            FROM routes))
    WHERE _rn = 1 OR route_id IS NULL)"""

LOADED_CALENDAR = """l_calendar AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(service_id, '') AS service_id, monday, tuesday, wednesday, thursday, friday,
                   saturday, sunday, nullif(start_date, '') AS start_date, nullif(end_date, '') AS end_date,
                   row_number() OVER () AS _o
            FROM calendar))
    WHERE _rn = 1 OR service_id IS NULL)"""

LOADED_CALENDAR_DATES = """l_calendar_dates AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY service_id, date ORDER BY _o) AS _rn FROM (
            SELECT nullif(service_id, '') AS service_id, nullif(date, '') AS date, exception_type,
                   row_number() OVER () AS _o
            FROM calendar_dates))
    WHERE _rn = 1 OR service_id IS NULL OR date IS NULL)"""

LOADED_TRIPS = """l_trips AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(trip_id, '') AS trip_id, nullif(route_id, '') AS route_id,
                   nullif(service_id, '') AS service_id, nullif(trip_headsign, '') AS trip_headsign,
                   nullif(trip_short_name, '') AS trip_short_name, direction_id,
                   nullif(block_id, '') AS block_id, nullif(shape_id, '') AS shape_id,
                   wheelchair_accessible, bikes_allowed, row_number() OVER () AS _o
            FROM trips))
    WHERE _rn = 1 OR trip_id IS NULL)"""

LOADED_STOPS = """l_stops AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(stop_id, '') AS stop_id, nullif(stop_code, '') AS stop_code,
                   nullif(stop_name, '') AS stop_name, nullif(stop_desc, '') AS stop_desc,
                   stop_lat, stop_lon, nullif(zone_id, '') AS zone_id, nullif(stop_url, '') AS stop_url,
                   location_type, nullif(parent_station, '') AS parent_station,
                   nullif(wheelchair_boarding, '') AS wheelchair_boarding,
                   nullif(platform_code, '') AS platform_code, row_number() OVER () AS _o
            FROM stops))
    WHERE _rn = 1 OR stop_id IS NULL)"""

LOADED_STOP_TIMES = """l_stop_times AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY _o) AS _rn FROM (
            SELECT nullif(trip_id, '') AS trip_id, stop_sequence, nullif(stop_id, '') AS stop_id,
                   nullif(arrival_time, '') AS arrival_time, nullif(departure_time, '') AS departure_time,
                   nullif(stop_headsign, '') AS stop_headsign, pickup_type, drop_off_type,
                   shape_dist_traveled, row_number() OVER () AS _o
            FROM stop_times))
    WHERE _rn = 1 OR trip_id IS NULL OR stop_sequence IS NULL)"""

LOADED_TRANSFERS = """l_transfers AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY from_stop_id, to_stop_id, from_trip_id, to_trip_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(from_stop_id, '') AS from_stop_id, nullif(to_stop_id, '') AS to_stop_id,
                   nullif(from_trip_id, '') AS from_trip_id, nullif(to_trip_id, '') AS to_trip_id,
                   transfer_type, min_transfer_time, row_number() OVER () AS _o
            FROM transfers))
    WHERE _rn = 1 OR from_stop_id IS NULL OR to_stop_id IS NULL OR from_trip_id IS NULL
       OR to_trip_id IS NULL)"""

LOADED_FEED_INFO = """l_feed_info AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY _o) AS _rn FROM (
            SELECT nullif(feed_id, '') AS feed_id, nullif(feed_publisher_name, '') AS feed_publisher_name,
                   nullif(feed_publisher_url, '') AS feed_publisher_url, nullif(feed_lang, '') AS feed_lang,
                   nullif(default_lang, '') AS default_lang, nullif(feed_start_date, '') AS feed_start_date,
                   nullif(feed_end_date, '') AS feed_end_date, nullif(feed_version, '') AS feed_version,
                   nullif(feed_contact_email, '') AS feed_contact_email,
                   nullif(feed_contact_url, '') AS feed_contact_url, row_number() OVER () AS _o
            FROM feed_info))
    WHERE _rn = 1 OR feed_id IS NULL)"""

# With a field_value, the key is (table_name, field_name, field_value,
# language); without one, all seven columns with NULL read as ''.
LOADED_TRANSLATIONS = """l_translations AS (
    SELECT * EXCLUDE (_o, _rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY table_name, field_name, field_value, language,
                CASE WHEN field_value IS NULL THEN coalesce(record_id, '') END,
                CASE WHEN field_value IS NULL THEN coalesce(record_sub_id, '') END,
                CASE WHEN field_value IS NULL THEN coalesce(translation, '') END
            ORDER BY _o) AS _rn FROM (
            SELECT nullif(table_name, '') AS table_name, nullif(field_name, '') AS field_name,
                   nullif(record_id, '') AS record_id, nullif(record_sub_id, '') AS record_sub_id,
                   nullif(language, '') AS language, nullif(field_value, '') AS field_value,
                   nullif(translation, '') AS translation, row_number() OVER () AS _o
            FROM translations))
    WHERE _rn = 1 OR table_name IS NULL OR field_name IS NULL OR language IS NULL)"""

# Active dates per service: weekly pattern, plus added dates, minus removed ones.
ACTIVE_DATES = """active AS (
    SELECT a.service_id, a.service_date, a.source FROM (
        SELECT service_id, service_date, max(source) AS source FROM (
            SELECT service_id, d::DATE AS service_date, 'pattern' AS source FROM (
                SELECT service_id, unnest(range(s, e + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d,
                       [coalesce(monday, 0), coalesce(tuesday, 0), coalesce(wednesday, 0),
                        coalesce(thursday, 0), coalesce(friday, 0), coalesce(saturday, 0),
                        coalesce(sunday, 0)] AS flags
                FROM (SELECT *,
                        CASE WHEN regexp_full_match(start_date, '[0-9]{8}')
                             THEN try_strptime(start_date, '%Y%m%d')::DATE END AS s,
                        CASE WHEN regexp_full_match(end_date, '[0-9]{8}')
                             THEN try_strptime(end_date, '%Y%m%d')::DATE END AS e
                      FROM l_calendar)
                WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
            WHERE flags[isodow(d)] = 1
            UNION ALL
            SELECT service_id, try_strptime(date, '%Y%m%d')::DATE, 'added' FROM l_calendar_dates
            WHERE exception_type = 1 AND regexp_full_match(date, '[0-9]{8}')
              AND try_strptime(date, '%Y%m%d') IS NOT NULL)
        GROUP BY service_id, service_date) a
    WHERE NOT EXISTS (
        SELECT 1 FROM l_calendar_dates r
        WHERE r.exception_type = 2 AND r.service_id = a.service_id
          AND regexp_full_match(r.date, '[0-9]{8}')
          AND try_strptime(r.date, '%Y%m%d')::DATE = a.service_date))"""
