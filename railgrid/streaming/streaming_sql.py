"""DuckDB SQL stating what the stream loads end with, used to test them."""

from railgrid.plans.loaded_sql import LOADED_TRIPS

TRIPS_STREAM_LOAD_SQL = f"""
WITH {LOADED_TRIPS}
SELECT 'trips' AS table_name, (SELECT count(*) FROM trips) AS rows_read,
       (SELECT count(*) FROM l_trips) AS rows_inserted,
       (SELECT count(*) FROM trips) - (SELECT count(*) FROM l_trips) AS rows_skipped
"""
