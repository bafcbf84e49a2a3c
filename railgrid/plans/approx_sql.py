"""DuckDB SQL stating what the exact-by-construction statistics return."""

from railgrid.plans.loaded_sql import LOADED_STOP_TIMES, LOADED_STOPS
from railgrid.plans.stations_sql import CALL_STATION, MINUTES_OF

# The value at rank ceil(q * n) of each station's sorted departure minutes.
APPROX_DEPARTURE_QUANTILES_SQL = f"""
WITH {LOADED_STOP_TIMES}, {LOADED_STOPS}, {CALL_STATION},
deps AS (
    SELECT c.station_id, {MINUTES_OF.format(t="st.departure_time")} AS m
    FROM l_stop_times st JOIN call_station c ON c.stop_id = st.stop_id),
ranked AS (
    SELECT station_id, m, row_number() OVER (PARTITION BY station_id ORDER BY m) AS r,
           count(*) OVER (PARTITION BY station_id) AS n
    FROM deps WHERE m IS NOT NULL)
SELECT station_id, any_value(n) AS departures,
       min(CASE WHEN r >= ceil(n * 0.5) THEN m END) AS p50_minute,
       min(CASE WHEN r >= ceil(n * 0.9) THEN m END) AS p90_minute
FROM ranked GROUP BY station_id
"""
