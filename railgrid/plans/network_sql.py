"""DuckDB SQL stating what the network queries return, used to test the Spark plans."""

from railgrid.plans.loaded_sql import LOADED_STOP_TIMES, LOADED_STOPS
from railgrid.plans.stations_sql import CALL_STATION

STOP_ROOT_STATION_SQL = f"""
WITH RECURSIVE {LOADED_STOPS},
nodes AS (
    SELECT s.stop_id AS id, p.stop_id AS nxt
    FROM l_stops s LEFT JOIN l_stops p ON s.parent_station = p.stop_id
    WHERE s.stop_id IS NOT NULL),
walk(id, cur, depth) AS (
    SELECT id, id, 0 FROM nodes
    UNION ALL
    SELECT w.id, n.nxt, w.depth + 1 FROM walk w JOIN nodes n ON n.id = w.cur
    WHERE n.nxt IS NOT NULL AND w.depth < (SELECT count(*) FROM nodes)),
ends AS (SELECT id, arg_max(cur, depth) AS last, max(depth) AS d FROM walk GROUP BY id)
SELECT e.id AS stop_id,
       CASE WHEN e.d < (SELECT count(*) FROM nodes) THEN e.last END AS root_id,
       (CASE WHEN e.d < (SELECT count(*) FROM nodes) THEN e.d END)::INTEGER AS depth,
       coalesce(e.d < (SELECT count(*) FROM nodes) AND s.parent_station IS NOT NULL, false) AS dangling_parent
FROM ends e LEFT JOIN l_stops s ON s.stop_id = e.last
"""

_LINKS = f"""
{LOADED_STOP_TIMES}, {LOADED_STOPS}, {CALL_STATION},
calls AS (
    SELECT st.trip_id, st.stop_sequence, c.station_id
    FROM l_stop_times st JOIN call_station c ON c.stop_id = st.stop_id
    WHERE st.trip_id IS NOT NULL AND st.stop_sequence IS NOT NULL),
links AS (
    SELECT DISTINCT a.station_id AS src, b.station_id AS dst
    FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE a.station_id <> b.station_id)"""

STATION_REACHABILITY_SQL = f"""
WITH RECURSIVE {_LINKS},
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT s.station_id,
       (SELECT count(*) FROM links l WHERE l.src = s.station_id) AS reachable_by_one_trip,
       (SELECT count(*) FROM reach r WHERE r.src = s.station_id) AS reachable
FROM (SELECT DISTINCT station_id FROM calls) s
"""

MIN_TRIPS_FROM_STATION_SQL = f"""
WITH RECURSIVE {_LINKS},
bfs(node, level) AS (
    SELECT dst, 1 FROM links WHERE src = 'H000'
    UNION
    SELECT l.dst, b.level + 1 FROM bfs b JOIN links l ON l.src = b.node
    WHERE b.level < (SELECT count(DISTINCT station_id) FROM calls))
SELECT node AS station_id, min(level)::INTEGER AS trips_needed FROM bfs GROUP BY node
"""
