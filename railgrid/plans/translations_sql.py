"""DuckDB SQL stating what each translation query returns, used to test the Spark plans."""

from railgrid.plans.loaded_sql import LOADED_STOPS, LOADED_TRANSLATIONS

_APPLICABLE = """applicable AS (
    SELECT s.stop_id, s.stop_name, s.location_type, t.language, t.translation
    FROM l_stops s JOIN l_translations t
      ON t.table_name = 'stops' AND t.field_name = 'stop_name' AND t.field_value = s.stop_name
     AND (t.record_id IS NULL OR t.record_id = s.stop_id)
    WHERE s.stop_id IS NOT NULL)"""

STOP_NAME_TRANSLATIONS_SQL = f"""
WITH {LOADED_STOPS}, {LOADED_TRANSLATIONS}, {_APPLICABLE}
SELECT stop_id, language, any_value(stop_name) AS stop_name, min(translation) AS translated_name,
       count(DISTINCT translation) AS candidates
FROM applicable GROUP BY stop_id, language
"""

TRANSLATION_COVERAGE_SQL = f"""
WITH {LOADED_STOPS}, {LOADED_TRANSLATIONS}, {_APPLICABLE},
stations AS (SELECT stop_id FROM l_stops WHERE location_type = 1 AND stop_name IS NOT NULL),
langs AS (SELECT DISTINCT language FROM l_translations WHERE table_name = 'stops'),
counted AS (
    SELECT l.language, (SELECT count(*) FROM stations) AS stations,
           (SELECT count(DISTINCT a.stop_id) FROM applicable a
             WHERE a.language = l.language AND a.location_type = 1 AND a.stop_name IS NOT NULL) AS translated
    FROM langs l)
SELECT language, stations, translated,
       CASE WHEN stations > 0 THEN ((20000 * translated + stations) // (2 * stations))::DOUBLE / 100 END
           AS coverage_pct
FROM counted
"""
