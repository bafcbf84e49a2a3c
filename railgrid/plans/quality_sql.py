"""DuckDB SQL stating what each feed check returns, used to test the Spark plans.

The per-table checks repeat one statement per feed table; they are built
from the table specs so that the column lists cannot drift from them.
"""

from railgrid.plans import loaded_sql
from railgrid.sources.feed import FEED, TABLE_NAMES

_LOADED = {
    "agency": loaded_sql.LOADED_AGENCY,
    "routes": loaded_sql.LOADED_ROUTES,
    "calendar": loaded_sql.LOADED_CALENDAR,
    "calendar_dates": loaded_sql.LOADED_CALENDAR_DATES,
    "trips": loaded_sql.LOADED_TRIPS,
    "stops": loaded_sql.LOADED_STOPS,
    "stop_times": loaded_sql.LOADED_STOP_TIMES,
    "transfers": loaded_sql.LOADED_TRANSFERS,
    "feed_info": loaded_sql.LOADED_FEED_INFO,
    "translations": loaded_sql.LOADED_TRANSLATIONS,
}


def _blank_null(name: str) -> str:
    table = FEED[name]
    cols = ", ".join(
        f"nullif({c}, '') AS {c}" if c in table.text_columns else c for c in table.column_names
    )
    return f"(SELECT {cols} FROM {name})"


def _any_null(cols) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols) if cols else "false"


def _key_text(name: str, blank_nulls: bool) -> str:
    parts = [f"CAST({k} AS VARCHAR)" for k in FEED[name].key]
    if blank_nulls:
        parts = [f"coalesce({p}, '')" for p in parts]
    return "concat_ws('|', " + ", ".join(parts) + ")"


REQUIRED_COLUMNS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, c AS missing_column FROM (SELECT unnest({sorted(FEED[name].required)!r}) AS c)"
    f" WHERE c NOT IN (SELECT column_name FROM (DESCRIBE {name}))"
    for name in TABLE_NAMES
    if FEED[name].required
) + "\nORDER BY table_name, missing_column"

NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count_if({c} IS NULL)::BIGINT AS null_count FROM {_blank_null(name)}"
    for name in TABLE_NAMES
    for c in FEED[name].not_null
)

NULL_KEY_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count_if({_any_null(FEED[name].key)})::BIGINT AS null_key_rows"
    f" FROM {_blank_null(name)}"
    for name in TABLE_NAMES
)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {_key_text(name, False)} AS key_text, count(*) AS occurrences, "
    f"count(DISTINCT ({', '.join(FEED[name].column_names)})) AS distinct_rows, "
    f"count(DISTINCT ({', '.join(FEED[name].column_names)})) > 1 AS conflicting "
    f"FROM {_blank_null(name)} WHERE NOT ({_any_null(FEED[name].key)}) "
    f"GROUP BY {', '.join(FEED[name].key)} HAVING count(*) >= 2"
    for name in TABLE_NAMES
)

DEDUPE_STOP_TIMES_SQL = f"WITH {loaded_sql.LOADED_STOP_TIMES} SELECT * FROM l_stop_times"

TRANSLATIONS_DEDUPE_SQL = f"WITH {loaded_sql.LOADED_TRANSLATIONS} SELECT * FROM l_translations"

SERVICE_TIME_PARSE_SQL = """
WITH texts AS (
    SELECT nullif(departure_time, '') AS t FROM stop_times
    UNION ALL SELECT nullif(arrival_time, '') FROM stop_times),
valid AS (
    SELECT t, count(*) AS uses,
           coalesce(regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                    AND TRY_CAST(split_part(t, ':', 1) AS INT) <= 47, false) AS ok
    FROM texts WHERE t IS NOT NULL GROUP BY t)
SELECT t AS time_text, uses,
       coalesce(TRY_CAST(regexp_extract(substr(t, 1, 2), '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) % 24 AS clock_hour,
       ok AS valid,
       CASE WHEN ok THEN split_part(t, ':', 1)::BIGINT * 60 + split_part(t, ':', 2)::BIGINT END
           AS minutes_after_start
FROM valid
"""


def _fk_rows(name: str) -> list[str]:
    table = FEED[name]
    out = []
    for fk in table.foreign_keys:
        out.append(
            f"SELECT '{name}' AS child_table, '{name}.{fk.column}' AS fk_column, "
            f"{_key_text(name, True)} AS child_key, {fk.column} AS missing_value, "
            f"'{fk.parent}' AS parent_table, _o "
            f"FROM lo_{name} c WHERE {fk.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM l_{fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
        )
    return out


def _with_order(name: str) -> str:
    """The loaded form of a table keeping its table-order column ``_o``."""
    return _LOADED[name].replace(f"l_{name} AS (", f"lo_{name} AS (", 1).replace(
        "SELECT * EXCLUDE (_o, _rn)", "SELECT * EXCLUDE (_rn)", 1
    )


_FK_TABLES = [n for n in TABLE_NAMES if FEED[n].foreign_keys]
_FK_CTES = ", ".join([_LOADED[n] for n in TABLE_NAMES] + [_with_order(n) for n in _FK_TABLES])

FOREIGN_KEY_CHECK_SQL = (
    f"WITH {_FK_CTES}, orphans AS ("
    + "\nUNION ALL\n".join(q for n in _FK_TABLES for q in _fk_rows(n))
    + ")\nSELECT child_table, fk_column, child_key, missing_value, parent_table FROM orphans"
)


def _stats(name: str) -> str:
    cols = FEED[name].column_names
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count_if({c} IS NULL)::BIGINT AS null_count, count(DISTINCT {c}) AS distinct_count FROM l_{name}"
        for c in cols
    )


TABLE_STATS_SQL = (
    "WITH "
    + ", ".join(_LOADED[n] for n in TABLE_NAMES)
    + "\n"
    + "\nUNION ALL\n".join(_stats(n) for n in TABLE_NAMES)
)


def _validate(name: str) -> str:
    table = FEED[name]
    return (
        f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
        f"count_if({_any_null(table.not_null)})::BIGINT AS not_null_violations, "
        f"count_if({_any_null(table.key)})::BIGINT AS null_key_rows, "
        f"(count(*) - count_if({_any_null(table.key)}) - "
        f"count(DISTINCT CASE WHEN NOT ({_any_null(table.key)}) THEN ({', '.join(table.key)}) END))::BIGINT "
        f"AS repeated_key_rows, "
        f"coalesce((SELECT count(DISTINCT _o) FROM orphans WHERE child_table = '{name}'), 0)::BIGINT AS orphan_rows "
        f"FROM {_blank_null(name)}"
    )


FEED_VALIDATE_SQL = (
    f"WITH {_FK_CTES}, orphans AS ("
    + "\nUNION ALL\n".join(q for n in _FK_TABLES for q in _fk_rows(n))
    + ")\n"
    + "\nUNION ALL\n".join(_validate(n) for n in TABLE_NAMES)
)
