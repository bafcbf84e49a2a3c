"""DuckDB SQL stating what the loader jobs return, used to test the Spark jobs.

Built per table from the specs: a first load into empty tables inserts
exactly the loaded form; a second load of the same feed inserts only rows
whose key has a NULL part (translations: none).
"""

from railgrid.plans.quality_sql import _LOADED, _any_null
from railgrid.sources.feed import FEED, TABLE_NAMES

_ALL_LOADED = ", ".join(_LOADED[n] for n in TABLE_NAMES)

FEED_LOAD_SQL = f"WITH {_ALL_LOADED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
    f"(SELECT count(*) FROM l_{n}) AS rows_inserted, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM l_{n}) AS rows_skipped, 'loaded' AS status"
    for n in TABLE_NAMES
)


def _second_run_inserted(name: str) -> str:
    if name == "translations":
        return "0::BIGINT"
    return f"(SELECT count(*) FROM l_{name} WHERE {_any_null(FEED[name].key)})"


FEED_RELOAD_SAME_SQL = f"WITH {_ALL_LOADED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
    f"{_second_run_inserted(n)} AS rows_inserted, "
    f"(SELECT count(*) FROM {n}) - {_second_run_inserted(n)} AS rows_skipped, 'loaded' AS status"
    for n in TABLE_NAMES
)

_TYPE_NAMES = {"VARCHAR": "string", "BIGINT": "bigint", "DOUBLE": "double"}


def _describe(name: str) -> str:
    table = FEED[name]
    nullable = " ".join(f"WHEN '{c}' THEN false" for c in table.not_null)
    keys = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(table.key, start=1))
    types = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _TYPE_NAMES.items())
    return (
        f"SELECT '{name}' AS table_name, column_name, (row_number() OVER ())::INTEGER AS ordinal, "
        f"CASE column_type {types} END AS data_type, "
        f"CASE column_name {nullable or 'WHEN NULL THEN false'} ELSE true END AS nullable, "
        f"(CASE column_name {keys} END)::INTEGER AS key_position FROM (DESCRIBE {name})"
    )


SCHEMA_SETUP_SQL = "\nUNION ALL\n".join(_describe(n) for n in TABLE_NAMES)

MIGRATE_TRANSFERS_SQL = (
    f"WITH {_LOADED['transfers']} SELECT * FROM l_transfers "
    "WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL"
)

MIGRATE_TRANSLATIONS_SQL = (
    f"WITH {_LOADED['translations']} SELECT * FROM l_translations "
    "WHERE table_name IS NOT NULL AND field_name IS NOT NULL AND language IS NOT NULL"
)

_LAYOUT = (("stop_times", "trip_id"), ("trips", "trip_id"), ("routes", "route_id"), ("stops", "stop_id"),
           ("calendar", "service_id"))

KEYED_LAYOUT_SQL = f"WITH {_ALL_LOADED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, '{c}' AS cluster_column FROM l_{n}" for n, c in _LAYOUT
)

CSV_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0::BIGINT AS mismatched_rows "
    f"FROM {n}"
    for n in TABLE_NAMES
)
