"""Declared shape of a static timetable feed.

A feed is ten tables. Each has a fixed column list with types, a primary key,
the header columns a file must carry before any row is read, the columns that
may never be NULL, and the single-column foreign keys that tie the tables
together. Everything else in the package reads these specs instead of
repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


@dataclass(frozen=True)
class ForeignKey:
    """A child column whose non-NULL values must exist in a parent's key column."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def schema(self) -> T.StructType:
        """Stored schema: NOT NULL columns are declared non-nullable."""
        return T.StructType(
            [T.StructField(c, t, c not in self.not_null) for c, t in self.columns]
        )

    @property
    def raw_schema(self) -> T.StructType:
        """Schema of incoming data, where any column may still hold NULL."""
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


def _cols(declared: str) -> tuple[tuple[str, T.DataType], ...]:
    """Columns from their declaration, such as ``trip_id string, stop_sequence bigint``."""
    kinds = {"string": S, "bigint": L, "double": D}
    return tuple((name, kinds[kind]) for name, kind in (column.split() for column in declared.split(",")))


# Load order: parents before the children that refer to them.
FEED: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "agency",
            _cols(
                "agency_id string, agency_name string, agency_url string, agency_timezone string, agency_lang string, "
                "agency_phone string, agency_fare_url string"
            ),
            key=("agency_id",),
            required=("agency_id",),
        ),
        TableSpec(
            "routes",
            _cols(
                "route_id string, agency_id string, route_short_name string, route_long_name string, route_desc string, "
                "route_type bigint, route_url string, route_color string, route_text_color string"
            ),
            key=("route_id",),
            required=("route_id",),
            foreign_keys=(ForeignKey("agency_id", "agency", "agency_id"),),
        ),
        TableSpec(
            "calendar",
            _cols(
                "service_id string, monday bigint, tuesday bigint, wednesday bigint, thursday bigint, friday bigint, "
                "saturday bigint, sunday bigint, start_date string, end_date string"
            ),
            key=("service_id",),
        ),
        TableSpec(
            "calendar_dates",
            _cols("service_id string, date string, exception_type bigint"),
            key=("service_id", "date"),
            not_null=("service_id", "date"),
            foreign_keys=(ForeignKey("service_id", "calendar", "service_id"),),
        ),
        TableSpec(
            "trips",
            _cols(
                "trip_id string, route_id string, service_id string, trip_headsign string, trip_short_name string, "
                "direction_id bigint, block_id string, shape_id string, wheelchair_accessible bigint, "
                "bikes_allowed bigint"
            ),
            key=("trip_id",),
            required=("trip_id",),
            foreign_keys=(
                ForeignKey("route_id", "routes", "route_id"),
                ForeignKey("service_id", "calendar", "service_id"),
            ),
        ),
        TableSpec(
            "stops",
            _cols(
                "stop_id string, stop_code string, stop_name string, stop_desc string, stop_lat double, stop_lon double, "
                "zone_id string, stop_url string, location_type bigint, parent_station string, "
                "wheelchair_boarding string, platform_code string"
            ),
            key=("stop_id",),
            required=("stop_id",),
        ),
        TableSpec(
            "stop_times",
            _cols(
                "trip_id string, stop_sequence bigint, stop_id string, arrival_time string, departure_time string, "
                "stop_headsign string, pickup_type bigint, drop_off_type bigint, shape_dist_traveled double"
            ),
            key=("trip_id", "stop_sequence"),
            required=("trip_id", "stop_sequence"),
            not_null=("trip_id", "stop_sequence"),
            foreign_keys=(
                ForeignKey("trip_id", "trips", "trip_id"),
                ForeignKey("stop_id", "stops", "stop_id"),
            ),
        ),
        TableSpec(
            "transfers",
            _cols(
                "from_stop_id string, to_stop_id string, from_trip_id string, to_trip_id string, transfer_type bigint, "
                "min_transfer_time bigint"
            ),
            key=("from_stop_id", "to_stop_id", "from_trip_id", "to_trip_id"),
            not_null=("from_stop_id", "to_stop_id"),
            foreign_keys=(
                ForeignKey("from_stop_id", "stops", "stop_id"),
                ForeignKey("to_stop_id", "stops", "stop_id"),
                ForeignKey("from_trip_id", "trips", "trip_id"),
                ForeignKey("to_trip_id", "trips", "trip_id"),
            ),
        ),
        TableSpec(
            "feed_info",
            _cols(
                "feed_id string, feed_publisher_name string, feed_publisher_url string, feed_lang string, "
                "default_lang string, feed_start_date string, feed_end_date string, feed_version string, "
                "feed_contact_email string, feed_contact_url string"
            ),
            key=("feed_id",),
        ),
        TableSpec(
            "translations",
            _cols(
                "table_name string, field_name string, record_id string, record_sub_id string, language string, "
                "field_value string, translation string"
            ),
            key=("table_name", "field_name", "field_value", "language"),
            not_null=("table_name", "field_name", "language"),
        ),
    ]
}

TABLE_NAMES: list[str] = list(FEED)

# Translations are also unique over all seven columns, with NULL read as ''
# in the columns that may hold NULL.
TRANSLATION_NULLABLE = ("record_id", "record_sub_id", "field_value", "translation")


def spec(name: str) -> TableSpec:
    try:
        return FEED[name]
    except KeyError:
        raise ValueError(f"unknown feed table: {name}") from None
