"""Raw feed tables and their loaded form.

The loader stores a table after two rules: an empty text field is NULL, and
for every primary key without a NULL part only the first row in table order
survives (files by path, then row position inside the file). Rows whose key
has a NULL part can never match anything and are all kept.

Table order comes from the file scan itself (``_metadata.file_path`` and
``_metadata.row_index``), so it is exact however Spark splits the files.
The first row per key is chosen with one grouped ``min`` over a struct that
leads with that order, as one number where the caller doesn't ask for it. The
aggregate runs partially on the map side, so a key that holds a large share of
the rows collapses to one row per input split before the shuffle rather than
landing whole in one task. Of a long table, only rows whose key may repeat are
grouped (:func:`first_per_repeated_key`).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions.numeric import decimal_number, whole_number
from railgrid.sources.feed import TRANSLATION_NULLABLE, TableSpec, spec
from railgrid.sources.store import FeedStore, path_exists

#: Where queries read a feed from: a folder of raw tables, a store folder, or a store's snapshot.
Feed = str | FeedStore

ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"
ORDER = (ORDER_FILE, ORDER_ROW)


def table_path(feed_dir: str, name: str) -> str:
    """Location of one feed table: ``<feed_dir>/<name>.parquet`` (file or folder)."""
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def stored_feed(spark: SparkSession, feed: Feed) -> FeedStore | None:
    """The store that ``feed`` is or names; None for a folder of raw tables."""
    if isinstance(feed, FeedStore):
        return feed
    store = FeedStore(spark, feed)
    return store if path_exists(spark, store.commit_path) else None


def align(df: DataFrame, table: TableSpec, columns: Iterable[str] | None = None) -> DataFrame:
    """Select the declared columns by name, in declared order, with declared types.

    A column the data lacks is NULL. A column of another type is converted, text
    as in text feeds (``1.0`` is the whole number 1); a value that does not fit
    becomes NULL instead of failing the job.
    """
    from_text = {"bigint": whole_number, "double": decimal_number}
    wanted = list(columns) if columns is not None else table.column_names
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in wanted:
        target = table.type_of(name)
        if name not in present:
            out.append(F.lit(None).cast(target).alias(name))
        elif present[name] == target:
            out.append(F.col(name))
        elif present[name].typeName() == "string":
            out.append(from_text[target.simpleString()](name).alias(name))
        else:
            out.append(F.col(name).try_cast(target).alias(name))
    extra = [c for c in ORDER if c in present and c not in wanted]
    return df.select(*out, *extra)


def read_raw(
    spark: SparkSession,
    feed_dir: Feed,
    name: str,
    columns: Sequence[str] | None = None,
    with_order: bool = False,
) -> DataFrame:
    """Read a raw feed table, aligned to its declared columns.

    With ``with_order`` two extra columns carry the table order: the file path
    and the row position within that file.
    """
    table = spec(name)
    store = stored_feed(spark, feed_dir)
    if store:
        return store.read(name, order=ORDER if with_order else ()).select(*(columns or table.column_names), *(ORDER if with_order else ()))
    df = spark.read.parquet(table_path(feed_dir, name))
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ORDER_FILE),
            F.col("_metadata.row_index").alias(ORDER_ROW),
        )
    return align(df, table, columns)


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn exactly ``''`` into NULL in the text columns; no trimming."""
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    targets = set(columns) if columns is not None else text
    return df.select(
        *[
            F.nullif(F.col(c), F.lit("")).alias(c) if c in targets and c in text else F.col(c)
            for c in df.columns
        ]
    )


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ORDER,
    keep_order: bool = False,
    key_exprs: Sequence[Column] | None = None,
    null_keys: str = "distinct",
) -> DataFrame:
    """Keep the first row per key in ``order``; rows with a NULL key part all stay.

    ``key_exprs`` may replace the plain key columns with derived grouping
    expressions (for instance NULL-as-empty comparisons); whether a row
    bypasses the rule is still decided on ``key``. With ``null_keys="equal"``
    NULL parts compare equal instead, so such rows are deduplicated too.
    """
    others = [c for c in df.columns if c not in key and c not in order]
    # A row with a NULL key part gets a group of its own through its unique order.
    bypass = any_null(key) if null_keys == "distinct" else F.lit(False)
    solo = F.when(bypass, F.struct(*[F.col(o) for o in order])).alias("_solo")
    cols = [c for c in df.columns if keep_order or c not in order]
    if key_exprs is None:
        carried = [*order, *others]
        first = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
        grouped = df.groupBy(*[F.col(k) for k in key], solo).agg(first)
        return grouped.select(*[F.col(c) if c in key else F.col(f"_first.{c}").alias(c) for c in cols])
    carried = [*order, *key, *others]
    first = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
    groups = [g.alias(f"_g{i}") for i, g in enumerate(key_exprs)]
    grouped = df.groupBy(*groups, solo).agg(first)
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


#: Tables that hold nearly all rows of a feed.
LONG_TABLES = ("stop_times",)
# Hashes are marked as bits in this many places, 64 to a number.
MARKS = 1 << 26


def at_marks(df: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose ``_hash`` may be one of ``hashes`` (``left_semi``), or certainly is none (``left_anti``).

    The hashes mark their places among ``MARKS`` bits, at most a million
    numbers however many they are, so ``df`` is not moved to meet them.
    """
    bit = F.expr("shiftleft(1L, CAST(pmod(_hash, 64) AS INT))")
    place = F.shiftright(F.pmod("_hash", F.lit(MARKS)), 6)
    marks = F.broadcast(hashes.groupBy(place.alias("_place")).agg(F.bit_or(bit).alias("_marks")))
    return df.join(marks, (place == F.col("_place")) & (F.col("_marks").bitwiseAND(bit) != 0), how)


def first_per_repeated_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER, keep_order: bool = False, null_keys: str = "distinct"
) -> DataFrame:
    """:func:`first_per_key` for tables in which few keys repeat: other rows are neither sorted nor moved.

    A count per hash of the key finds what repeats, and only rows at its marks
    are grouped; a key that merely shares a mark is unharmed.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    counted = (hashed.where(~any_null(key)) if null_keys == "distinct" else hashed).groupBy("_hash").agg(F.count("*").alias("_n"))
    repeats = counted.where("_n > 1")
    single = at_marks(hashed, repeats, "left_anti").select(*[c for c in df.columns if keep_order or c not in order])
    repeated = at_marks(hashed, repeats, "left_semi").drop("_hash")
    return single.unionByName(first_per_key(repeated, key, order, keep_order=keep_order, null_keys=null_keys))


def translation_key_exprs() -> list[Column]:
    """Grouping for the translations rule.

    With a field_value the key is (table_name, field_name, field_value,
    language). Without one, the row is compared on all seven columns with NULL
    read as ''.
    """
    no_value = F.col("field_value").isNull()
    rest = F.when(
        no_value,
        F.struct(*[F.coalesce(F.col(c), F.lit("")) for c in TRANSLATION_NULLABLE if c != "field_value"]),
    )
    return [F.col("table_name"), F.col("field_name"), F.col("field_value"), F.col("language"), rest]


def dedupe_translations(
    df: DataFrame, keep_order: bool = False, null_keys: str = "distinct", order: Sequence[str] = ORDER
) -> DataFrame:
    """First row per translations identity (see :func:`translation_key_exprs`), or per key with NULL parts equal."""
    if null_keys == "equal":
        return first_per_key(df, spec("translations").key, order, keep_order=keep_order, null_keys=null_keys)
    return first_per_key(
        df,
        key=("table_name", "field_name", "language"),
        order=order,
        key_exprs=translation_key_exprs(),
        keep_order=keep_order,
    )


def loaded_from_raw(
    df: DataFrame, name: str, keep_order: bool = False, null_keys: str = "distinct", order: Sequence[str] = ORDER
) -> DataFrame:
    """Apply the loader's rules to a raw frame that carries the ``order`` columns."""
    table = spec(name)
    df = blank_to_null(df)
    if name == "translations":
        return dedupe_translations(df, keep_order, null_keys, order)
    keep_first = first_per_repeated_key if name in LONG_TABLES else first_per_key
    return keep_first(df, table.key, order, keep_order=keep_order, null_keys=null_keys)


def loaded(
    spark: SparkSession,
    feed_dir: Feed,
    name: str,
    columns: Sequence[str] | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """A feed table in loaded form, reading only ``columns`` plus what the key needs.

    A stored table is in that form already and is read as it is.
    """
    table = spec(name)
    need = list(table.column_names if columns is None else columns)
    store = stored_feed(spark, feed_dir)
    if store:
        return read_raw(spark, store, name, need, with_order=keep_order)
    key_cols = list(table.column_names) if name == "translations" else list(table.key)
    read_cols = [c for c in table.column_names if c in need or c in key_cols]
    raw = read_raw(spark, feed_dir, name, read_cols, with_order=True)
    if keep_order:
        return loaded_from_raw(raw, name, keep_order=True).select(*need, *ORDER)
    # One number per row is lighter to sort and move than its file's path.
    keyed = with_order_key(spark, raw, raw.inputFiles()).drop(*ORDER)
    return loaded_from_raw(keyed, name, order=("_ord",)).select(*need)


# A row's index in its file takes this many bits of the order key; the file's ordinal takes the rest.
ROW_BITS = 40
MAX_FILES = 1 << (63 - ROW_BITS)

# Scheme and authority of a file URI: "file:", "file://" or "hdfs://host:port".
_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def with_order_key(spark: SparkSession, df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Add ``_ord``: table order as one long, file ordinal by path then row index.

    ``df`` carries the order columns and ``files`` is its scan's file list
    (``DataFrame.inputFiles()``), which Spark already holds on the driver.
    The listing and ``_metadata.file_path`` spell URIs differently
    (``file:///x`` and ``file:/x``), so both are compared without scheme and
    authority; a scanned file missing from the listing fails the job rather
    than being misordered.
    """
    paths = sorted(re.sub(_URI_PREFIX, "", f) for f in files)
    row = F.col(ORDER_ROW)
    if len(paths) <= 1:
        return df.withColumn("_ord", row)
    scanned = F.regexp_replace(F.col(ORDER_FILE), _URI_PREFIX, "")
    missing = F.raise_error(F.concat(F.lit("file not in the table listing: "), F.col(ORDER_FILE)))
    if len(paths) > MAX_FILES:
        raise ValueError(f"a table of {len(paths)} files has no order key; merge its files to at most {MAX_FILES}")
    # Made from Arrow data, the listing has a size that Spark knows, so a small one is broadcast and no row moves to meet it.
    index = spark.createDataFrame(pa.table({"_file_ordinal": range(len(paths)), "_file_key": paths}))
    keyed = df.withColumn("_file_key", scanned).join(index, "_file_key", "left")
    checked = F.when(F.col("_file_ordinal").isNotNull(), F.col("_file_ordinal")).otherwise(missing)
    return keyed.withColumn("_ord", F.shiftleft(checked.cast("long"), ROW_BITS) + row).drop(
        "_file_key", "_file_ordinal"
    )


def first_values(
    spark: SparkSession,
    feed_dir: Feed,
    name: str,
    values: dict[str, Column],
    columns: Sequence[str],
) -> DataFrame:
    """Per key of a table in loaded form: fixed-width ``values`` of the first row.

    ``columns`` are the raw columns the value expressions read. Each value is
    computed on every row and the first row's is kept with ``min_by`` over a
    single long order key, so the aggregate is hash-based and combines
    map-side; values must be numbers, booleans or dates, not text. Rows with a
    NULL key part each form their own group, as in the loaded form.
    """
    table = spec(name)
    store = stored_feed(spark, feed_dir)
    if store:
        return store.read(name).select(*table.key, *(expr.alias(alias) for alias, expr in values.items()))
    path = table_path(feed_dir, name)
    read_cols = [c for c in table.column_names if c in columns or c in table.key]
    scan = spark.read.parquet(path)
    files = scan.inputFiles()
    with_row = scan.select("*", F.col("_metadata.file_path").alias(ORDER_FILE), F.col("_metadata.row_index").alias(ORDER_ROW))
    raw = blank_to_null(align(with_row, table, read_cols))
    ordered = with_order_key(spark, raw, files)
    solo = F.when(any_null(table.key), F.col("_ord")).alias("_solo")
    return ordered.groupBy(*table.key, solo).agg(
        *[F.min_by(expr, F.col("_ord")).alias(alias) for alias, expr in values.items()]
    ).drop("_solo")


def key_values(spark: SparkSession, feed_dir: Feed, name: str, column: str) -> DataFrame:
    """Distinct non-NULL values of a single-column key, as the loaded form holds them.

    Keeping the first row per key never removes a key, so the distinct values
    are read from the raw rows directly, without ordering them.
    """
    raw = blank_to_null(read_raw(spark, feed_dir, name, [column]))
    return raw.where(F.col(column).isNotNull()).distinct()


def raw_blank_null(
    spark: SparkSession, feed_dir: Feed, name: str, columns: Sequence[str] | None = None, with_order: bool = False
) -> DataFrame:
    """A raw table with ``''`` read as NULL but repeated keys left in place."""
    return blank_to_null(read_raw(spark, feed_dir, name, columns, with_order=with_order))
