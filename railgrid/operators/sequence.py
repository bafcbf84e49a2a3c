"""The previous row within a group, without putting a whole group in one task.

A plain ``lag`` over ``Window.partitionBy(group)`` sorts every group in a
single task, so one group holding a large share of the rows becomes one
huge task. Here rows are windowed per (group, order bucket), where a bucket
spans ``bucket_width`` consecutive order values; with order values unique
within a group, no window partition holds more than ``bucket_width`` rows.
The first row of each bucket takes its predecessor from the last row of the
previous non-empty bucket of the same group, found from a per-bucket summary
(one row per bucket) and joined back on (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, group: str, order: str, carry: Sequence[str], bucket_width: int = 4096
) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each ``carry`` column: the previous row's values.

    ``order`` must be a non-NULL integer column, unique within each group.
    The first row of a group gets NULLs.
    """
    fields = [order, *carry]
    x = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    within = Window.partitionBy(group, "_bucket").orderBy(order)
    inner = x.select("*", *[F.lag(c).over(within).alias(f"_lag_{c}") for c in fields])
    last = x.groupBy(group, "_bucket").agg(F.max_by(F.struct(*fields), F.col(order)).alias("_last"))
    across = Window.partitionBy(group).orderBy("_bucket")
    before = last.select(group, "_bucket", F.lag("_last").over(across).alias("_before"))
    joined = inner.join(before, [group, "_bucket"], "left")
    first_in_bucket = F.col(f"_lag_{order}").isNull()
    return joined.select(
        *df.columns,
        *[
            F.when(first_in_bucket, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in fields
        ],
    )


def numbered(df: DataFrame, group: Sequence[str], order: str, name: str, bucket_width: int = 4096) -> DataFrame:
    """Add ``name``: a row's place in its group from 1, by ``order`` (integers, unique within a group).

    Rows are numbered within buckets of ``bucket_width`` consecutive order
    values, and offset by the rows of the group's earlier buckets.
    """
    x = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = x.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(order))
    joined = x.withColumn("_place", place).join(offsets, [*group, "_bucket"])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_place")).alias(name))
