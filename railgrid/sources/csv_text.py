"""Feed tables as header CSV text, the form in which feeds are published.

Writing quotes a field only where needed (commas, quotes, line breaks) and
doubles embedded quotes; NULL and '' are both written as an empty field.
Reading binds columns by the header's names, not their positions, and casts
each to its declared type, so files with reordered or missing columns load
correctly. Leading and trailing spaces are kept in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.functions.numeric import whole_number
from railgrid.sources.feed import spec

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_feed_csv(df: DataFrame, path: str, name: str) -> None:
    """Write one table as a folder of header CSV files, columns in declared order."""
    table = spec(name)
    out = df.select(*[F.col(c).cast("string").alias(c) for c in table.column_names])
    out.write.options(**_COMMON).option("nullValue", "").option("emptyValue", "").mode("errorifexists").csv(path)


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV folder as text, bind columns by header name, cast to declared types.

    An absent column is NULL; a column the table does not declare is an error.
    So is a folder whose files differ in their headers.
    Values that do not convert become NULL instead of failing the read.
    """
    table = spec(name)
    text = spark.read.options(**_COMMON).option("multiLine", "true").option("inferSchema", "false").option("enforceSchema", "false").csv(path)
    unknown = [c for c in text.columns if c not in table.column_names]
    if unknown:
        raise ValueError(f"{name}: unknown columns {sorted(unknown)}")
    cols = []
    for c, t in table.columns:
        if c not in text.columns:
            cols.append(F.lit(None).cast(t).alias(c))
        elif t.typeName() == "string":
            cols.append(F.col(c))
        elif t.typeName() == "long":
            cols.append(whole_number(c).alias(c))
        else:
            cols.append(F.col(c).try_cast(t).alias(c))
    return text.select(*cols)
