"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after each run of white space is
replaced by one space. A document's entry goes to the bucket that the directory
names for its text hash. The directory starts as one bucket and doubles wherever
a bucket holds more entries than its capacity, so buckets stay even however the
corpus grows. Copies of one text can't be split by their hash: their bucket
overflows into pages. Each task owns a range of buckets and pages and groups the
entries in them; pages then meet in their bucket. Only texts whose slot is
shared are compared, byte by byte, and different texts in one slot are chained.
All of it is DataFrame work.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.llm.text_columns import single_spaced
from railgrid.operators.graph import cut_lineage
from railgrid.sources.store import new_store

#: Entries that a bucket holds before the directory splits it.
BUCKET_ENTRIES = 4096


def directory(entries: DataFrame, bits: int, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(cell, bucket, pages): the bucket of each cell of the directory after ``bits`` doublings.

    A cell is a slot's leading bits. A bucket of depth d covers the cells that
    share d bits; it is the shallowest that holds at most ``capacity`` entries,
    and is numbered by its first cell. A cell that holds more by itself is a
    bucket of several pages.
    """
    cells = entries.groupBy(cell_of("slot", bits)).agg(F.count("*").alias("entries"))
    levels = cells.select("cell", "entries", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(cell, {bits} - depth)")
    )
    fitting = levels.groupBy("depth", "prefix").agg(F.sum("entries").alias("held")).where((F.col("held") <= capacity) | (F.col("depth") == bits))
    return (
        levels.join(fitting, ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min_by(F.struct("depth", "held"), "depth").alias("own"))
        .select(
            "cell",
            F.expr(f"shiftleft(shiftright(cell, {bits} - own.depth), {bits} - own.depth)").alias("bucket"),
            F.ceil(F.col("own.held") / capacity).alias("pages"),
        )
    )


def cell_bits(entries: int, capacity: int) -> int:
    """Directory bits at which even an uneven share of the entries fits its bucket."""
    return max(1, math.ceil(math.log2(max(entries, 1) / capacity + 1)) + 2)


def cell_of(slot: str, bits: int):
    return F.shiftrightunsigned(slot, 64 - bits).alias("cell")


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """Write the entries of all documents and the index over them; returns both as read back.

    Entries: (doc_id, slot, text_sha256), a row per document. Index: (bucket,
    slot, text_sha256, keep_id, group_size), a row per different text, sorted
    by bucket and slot, each file holding a range of buckets.
    """
    spark, folder = docs.sparkSession, new_store(docs.sparkSession, "text-index")
    text = single_spaced(F.col("text"))
    docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("slot"), F.sha2("text", 256).alias("text_sha256")
    ).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    bits = cell_bits(entries.count(), capacity)
    directory(entries, bits, capacity).write.parquet(f"{folder}/directory")
    placed = entries.select("*", cell_of("slot", bits), F.col("_metadata.row_index").alias("row")).join(
        spark.read.parquet(f"{folder}/directory"), "cell"
    )
    pages = (
        placed.select("bucket", F.expr("row % pages").alias("page"), "slot", "text_sha256", "doc_id")
        .repartitionByRange("bucket", "page")
        .groupBy("bucket", "page", "slot", "text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("held"))
    )
    chains = pages.repartitionByRange("bucket").groupBy("bucket", "slot", "text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("held").alias("group_size")
    )
    chains.sortWithinPartitions("bucket", "slot").write.parquet(f"{folder}/index")
    return entries, spark.read.parquet(f"{folder}/index")


def compared_texts(docs: DataFrame, entries: DataFrame, index: DataFrame) -> DataFrame:
    """(slot, text_sha256, same_bytes): how many documents hold the same bytes, for texts in shared slots.

    A copy is combined with the others of its task before texts are shuffled.
    """
    # Read from its own files, the small side leaves Spark free to split a slot that holds much of the corpus.
    shared = cut_lineage(index.groupBy("slot").agg(F.sum("group_size").alias("held")).where("held > 1").select("slot"))
    suspects = entries.join(shared, "slot", "left_semi").select(F.col("doc_id").alias("_id"))
    texts = docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select(single_spaced(F.col("text")).alias("text"))
    same = texts.groupBy("text").agg(F.count("*").alias("same_bytes"))
    return same.select(F.xxhash64("text").alias("slot"), F.sha2("text", 256).alias("text_sha256"), "same_bytes")


def find_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, slot) for every document.

    Of equal texts the smallest doc_id stays; a null doc_id stays only where
    the whole group has none. Null text counts as empty. Rows repeated with the
    same doc_id and text share one verdict. The job fails rather than
    merge texts whose bytes differ.
    """
    entries, index = build_index(docs, capacity)
    compared = compared_texts(docs, entries, index)
    clash = F.raise_error(F.lit("different texts share a slot and a digest"))
    copies = index.where("group_size > 1").join(compared, ["slot", "text_sha256"], "left").select(
        "slot", "text_sha256", "keep_id", F.when(F.col("same_bytes").eqNullSafe(F.col("group_size")), F.col("group_size")).otherwise(clash).alias("group_size")
    )
    found = entries.join(cut_lineage(copies), ["slot", "text_sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        "slot",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_copies(docs).drop("slot")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, with its columns unchanged.

    Where a row itself is repeated, one of its repeats stays.
    """
    found = cut_lineage(find_copies(docs.select("doc_id", "text")).where("group_size > 1"))
    slot = F.xxhash64(single_spaced(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_of") == F.col("_slot"))
    key = [F.col("doc_id").alias("_id"), F.col("slot").alias("_slot")]
    rest = docs.withColumn("_of", slot).join(found.where("not kept").select(*key), same, "left_anti")
    repeated = found.where("kept").groupBy(*key).count().where("count > 1").drop("count")
    if not repeated.isEmpty():
        once = rest.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_of"])
        rest = rest.join(repeated, same, "left_anti").unionByName(once)
    return rest.select(*docs.columns)
