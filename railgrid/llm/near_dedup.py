"""Near-duplicate detection: SuperMinHash, banding, verification on full shingle sets, and grouping.

Documents with the same shingle set form one class, so exact copies cost no
comparisons. Classes that share a band are candidates. Each is compared on its
full set with the first member of its buckets, which links most of a group of
near copies in one comparison a member. Members far from that centre may still
be near each other: they are compared with the centre's members of other
components, in blocks of bounded size that return links only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.llm.blocks import mix, text_blocks
from railgrid.llm.components import components
from railgrid.llm.superminhash import band_keys, shingle_sets, signatures
from railgrid.operators.graph import cut_lineage
from railgrid.sources.store import new_store

SHINGLE_WORDS, SIMILAR_PERCENT = 4, 80
#: Shingles of the blocks in which a bucket's members are compared.
BLOCK_SHINGLES = 1 << 20


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): set size, a 128-bit digest of the set, and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block, words)
            keys = band_keys(signatures(sets))
            filled = np.array([len(s) > 0 for s in sets])
            ends = np.append(0, np.cumsum(filled * keys.shape[1])).astype(np.int32)
            digests = [np.array([np.sum(mix(s ^ np.uint64(salt)), dtype=np.uint64) for s in sets]).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digests),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block, words)
            ends = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], names=["id", "shingles"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def compared_with_centres(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, n, near, delta) for every bucket centre a and other member b.

    ``delta`` holds the shingles that only one of the two has. It decides
    whether they are ``near``, and later tells how much two members of one
    centre differ without their full sets.
    """
    centres = cut_lineage(members.groupBy("band").agg(F.min("id").alias("a")))
    pairs = members.join(centres, "band").where("a < id").select("a", F.col("id").alias("b")).distinct()
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    delta = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    compared = cut_lineage(pairs).join(second, "b").join(first, "a").withColumn("delta", delta)
    near = (100 + percent) * F.size("delta") <= (100 - percent) * (F.size("of_a") + F.size("of_b"))
    return compared.select("a", "b", F.size("of_b").alias("n"), near.alias("near"), "delta")


def link_far_members(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares one block of a centre's far members with one block of all its members; returns links between components."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        queries, others = block[block["query"]], block[~block["query"]]
        if not len(queries) or not len(others):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = others["delta"].map(len).to_numpy()
        elements, owner = np.concatenate(others["delta"].to_list()), np.repeat(np.arange(len(others)), sizes)
        order = np.argsort(elements)
        elements, owner = elements[order], owner[order]
        ids, n, component = (others[c].to_numpy() for c in ("b", "n", "component"))
        links = []
        for x, n_x, own, delta in queries[["b", "n", "component", "delta"]].itertuples(index=False):
            starts, ends = (np.searchsorted(elements, delta, side) for side in ("left", "right"))
            lengths = ends - starts
            at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(owner[at], minlength=len(ids))
            differ = len(delta) + sizes - 2 * shared
            linked = np.flatnonzero(((100 + percent) * differ <= (100 - percent) * (n_x + n)) & (component != own))
            linked = linked[np.unique(component[linked], return_index=True)[1]]
            links += [(x, y) for y in ids[linked].tolist()]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def link_classes(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component) of all linked classes, from ``members`` (band, id) of buckets with two or more."""
    folder = new_store(docs.sparkSession, "shingle-sets")
    named = cut_lineage(members.select(F.col("id").alias("_id")).distinct())
    full_sets(docs.join(named, F.col("doc_id") == F.col("_id"), "left_semi"), words).write.parquet(f"{folder}/sets")
    sets = docs.sparkSession.read.parquet(f"{folder}/sets")
    compared_with_centres(members, sets, percent).write.parquet(f"{folder}/compared")
    compared = docs.sparkSession.read.parquet(f"{folder}/compared")
    links = compared.where("near").select("a", "b")
    labels = components(links)

    labelled = compared.join(labels, F.col("b") == F.col("id"), "left").withColumn("component", F.coalesce("component", "b")).drop("id")
    groups = labelled.groupBy("a").agg(
        F.ceil(F.sum(F.size("delta")) / BLOCK_SHINGLES).cast("int").alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    unsettled = cut_lineage(groups.where("low < high").select("a", "blocks"))
    rows = labelled.join(unsettled, "a").withColumn("own", F.pmod(F.xxhash64("b"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    queries = rows.where("not near").select("*", F.lit(True).alias("query"), other.alias("other")).withColumns({"x": F.col("own"), "y": F.col("other")})
    others = rows.select("*", F.lit(False).alias("query"), other.alias("other")).withColumns({"x": F.col("other"), "y": F.col("own")})
    blocks = queries.unionByName(others).select("a", "x", "y", "b", "n", "component", "query", "delta")
    more = cut_lineage(blocks.groupBy("a", "x", "y").applyInPandas(link_far_members(percent), "a long, b long"))
    return labels if more.isEmpty() else components(links.unionByName(more))


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked where their shingle sets' intersection is at least
    ``percent`` percent of the union; a component is named by its smallest
    doc_id, which stays. Texts without words (null, empty, blank) are linked
    with nothing. Rows that share a doc_id count as one document; a row with a
    null doc_id joins a component only through an equal shingle set.
    """
    folder = new_store(docs.sparkSession, "shingle-sketches")
    sketch(docs, words).write.parquet(folder)
    sketches = docs.sparkSession.read.parquet(folder)
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
    classes = cut_lineage(classes)
    banded = classes.where("id is not null").select(F.explode("bands").alias("band"), "id")
    shared = cut_lineage(banded.groupBy("band").agg(F.count("*").alias("held")).where("held > 1").select("band"))
    members = cut_lineage(banded.join(shared, "band"))
    labels = link_classes(docs, members, words, percent)

    named = classes.join(labels, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"), "copies")
    joined = named.where((F.col("copies") > 1) | F.col("component").isNotNull())
    found = sketches.select("doc_id", *same_set).join(joined, same_set, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it stays."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``_key`` for each doc_id and text.

    It is the doc_id itself where only one row has it. Others get a hash from
    2^62 on, so of near copies the one with a doc_id of its own stays.
    """
    shared = cut_lineage(docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 or _id is null"))
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    marked = docs.join(shared.select("_id", F.lit(True).alias("_shared")), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return marked.withColumn("_key", F.when(F.col("_shared"), hashed).otherwise(F.col("doc_id"))).select(*docs.columns, "_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged (five-word shingles).

    Different texts that share a doc_id are documents of their own.
    """
    keyed = with_row_keys(docs)
    dropped = near_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), words=5).where("not kept").select(F.col("doc_id").alias("_id"))
    return keyed.join(dropped, F.col("_key") == F.col("_id"), "left_anti").select(*docs.columns)
