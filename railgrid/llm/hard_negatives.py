"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are exact integer inner products. Anchors and candidates are dealt into
blocks, and every block of anchors meets every block of candidates once, in a
task of its own that holds only these two. There the score matrix comes from
Strassen's recursive multiplication, tile by tile. Each tile gives its best
positives, or its best rows inside a positive's score window; such short lists
merge by taking the best of both, so Spark combines them in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgrid.operators.graph import cut_lineage

#: Components are multiplied by this and rounded down before scores are taken.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
WINDOW_PERCENT = (30, 90)
#: Rows of a block on either side, anchors of a tile, and the matrix side from which numpy multiplies directly.
BLOCK_ROWS, TILE_ROWS, LEAF = 4096, 256, 16
#: Largest score: it shares 63 bits with a candidate's place in its block.
MOST_SCORE = 1 << 48


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven half-size products each time; odd sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (i, j), l = (a.shape[0] // 2, a.shape[1] // 2), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:m, :n]


def integer_rows(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of scaled whole numbers, filled up with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(sizes), width), np.int64)
    values = np.floor(pc.list_flatten(vectors).to_numpy().astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() ** 2 * width >= MOST_SCORE:
        raise ValueError(f"vector components too large: scores must stay below {MOST_SCORE}")
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def score_tiles(anchors: pa.Table, others: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(anchor rows, candidate rows in ascending vec_id order, their scores) for tiles of one pair of blocks."""
    width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (anchors, others))
    order = np.argsort(others["vec_id"].to_numpy(), kind="stable")
    right = integer_rows(others["embedding"], width)[order].T
    left = integer_rows(anchors["embedding"], width)
    for row in range(0, len(left), TILE_ROWS):
        tile = slice(row, row + TILE_ROWS)
        yield tile, order, strassen(left[tile], right)


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``count`` highest allowed scores; of equal scores the leftmost columns."""
    columns = scores.shape[1]
    ranked = np.where(allowed, scores * columns + np.arange(columns - 1, -1, -1), np.iinfo(np.int64).min)
    if columns > count:
        ranked = np.partition(ranked, columns - count, axis=1)[:, columns - count :]
    row, at = np.nonzero(ranked != np.iinfo(np.int64).min)
    return row, columns - 1 - ranked[row, at] % columns


def best_positives(anchors: pa.Table, others: pa.Table) -> pa.Table:
    """Each anchor's closest rows of its own label in one block of candidates."""
    ids, labels = (others[c].to_numpy() for c in ("vec_id", "label"))
    anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    found = []
    for tile, order, scores in score_tiles(anchors, others):
        allowed = (anchor_labels[tile, None] == labels[order]) & (anchor_ids[tile, None] != ids[order])
        row, column = best(scores, allowed, POSITIVES)
        found.append((anchor_ids[tile][row], ids[order[column]], scores[row, column]))
    return pa.table(list(map(np.concatenate, zip(*found, strict=True))), names=["anchor_id", "positive_id", "positive_score"])


def best_negatives(anchors: pa.Table, others: pa.Table) -> pa.Table:
    """For each anchor and positive, the closest rows of other labels inside the score window in one block of candidates."""
    ids, labels = (others[c].to_numpy() for c in ("vec_id", "label"))
    anchors = anchors.sort_by("vec_id")
    anchor_ids, positive_ids, positive_scores = (anchors[c].to_numpy() for c in ("vec_id", "positive_id", "positive_score"))
    _, first, row_of = np.unique(anchor_ids, return_index=True, return_inverse=True)
    anchor_labels = anchors["label"].to_numpy()[first]
    low, high = (percent * positive_scores for percent in WINDOW_PERCENT)
    found = []
    for tile, order, scores in score_tiles(anchors.take(first), others):
        other = anchor_labels[tile, None] != labels[order]
        pairs = np.flatnonzero((row_of >= tile.start) & (row_of < tile.stop))
        for part in np.split(pairs, range(TILE_ROWS, len(pairs), TILE_ROWS)):
            own = scores[row_of[part] - tile.start]
            allowed = other[row_of[part] - tile.start] & (100 * own >= low[part, None]) & (100 * own <= high[part, None])
            row, column = best(own, allowed, NEGATIVES)
            pair = part[row]
            found.append((anchor_ids[pair], positive_ids[pair], positive_scores[pair], ids[order[column]], own[row, column]))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table(list(map(np.concatenate, zip(*found, strict=True))), names=names)


def in_block_pairs(anchors: DataFrame, others: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to every pair of an anchor block and a candidate block."""
    sizes = [df.count() // BLOCK_ROWS + 1 for df in (anchors, others)]

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("a", "b")

    left, right = dealt(anchors, "a", sizes[0], "b", sizes[1]), dealt(others, "b", sizes[1], "a", sizes[0])
    empty = pa.schema([(f.name, pa.int64()) for f in anchors.sparkSession.createDataFrame([], schema).schema]).empty_table()

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        return work(one, other) if len(one) and len(other) else empty

    return left.cogroup(right).applyInArrow(run, schema)


def ranked(found: DataFrame, group: list[str], score: str, row: str, count: int) -> DataFrame:
    """Each group's ``count`` best rows with their ``rank``: highest score first, then smallest id."""
    in_order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    For each anchor, its ``POSITIVES`` closest rows of the same label are
    positives; for each of them, the ``NEGATIVES`` closest rows of other labels
    within the score window are its negatives. Of equal scores the smaller id
    comes first. Rows with a null id, label, vector or component, or a
    component that isn't finite, take no part. Shorter vectors count as filled
    up with zeros. Of several anchor rows with one id the least counts; other
    repeated rows each count, but none is a positive of its own id.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable
    )
    first = F.min(F.struct("label", "embedding")).alias("row")
    anchors = cut_lineage(rows.where(is_anchor).groupBy("vec_id").agg(first).select("vec_id", "row.*"))
    pairs = in_block_pairs(anchors, rows, best_positives, "anchor_id long, positive_id long, positive_score long")
    positives = cut_lineage(ranked(pairs, ["anchor_id"], "positive_score", "positive_id", POSITIVES).drop("rank"))
    known = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    negatives = in_block_pairs(known, rows, best_negatives, schema)
    return ranked(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
