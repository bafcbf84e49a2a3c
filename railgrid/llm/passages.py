"""Remove passages that an earlier document already has, by parsing documents against the corpus.

The reference is the corpus itself. Every window of ``WINDOW_WORDS`` words is
indexed by its hash, in reference blocks that each own a range of hashes, with
the first document that has it. Each document is looked up in every block, then
parsed greedily from its start into factors: runs of words that continue as they
do in one earlier document. Where a factor ends, the windows across its border
are looked up on their own, so a passage is found whole however its
sources change. The words of all factors are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.llm.blocks import TextBlock, Words, find_words, gram_hashes, span_hashes, sums_per_text, text_blocks

#: Words of the shortest passage that is removed.
WINDOW_WORDS = 13
#: Bytes of text whose windows a reference block holds, and of text scanned at once.
BLOCK_BYTES, SCAN_BYTES = 16 << 20, 4 << 20

ENTRIES = "block long, keys binary, docs binary, sources binary"
PARSED = "doc_id long, n_words long, n_removed long, text string, factors array<struct<start: long, length: long, source_id: long>>"


def windows(block: TextBlock, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """All words, and the hash, text and first word of every window of ``size`` words inside one text."""
    words = find_words(block.data, block.offsets)
    text = words.text_of()
    keys = gram_hashes(span_hashes(block.data, words.start, words.end), size)
    whole = np.flatnonzero(text[: len(keys)] == text[len(text) - len(keys) :])
    return words, keys[whole], text[whole], whole


def index_entries(docs: DataFrame, blocks: int, size: int) -> DataFrame:
    """(block, keys, docs, sources): packed windows for each reference block.

    A window that several documents of a scanned block share is indexed for the
    first of them only, so a passage found everywhere doesn't crowd its
    reference block. The others are known to repeat it: they go, with their
    ``sources``, to blocks taken in turn.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(text_blocks(batches, most=SCAN_BYTES)):
            _, keys, text, _ = windows(block, size)
            ids = block.rows.column("doc_id").to_numpy()[text]
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            source = ids[new][np.cumsum(new) - 1]
            later = np.flatnonzero((ids != source) & np.append(True, ids[1:] != ids[:-1])[: len(keys)])
            if len(later):
                packed = [pa.array([a[later].tobytes()], pa.binary()) for a in (keys, ids, source)]
                yield pa.RecordBatch.from_arrays([pa.array([number % blocks]), *packed], names=["block", "keys", "docs", "sources"])
            keys, ids = keys[new], ids[new]
            owner = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((ids, owner))
            keys, ids, owner = keys[order], ids[order], owner[order]
            at = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(keys)])
            packed = [pa.array([part.tobytes() for part in np.split(a, at[1:])] if len(at) else [], pa.binary()) for a in (keys, ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[at]), *packed, pa.array([b""] * len(at), pa.binary())], names=["block", "keys", "docs", "sources"]
            )

    return docs.mapInArrow(scan, ENTRIES)


def look_up(entries: pa.Table) -> pa.Table:
    """(doc_id, key, source_id) of all windows of one reference block that an earlier document has."""
    known = np.array([len(s.as_py()) > 0 for s in entries["sources"]])

    def joined(column: str, mask: np.ndarray, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(entries[column].filter(pa.array(mask)).to_pylist()), kind)

    keys, docs = joined("keys", ~known, np.uint64), joined("docs", ~known, np.int64)
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    source = docs[new][np.cumsum(new) - 1]
    later = docs != source
    columns = [(docs[later], "docs", np.int64), (keys[later].view(np.int64), "keys", np.int64), (source[later], "sources", np.int64)]
    return pa.table([np.concatenate((a, joined(c, known, kind))) for a, c, kind in columns], names=["doc_id", "key", "source_id"])


def parse_block(block: TextBlock, size: int) -> pa.RecordBatch:
    """Parse each text against its found windows and drop the words of its factors."""
    words, keys, text, start = windows(block, size)
    bounds = np.searchsorted(text, np.arange(len(block.offsets)))
    hit, source = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    found = block.rows.column("found")
    for i in np.flatnonzero(found.is_valid()):
        known = found[int(i)].values
        known_keys, sources = known.field("key").to_numpy().view(np.uint64), known.field("source_id").to_numpy()
        order = np.argsort(known_keys)
        known_keys, sources = known_keys[order], sources[order]
        own = slice(bounds[i], bounds[i + 1])
        at = np.minimum(np.searchsorted(known_keys, keys[own]), len(known_keys) - 1)
        hit[own], source[own] = known_keys[at] == keys[own], sources[at]

    start, source, text = start[hit], source[hit], text[hit]
    goes_on = (np.diff(start) == 1) & (np.diff(source) == 0) & (np.diff(text) == 0)
    first = np.flatnonzero(np.append(True, ~goes_on)[: len(start)])
    last = np.append(first[1:], len(start))[: len(first)] - 1
    factors = pa.StructArray.from_arrays(
        [pa.array(start[first] - words.first[text[first]]), pa.array(start[last] - start[first] + size), pa.array(source[first])],
        names=["start", "length", "source_id"],
    )
    covered = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(covered, start[first], 1)
    np.add.at(covered, start[last] + size, -1)
    keep = np.cumsum(covered)[:-1] == 0
    ends = np.searchsorted(text[first], np.arange(len(block.offsets))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            block.rows.column("doc_id"),
            pa.array(np.diff(words.first)),
            pa.array(sums_per_text(~keep, words.first)),
            joined_words(block.data, words, keep),
            pa.ListArray.from_arrays(pa.array(ends), factors),
        ],
        names=["doc_id", "n_words", "n_removed", "text", "factors"],
    )


def joined_words(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words marked by ``keep``, joined by single spaces."""
    start, end, text = words.start[keep], words.end[keep], words.text_of()[keep]
    more = np.append(text[1:] == text[:-1], False)[: len(text)]
    # A word that another one follows is copied with the white space after it.
    spaced = data.copy()
    spaced[end[more]] = 32
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end + more] -= 1
    kept = spaced[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(text, end - start + more, len(words.first) - 1).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(kept)).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text, factors) for every document.

    A word goes if it lies in a run of ``size`` words that also starts in a
    document with a smaller doc_id; documents are judged as they came in, not
    by what is left of them. ``text`` holds the other words, joined by single
    spaces. ``factors`` (start, length, source_id) are the removed passages with
    a document that has them; they may overlap. Null text has no words. Rows
    without a doc_id stay whole and nothing is judged by them; rows that share
    one don't repeat each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    entries = index_entries(docs.where("doc_id is not null"), total // BLOCK_BYTES + 1, size)
    repeated = entries.groupBy("block").applyInArrow(look_up, "doc_id long, key long, source_id long")
    per_doc = repeated.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("key", "source_id")).alias("found"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, most=SCAN_BYTES):
            yield parse_block(block, size)

    return docs.join(per_doc, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "found").mapInArrow(parse, PARSED)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has, and a digest of the others."""
    parsed = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))
