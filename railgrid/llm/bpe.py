"""Byte-level BPE encoding and decoding with a rank queue.

A pre-token's adjacent pairs wait in buckets by merge rank. A hierarchical
bitmap marks the ranks that have pairs, so finding the next merge takes three
find-first-set steps however long the pre-token is; entries whose pair has
changed meanwhile are skipped. One merge costs the same in a word and in a
pre-token of a million characters.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railgrid.llm.blocks import text_blocks
from railgrid.llm.chunks import CHUNK_BLOCK_BYTES, MOST_KNOWN, PieceEncoder, encode_block

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


class RankQueue:
    """Positions by rank; pops the lowest rank's leftmost position. Three bitmap levels of 64 cover 2**18 ranks."""

    def __init__(self) -> None:
        self.top = 0
        self.middle: dict[int, int] = {}
        self.low: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        high, mid = rank >> 12, rank >> 6
        self.top |= 1 << high
        self.middle[high] = self.middle.get(high, 0) | 1 << (mid & 63)
        self.low[mid] = self.low.get(mid, 0) | 1 << (rank & 63)

    def pop(self) -> tuple[int, int]:
        high = (self.top & -self.top).bit_length() - 1
        bits = self.middle[high]
        mid = high << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[mid]
        rank = mid << 6 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.low[mid] ^= 1 << (rank & 63)
            if not self.low[mid]:
                self.middle[high] ^= 1 << (mid & 63)
                if not self.middle[high]:
                    self.top ^= 1 << high
        return rank, position


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: the lowest-ranked adjacent pair merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    pair = [-1] * size
    queue = RankQueue()
    for i in range(size - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            pair[i] = rank
            queue.push(rank, i)
    while queue.top:
        rank, i = queue.pop()
        if pair[i] != rank:
            continue
        gone = after[i]
        after[i] = end = after[gone]
        pair[gone] = -1
        if end < size:
            before[end] = i
        for left in (before[i], i):
            if left < 0:
                continue
            right = after[left]
            new = ranks.get(piece[left : after[right]]) if right < size else None
            pair[left] = -1 if new is None else new
            if new is not None:
                queue.push(new, left)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class BytePairCodec:
    """Encodes and decodes by a rank file: lines of base64 token and rank."""

    def __init__(self, rank_lines: bytes, most_known: int = MOST_KNOWN):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.encode_chunks = PieceEncoder(self.merge_all, most_known)

    def merge_all(self, pieces: list[str]) -> list[bytes]:
        return [np.array(merge(p.encode(), self.ranks), np.uint32).tobytes() for p in pieces]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.encode_chunks([text.encode()])), np.uint32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_lines: bytes, most_known: int = MOST_KNOWN) -> BytePairCodec:
    return BytePairCodec(rank_lines, most_known)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of a tokenizer folder (default: TOKENIZER_DIR). Its size is that of the vocabulary."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return lines.read()


def encode_documents(docs: DataFrame, rank_lines: bytes, most_known: int = MOST_KNOWN) -> DataFrame:
    """The documents' other columns, ``n_tokens``, ``token_ids`` (little-endian uint32) and two digests.

    ``ids_sha256`` is over the ids, ``decoded_sha256`` over the bytes they
    decode to. Null and empty texts have no ids. Input columns with the names
    of the new ones are replaced. A worker remembers up to ``most_known``
    pre-tokens; fewer take less memory and more time.
    """
    new = ["n_tokens", "token_ids", "ids_sha256", "decoded_sha256"]
    passed = [c for c in docs.columns if c not in ("text", *new)]
    schema = docs.select(*passed).schema
    for name, kind in zip(new, ("long", "binary", "string", "string"), strict=True):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_lines, most_known)
        for block in text_blocks(batches, most=CHUNK_BLOCK_BYTES):
            ids, first = encode_block(block, own.encode_chunks)
            texts = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            columns = [
                pa.array(np.diff(first), pa.int64()),
                pa.array([t.tobytes() for t in texts], pa.binary()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                pa.array([hashlib.sha256(own.decode(t.tolist())).hexdigest() for t in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in passed), *columns], names=[*passed, *new])

    return docs.select(*passed, "text").mapInArrow(run, schema)


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, read_ranks()).drop("token_ids")


def tokenize_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts. Workers keep memory free for what earlier stages left in the executors."""
    return encode_documents(docs, read_ranks(), most_known=200_000)
