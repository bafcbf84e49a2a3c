"""Vectorised word segmentation and hashing of Arrow text batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Whole texts are processed; batches are cut into
blocks of bounded bytes so that a run of long documents never fills memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 15

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


@dataclass
class TextBlock:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is text i in UTF-8."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Byte spans of all words of a block; those of text i are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut record batches into blocks of at most ``most`` bytes of text (one text may exceed it). Null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            stop = int(np.searchsorted(ends, ends[row] + most, "right")) - 1
            stop = min(max(stop, row + 1), row + BLOCK_ROWS, len(texts))
            yield TextBlock(batch.slice(row, stop - row), data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
            row = stop


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Spans of all words; a word never crosses from one text into the next."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(SPACE[data], out=inside[1:-1])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] |= inside[1:-1][edge]
    ends[edge - 1] |= inside[1:-1][edge - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def hash_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to a block's length."""
    tables = []
    for base in (HASH_BASE, HASH_INVERSE):
        factors = np.full(BLOCK_BYTES + 1, base, np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, read from rolling (prefix) hashes; spans ascend and don't overlap.

    The text is read in pieces, so that a long one needs little memory.
    """
    power, inverse = hash_powers()
    before, after, unshift = (np.zeros(len(start), np.uint64) for _ in range(3))
    passed, scale, unscale = np.zeros(1, np.uint64), power[:1], inverse[:1]
    for base in range(0, len(data) + 1, BLOCK_BYTES):
        piece = data[base : base + BLOCK_BYTES]
        prefix = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * power[: len(piece)], out=prefix[1:])
        prefix = prefix * scale + passed
        begun, ended = (slice(*np.searchsorted(at, (base, base + BLOCK_BYTES))) for at in (start, end))
        before[begun], unshift[begun] = prefix[start[begun] - base], inverse[start[begun] - base] * unscale
        after[ended] = prefix[end[ended] - base]
        passed, scale, unscale = prefix[-1:], scale * power[-1:], unscale * inverse[-1:]
    return mix((after - before) * unshift)


def marks_before(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marked bytes precede each of the ascending positions, counted in pieces."""
    counts, passed = np.zeros(len(at), np.int64), 0
    for base in range(0, len(marks) + 1, BLOCK_BYTES):
        running = np.zeros(min(BLOCK_BYTES, len(marks) - base) + 1, np.int64)
        np.cumsum(marks[base : base + BLOCK_BYTES], out=running[1:])
        here = slice(*np.searchsorted(at, (base, base + BLOCK_BYTES)))
        counts[here] = running[at[here] - base] + passed
        passed += running[-1]
    return counts


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``n`` word hashes, also those that cross texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total *= HASH_BASE
        total += words[i : i + len(total)]
    return mix(total)


def sums_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each text i, 0 where empty."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[first[1:]] - running[first[:-1]]
