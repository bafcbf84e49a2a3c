"""Encode text blocks by their distinct chunks.

Byte-level tokenizers always end a pre-token in certain places, such as between
a letter and a full stop. A text cut there encodes to the same ids piece by
piece, and most pieces are single words. Natural text repeats its words: each
block's chunks are reduced to the distinct ones, only chunks not yet known are
encoded, and the ids are laid out for all texts in numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

from railgrid.llm.blocks import TextBlock

#: Bytes of text encoded at once; larger blocks repeat more chunks.
CHUNK_BLOCK_BYTES = 4 << 20
#: Known texts are forgotten beyond this count, which bounds a worker's memory; results don't depend on it.
MOST_KNOWN = 1_000_000

#: Splits text into the pre-tokens of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)

#: Bytes that may follow a leading space: no white space begins with them in UTF-8.
OPENS_WORD = np.ones(256, bool)
OPENS_WORD[:33] = False
OPENS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False

#: ASCII characters by what may stand beside them in a pre-token.
LETTER, WHITE, OTHER = (np.zeros(256, bool) for _ in range(3))
LETTER[[*range(65, 91), *range(97, 123)]] = True
WHITE[[*range(9, 14), *range(28, 33)]] = True
OTHER[:128] = ~(LETTER | WHITE)[:128]


class PieceEncoder:
    """Splits chunks into pre-tokens for ``encode`` and remembers each chunk's ids as uint32 bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most_known: int = MOST_KNOWN):
        self.encode, self.most_known = encode, most_known
        self.known: dict[bytes, bytes] = {}

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        """Each chunk's ids as uint32 bytes."""
        new = [chunk for chunk in chunks if chunk not in self.known]
        if len(self.known) + len(new) > self.most_known:
            self.known, new = {}, chunks
        split = [SPLIT.findall(chunk.decode()) for chunk in new]
        pieces = list({piece for found in split for piece in found})
        ids = dict(zip(pieces, self.encode(pieces), strict=True))
        self.known.update(zip(new, (b"".join([ids[piece] for piece in found]) for found in split), strict=True))
        return [self.known[chunk] for chunk in chunks]


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending positions that cut the texts where a pre-token ends whatever surrounds it.

    That is before a space that leads a word, between an ASCII letter and
    another ASCII character, and before ASCII white space after a visible
    ASCII character.
    """
    cut = np.zeros(len(data) + 1, bool)
    letter, white, other = LETTER[data], WHITE[data], OTHER[data]
    cut[1:-1] = letter[:-1] & (other | white)[1:] | other[:-1] & white[1:]
    cut[:-2] |= (data[:-1] == 32) & OPENS_WORD[data[1:]]
    # A space that ends a text leads no word, though the next text may open with one.
    edge = offsets[1:-1][(offsets[1:-1] > 1) & (offsets[1:-1] < len(data))]
    last = edge[data[edge - 1] == 32] - 1
    cut[last] = (letter | other)[last - 1]
    cut[offsets] = True
    return np.flatnonzero(cut)


def encode_block(block: TextBlock, encode: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, first): those of text i are ``ids[first[i]:first[i + 1]]``. ``encode`` gets the block's distinct chunks."""
    data, offsets = block.data, block.offsets
    cuts = chunk_bounds(data, offsets)
    if len(cuts) < 2:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    coded = chunks.dictionary_encode()
    pieces = encode(coded.dictionary.to_pylist())
    ids = np.frombuffer(b"".join(pieces), np.uint32)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    begins = np.cumsum(sizes) - sizes
    of = coded.indices.to_numpy()
    ends = np.append(0, np.cumsum(sizes[of]))
    at = np.repeat(begins[of] - ends[:-1], sizes[of])
    at += np.arange(len(at))
    return ids[at], ends[np.searchsorted(cuts, offsets)]
