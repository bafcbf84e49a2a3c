"""Word shingle sets and SuperMinHash signatures of text blocks, in numpy."""

from __future__ import annotations

import numpy as np

from railgrid.llm.blocks import HASH_BASE, LOWER, TextBlock, find_words, gram_hashes, mix, span_hashes

#: Signature places, and how many of them make up one band.
PLACES, BAND_ROWS = 128, 4
BANDS = PLACES // BAND_ROWS


def shingle_sets(block: TextBlock, length: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted.

    Words are lower-cased (A-Z only). A text with fewer than ``length`` words
    has one shingle, the whole sequence; one without words has none.
    """
    data = LOWER[block.data]
    words = find_words(data, block.offsets)
    hashes = span_hashes(data, words.start, words.end)
    grams = gram_hashes(hashes, length)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        own = grams[a : b - length + 1] if b - a >= length else gram_hashes(hashes[a:b], int(b - a)) + np.uint64(b - a)
        sets.append(np.unique(own) if b > a else own[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of PLACES values for each set.

    Each element visits the places in a random order of its own, and its
    values rise by one level with each visit. A place keeps its least value.
    Once a set's places all hold values of levels already drawn, its
    elements stop: later visits couldn't lower any. The level is in a value's
    top 8 bits.
    """
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full(len(sets) * PLACES, 0xFFFFFFFF, np.uint32)
    order = None
    for level in range(PLACES):
        draw = mix(elements + np.uint64((level + 1) * int(HASH_BASE) % 2**64))
        swap = level + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - level)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = swap
        else:
            each = np.arange(len(order))
            place = order[each, swap].astype(np.int64)
            order[each, swap] = order[:, level]
        np.minimum.at(least, row * PLACES + place, ((draw >> np.uint64(40)) | np.uint64(level << 24)).astype(np.uint32))
        unfinished = least.reshape(-1, PLACES).max(axis=1) >= (level + 1) << 24
        going = unfinished[row]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (int(going.sum()), 1))
            order[np.arange(len(order)), swap[going]] = 0
        else:
            order = order[going]
        elements, row = elements[going], row[going]
    return least.reshape(-1, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """BANDS keys for each signature; sets share a key where a whole band agrees."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_ROWS):
        keys = mix(keys * HASH_BASE + bands[:, :, i])
    return keys.view(np.int64)
