"""Elias-Fano coding of ascending offsets, with a select structure."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: One position in so many is stored, from which select counts on.
SAMPLE_EVERY = 256


@dataclass
class EliasFano:
    """``count`` ascending numbers in about 2 + log2(largest / count) bits each.

    The low ``width`` bits of each number are packed as they are. The rest is
    written in unary: number i sets bit (high part + i), so the i-th set bit
    gives it back.
    """

    count: int
    width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        count = len(numbers)
        width = max(0, int(numbers[-1] // count).bit_length() - 1) if count else 0
        low = (numbers[:, None] >> np.arange(width)) & 1
        ones = (numbers >> width) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (low.astype(np.uint8).ravel(), high))
        return cls(count, width, *packed, ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Number i, read from its sample's neighbourhood alone."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE_EVERY])
        missing, byte = i % SAMPLE_EVERY, at >> 3
        bits = self.high[byte] >> (at & 7) << (at & 7)
        while (held := bits.bit_count()) <= missing:
            missing -= held
            byte += 1
            bits = self.high[byte]
        for _ in range(missing):
            bits &= bits - 1
        one = (byte << 3) + (bits & -bits).bit_length() - 1
        start = i * self.width
        word = int.from_bytes(self.low[start >> 3 : (start + self.width + 7) >> 3], "little")
        return (one - i) << self.width | (word >> (start & 7)) & ((1 << self.width) - 1)

    def numbers(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.count]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.count * self.width]
        low = bits.reshape(self.count, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
        return (ones - np.arange(self.count)) << self.width | low
