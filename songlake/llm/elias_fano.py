"""Elias-Fano coding of ascending integers.

A sequence of n values up to u takes about 2 + log2(u / n) bits a value: the
low bits are packed as they are, the high bits become a bit vector in which
value i sets bit (high part + i).  A count of set bits per block turns
"value i" into a search over the counts and a look into a single block.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
_BLOCK = 64  # bytes of the bit vector between two counts


def encode(values: np.ndarray) -> bytes:
    """Code ascending unsigned integers; equal neighbours are allowed."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bits = np.zeros((int(high[-1]) // (8 * _BLOCK) + 1) * 8 * _BLOCK if n else 0, np.uint8)
    bits[high] = 1
    low = np.zeros((n, low_bits), np.uint8)
    for b in range(low_bits):
        low[:, b] = (values >> np.uint64(b)) & np.uint64(1)
    return (
        _HEAD.pack(n, len(bits) // 8, low_bits)
        + np.packbits(bits, bitorder="little").tobytes()
        + np.packbits(low.ravel(), bitorder="little").tobytes()
    )


class EliasFano:
    """Random access to a coded sequence without unpacking all of it."""

    def __init__(self, data: bytes):
        self.n, size, self.low_bits = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        self.high, self.low = body[:size].reshape(-1, _BLOCK), body[size:]
        ones = np.unpackbits(self.high, axis=1).sum(axis=1, dtype=np.int64)
        self.before = np.cumsum(ones) - ones

    def __len__(self) -> int:
        return self.n

    def select(self, first: int, last: int) -> np.ndarray:
        """Values ``first`` to ``last`` (exclusive) of the sequence."""
        if first >= last:
            return np.zeros(0, np.uint64)
        a = int(np.searchsorted(self.before, first, "right")) - 1
        b = int(np.searchsorted(self.before, last - 1, "right"))
        spots = np.flatnonzero(np.unpackbits(self.high[a:b].ravel(), bitorder="little"))
        skip = first - int(self.before[a])
        places = spots[skip : skip + last - first] + a * _BLOCK * 8
        high = (places - np.arange(first, last)).astype(np.uint64) << np.uint64(self.low_bits)
        start = first * self.low_bits
        packed = self.low[start // 8 : (last * self.low_bits + 7) // 8]
        bits = np.unpackbits(packed, bitorder="little")[start % 8 :][: (last - first) * self.low_bits]
        low = np.zeros(last - first, np.uint64)
        for b, column in enumerate(bits.reshape(last - first, self.low_bits).T):
            low |= column.astype(np.uint64) << np.uint64(b)
        return high | low
