"""Word shingles as sets of numbers, the same in every process."""

from __future__ import annotations

import zlib

import numpy as np

WORDS = 5
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Ascending 64-bit numbers of a text's runs of ``words`` words.

    The n-th occurrence of a run has a number of its own, so the set stands
    for the runs with their frequencies.  A shorter text is a single run; a
    text without words gives an empty set.
    """
    parts = text.encode("utf-8", "surrogatepass").split()
    if not parts:
        return np.zeros(0, np.uint64)
    codes = mix(np.fromiter(map(zlib.crc32, parts), np.uint64, len(parts)) + np.uint64(1))
    width = min(words, len(codes))
    runs = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(runs)]
    runs = np.sort(mix(runs))
    again = np.flatnonzero(runs[1:] == runs[:-1]) + 1
    if len(again):
        place = np.arange(len(runs))
        first = np.ones(len(runs), bool)
        first[again] = False
        nth = place - np.maximum.accumulate(np.where(first, place, 0))
        runs = np.sort(np.where(nth > 0, mix(runs + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), runs))
    return runs


def as_elements(runs: np.ndarray) -> np.ndarray:
    """The different upper halves, enough to compare two sets with."""
    return np.unique((runs >> np.uint64(32)).astype(np.uint32)).view(np.int32)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per run of ``rows`` signature values, bands kept apart."""
    bands = signature.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)
