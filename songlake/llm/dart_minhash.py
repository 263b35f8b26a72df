"""Weighted MinHash by throwing darts.

Picture each element of a weighted set as a strip as wide as its weight, with
rank going up from 0 without end, and darts that hit the plane at a density of
one per unit of area, at places that depend on the element alone.  Every dart
carries one of k coordinates.  A set's signature is, for each coordinate, the
dart of lowest rank inside its strips: two sets agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  Only darts below a
rank that the total weight sets need to be thrown, about k log k for any set,
instead of k hashes for each element.
"""

from __future__ import annotations

import numpy as np

from songlake.llm.shingles import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _share(x: np.ndarray) -> np.ndarray:
    """Evenly spread numbers between 0 and 1 from 64-bit ones, never 0."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray | None, k: int) -> np.ndarray:
    """Signature of ``k`` 64-bit numbers for elements (64-bit) with positive weights.

    Without weights each element weighs 1.  ``elements`` must not be empty.
    """
    if weights is None:
        strips, widths = elements, None
        total = float(len(elements))
    else:
        # Strips are thrown at in pieces of width 1, the last one in part.
        pieces = np.ceil(weights).astype(np.int64)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        strips = np.where(nth > 0, mix(np.repeat(elements, pieces) + nth.astype(np.uint64) * _STEP), np.repeat(elements, pieces))
        widths = np.repeat(weights, pieces) - nth
        total = float(weights.sum())
    height = k * (np.log(k) + 2) / total
    while True:
        signature = np.zeros(k, np.uint64)
        filled = np.zeros(k, bool)
        ranks, darts = [], []
        at, seed, rank, room = strips, mix(strips + _STEP), 0.0, widths
        while len(at):
            # The next dart of each strip lands an exponential step higher.
            rank = rank - np.log(_share(seed))
            below = rank <= height
            at, seed, rank = at[below], seed[below], rank[below]
            dart = mix(seed + _STEP)
            if room is None:
                ranks.append(rank)
                darts.append(dart)
            else:
                room = room[below]
                hit = _share(mix(dart + _STEP)) <= room
                ranks.append(rank[hit])
                darts.append(dart[hit])
            seed = mix(dart ^ seed)
        thrown = np.concatenate(darts)
        order = np.argsort(-np.concatenate(ranks), kind="stable")
        thrown = thrown[order]
        coordinate = (thrown % np.uint64(k)).astype(np.int64)
        signature[coordinate] = thrown  # the last one written has the lowest rank
        filled[coordinate] = True
        if filled.all():
            return signature
        height *= 1.5
