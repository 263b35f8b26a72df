"""Exact inner-product search with a cover tree.

Vectors get one more component that brings all of them to the same length, so
a large inner product with a query means a small distance to it.  The tree
keeps, for every node, a centre and a covering radius; the children's centres
come from a farthest-first traversal, so at each level every vector lies
within a radius of its centre and the centres lie further apart than it.  From
the distance to a centre follow bounds of all inner products below the node.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np


class CoverTree:
    """Vectors of whole numbers, ordered so that each leaf is one slice.

    Inner products are computed in doubles and exact as long as they stay
    below 2**53.
    """

    def __init__(self, vectors: np.ndarray, leaf: int = 2048, fanout: int = 16):
        self.order = np.arange(len(vectors))
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(squares.max(initial=0.0))
        wide = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.slack = 1e-9 * (1 + self.longest)
        centres, self.radii, self.children, self.spans = [], [], [], []
        waiting = [(-1, 0, len(vectors), 0)]  # parent, slice, place of the centre in it
        while waiting:
            parent, start, end, first = waiting.pop()
            if start == end:
                continue
            members = self.order[start:end]
            points = wide[members]
            nearest = np.linalg.norm(points - points[first], axis=1)
            number = len(centres)
            centres.append(points[first])
            self.radii.append(float(nearest.max()))
            self.children.append([])
            self.spans.append((start, end))
            if parent >= 0:
                self.children[parent].append(number)
            if end - start <= leaf or nearest.max() == 0:
                continue
            # The node's own centre stays the first one of the next level.
            owner, places = np.zeros(end - start, np.int64), [first]
            while len(places) < fanout and nearest.max() > 0:
                places.append(int(nearest.argmax()))
                distance = np.linalg.norm(points - points[places[-1]], axis=1)
                closer = distance < nearest
                owner[closer], nearest[closer] = len(places) - 1, distance[closer]
            sorting = np.argsort(owner, kind="stable")
            self.order[start:end] = members[sorting]
            cuts = np.searchsorted(owner[sorting], np.arange(len(places) + 1))
            where = np.empty(end - start, np.int64)
            where[sorting] = np.arange(end - start)
            waiting += [(number, start + a, start + b, where[p] - a) for a, b, p in zip(cuts[:-1].tolist(), cuts[1:].tolist(), places)]
        self.centres, self.radii = np.array(centres).reshape(-1, wide.shape[1]), np.array(self.radii)
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest and lowest possible inner product of each query below each node."""
        squares = np.einsum("ij,ij->i", queries, queries)[:, None] + self.longest
        distance = np.sqrt(np.maximum(squares - 2 * queries @ self.centres[:, :-1].T, 0))
        slack = self.slack + 1e-9 * squares
        most = (squares - np.maximum(distance - self.radii, 0) ** 2) / 2 + slack
        return most, (squares - (distance + self.radii) ** 2) / 2 - slack

    def descend(self, most: np.ndarray, least: np.ndarray, wanted) -> Iterator[slice]:
        """Leaves in order of their highest possible inner product.

        ``most`` and ``least`` are one query's rows of ``bounds``;
        ``wanted()`` gives the lowest and highest inner product that still
        matter, and may narrow while leaves are read.
        """
        heap = [(-most[0], 0)] if len(most) else []
        while heap:
            bound, node = heapq.heappop(heap)
            low, high = wanted()
            if -bound < low:
                return
            if least[node] > high:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (max(bound, -most[child]), child))
            else:
                yield slice(*self.spans[node])
