"""Context-tree weighting over counted byte runs.

A byte is eight binary decisions, and every decision has a context tree of its
own over the bytes before it.  A node of a tree counts how its decision went
after one context; the Krichevsky-Trofimov estimate turns the counts into a
probability.  Going up, each node weighs its own estimate against the product
of its children; going down, these weights mix the estimates of all depths
into one probability for each decision.

A run of depth + 1 bytes is one number: the last byte, which is predicted,
lies lowest, and the bytes before it lie above it, nearest first.  A node is
one number as well: its context, then the bits decided so far after a
leading 1.  Runs that share their nearest context bytes lie in one subtree, so
tasks work on whole subtrees and only the few nodes above them are joined on
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP = 2  # context bytes that tell subtrees apart: at most 2**16 contexts
TOP_NODES = "node long, zeros double, ones double, log_p double"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x above 0, by Stirling's series from x + 8 on."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - np.log(np.prod([x + k for k in range(8)], axis=0))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a
    sequence of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


@dataclass
class Level:
    """Nodes with contexts of one length, ascending; ``own`` is the weight of their own estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_p: np.ndarray
    own: np.ndarray


@dataclass
class Mix:
    """Probability of a 1 at each node: ``mixed`` has settled weights, ``left`` is the weight still open."""

    mixed: np.ndarray
    left: np.ndarray
    p: np.ndarray

    def __getitem__(self, places) -> "Mix":
        return Mix(self.mixed[places], self.left[places], self.p[places])


ROOT = Mix(np.zeros(1), np.ones(1), np.full(1, 0.5))


def shortened(nodes: np.ndarray, context: int) -> np.ndarray:
    """The same nodes with only the nearest ``context`` bytes before them."""
    return nodes & ((1 << 8 * context + 8) - 1)


def leaves(runs: np.ndarray, counts: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """The deepest level; the node and the bit of each of a run's eight decisions."""
    steps = np.arange(8)[:, None]
    byte = runs & 255
    bits = byte >> (7 - steps) & 1
    nodes, place = np.unique((runs >> 8 << 8) + (1 << steps) + (byte >> (8 - steps)), return_inverse=True)
    place = place.reshape(bits.shape)
    total = np.bincount(place.ravel(), np.tile(counts, 8), len(nodes))
    ones = np.bincount(place.ravel(), (bits * counts).ravel(), len(nodes))
    return Level(nodes, total - ones, ones, log_estimate(total - ones, ones), np.ones(len(nodes))), place, bits


def climb(level: Level, context: int) -> Level:
    """The level above, whose contexts have ``context`` bytes."""
    nodes, place = np.unique(shortened(level.nodes, context), return_inverse=True)
    zeros, ones, below = (np.bincount(place, x, len(nodes)) for x in (level.zeros, level.ones, level.log_p))
    here = log_estimate(zeros, ones)
    log_p = np.logaddexp(here, below) - math.log(2)  # half the weight for either
    return Level(nodes, zeros, ones, log_p, np.minimum(1, np.exp(here - math.log(2) - log_p)))


def descend(level: Level, above: Mix) -> Mix:
    """Mix in the estimates of a level; a context never seen passes on what is above it."""
    here, seen = (level.ones + 0.5) / (level.zeros + level.ones + 1), level.zeros + level.ones > 0
    mixed = np.where(seen, above.mixed + above.left * level.own * here, above.p)
    left = np.where(seen, above.left * (1 - level.own), 0)
    return Mix(mixed, left, mixed + left * here)


def subtree_levels(bottom: Level, depth: int, top: int) -> list[Level]:
    """All levels from ``top`` context bytes down to ``depth``."""
    levels = [bottom]
    for context in range(depth - 1, top - 1, -1):
        levels.insert(0, climb(levels[0], context))
    return levels


def mixed_down(levels: list[Level], top: int, above: Mix) -> Mix:
    """``above`` holds the mix for each node of the first level."""
    for context, level in enumerate(levels, top):
        if context > top:
            above = above[np.searchsorted(levels[context - top - 1].nodes, shortened(level.nodes, context - 1))]
        above = descend(level, above)
    return above


def _partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    columns = [(b.column("run").to_numpy(), b.column("n").to_numpy()) for b in batches]
    return tuple(np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.int64),) * 2


def run_scores(runs: DataFrame, depth: int, task_runs: int = 150_000) -> DataFrame:
    """(run, score): log10 of the probability of each run's last byte.

    ``runs`` has one row per different run and ``n``, its count in the training
    texts; runs counted 0 are scored and teach nothing.  A task holds about
    ``task_runs`` runs, or all that share their nearest two context bytes.
    """
    top = min(TOP, depth)
    context = F.shiftright("run", 8).bitwiseAND((1 << 8 * top) - 1)
    parts = max(-(-runs.count() // task_runs), runs.sparkSession.sparkContext.defaultParallelism)
    dealt = runs.repartition(parts, context)

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _partition(batches)
        if len(keys):
            level = subtree_levels(leaves(keys, counts)[0], depth, top)[0]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (level.nodes, level.zeros, level.ones, level.log_p)], ["node", "zeros", "ones", "log_p"])

    # At most 255 nodes for each of the 2**16 contexts of two bytes.
    rows = dealt.mapInArrow(up, TOP_NODES).toArrow().sort_by("node")
    first = Level(*(rows.column(c).to_numpy() for c in ("node", "zeros", "ones", "log_p")), np.ones(len(rows)))
    upper = subtree_levels(first, top, 0)[:-1]
    above = mixed_down(upper, 0, ROOT[np.zeros(len(upper[0].nodes), int)])
    shared = runs.sparkSession.sparkContext.broadcast((upper[-1].nodes, above))

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _partition(batches)
        if len(keys):
            bottom, place, bits = leaves(keys, counts)
            levels = subtree_levels(bottom, depth, top)
            nodes, above = shared.value
            p = mixed_down(levels, top, above[np.searchsorted(nodes, shortened(levels[0].nodes, top - 1))]).p[place]
            score = np.log10(np.where(bits == 1, p, 1 - p)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(score)], ["run", "score"])

    return dealt.mapInArrow(down, "run long, score double")
