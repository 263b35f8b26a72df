"""Hard negatives for contrastive training, by exact inner-product search.

An anchor's positives are the rows of its own label that are most like it; its
hard negatives are rows of other labels that come close to a positive without
reaching it.  Both are exact searches over all rows.  The rows are indexed in
cover trees of bounded size, stored once; anchors visit all trees in blocks of
bounded size, first for the positives, then for the score windows that follow
from them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.llm.cover_tree import CoverTree
from songlake.llm.scratch import Scratch
from songlake.session import read_table

FOUND = "anchor long, place int, id long, score long"


def _build_tree(rows: pa.Table) -> pa.Table:
    held = rows.column("vector").to_pylist()
    vectors = np.zeros((len(held), max(map(len, held))))
    for i, v in enumerate(held):  # a shorter vector is filled up with zeros
        vectors[i, : len(v)] = v
    tree = CoverTree(vectors)
    columns = [rows.column(c).to_numpy()[tree.order] for c in ("row", "id", "label")]
    return pa.table({"tree": pa.array([pickle.dumps((tree, *columns))], pa.binary())})


def _aligned(queries: list, width: int) -> np.ndarray:
    """Queries cut or filled with zeros to the width of a tree's vectors."""
    out = np.zeros((len(queries), width))
    for i, v in enumerate(queries):
        out[i, : min(width, len(v))] = v[:width]
    return out


class Best:
    """The ``k`` highest scores within a window, ties by smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        new = np.flatnonzero(allowed & (scores >= self.low) & (scores <= self.high))
        if not len(new):
            return
        ids, scores = np.append(self.ids, ids[new]), np.append(self.scores, scores[new])
        keep = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[keep], scores[keep]
        if len(keep) == self.k:
            self.low = self.scores[-1]


def _search(trees: DataFrame, anchors: list, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each tree for every anchor and window.

    ``anchors``: (row, label, vector, windows), a window being (place, lowest,
    highest score).  Rows of the anchor's label are searched, or all others.
    """
    shared = trees.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("tree"):
                tree, rows, ids, labels = pickle.loads(packed.as_py())
                found = []
                for i in range(0, len(shared.value), 512):
                    block = shared.value[i : i + 512]
                    queries = _aligned([a[2] for a in block], tree.vectors.shape[1])
                    for (row, label, _, windows), query, most, least in zip(block, queries, *tree.bounds(queries)):
                        best = [Best(k, low, high) for _, low, high in windows]
                        high = max((b.high for b in best), default=-np.inf)
                        for leaf in tree.descend(most, least, lambda: (min((b.low for b in best), default=np.inf), high)):
                            scores = tree.vectors[leaf] @ query
                            allowed = (labels[leaf] == label) & (rows[leaf] != row) if same_label else labels[leaf] != label
                            for b in best:
                                b.offer(ids[leaf], scores, allowed)
                        found += [(row, w[0], i, int(s)) for w, b in zip(windows, best) for i, s in zip(b.ids.tolist(), b.scores)]
                columns = zip(*found) if found else [[]] * 4
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "place", "id", "score"])

    return trees.mapInArrow(search, FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` over all trees for each anchor and window, with their rank."""
    order = Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    tree_rows: int = 20_000,
    block_rows: int = 50_000,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors``: row (unique), id, label and vector (whole numbers);
    ``anchors``: some of its rows.  A negative's score lies between
    ``low_percent`` and ``high_percent`` of the positive's.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Ties go to the smaller id; equal rows are rows of their
    own; anchors without positives, or positives without rows in their window
    (as with scores below 0), give nothing.  Scores must stay below 2**53.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    number = F.pmod(F.xxhash64("row"), F.lit(max(1, -(-vectors.count() // tree_rows))))
    trees = scratch.store(vectors.groupBy(number.alias("part")).applyInArrow(_build_tree, "tree binary"), "trees")
    blocks = -(-anchors.count() // block_rows)
    parts = []
    for block in range(blocks):
        # At most about block_rows anchors are on the driver at once.
        rows = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "id", "label", "vector").collect()
        queries = [(r.row, r.label, r.vector, [(0, -np.inf, np.inf)]) for r in rows]
        near = scratch.store(_first(_search(trees, queries, True, positives), positives), f"positives-{block}")
        windows: dict[int, list] = {}
        for r in near.collect():  # at most `positives` rows an anchor
            windows.setdefault(r.anchor, []).append((r.rank, -(-low_percent * r.score // 100), high_percent * r.score // 100))
        queries = [(r.row, r.label, r.vector, [w for w in windows[r.row] if w[1] <= w[2]]) for r in rows if r.row in windows]
        far = _first(_search(trees, queries, False, negatives), negatives)
        far = far.select("anchor", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        near = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(scratch.store(far.join(near, ["anchor", "place"]), f"negatives-{block}"))
        scratch.drop(f"positives-{block}")
    columns = "anchor long, place int, rank int, negative_id long, negative_score long, positive_id long, positive_score long"
    mined = spark.read.schema(columns).parquet(*[f"{scratch.root}/negatives-{b}" for b in range(blocks)]) if parts else spark.createDataFrame([], columns)
    scratch.drop("trees")
    ids = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return mined.join(ids, "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Rows that can be compared: row, id, label and vector in whole numbers.

    Rows with a null label or vector, or with a null, NaN or infinite
    component, are left out.  The label of each seventh vec_id is moved on by
    one, which plants labels that disagree with their neighbours.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return kept.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def run_hard_negatives(spark, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector."""
    vectors = Scratch(spark, "whole-vectors").store(whole_vectors(read_table(spark, root, "embeddings")), "vectors")
    return mine_hard_negatives(vectors, vectors.where(F.col("id") % 50 == 0))
