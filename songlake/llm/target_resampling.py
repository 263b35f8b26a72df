"""Draw the documents that look most like a target set.

Importance resampling with hashed n-grams: documents and target texts are cut
into word runs, each run falls into a hash bucket, and a bucket's gain says how
much commoner it is in the target than in the documents.  A document's weight
is the sum of its gains.  Adding seeded Gumbel noise to the weights and keeping
the highest sums draws without replacement in proportion to them.

Runs of words are found by one regular expression per length: separators are
collapsed to single spaces first, so that overlapping matches that must start
at the border of a word are exactly the runs.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch
from songlake.session import read_table, spread

SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COUNTED = "doc_id long, n_words long, n_features long, buckets binary"


def run_pattern(words: int) -> regex.Pattern:
    """Matches every run of ``words`` words when overlaps are allowed.

    For texts with one space before each word; a match starts after the space."""
    return regex.compile(rb" \K[^ ]+" + rb" [^ ]+" * (words - 1) + rb"(?![^ ])")


class Buckets(dict):
    """Hash bucket of each feature seen so far; a full memory is emptied."""

    def __init__(self, count: int, limit: int = 1_000_000):
        super().__init__()
        self.count, self.limit = count, limit

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.count
        return bucket


def bucket_type(buckets: int) -> np.dtype:
    return np.dtype("<u2") if buckets <= 1 << 16 else np.dtype("<u4")


def hashed_features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, n_features, buckets) of every row's whole text."""
    kind, patterns = bucket_type(buckets), [run_pattern(n) for n in range(1, longest + 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(buckets)
        for batch in batches:
            words, sizes, found = [], [], []
            for text in batch.column("text").to_pylist():
                text = b" " + SEPARATORS.sub(b" ", (text or b"").lower()).strip()
                here = [known[m[0]] for m in patterns[0].finditer(text, overlapped=True)]
                words.append(len(here))
                for pattern in patterns[1:]:
                    here += [known[m[0]] for m in pattern.finditer(text, overlapped=True)]
                sizes.append(len(here))
                found.append(np.array(here, kind).tobytes())
            columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "buckets"])

    # As bytes, lower() changes the letters A to Z alone.
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, COUNTED)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; one short row per task and bucket is shuffled."""
    kind = bucket_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                total += np.bincount(np.frombuffer(held.as_py(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in summed.collect():  # at most one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a bucket is in the target, add-one smoothed, floored."""
    size, s_all, t_all = len(raw), int(raw.sum()), int(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for s, t in zip(raw.tolist(), target.tolist())],
        np.int64,
    )


def _weights(features: DataFrame, gains: np.ndarray, buckets: int) -> DataFrame:
    kind, shared = bucket_type(buckets), features.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(shared.value[np.frombuffer(b, kind)].sum()) for b in batch.column("buckets").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(sums, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise fixed by seed and doc_id, 1000 times a Gumbel variate, floored."""
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Rank the documents drawn towards ``target``; returns every row.

    Columns: doc_id, n_features, weight, score and rank, which counts from 1
    among the drawn rows and is null for all others.  Drawn are ``percent`` of
    the rows with at least ``min_words`` words, highest score first, ties by
    smaller doc_id (a null one first; equal rows in any order).  Null and empty
    texts have weight 0.  An empty target makes every common bucket lose.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    features = scratch.store(hashed_features(spread(docs.select("doc_id", "text")), longest, buckets), "features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = _weights(features, gains, buckets)
    scored = scored.select("*", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"), (F.col("n_words") >= min_words).alias("fit"))
    scored = scratch.store(scored, "scores")
    scratch.drop("features")
    drawn = scored.where("fit").count() * percent // 100
    # One sort over all tasks; a row's place is the rows of earlier partitions
    # plus its place in its own, which the generated id holds in its low bits.
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = scratch.store(ordered, "ordered")
    scratch.drop("scores")
    part, before = F.shiftright("place", 33), 0
    starts = []
    for number, rows in sorted(ordered.groupBy(part.alias("part")).count().collect()):  # one row a partition
        starts.append((number, before - (number << 33) + 1))
        before += rows
    shift = F.broadcast(docs.sparkSession.createDataFrame(starts, "part long, shift long"))
    ranked = ordered.join(shift, part == shift.part).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def run_target_resampling(spark, root: str) -> DataFrame:
    """The tenth of the documents whose words are most like the benchmark's."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
