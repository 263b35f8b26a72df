"""Passages that repeat across documents: like paragraphs and equal word runs.

Long paragraphs are signed with MinHash; those that agree in a band of their
signatures meet, and are compared word run by word run.  Paragraphs that a
chain of matches connects form a cluster, of which one occurrence stays.

Equal runs of words are found wherever they stand, inside a line or across
several.  Each window of words is named by the least hash among its shorter
runs; only windows whose name occurs twice are looked at one by one, and
neighbours that repeat the same place are merged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch
from songlake.llm.shingles import as_elements, band_keys, mix, shingle_set
from songlake.llm.similar_sets import similar_classes
from songlake.session import read_table, spread

HASHES = 100
BLANKS = " \t\n\r\x0b\x0c"  # where bytes.split() cuts


def band_rows(hashes: int, threshold: float, recall: float = 0.999) -> int:
    """The longest bands that still let ``recall`` of the pairs at the
    threshold meet; longer bands bring fewer chance meetings."""
    fitting = [r for r in range(1, hashes + 1) if hashes % r == 0 and 1 - (1 - threshold**r) ** (hashes // r) >= recall]
    return max(fitting, default=1)


def minhash(runs: np.ndarray, hashes: int) -> np.ndarray:
    """For each hash function the least value over a set of 64-bit numbers."""
    seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64))
    factors, terms = seeds[:hashes] | np.uint64(1), seeds[hashes:]
    return (runs[None, :] * factors[:, None] + terms[:, None]).min(axis=1)


def paragraphs(min_words: int):
    """``mapInArrow`` body: the lines of at least ``min_words`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*[batch.column(c).to_pylist() for c in ("row", "doc_id", "text")]):
                start = 0
                for line in (text or "").split("\n"):
                    n = len(line.split()) if len(line) >= 2 * min_words - 1 else 0
                    if n >= min_words:
                        rows.append((row, doc_id, start, start + len(line), n, line))
                    start += len(line) + 1
            types = [pa.int64()] * 5 + [pa.string()]
            names = ["row", "doc_id", "start", "end", "n_words", "passage"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)

    return cut


def signer(hashes: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [shingle_set(p) for p in batch.column("passage").to_pylist()]
            elements = pa.array([as_elements(r) for r in runs], pa.list_(pa.int32()))
            buckets = pa.array([band_keys(minhash(r, hashes), rows) if len(r) else np.zeros(0, np.int64) for r in runs], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), elements, buckets], ["node", "elements", "buckets"])

    return sign


def over_runs(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every run of ``length`` values, by doubling.

    ``combine(left, right, n)`` joins two runs, the right one of n values.
    """
    out, done = None, 0
    power, size = values, 1  # over runs of 1, 2, 4, ... values
    while True:
        if length & size:
            out = power if out is None else combine(out[: len(power) - done], power[done:], size)
            done += size
        if done == length:
            return out
        power = combine(power[:-size], power[size:], size)
        size *= 2


def _chain(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    return left * np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) + right


def _least(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    return np.minimum(left, right)


def named_windows(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of half the words, and name and hash of each window.

    A window's name is the least hash among the shorter runs in it."""
    parts = text.encode("utf-8", "surrogatepass").split()
    half = max(1, min_words // 2)
    if len(parts) < min_words:
        return (np.zeros(0, np.uint64),) * 3
    codes = mix(np.fromiter(map(zlib.crc32, parts), np.uint64, len(parts)) + np.uint64(1))
    runs = mix(over_runs(codes, half, _chain))
    return runs, over_runs(runs, min_words - half + 1, _least), mix(over_runs(codes, min_words, _chain))


def word_edges(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (code points) of the words that ``bytes.split`` cuts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.concatenate([[False], (points != 32) & ((points < 9) | (points > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def window_names(min_words: int):
    """``mapInArrow`` body: size and place of each text's words, the names of
    its windows, and those that occur more than once in it.

    Texts of fewer words are left out."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc_id, same, text in zip(*[batch.column(c).to_pylist() for c in ("row", "doc_id", "same", "text")]):
                runs, names, _ = named_windows(text or "", min_words)
                if len(names):
                    found, times = np.unique(runs[np.isin(runs, names)], return_counts=True)
                    start = len(text) - len(text.lstrip(BLANKS))
                    rows.append((row, doc_id, same, len(names) + min_words - 1, start, len(text.rstrip(BLANKS)), found.view(np.int64), found[times > 1].view(np.int64)))
            types = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 2
            columns = ["row", "doc_id", "same", "n_words", "start", "end", "names", "twice"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], columns)

    return name


def windows(min_words: int):
    """``mapInArrow`` body: place and hash of the windows with given names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text, wanted in zip(*[batch.column(c).to_pylist() for c in ("row", "doc_id", "text", "names")]):
                _, names, hashes = named_windows(text, min_words)
                at = np.flatnonzero(np.isin(names, np.array(wanted, np.int64).view(np.uint64)))
                starts, ends = word_edges(text)
                columns = [np.full(len(at), row, np.int64), at.astype(np.int32), starts[at].astype(np.int32), ends[at + min_words - 1].astype(np.int32), hashes[at].view(np.int64)]
                arrays = [pa.array([doc_id] * len(at), pa.int64()), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row", "at", "start", "end", "hash"])

    return cut


def equal_runs(texts: DataFrame, scratch: Scratch, min_words: int) -> DataFrame:
    """Stored occurrences of word runs that occur more than once.

    ``texts`` is a stored table: row (unique), doc_id and text.  Equal texts
    form a cluster as wholes, and only the first of them is searched further.
    There every window points to its first occurrence; neighbours that point
    to neighbours form one run, and runs that point into the same stretch of
    first occurrences form a cluster.
    """
    kinds = "row long, doc_id long, same long, n_words long, start long, end long, names array<long>, twice array<long>"
    named = scratch.store(texts.withColumn("same", F.xxhash64("text")).mapInArrow(window_names(min_words), kinds), "named")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    heads = named.groupBy("same").agg(F.count("*").alias("copies"), F.min(order).alias("head"))
    heads = scratch.store(heads.select("same", "copies", F.col("head.row").alias("first_row"), F.col("head.doc_id").alias("first_doc_id")), "heads")
    columns = ["row", "doc_id", "start", "end", "n_words", "cluster", "first_doc_id", "removed"]
    whole = named.join(heads.where("copies > 1"), "same").withColumn("removed", F.col("row") != F.col("first_row"))
    whole = whole.withColumn("cluster", F.xxhash64("same", F.lit("text"))).select(*columns)

    different = named.join(heads.select(F.col("first_row").alias("row")), "row", "left_semi")
    names = scratch.store(different.select("row", F.explode("names").alias("name")), "names")
    inside = different.select(F.explode("twice").alias("name"))
    again = names.select("name").unionByName(inside).groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    wanted = names.join(scratch.store(again, "again"), "name").groupBy("row").agg(F.collect_list("name").alias("names"))
    found = texts.join(scratch.store(wanted, "wanted"), "row")
    found = scratch.store(found.mapInArrow(windows(min_words), "doc_id long, row long, at int, start int, end int, hash long"), "windows")
    scratch.drop("names", "again", "wanted")

    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "at")).alias("first")
    firsts = found.groupBy("hash").agg(F.count("*").alias("n"), first).where("n > 1").select("hash", "first.doc_id", "first.row", "first.at")
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("row").orderBy("at"))
    firsts = firsts.select("hash", F.col("doc_id").alias("first_doc_id"), F.col("row").alias("first_row"), F.col("at").alias("first_at"), F.xxhash64("row", stretch).alias("cluster"))
    pointed = found.join(scratch.store(firsts, "firsts"), "hash").withColumn("shift", F.col("at") - F.col("first_at"))
    run = ["row", "first_row", "cluster", "shift"]
    pointed = pointed.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy(*run).orderBy("at")))
    n_words = (F.max("at") - F.min("at") + min_words).cast("long").alias("n_words")
    runs = pointed.groupBy(*run, "run").agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"), n_words, F.min("doc_id").alias("doc_id"), F.min("first_doc_id").alias("first_doc_id"))
    runs = runs.withColumn("removed", (F.col("row") != F.col("first_row")) | (F.col("shift") != 0))
    placed = scratch.store(runs.select(*columns).unionByName(whole), "equal-runs")
    scratch.drop("windows", "firsts", "named", "heads")
    return placed


def find_repeated_passages(docs: DataFrame, min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """One row for each occurrence of a passage that occurs more than once.

    Passages have ``min_words`` words or more.  They are whole lines that are
    ``threshold`` alike, and equal runs of words at any place; a run that only
    repeats what one cluster of lines shows is not listed again.  Equal texts
    repeat each other as wholes, and runs that they share with other texts are
    listed for the first of them.  Returns
    doc_id, start and end (code points), n_words, cluster, cluster_size,
    first_doc_id and ``removed``, which is false for one occurrence of each
    cluster: the first by doc_id and place (null last).  Null and empty texts
    have no passages; equal rows are equal texts.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text")).withColumn("row", F.monotonically_increasing_id())
    docs = scratch.store(docs, "texts")
    found = spread(docs).mapInArrow(paragraphs(min_words), "row long, doc_id long, start long, end long, n_words long, passage string")
    found = found.withColumn("node", F.xxhash64("passage"))
    spots = scratch.store(found.drop("passage"), "spots")
    texts = found.select("node", "passage").dropDuplicates(["node"])
    signed = texts.mapInArrow(signer(HASHES, band_rows(HASHES, threshold)), "node long, elements array<int>, buckets array<long>")
    sets = scratch.store(signed, "sets")
    classes = scratch.store(similar_classes(sets, scratch, threshold), "classes")
    scratch.drop("sets")
    placed = spots.join(classes, "node", "left").withColumn("cluster", F.coalesce("class", "node")).drop("class", "node")
    placed = scratch.store(placed, "placed")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "start", "row")).alias("first")
    clusters = placed.groupBy("cluster").agg(F.count("*").alias("cluster_size"), first).where("cluster_size > 1")
    # Kept as a table, so that the join can split a cluster with many rows.
    lines = placed.join(scratch.store(clusters, "clusters"), "cluster")
    removed = (F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start"))
    columns = ["doc_id", "start", "end", "n_words", "cluster", "cluster_size", "first_doc_id", "removed"]
    lines = scratch.store(lines.withColumn("first_doc_id", F.col("first.doc_id")).withColumn("removed", removed).select("row", *columns), "lines")
    runs = equal_runs(docs, scratch, min_words)
    # Lines do not overlap, so only the last one that starts before a run can hold it.
    line = F.struct(F.col("end").alias("until"), F.col("cluster").alias("line"))
    marks = lines.select("row", "start", F.lit(0).alias("run"), line.alias("line"), F.lit(None).cast("long").alias("end"), F.lit(None).cast("long").alias("cluster"))
    marks = marks.unionByName(runs.select("row", "start", F.lit(1).alias("run"), F.lit(None).cast(marks.schema["line"].dataType).alias("line"), "end", "cluster"))
    before = F.last("line", ignorenulls=True).over(Window.partitionBy("row").orderBy("start", "run"))
    around = marks.withColumn("line", before).where("run = 1").select("cluster", F.when(F.col("end") <= F.col("line.until"), F.col("line.line")).alias("line"))
    seen = around.groupBy("cluster").agg(F.count("*").alias("cluster_size"), F.count("line").alias("shown"), F.min("line").alias("low"), F.max("line").alias("high"))
    unseen = scratch.store(seen.where("shown < cluster_size OR low < high").select("cluster", "cluster_size"), "unseen")
    return lines.select(*columns).unionByName(runs.join(unseen, "cluster").select(*columns))


def run_repeated_passages(spark, root: str) -> DataFrame:
    """Long passages that occur more than once in the documents."""
    return find_repeated_passages(read_table(spark, root, "documents"))
