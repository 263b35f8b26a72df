"""Score texts under a language model that the corpus itself trains.

The model is a context-tree weighting over bytes (see ``context_tree``); its
score is the log10 probability of the whole text, from which the code length
per byte follows.  A word-frequency score stands beside it for comparison.

Texts are read in chunks of some tens of megabytes.  A chunk holds few
different byte runs and words for its size, so only those are counted,
scored and joined, once each; the texts themselves, kept compressed, meet the
values of their own chunk again and are summed up there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.context_tree import run_scores
from songlake.llm.scratch import Scratch
from songlake.llm.shingles import mix
from songlake.llm.words import slices
from songlake.session import read_table, spread

END = b"\xff"  # closes every text; no byte of UTF-8 text has this value
PRIME = 2**31 - 1  # the remainder by it deals keys evenly to buckets
TALLY = "chunk long, bucket int, keys binary, counts binary, doc_ids array<long>, held_out array<boolean>, texts binary, size long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, n_bytes long, known_log double, score double"


def packed(values: np.ndarray) -> bytes:
    """Numbers, or their steps where they are whole and ascending, compressed."""
    steps = np.diff(values, prepend=0) if values.dtype == np.int64 else values
    return len(values).to_bytes(8, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)
    return np.cumsum(steps) if kind == np.int64 else steps


def word_key(word: bytes) -> int:
    """A 63-bit hash below zero; byte runs have keys from zero on."""
    return (xxhash.xxh3_64_intdigest(word) >> 1) - (1 << 63)


def byte_runs(texts: list[bytes], depth: int) -> np.ndarray:
    """For every byte of every text, the run of it and the ``depth`` bytes before it.

    Before its first byte a text counts as preceded by end marks.
    """
    pad = END * depth
    joined = np.frombuffer(b"\0" * (7 - depth) + pad + pad.join(texts), np.uint8)
    windows = np.ndarray((len(joined) - 7,), ">u8", joined, strides=(1,))
    runs = (windows & np.uint64((1 << 8 * (depth + 1)) - 1)).astype(np.int64)
    ends = np.cumsum([len(t) + depth for t in texts[:-1]], dtype=np.int64)
    keep = np.ones(len(runs), bool)
    keep[(ends[:, None] - np.arange(1, depth + 1)).ravel()] = False
    return runs[keep]


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys over several (keys, counts)."""
    keys, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Byte runs and words of one chunk, counted in its training texts."""

    def __init__(self, depth: int):
        self.depth, self.size = depth, 0
        self.counted: list[tuple[np.ndarray, np.ndarray]] = []
        self.words: Counter[bytes] = Counter()

    def add(self, texts: list[bytes], held_out: list[bool]) -> None:
        for held in (False, True):
            group = [t for t, h in zip(texts, held_out) if h == held]
            if group:
                words = b"\n".join(group).split()
                self.words.update(dict.fromkeys(words, 0) if held else words)
                keys, counts = np.unique(byte_runs(group, self.depth), return_counts=True)
                self.counted.append((keys, counts * (not held)))
        if len(self.words) > 100_000:
            self.counted.append(self._counted_words())
        if len(self.counted) > 8:
            self.counted = [merged(self.counted)]
        self.size += sum(map(len, texts))

    def _counted_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The words so far as keys, which take less room; they are counted on from nothing."""
        words, self.words = self.words, Counter()
        return np.fromiter(map(word_key, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words))

    def rows(self, chunk: int, buckets: int) -> pa.RecordBatch:
        """One row a bucket; each key has its bucket in all chunks."""
        keys, counts = merged([*self.counted, self._counted_words()])
        bucket = keys % PRIME % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return _tally_batch(
            [chunk] * buckets, bucket=np.arange(buckets), keys=[packed(keys[p]) for p in parts], counts=[packed(counts[p].astype(float)) for p in parts]
        )


def _tally_batch(chunk: list[int], **columns) -> pa.RecordBatch:
    types = {
        "bucket": pa.int32(), "keys": pa.binary(), "counts": pa.binary(),
        "doc_ids": pa.list_(pa.int64()), "held_out": pa.list_(pa.bool_()), "texts": pa.binary(), "size": pa.int64(),
    }
    arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(len(chunk), t) for c, t in types.items()]
    return pa.RecordBatch.from_arrays([pa.array(chunk, pa.int64()), *arrays], ["chunk", *types])


def _tallies(depth: int, chunk_bytes: int, buckets: int):
    """``mapInArrow`` body: the texts in compressed slices, and what each chunk of them holds."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, tally = TaskContext.get().partitionId() << 24, Tally(depth)
        # A few rows at a time become Python objects.
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            first = 0
            for run in slices(batch.column("text").fill_null(b"").to_pylist()):
                texts = [b" ".join([*t.lower().split(), END]) for t in run]
                held_out = batch.column("held_out").slice(first, len(run)).to_pylist()
                doc_ids = batch.column("doc_id").slice(first, len(run)).to_pylist()
                first += len(run)
                tally.add(texts, held_out)
                joined = b"\n".join(texts)
                yield _tally_batch([chunk], doc_ids=[doc_ids], held_out=[held_out], texts=[pa.compress(joined, "zstd", asbytes=True)], size=[len(joined)])
                if tally.size >= chunk_bytes:
                    yield tally.rows(chunk, buckets)
                    chunk, tally = chunk + 1, Tally(depth)
        if tally.size:
            yield tally.rows(chunk, buckets)

    return read


def _bucket_totals(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return merged([(unpacked(k.as_py()), unpacked(n.as_py(), float)) for k, n in zip(rows.column("keys"), rows.column("counts"))])


def _different_runs(rows: pa.Table) -> pa.Table:
    """The runs of one bucket, once each, and a last row without run: words and different words."""
    keys, counts = _bucket_totals(rows)
    words, runs = counts[keys < 0], keys >= 0
    return pa.table(
        {
            "run": pa.array([*keys[runs].tolist(), None], pa.int64()),
            "n": np.append(counts[runs], words.sum()).astype(np.int64),
            "different": pa.array([None] * int(runs.sum()) + [int((words > 0).sum())], pa.int64()),
        }
    )


def _values(rows: pa.Table, scores: pa.Table) -> pa.Table:
    """For each chunk, the scores of its runs and the training counts of its words in one bucket."""
    keys, values = _bucket_totals(rows)
    values[np.searchsorted(keys, scores.column("run").to_numpy())] = scores.column("score").to_numpy()
    found = [packed(values[np.searchsorted(keys, unpacked(k.as_py()))]) for k in rows.column("keys")]
    return pa.table([rows.column("chunk"), rows.column("keys"), pa.array(found, pa.binary())], ["chunk", "keys", "found"])


class Lookup:
    """Values of whole-number keys, found by hashing with open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits)
        place, left = self._place(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[place[left]] < 0
            self.keys[place[left][free]] = keys[left][free]
            done = self.keys[place[left]] == keys[left]
            self.values[place[left][done]] = values[left][done]
            left = left[~done]
            place[left] = (place[left] + 1) & (len(self.keys) - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        place = self._place(keys)
        missed = np.flatnonzero(self.keys[place] != keys)
        while len(missed):
            place[missed] = (place[missed] + 1) & (len(self.keys) - 1)
            missed = missed[self.keys[place[missed]] != keys[missed]]
        return self.values[place]


class WordCounts:
    """Training counts of words, from their keys; remembers up to ``limit`` words."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, limit: int = 200_000):
        order = np.argsort(keys)
        self.keys, self.counts, self.limit = keys[order], counts[order], limit
        self.known: dict[bytes, float] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > self.limit:
            self.known.clear()
        new = set(words).difference(self.known)
        places = np.searchsorted(self.keys, np.fromiter(map(word_key, new), np.int64, len(new)))
        self.known.update(zip(new, self.counts[places].tolist()))
        return np.fromiter(map(self.known.__getitem__, words), float, len(words))


def _sum_up(depth: int):
    """Cogroup body: the texts of one chunk and the values of its runs and words."""

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked(k.as_py()) for k in values.column("keys")])
        found = np.concatenate([unpacked(v.as_py(), float) for v in values.column("found")])
        runs, words = Lookup(keys[keys >= 0], found[keys >= 0]), WordCounts(keys[keys < 0], found[keys < 0])
        parts = []
        for row in range(len(texts)):
            doc_ids, held_out, packed, size = (texts.column(c)[row] for c in ("doc_ids", "held_out", "texts", "size"))
            docs = pa.decompress(packed.as_py(), size.as_py(), "zstd", asbytes=True).split(b"\n")
            lengths = np.array([len(d) for d in docs])
            scores = np.add.reduceat(runs[byte_runs(docs, depth)], np.append(0, np.cumsum(lengths)[:-1]))
            tokens = [d.count(b" ") + 1 for d in docs]
            counts = words(b"\n".join(docs).split())
            starts = np.append(0, np.cumsum(tokens)[:-1])
            columns = [
                doc_ids.values, held_out.values, pa.array(tokens, pa.int64()),
                pa.array(np.add.reduceat(counts > 0, starts, dtype=np.int64)), pa.array(lengths - 1),
                pa.array(np.add.reduceat(np.log10(counts + 1), starts)), pa.array(scores),
            ]
            parts.append(pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "n_bytes", "known_log", "score"]))
        return pa.concat_tables(parts)

    return score


def score_texts(docs: DataFrame, depth: int = 5, chunk_bytes: int = 32_000_000) -> DataFrame:
    """Log10 probability of every row's whole text, in lower case and single blanks.

    ``docs``: doc_id, text and held_out; the model learns from all rows that
    are not held out.  ``depth`` (1 to 6) is the number of bytes before a byte
    that can tell about it.  Returns doc_id, held_out, n_tokens (words and one
    end), n_known (those seen in training), train_tokens, base_score (from word
    frequencies, add-one smoothed), score (the model's) and bits_per_byte.
    Null and empty texts are an end alone; repeated rows are all counted and
    returned; without training rows each bit has a chance of one half.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    # Larger chunks repeat fewer runs, so small input partitions are put together.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(spark.sparkContext.defaultParallelism, -(-size // chunk_bytes))
    tally = scratch.store(docs.coalesce(chunks).mapInArrow(_tallies(depth, chunk_bytes, chunks), TALLY), "tally")
    found = tally.where(F.col("keys").isNotNull()).select("chunk", "bucket", "keys", "counts")
    runs = scratch.store(found.groupBy("bucket").applyInArrow(_different_runs, "run long, n long, different long"), "runs")
    total, different = runs.where("run is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
    scores = run_scores(runs.where("run is not null").select("run", "n"), depth)
    scores = scores.withColumn("part", (F.col("run") % PRIME % chunks).cast("int"))
    values = found.groupBy("bucket").cogroup(scores.groupBy("part")).applyInArrow(_values, "chunk long, keys binary, found binary")
    texts = tally.where(F.col("texts").isNotNull()).select("chunk", "doc_ids", "held_out", "texts", "size")
    values = values.withColumnRenamed("chunk", "part")
    summed = texts.groupBy("chunk").cogroup(values.groupBy("part")).applyInArrow(_sum_up(depth), SCORES)
    return summed.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def run_language_model(spark, root: str) -> DataFrame:
    """Code lengths of all documents, a seventh of them held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spread(docs.select("doc_id", "text", held_out.alias("held_out"))))
