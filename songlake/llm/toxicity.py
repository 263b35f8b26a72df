"""Toxicity scores that see through disguised spelling.

A noisy-channel model restores words first.  Digits and symbols that stand for
letters, stretched letters and spelled-out words span a lattice of possible
readings; Viterbi decoding takes the reading that a character language model
of the corpus and the costs of the disguises make likeliest.  A logistic model
over the restored words then scores the text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch
from songlake.session import read_table, spread

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SIZE = 28  # 0 ends a word, 1 to 26 are letters, 27 is any other letter
# Letters that a digit or symbol is written for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
SUBSTITUTED, DROPPED, SHORTENED = -1.0, -5.0, -0.5  # log costs of the disguises
# Four or more single letters with the same mark or blank between them.
SPELLED = re.compile(r"(?<![^\W_])[^\W\d_](?:([ .*_-])[^\W\d_])(?:\1[^\W\d_]){2,}(?![^\W_])")
STRETCHED = re.compile(r"(.)\1\1")


def _letter_codes() -> np.ndarray:
    codes = np.zeros(0x3000, np.int64)
    for c in range(len(codes)):
        char = chr(c)
        if char.isalpha():
            base = unicodedata.normalize("NFD", char.lower())[0]
            codes[c] = LETTERS.find(base) + 1 or SIZE - 1
    return codes


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter trigrams of all texts, one row for each that occurs in the task."""
    codes, counts = _letter_codes(), np.zeros(SIZE**3, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
            c = np.concatenate([[0, 0], codes[np.minimum(points, len(codes) - 1)], [0, 0]])
            counts += np.bincount((c[:-2] * SIZE + c[1:-1]) * SIZE + c[2:], minlength=SIZE**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"trigram": seen, "n": counts[seen]})


class Speller:
    """Restores words with a trigram model of letters."""

    def __init__(self, trigrams: list[tuple[int, int]]):
        counts = np.ones(SIZE**3)
        for trigram, n in trigrams:
            counts[trigram] += n
        counts = counts.reshape(SIZE, SIZE, SIZE)
        self.log_p = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()

    def _readings(self, word: str) -> list[list[tuple[str, float]]]:
        """For each run of equal characters its possible letters and their cost."""
        steps = []
        for run in re.finditer(r"(.)\1*", word):
            char, n = run[1], len(run[0])
            if char.isalpha():
                plain = [(char * min(n, 2), 0.0 if n <= 2 else SHORTENED)]
                steps.append(plain + [(char, SHORTENED)] * (n > 1))
            else:
                steps.append([(c * min(n, 2), SUBSTITUTED) for c in STANDS_FOR.get(char, "")] + [(c, SUBSTITUTED + SHORTENED) for c in STANDS_FOR.get(char, "") if n > 1] + [("", DROPPED * (char.isdigit() + 1))])
        return steps

    def decode(self, word: str) -> str:
        """The likeliest reading of a lower-case word."""
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for options in [*self._readings(word), [("\0", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for letter in letters:
                        code = 0 if letter == "\0" else LETTERS.find(unicodedata.normalize("NFD", letter)[0]) + 1 or SIZE - 1
                        total += self.log_p[x][y][code]
                        x, y = y, code
                    if (x, y) not in after or after[x, y][0] < total:
                        after[x, y] = (total, text + letters)
            best = after
        return max(best.values())[1].rstrip("\0")


class Restored(dict):
    """Restored form of each word as written; remembers ``limit`` spellings.

    A word of letters stands for itself.  Marks around a word are no part of
    it.  Mixed runs of over 30 characters are keys or addresses, not words.
    """

    def __init__(self, speller: Speller, limit: int = 500_000):
        super().__init__()
        self.speller, self.limit = speller, limit

    def __reduce__(self):
        return Restored, (self.speller, self.limit)

    def __missing__(self, written: str) -> str:
        if len(self) >= self.limit:
            self.clear()
        word = written.lower().strip(".,;:?\"'()[]{}<>#%&=/\\~`^")
        tail = re.search(r"([*$!|+@])\1\1+$", word)
        word = word[: tail.start()] if tail and any(map(str.isalpha, word[: tail.start()])) else word
        disguised = not word.isalpha() or STRETCHED.search(word)
        if disguised and len(word) <= 30 and any(map(str.isalpha, word)):
            word = self.speller.decode(word)
        self[written] = word
        return word

    def words(self, text: str) -> set[str]:
        found = set(map(self.__getitem__, text.split()))
        for spelled in SPELLED.finditer(text):
            found.add(self[spelled[0].replace(spelled[1], "")])
        return found


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights (bias last) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_words(examples: DataFrame, restored, scratch: Scratch, features: int) -> tuple[dict[str, float], float]:
    """Weights of telling words and the bias, from (text, toxic) rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(restored.value.words(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    # Copies of a text would lend its words undue weight.
    distinct = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    rows = scratch.store(distinct.mapInArrow(cut, "toxic int, words array<string>"), "examples")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return {}, (6.0 if toxic else -6.0)
    word = rows.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    expected = F.col("n") * toxic / total
    word = word.where(F.col("n") >= max(3, toxic // 200)).withColumn("gain", F.pow(F.col("bad") - expected, 2) / expected)
    # Below this gain, chance alone picks words in a vocabulary of millions.
    word = word.where("gain >= 25")
    top = {r.word: i for i, r in enumerate(word.orderBy(F.desc("gain"), "word").limit(features).collect())}
    chosen = F.array_intersect("words", F.array(*map(F.lit, top)).cast("array<string>"))
    found = rows.select(chosen, "toxic").collect()  # the sample's rows with a few words each
    x = np.zeros((len(found), len(top)))
    for i, (words, _) in enumerate(found):
        x[i, [top[w] for w in words]] = 1
    weights = fit_logistic(x, np.array([t for _, t in found], float))
    return {w: float(weights[i]) for w, i in top.items()}, float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000, features: int = 200) -> DataFrame:
    """``score`` from 0 to 1 for every row's whole text, with its doc_id.

    The language model counts all of ``docs``.  The word weights come from at
    most ``sample_rows`` rows of ``labels`` (doc_id, toxic), those with the
    lowest hashes of doc_id.  Null and empty texts score as texts without
    telling words; labels without a document or without a value are passed
    over; of several labels of a document the highest counts.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "toxicity")
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    trigrams = docs.select("text").mapInArrow(count_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    speller = Speller([tuple(r) for r in trigrams.collect()])  # at most 28 ** 3 rows
    restored = spark.sparkContext.broadcast(Restored(speller))
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    weights, bias = learn_words(docs.join(F.broadcast(known), "doc_id").select("text", "toxic"), restored, scratch, features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [bias + sum(map(weights.__getitem__, restored.value.words(t or "") & weights.keys())) for t in batch.column("text").to_pylist()]
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def run_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of every document, with a third of the labels held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
