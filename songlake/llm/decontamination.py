"""Find benchmark items in training documents.

The items are few and the documents many, so the index holds the items and
every passage of every document is a query.  Scores are BM25, divided by the
score that an item gets from its own text, so one threshold suits short and
long items.  Retrieval is exact: a passage whose best possible score is below
the threshold is passed over, and for the others block-max WAND skips the
items that cannot reach it.  What is found counts as a leak if both parts of
the item, question and answer, overlap with the document word for word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch
from songlake.llm.words import few_rows, forget_encoders
from songlake.session import read_table, spread

HIT = "item_id long, score double, question_overlap double, answer_overlap double"
PASSAGE = 64  # words of a passage; passages overlap by half
SEGMENT = 64  # longer items are indexed in parts of this many words
BLOCK = 32  # postings that share an upper bound
RANGES = 32  # ranges of items with bounds of their own for whole passages
SHINGLE = 5
MARK = -2  # stands for text without letters or digits
LEAST = 3  # shorter items are everyday phrases
# Scripts written without blanks (Thai to Khmer, kana, Chinese characters): each character is a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[\u3002\uff01\uff1f])|\n+")


def normal(word: str) -> str:
    """A word as it is compared: lower case, letters and digits only."""
    return "".join(filter(str.isalnum, word.lower()))


def split_words(text: str) -> list[str]:
    """Runs of non-blanks, or characters where a script has no blanks."""
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; a single sentence is cut in two."""
    parts = [p for p in SENTENCE_END.split(text.strip()) if p]
    if len(parts) > 1:
        return " ".join(parts[:-1]), parts[-1]
    words = split_words(text)
    return " ".join(words[: (len(words) + 1) // 2]), " ".join(words[(len(words) + 1) // 2 :])


class Terms(dict):
    """Number of each word as written, -1 for words that no item has.

    A mark that stands alone is no word and gets ``MARK``.  Remembers at most ``limit`` spellings."""

    def __init__(self, numbers: dict[str, int], limit: int = 100_000):
        super().__init__()
        self.numbers, self.limit = numbers, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        plain = normal(word)
        self[word] = found = self.numbers.get(plain, -1) if plain else MARK
        return found

    def __reduce__(self):
        return Terms, (self.numbers, self.limit)


def shingles(ids: list[int]) -> set[tuple[int, ...]]:
    width = min(SHINGLE, len(ids))
    return set(zip(*[ids[k:] for k in range(width)])) if width else set()


def item_words(text: str | None) -> list[list[str]]:
    """The normal words of an item's question and answer; none for very short items.

    An item shorter than a shingle is one part, to be found as a whole."""
    halves = [[w for w in map(normal, split_words(part)) if w] for part in question_and_answer(text or "")]
    length = len(halves[0]) + len(halves[1])
    if length < LEAST:
        return []
    return halves if length >= SHINGLE else [halves[0] + halves[1]]


def segments(words: list) -> list[list]:
    """All words in parts of ``SEGMENT``; the last part reaches back to be as long as the others."""
    starts = [*range(0, len(words) - SEGMENT, SEGMENT), max(0, len(words) - SEGMENT)]
    return [words[i : i + SEGMENT] for i in starts]


def count_segments(texts: list[str | None]) -> Counter[str]:
    """Segments that hold each word; under "" all segments, under " " all their words."""
    found: Counter[str] = Counter()
    for text in texts:
        for part in segments(sum(words, [])) if (words := item_words(text)) else []:
            found.update({*part, ""})
            found[" "] += len(part)
    return found


class ItemIndex:
    """Inverted index of items with a score bound for each block of postings.

    ``frequency`` is what ``count_segments`` gives for the items of all indexes,
    if there are others than this one.
    """

    def __init__(self, items: list[tuple[int, str]], frequency: dict[str, int] | None = None, k1: float = 1.2, b: float = 0.75):
        frequency = frequency or count_segments([text for _, text in items])
        count = frequency.get("", 0)
        mean = frequency.get(" ", 0) / max(1, count)
        numbers: dict[str, int] = defaultdict(lambda: len(numbers))
        self.items, self.parts, held = [], [], []
        for item_id, text in items:
            parts = [[numbers[w] for w in part] for part in item_words(text)]
            if not parts:
                continue
            held += [(len(self.items), words) for words in segments([w for part in parts for w in part])]
            self.items.append(item_id)
            self.parts.append([shingles(part) for part in parts])
        self.terms = Terms(dict(numbers))
        self.segment_item = [item for item, _ in held]
        weight = {number: math.log(1 + (count - frequency[w] + 0.5) / (frequency[w] + 0.5)) for w, number in numbers.items()}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for number, (_, words) in enumerate(held):
            length = k1 * (1 - b + b * len(words) / mean)
            own = {t: weight[t] * n * (k1 + 1) / (n + length) for t, n in Counter(words).items()}
            total = sum(own.values())
            for t, score in own.items():
                postings[t].append((number, score / total))
        self.docs = {t: [d for d, _ in p] for t, p in postings.items()}
        self.scores = {t: [s for _, s in p] for t, p in postings.items()}
        self.bounds = {t: [max(s[i : i + BLOCK]) for i in range(0, len(s), BLOCK)] for t, s in self.scores.items()}
        self.most = {t: max(s) for t, s in self.scores.items()}
        # Highest score of each term in each range; the last row serves words of no item.
        self.reach = np.zeros((len(numbers) + 1, RANGES), np.float32)
        for t, docs in self.docs.items():
            np.maximum.at(self.reach[t], np.array(docs) * RANGES // len(held), self.scores[t])

    def retrieve(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """Segments that score ``threshold`` or more, by block-max WAND."""
        found = []
        lists = [[self.docs[t][0], 0, t] for t in terms]  # current segment, place, term
        while lists:
            lists.sort()
            reach, pivot = 0.0, None
            for k, (_, _, t) in enumerate(lists):
                reach += self.most[t]
                if reach >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            # Bound of the blocks that would hold the target, and where they end.
            bound, until = 0.0, math.inf
            for _, place, t in lists[: pivot + 1]:
                docs = self.docs[t]
                block = bisect_left(docs, target, place) // BLOCK
                if block < len(self.bounds[t]):
                    bound += self.bounds[t][block]
                    if (block + 1) * BLOCK < len(docs):
                        until = min(until, docs[(block + 1) * BLOCK])
            if bound >= threshold:
                score = 0.0
                for entry in lists[: pivot + 1]:
                    _, place, t = entry
                    place = bisect_left(self.docs[t], target, place)
                    if place < len(self.docs[t]) and self.docs[t][place] == target:
                        score += self.scores[t][place]
                if score >= threshold:
                    found.append((target, score))
                goal = target + 1
            else:
                goal = max(target + 1, min(until, lists[pivot + 1][0] if pivot + 1 < len(lists) else math.inf))
            for entry in lists[: pivot + 1]:
                docs = self.docs[entry[2]]
                entry[1] = bisect_left(docs, goal, entry[1])
                entry[0] = docs[entry[1]] if entry[1] < len(docs) else math.inf
            lists = [entry for entry in lists if entry[0] < math.inf]
        return found

    def passages(self, ids: np.ndarray, threshold: float) -> Iterator[set[int]]:
        """Terms of the passages that may reach the threshold in some range."""
        step = PASSAGE // 2
        count = max(1, -(-len(ids) // step) - 1)
        padded = np.full((count + 1) * step, -1, np.int32)
        padded[: len(ids)] = ids
        windows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE)[::step]
        for i in range(0, count, 256):
            terms = np.sort(windows[i : i + 256], axis=1)
            terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = -1
            bound = self.reach[terms].sum(axis=1).max(axis=1)
            for row in terms[bound >= threshold - 1e-4].tolist():
                yield set(row) - {-1}

    def leaks(self, text: str, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """Items in ``text``: (item_id, best score, question and answer overlap)."""
        ids = np.fromiter(map(self.terms.__getitem__, split_words(text)), np.int32)
        ids = ids[ids != MARK]  # items have no lone marks either
        if not len(ids):
            return []
        best: dict[int, float] = {}
        for terms in self.passages(ids, threshold):
            for segment, score in self.retrieve(terms, threshold):
                item = self.segment_item[segment]
                best[item] = max(score, best.get(item, 0.0))
        if not best:
            return []
        words = ids.tolist()
        here = {w: set(zip(*[words[k:] for k in range(w)])) for w in {len(next(iter(p))) for i in best for p in self.parts[i] if p}}
        hits = []
        for item, score in sorted(best.items()):
            shares = [sum(s in here[len(s)] for s in part) / len(part) if part else 1.0 for part in self.parts[item]]
            if min(shares) >= overlap:
                hits.append((self.items[item], score, shares[0], shares[-1]))
        return hits


def _segment_counts(items: DataFrame) -> DataFrame:
    """(word, n) of ``count_segments`` over all items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count_segments(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return items.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _indexes(items: DataFrame, part_items: int):
    """Indexes of at most about ``part_items`` items each, one at a time.

    All of them weigh words by the same counts over all items."""
    scratch = Scratch(items.sparkSession, "benchmark-items")
    items = scratch.store(items.select(F.col("item_id").cast("long"), "text").distinct(), "items")
    counts = scratch.store(_segment_counts(items), "counts")
    parts = -(-items.count() // part_items)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        frequency = dict(counts.join(_segment_counts(chosen).select("word"), "word", "left_semi").collect())
        rows = chosen.orderBy("item_id", "text").collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], frequency))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5, part_items: int = 50_000) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every leak.

    An index that is sent to all tasks holds about ``part_items`` items; more
    items are searched in several turns.  Null and empty texts hold and match
    nothing, nor do items of fewer than three words.  Repeated documents give
    repeated rows.
    """
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    found = docs.sparkSession.createDataFrame([], f"doc_id long, {HIT}")
    for index in _indexes(items, part_items):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            forget_encoders()
            for batch in few_rows(batches):
                rows = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for hit in index.value.leaks(text or "", threshold, overlap)
                ]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                columns = zip(*rows) if rows else [[]] * 5
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        found = found.unionByName(docs.mapInArrow(search, found.schema))
    return found


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5, part_items: int = 50_000) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns."""
    for index in _indexes(items, part_items):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            forget_encoders()
            for batch in few_rows(batches):
                texts = batch.column("text").to_pylist()
                yield batch.filter(pa.array([not index.value.leaks(t or "", threshold, overlap) for t in texts], pa.bool_()))

        docs = spread(docs).mapInArrow(clean, docs.schema)
    return docs


def run_benchmark_leaks(spark, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
