"""Target resampling, hard negatives and the language model against brute force,
on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from songlake.llm import hard_negatives, language_model, target_resampling
from songlake.llm.cover_tree import CoverTree

WORDS = ["cat", "dog", "Été", "x1", "naïve", "song", "ab", "a"]


def texts(rng: random.Random, count: int) -> list[str | None]:
    out = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) + rng.choice(["", ".", "\n", " - "]) for _ in range(count)]
    return [*out, None, "", "  \n\t", "A-b_C  d", out[0], "long " * 20_000]


# ------------------------------------------------------------- resampling


def features(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_brute_force(spark, longest):
    rng = random.Random(longest)
    rows = [(i, t, "extra") for i, t in enumerate(texts(rng, 150))] + [(None, "no number " * 12, None)]
    rows += [rows[3]]
    target = [(0, "cat cat song"), (1, None), (2, "a cat. Song x1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string").repartition(3)
    got = target_resampling.resample(docs, spark.createDataFrame(target, "item_id long, text string"), longest=longest, buckets=50).collect()

    bucket = lambda f: zlib.crc32(f.encode()) % 50
    raw = Counter(bucket(f) for r in rows for f in features(r[1], longest)[1])
    wanted = Counter(bucket(f) for r in target for f in features(r[1], longest)[1])
    s_all, t_all = sum(raw.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 50) / ((raw[b] + 1) * (t_all + 50)))) for b in range(50)}
    want, fit = [], []
    for doc_id, text, _ in rows:
        n, here = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in here)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, len(here), weight, score))
        if n >= 20:
            fit.append((-score, -1 if doc_id is None else doc_id))
    assert Counter(tuple(r)[:4] for r in got) == Counter(want)
    drawn = sorted((r.rank, -r.score, -1 if r.doc_id is None else r.doc_id) for r in got if r.rank is not None)
    assert [r[0] for r in drawn] == list(range(1, len(fit) // 10 + 1))
    assert [r[1:] for r in drawn] == sorted(fit)[: len(drawn)]


def test_resampling_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(empty, empty).count() == 0


# --------------------------------------------------------- hard negatives


def test_cover_tree_bounds_hold_and_skip_leaves():
    rng = np.random.default_rng(1)
    clusters = rng.normal(size=(20, 8)) * 2000
    points = np.floor(np.repeat(clusters, 100, axis=0) + rng.normal(size=(2000, 8)) * 20)
    tree = CoverTree(points, leaf=32)
    queries = points[::97]
    most, least = tree.bounds(queries)
    assert sorted(tree.order) == list(range(2000))
    for q, high, low in zip(queries, most, least):
        scores = tree.vectors @ q
        for node, (a, b) in enumerate(tree.spans):
            assert low[node] <= scores[a:b].min() and scores[a:b].max() <= high[node]
        best = np.sort(scores)[-5]
        read = list(tree.descend(high, low, lambda: (best, np.inf)))
        assert sum((scores[leaf] >= best).sum() for leaf in read) == (scores >= best).sum()
        assert sum(leaf.stop - leaf.start for leaf in read) < 1000


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6) + (i % 3)], int(rng.integers(0, 4))) for i in range(400)]
    rows += [(1000 + i, [0.5] * 6, 1) for i in range(60)]  # many equal vectors
    rows += [(50, rows[50][1], rows[50][2]), (2000, None, 1), (2050, [1.0] * 6, None), (2100, [1.0, None] * 3, 1), (2150, [math.nan] * 6, 2), (2200, [math.inf] * 6, 2), (2250, [-1.0] * 6, 3), (2300, [0.0] * 6, 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    vectors = hard_negatives.whole_vectors(table).cache()
    got = hard_negatives.mine_hard_negatives(vectors, vectors.where("id % 50 = 0"), tree_rows=150, block_rows=5).collect()

    kept = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], (lab + 1) % 10 if i % 7 == 0 else lab)
        for i, v, lab in rows
        if v is not None and lab is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    want = []
    for place, (anchor, v, label) in enumerate(kept):
        if anchor % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, lab) for k, (i, w, lab) in enumerate(kept) if k != place)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(-s, i) for s, i, lab in scored if lab != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            want += [(anchor, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(near, 1)]
    assert want and Counter(map(tuple, got)) == Counter(want)
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), vectors.where("false")).count() == 0


# --------------------------------------------------------- language model


def plain_context_tree(train: list[bytes], depth: int):
    """Probability of a byte after a context, node by node as the method is defined."""
    counts: dict[tuple[bytes, int], list[int]] = {}
    children: dict[tuple[bytes, int], set[bytes]] = {}
    for text in train:
        padded = b"\xff" * depth + text
        for i in range(depth, len(padded)):
            node = 1
            for k in range(7, -1, -1):
                bit = padded[i] >> k & 1
                for d in range(depth + 1):
                    context = padded[i - d : i]
                    counts.setdefault((context, node), [0, 0])[bit] += 1
                    if d:
                        children.setdefault((context[1:], node), set()).add(context)
                node = 2 * node + bit
    log_kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    memory: dict[tuple[bytes, int], tuple[float, float]] = {}

    def weighted(context: bytes, node: int) -> tuple[float, float]:
        """Log probability of the node's subtree, and the weight of its own estimate."""
        if (context, node) not in memory:
            own = log_kt(*counts[context, node])
            if len(context) == depth:
                memory[context, node] = own, 1.0
            else:
                below = sum(weighted(c, node)[0] for c in children[context, node])
                both = np.logaddexp(own, below) - math.log(2)
                memory[context, node] = both, math.exp(own - math.log(2) - both)
        return memory[context, node]

    def chance(context: bytes, node: int, bit: int) -> float:
        mixed, left, p = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            here = context[len(context) - d :]
            if (here, node) not in counts:
                break
            zeros, ones = counts[here, node]
            estimate = ((ones if bit else zeros) + 0.5) / (zeros + ones + 1)
            own = weighted(here, node)[1]
            mixed, left = mixed + left * own * estimate, left * (1 - own)
            p = mixed + left * estimate
        return p

    def score(text: bytes) -> float:
        padded, total = b"\xff" * depth + text, 0.0
        for i in range(depth, len(padded)):
            node = 1
            for k in range(7, -1, -1):
                bit = padded[i] >> k & 1
                total += math.log10(chance(padded[i - depth : i], node, bit))
                node = 2 * node + bit
        return total

    return score


@pytest.mark.parametrize("depth", [1, 3])
def test_language_model_matches_brute_force(spark, depth):
    rng = random.Random(depth)
    rows = [(i, t, i % 4 == 0) for i, t in enumerate(texts(rng, 40)[:-1])] + [(None, "cat é zebra", True), (1, "cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(2)
    got = language_model.score_texts(docs, depth, chunk_bytes=500).collect()

    cut = lambda t: [*(t or "").encode().lower().split(), b"\xff"]
    counts = Counter(w for _, t, held in rows if not held for w in cut(t))
    total, smooth = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    model = plain_context_tree([b" ".join(cut(t)) for _, t, held in rows if not held], depth)
    exact, scores = [], []
    for doc_id, text, held in rows:
        tokens = cut(text)
        exact.append((doc_id, bool(held), len(tokens), sum(w in counts for w in tokens), total))
        scores.append((sum(math.log10((counts[w] + 1) / smooth) for w in tokens), model(b" ".join(tokens))))
    assert Counter(tuple(r)[:5] for r in got) == Counter(exact)
    pairs = lambda rows: sorted((round(a, 6), round(b, 6)) for a, b in rows)
    assert np.allclose(pairs((r.base_score, r.score) for r in got), pairs(scores), atol=1e-5)


def test_language_model_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "ab", True)], "doc_id long, text string, held_out boolean")
    (row,) = language_model.score_texts(docs).collect()
    assert row.train_tokens == row.n_known == 0 and math.isclose(row.score, 4 * 8 * math.log10(0.5))
    assert language_model.score_texts(docs.where("false")).count() == 0


def test_language_model_predicts_held_out_text(spark):
    rng = random.Random(9)
    syllables = ["ba", "ko", "ri", "lun", "te"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(3, 6))) for _ in range(100))
    noise = lambda: " ".join("".join(rng.choices("bakorilunte", k=rng.randint(2, 9))) for _ in range(100))
    rows = [(i, prose(), i % 5 == 0) for i in range(200)] + [(1000 + i, noise(), True) for i in range(20)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    good, bad = ([r.bits_per_byte for r in got if (r.doc_id >= 1000) == b] for b in (False, True))
    assert max(good) < min(bad)
    # The source itself has 2 bits for a word's length and log2(5) for each of
    # its 4.5 syllables of 2.2 bytes on average.
    assert np.mean(good) < 1.1 * (2 + 4.5 * math.log2(5)) / (4.5 * 2.2 + 1)
