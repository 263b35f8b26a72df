"""Find credentials in texts by fixed patterns and a character network.

The patterns name three sure kinds: values assigned to a telling name, access
key ids and long hexadecimal strings.  Every other unbroken run that is long
enough to be a key goes, with the text around it, through a small character
network trained on labelled findings; its threshold is the highest one that
still finds a given share of the held-back known secrets.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.char_cnn import CharCnn
from songlake.session import read_table, spread

logger = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
BEFORE, INSIDE, AFTER = 24, 40, 8
WINDOW = BEFORE + INSIDE + AFTER
Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of the sure kinds, by start and order of kinds."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def outside(run: tuple[int, int], sure: list[Span]) -> list[tuple[int, int]]:
    """The parts of a candidate between sure matches that are long enough for a key."""
    parts, at = [], run[0]
    for start, end, _ in sure:
        if start < run[1] and at < end:
            parts.append((at, start))
            at = end
    return [(a, b) for a, b in (*parts, (at, run[1])) if b - a >= SHORTEST]


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Parts of a candidate that the network can see at once.

    They start a quarter of a piece apart, so a key of up to three quarters of
    a piece is seen whole."""
    last = max(start, end - INSIDE)
    return [(a, min(end, a + INSIDE)) for a in (*range(start, last, INSIDE // 4), last)]


def window(text: str, start: int, end: int) -> tuple[str, int]:
    """The text around and in a piece, and how much of it is inside."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\x7f") + text[start:end] + text[end : end + AFTER], end - start


def bury(secret: str, other: str, turn: int) -> tuple[str, int]:
    """A secret as a piece of a longer run shows it: up to a quarter of the
    piece, before or after the secret, is the text of another finding."""
    run, shift = other[BEFORE : BEFORE + 16], turn // 2 % (INSIDE // 4 + 1)
    inside = (run[:shift] + secret + run)[:INSIDE] if turn % 2 else (run + secret + run[:shift])[-INSIDE:]
    return other[:BEFORE] + inside + run[:AFTER], len(inside)


def encode(windows: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.full((len(windows), WINDOW), 129, np.int64)
    inside = np.zeros((len(windows), WINDOW), np.float32)
    for i, (text, n) in enumerate(windows):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes[i, : len(points)] = np.where(points == 127, 129, np.minimum(points, 128))
        inside[i, BEFORE : BEFORE + n] = 1
    return codes, inside


@dataclass
class Model:
    network: CharCnn
    threshold: float
    precision: float  # share of true secrets among the held-back findings it reports


def train(findings: list[tuple[str, int, int]], recall: float = 0.98) -> Model | None:
    """Train on labelled findings (window, characters inside, label 0 or 1).

    Four fifths teach the network; the rest calibrates it and sets the highest
    threshold that keeps ``recall`` of the held-back secrets.  The network also sees every known secret in the
    surroundings of another finding and as a part of a longer run, so that it
    learns what a key looks like and not only the word before it.  None if a
    class is missing.
    """
    labels = np.array([label for _, _, label in findings], float)
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    held = np.arange(len(findings)) % 5 == 0
    plain = [(text, n) for text, n, _ in findings]
    others = [text for text, _, label in findings if not label]
    moved = [(others[i % len(others)][:BEFORE] + text[BEFORE : BEFORE + n] + " ", n) for i, (text, n, label) in enumerate(findings) if label]
    buried = [bury(text[BEFORE : BEFORE + n], others[i % len(others)], i) for i, (text, n, label) in enumerate(findings) if label]
    moved_held = held[labels > 0]
    codes, inside = encode(plain + moved + buried)
    labels, held = np.concatenate([labels, np.ones(2 * len(moved))]), np.concatenate([held, moved_held, moved_held])
    network = CharCnn()
    network.fit(codes[~held], inside[~held], labels[~held])
    network.calibrate(codes[held], inside[held], labels[held])
    chances = network.probabilities(codes[held], inside[held])
    found = np.sort(chances[labels[held] > 0])
    threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 0.5
    reported = labels[held][chances >= threshold]
    return Model(network, threshold, float(reported.mean()) if len(reported) else 0.0)


def scan(texts: list[str], model: Model | None) -> list[list[Span]]:
    """All spans of each text; learned ones never overlap the sure kinds."""
    spans = [base_spans(t) for t in texts]
    if model is None:
        return spans
    places, windows = [], []
    for i, text in enumerate(texts):
        for run in candidates(text):
            for start, end in outside(run, spans[i]):
                for piece in pieces(start, end):
                    places.append((i, start, end))
                    windows.append(window(text, *piece))
    found = set()  # a candidate is as likely a secret as its likeliest piece
    for k in range(0, len(windows), 4096):
        chances = model.network.probabilities(*encode(windows[k : k + 4096]))
        found.update(places[k + n] for n in np.flatnonzero(chances >= model.threshold))
    for i, start, end in found:
        spans[i].append((start, end, "learned"))
    return [sorted(s, key=lambda s: (s[0], KINDS.index(s[2]))) for s in spans]


def labelled_findings(docs: DataFrame, per_class: int) -> list[tuple[str, int, int]]:
    """At most ``per_class`` findings of each label: what the sure patterns
    match is labelled 1, any other long run 0.  Pieces of a long run that hold
    only a part of a match, and less than half a piece of it, are left out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in filter(None, batch.column("text").to_pylist()):
                sure = base_spans(text)
                for run in candidates(text):
                    matches = [(a, b) for a, b, _ in sure if a < run[1] and run[0] < b]
                    for start, end in pieces(*run):
                        shared = [(min(b, end) - max(a, start), min(b, run[1]) - max(a, run[0])) for a, b in matches if a < end and start < b]
                        if not shared or any(2 * here >= end - start or here == whole for here, whole in shared):
                            rows.add((*window(text, start, end), int(bool(shared))))
            columns = list(zip(*sorted(rows))) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["around", "inside", "label"])

    # Rows are drawn by a hash of the text around, which favours no document.
    found = docs.select("text").mapInArrow(find, "around string, inside int, label int").withColumn("draw", F.xxhash64("around"))
    drawn = [found.where(F.col("label") == label).orderBy("draw", "around").limit(per_class) for label in (0, 1)]
    return [(r.around, r.inside, r.label) for part in drawn for r in part.collect()]


def find_secrets(docs: DataFrame, per_class: int = 2_000, sample: float = 0.1) -> DataFrame:
    """Counts, digest and list of the secrets in every row's whole text.

    The network is trained on at most ``per_class`` findings of each label
    from documents whose hash falls into the first ``sample`` of its range, or
    from all documents where these hold too few.  Null and empty texts hold no
    secrets; repeated rows each get their row.
    """
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) < int(sample * 10_000)
    model = train(labelled_findings(docs.where(share), per_class)) or train(labelled_findings(docs, per_class))
    if model:
        logger.info("learned secrets: threshold %.4f, precision %.4f on held-back findings", model.threshold, model.precision)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, spans in zip(batch.column("doc_id").to_pylist(), scan([t or "" for t in batch.column("text").to_pylist()], shared.value)):
                written = [f"{kind}:{start}:{end}" for start, end, kind in spans]
                kinds = [kind for _, _, kind in spans]
                sure = ",".join(w for w, kind in zip(written, kinds) if kind != "learned")
                rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(sure.encode()).hexdigest(), ",".join(written)))
            names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"]
            types = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_learned long, base_sha256 string, spans string"
    return docs.mapInArrow(search, schema)


def run_secret_scan(spark, root: str) -> DataFrame:
    """Secrets in every document, as spans to mask."""
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_learned")
