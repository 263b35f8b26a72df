"""Exact, cached tokenising with byte-level BPE vocabularies.

Natural text repeats its words, and BPE merges are by far the dearest part of
tokenising.  A byte-level BPE tokenizer never merges across the border
between one non-blank run and the blank before the next, so a text can be cut
there, each distinct piece given to the tokenizers library once, and the
results put together again: the ids are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

# The characters with the Unicode property White_Space.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A run of non-blanks with the one blank before it; of longer runs of blanks
# all but that last one form a piece of their own.
PIECES = re.compile(f"[{BLANK}]?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])")


def slices(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about ``chars`` characters."""
    run: list[str] = []
    held = 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= chars:
            yield run
            run, held = [], 0
    if run:
        yield run


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class PieceEncoder:
    """Token ids of texts, as the tokenizers library gives them.

    Tokenizers of another kind than byte-level BPE get every text whole.
    ``cache`` bounds the number of remembered pieces; a full cache is emptied,
    which costs time but changes no result.
    """

    def __init__(self, tokenizer_file: str, cache: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        pre = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec.get("normalizer") is None
            and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True)
            and not pre.get("add_prefix_space", True)
        )
        self.added = [t["content"] for t in spec["added_tokens"]]
        vocab = self.tokenizer.get_vocab()
        top = max(vocab.values(), default=0)
        self.dtype = np.dtype("<u2") if top < 1 << 16 else np.dtype("<u4")
        self.opens = np.zeros(top + 1, bool)  # tokens that start with a space or a line feed
        self.opens[[i for token, i in vocab.items() if token[:1] in ("Ġ", "Ċ")]] = True
        self.limit = cache
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not remembered yet.

        Pieces that start with a space or line feed and hold no other one are
        joined into longer texts, which the library encodes faster, and told
        apart by the tokens that start with that character.
        """
        plain = re.compile(f"[ \\n][^{BLANK}]+")
        joint: list[str] = []
        alone: list[str] = []
        for p in pieces:
            (joint if self.by_piece and plain.fullmatch(p) and not self.holds_added(p) else alone).append(p)
        width = self.dtype.itemsize
        runs = [joint[i : i + 256] for i in range(0, len(joint), 256)]
        for run, ids in zip(runs, self._whole(["".join(r) for r in runs])):
            starts = np.flatnonzero(self.opens[np.frombuffer(ids, self.dtype)]) * width
            if len(starts) != len(run):
                alone += run
                continue
            ends = [*starts[1:].tolist(), len(ids)]
            self.known.update(zip(run, (ids[a:b] for a, b in zip(starts.tolist(), ends))))
        self.known.update(zip(alone, self._whole(alone)))

    def holds_added(self, text: str) -> bool:
        return any(token in text for token in self.added)

    def pieces(self, text: str) -> list[str]:
        """The parts of ``text`` whose ids, put together, are its ids.

        Strings of added tokens are found before blanks are looked at, so a
        text that holds one stays whole.
        """
        if self.by_piece and not self.holds_added(text):
            return PIECES.findall(text)
        return [text]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of every text, in ``dtype``."""
        cut = [self.pieces(t) for t in texts]
        missing = set().union(*cut).difference(self.known)
        if len(self.known) + len(missing) > self.limit:
            self.known.clear()
            missing = set().union(*cut)
        self.learn(list(missing))
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces as ``pieces`` gives them, without remembering them."""
        held, self.known = self.known, {}
        try:
            self.learn(pieces)
            return [self.known[p] for p in pieces]
        finally:
            self.known = held


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker process's encoder, which keeps its memory across tasks.

    A task has one core.  The library's own threads would add none to it, and
    each of them holds on to memory after its work.
    """
    if TaskContext.get():
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def forget_encoders() -> None:
    """Free the encoders of a worker process that goes on to work without them."""
    _ENCODERS.clear()
