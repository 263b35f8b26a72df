"""Token counts of documents without tokenising them one by one.

Every text is cut at blanks into pre-tokens.  The tokenizers library sees each
distinct pre-token once; a document's count is the sum of its pre-tokens'
piece counts times their frequencies.  The commonest pre-tokens, which sit in
nearly every document, are counted up front and sent to all tasks as a table
of bounded size.  The others are numbered within a chunk of documents, so that
a chunk asks for each of them once and documents keep numbers only.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch
from songlake.llm.token_files import default_tokenizer
from songlake.llm.words import encoder, slices
from songlake.session import read_table, spread

FREQUENCIES = "chunk long, doc_id long, n_bytes long, common long, numbers binary, counts binary, bucket int, pieces binary"


def common_pieces(docs: DataFrame, tokenizer_file: str, size: int, sample_docs: int) -> dict[str, int]:
    """Piece counts of the ``size`` commonest pre-tokens of a few documents.

    Which pre-tokens are in here only decides where they are counted, never
    what is counted, so a look at about ``sample_docs`` documents is enough.
    Each task looks at its first ones, so no text is moved.
    """
    share = -(-sample_docs // max(1, docs.rdd.getNumPartitions()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        left = share
        for batch in batches:
            for text in batch.column("text").slice(0, left):
                seen.update(encoder(tokenizer_file).pieces(text.as_py()))
            left -= batch.num_rows
            if left <= 0:
                break
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    seen = docs.select("text").dropna().mapInArrow(count, "piece string, n long")
    top = [r.piece for r in seen.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size).collect()]
    enc = encoder(tokenizer_file)
    return {piece: len(ids) // enc.dtype.itemsize for piece, ids in zip(top, enc.encode_pieces(top))}


def _batch(chunk: list[int], **columns) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "common": pa.int64(), "numbers": pa.binary(), "counts": pa.binary(), "bucket": pa.int32(), "pieces": pa.binary()}
    arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(len(chunk), t) for c, t in types.items()]
    return pa.RecordBatch.from_arrays([pa.array(chunk, pa.int64()), *arrays], ["chunk", *types])


def _asked(chunk: int, numbers: dict[str, int], buckets: int) -> pa.RecordBatch:
    """A chunk's pre-tokens with their numbers; equal ones share a bucket in all chunks."""
    parts: list[tuple[list[str], list[int]]] = [([], []) for _ in range(buckets)]
    for piece, number in numbers.items():
        pieces, places = parts[zlib.crc32(piece.encode("utf-8", "surrogatepass")) % buckets]
        pieces.append(piece)
        places.append(number)
    packed = [pa.compress(b := pickle.dumps(p), "zstd", asbytes=True) + len(b).to_bytes(8, "little") for p, _ in parts]
    return _batch([chunk] * buckets, bucket=range(buckets), pieces=packed, numbers=[np.array(n, np.int32).tobytes() for _, n in parts])


def _frequencies(tokenizer_file: str, common, buckets: int, chunk_pieces: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, known = encoder(tokenizer_file), common.value
        chunk, numbers = TaskContext.get().partitionId() << 24, {}
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            sizes, sums, rare, times = [], [], [], []
            for text in batch.column("text").fill_null("").to_pylist():
                here = Counter(enc.pieces(text))
                rest = [piece for piece in here if piece not in known]
                sizes.append(len(text.encode()))
                sums.append(sum(n * known[piece] for piece, n in here.items() if piece in known))
                rare.append(np.array([numbers.setdefault(piece, len(numbers)) for piece in rest], np.int32).tobytes())
                times.append(np.array([here[piece] for piece in rest], np.int32).tobytes())
            yield _batch([chunk] * len(sizes), doc_id=batch.column("doc_id"), n_bytes=sizes, common=sums, numbers=rare, counts=times)
            if len(numbers) >= chunk_pieces:
                yield _asked(chunk, numbers, buckets)
                chunk, numbers = chunk + 1, {}
        yield _asked(chunk, numbers, buckets)

    return count


def _count_pieces(tokenizer_file: str):
    """Group body: tokenise the different pre-tokens of one bucket once and answer every chunk."""

    def count(asked: pa.Table) -> pa.Table:
        enc = encoder(tokenizer_file)
        lists = [pickle.loads(pa.decompress(p[:-8], int.from_bytes(p[-8:], "little"), "zstd", asbytes=True)) for p in asked.column("pieces").to_pylist()]
        sizes: dict[str, int] = {}
        for run in slices(list(set().union(*lists))):
            sizes.update(zip(run, (len(ids) // enc.dtype.itemsize for ids in enc.encode_pieces(run))))
        found = [np.array([sizes[p] for p in pieces], np.int32).tobytes() for pieces in lists]
        return pa.table([asked.column("chunk"), asked.column("numbers"), pa.array(found, pa.binary())], ["part", "numbers", "sizes"])

    return count


def _sum_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Cogroup body: the documents of one chunk and the piece counts of its pre-tokens."""
    numbers, found = (np.frombuffer(b"".join(answers.column(c).to_pylist()), np.int32) for c in ("numbers", "sizes"))
    sizes = np.zeros(len(numbers), np.int64)
    sizes[numbers] = found
    tokens = [
        common + int(sizes[np.frombuffer(n, np.int32)] @ np.frombuffer(c, np.int32))
        for common, n, c in zip(docs.column("common").to_pylist(), docs.column("numbers").to_pylist(), docs.column("counts").to_pylist())
    ]
    return pa.table([docs.column("doc_id"), docs.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, common_size: int = 100_000, sample_docs: int = 5_000, chunk_pieces: int = 500_000
) -> DataFrame:
    """Token count of every row's whole text, without begin or end tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens).  A null text counts as empty; repeated rows and rows
    without doc_id each keep their own row.
    """
    spark = docs.sparkSession
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    scratch = Scratch(spark, "token-counts")
    common = spark.sparkContext.broadcast(common_pieces(docs, tokenizer_file, common_size, sample_docs))
    buckets = docs.rdd.getNumPartitions()
    found = scratch.store(docs.mapInArrow(_frequencies(tokenizer_file, common, buckets, chunk_pieces), FREQUENCIES), "frequencies")
    asked = found.where(F.col("pieces").isNotNull()).select("chunk", "bucket", "numbers", "pieces")
    answers = asked.groupBy("bucket").applyInArrow(_count_pieces(tokenizer_file), "part long, numbers binary, sizes binary")
    texts = found.where(F.col("pieces").isNull()).select("chunk", "doc_id", "n_bytes", "common", "numbers", "counts")
    counted = texts.groupBy("chunk").cogroup(answers.groupBy("part")).applyInArrow(_sum_up, "doc_id long, n_bytes long, n_tokens long")
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, for budgets and length limits."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file or default_tokenizer())
