"""Token ids of a corpus as binary files, with Elias-Fano document boundaries.

Each file holds a run of documents in ascending order of doc_id:

    ids        the documents' token ids, one after another, 2 or 4 bytes each
    bounds     Elias-Fano code of the documents' ends in the id array
    doc_ids    Elias-Fano code of doc_id minus the file's smallest doc_id
    footer     documents, documents without doc_id (they come first), smallest
               doc_id, bytes per id, lengths of the parts, magic number

A reader finds document i by two lookups in ``bounds`` and one read, so no
table of 64-bit offsets is kept.  A manifest table lists the files that count:
a task that is run again writes a new file, and only the file of the attempt
that Spark accepts gets into the manifest.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.llm import elias_fano
from songlake.llm.scratch import Scratch
from songlake.llm.words import encoder, few_rows, slices
from songlake.session import read_table

_FOOTER = "<QQqBQQQ4s"
_MAGIC = b"EFT1"
MANIFEST = "path string, n_docs long, n_tokens long, shard long"
ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(folder: str):
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(folder)
    return fs, base.rstrip("/")


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        enc = encoder(tokenizer_file)
        width = enc.dtype.itemsize
        end = np.array([end_id], enc.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        out, lengths, ids = None, [], []
        for batch in few_rows(batches):
            if out is None:
                fs, base = _open(folder)
                fs.create_dir(base, recursive=True)
                out = fs.open_output_stream(f"{base}/{name}")
            # Copied, as a column keeps the texts of its whole batch in memory.
            ids.append(batch.column("doc_id").take(pa.array(np.arange(batch.num_rows))))
            for texts in slices(batch.column("text").fill_null("").to_pylist()):
                coded = enc.encode(texts)
                lengths.append(np.array([len(c) // width + 1 for c in coded], np.uint64))
                out.write(end.join([*coded, b""]))
        if out is None:
            return
        ends = np.cumsum(np.concatenate(lengths))
        column = pa.chunked_array(ids)
        known = column.drop_null().to_numpy()
        least = int(known[0]) if len(known) else 0
        bounds = elias_fano.encode(ends)
        keys = elias_fano.encode(known.astype(np.uint64) - np.array(least).astype(np.uint64))
        out.write(bounds)
        out.write(keys)
        out.write(struct.pack(_FOOTER, len(ends), column.null_count, least, width, int(ends[-1]) * width, len(bounds), len(keys), _MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{name}"], "n_docs": [len(ends)], "n_tokens": [int(ends[-1])], "shard": [shard]}
        )

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, file_chars: int = 1 << 28) -> DataFrame:
    """Encode every whole text and write the ids below ``folder``.

    ``end_id`` closes each document.  A null text counts as empty; documents
    without doc_id come first; repeated rows are all kept; an empty table
    gives no file.  A file takes about ``file_chars`` characters of text, or
    less where that would leave cores idle.  Returns the manifest, one row a
    file, ``shard`` ascending with doc_id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(4 * spark.sparkContext.defaultParallelism, -(-chars // file_chars))
    # A doc_id that many rows share is spread by its texts.
    rows = docs.repartitionByRange(int(parts), "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return rows.mapInArrow(_writer(folder, tokenizer_file, end_id), MANIFEST)


def _reader(batches: Iterator[pa.RecordBatch], run_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            folder, name = file["path"].rsplit("/", 1)
            fs, base = _open(folder)
            with fs.open_input_file(f"{base}/{name}") as src:
                size = src.size()
                tail = struct.unpack(_FOOTER, src.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
                n, nulls, least, width, ids_size, bounds_size, keys_size, magic = tail
                if magic != _MAGIC:
                    raise ValueError(f"{file['path']} is not a token file")
                bounds = elias_fano.EliasFano(src.read_at(bounds_size, ids_size))
                keys = elias_fano.EliasFano(src.read_at(keys_size, ids_size + bounds_size))
                step = max(1, run_bytes * n // max(1, ids_size))
                for i in range(0, n, step):
                    j = min(n, i + step)
                    ends = bounds.select(max(0, i - 1), j).astype(np.int64)
                    starts = np.concatenate([[0], ends[:-1]]) if i == 0 else ends[:-1]
                    ends = ends if i == 0 else ends[1:]
                    raw = src.read_at(int(ends[-1] - starts[0]) * width, int(starts[0]) * width)
                    ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                    doc_ids = (keys.select(max(0, i - nulls), max(0, j - nulls)) + np.array(least).astype(np.uint64)).astype(np.int64)
                    missing = [None] * (j - i - len(doc_ids))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(missing + doc_ids.tolist(), pa.int64()),
                            "start": starts + file["before"],
                            "n_tokens": ends - starts,
                            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts - starts[0], ends - starts[0])],
                        }
                    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files that a manifest lists.

    ``start`` counts the ids of all documents before it over all files,
    ``n_tokens`` its own ids with the end id, ``ids_crc32`` is the checksum of
    these ids as unsigned 32-bit little-endian integers.
    """
    # One row a file, so a single ordered pass over the manifest is small.
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0).cast("long")))
    files = max(1, manifest.count())
    return placed.repartition(files, "path").mapInArrow(_reader, ROWS)


def run_token_files(spark, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token ids as binary files and report each
    document's place, length and checksum as read back from them."""
    return token_file_report(read_table(spark, root, "documents"), tokenizer_file)


def token_file_report(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``run_token_files`` for any documents, with files in the shared folder."""
    scratch = Scratch(docs.sparkSession, "token-files")
    manifest = write_token_files(docs, f"{scratch.root}/files", tokenizer_file or default_tokenizer())
    return read_token_files(scratch.store(manifest, "manifest"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
