"""File-system helpers used by the sinks.

Paths go through Hadoop's FileSystem API (on the driver) or pyarrow's (in
tasks), so the same code writes to a local disk, HDFS or an object store.
Helpers here only ever remove folders that the calling job created itself
in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that file listings report."""
    fs, p = _hadoop(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, p = _hadoop(spark, folder)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _hadoop(spark, src)
    _, q = _hadoop(spark, dst)
    return bool(fs.rename(p, q))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this job created in this run (never a caller's path)."""
    fs, p = _hadoop(spark, folder)
    fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file; fails if it exists unless ``overwrite``."""
    fs, p = _hadoop(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that is never seen half-written.

    It is filled under another name and then renamed; fails if it exists."""
    folder, name = path.rsplit("/", 1)
    filled = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_text_file(spark, filled, text)
    if path_exists(spark, path) or not rename(spark, filled, path):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def temp_sibling(base: str, tag: str) -> str:
    return f"{base.rstrip('/')}/_{tag}-{uuid.uuid4().hex[:12]}"


def write_documents(batches: Iterator, root: str) -> Iterator:
    """``mapInArrow`` body: write each ``document`` to ``root/<output_path>``.

    A document goes from the batch to its file as it is, so a task holds no
    copies of them.  Each file is written under a temporary name and then moved
    into place, so a retried task never leaves a half-written document.  Yields
    one status row per document written.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(root)
    base = base.rstrip("/")
    for batch in batches:
        sizes = []
        for rel, text in zip(batch.column("output_path"), batch.column("document")):
            data = text.as_buffer()
            target = f"{base}/{rel.as_py()}"
            parent = target.rsplit("/", 1)[0]
            fs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(data)
            fs.move(tmp, target)
            sizes.append(data.size)
        yield pa.RecordBatch.from_arrays([batch.column("output_path"), pa.array(sizes, pa.int64())], ["output_path", "bytes"])


def read_contents(files, root: str):
    """(path, content) of the files named in ``files.path``, relative to ``root``.

    Tasks open just these files, one at a time."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    def read(batches: Iterator) -> Iterator:
        fs, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_stream(f"{base.rstrip('/')}/{path}") as source:
                    yield pa.RecordBatch.from_pydict({"path": [path], "content": pa.array([source.read()], pa.binary())})

    return files.select("path").mapInArrow(read, "path string, content binary")
