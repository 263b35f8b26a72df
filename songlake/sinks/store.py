"""Stored song datasets: compaction and a versioned catalogue table.

Compaction rewrites songs from many small containers as one Parquet
dataset.  The versioned catalogue keeps each state of the catalogue in its
own folder and publishes a state by creating one small commit file, which is
atomic; readers follow the newest commit.  A merge that stops half way
leaves no commit, so readers keep seeing the previous state.  A bucketed table
works alike, but a merge rewrites only the buckets that its batch falls into.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake import schema
from songlake.operators.catalogue import song_positions
from songlake.sinks import files


def compact_songs(
    songs: DataFrame,
    path: str,
    profile: str = "full",
    force: bool = False,
    num_files: int | None = None,
) -> None:
    """Write each distinct container position once, as Parquet at ``path``.

    ``profile`` picks the columns (``full`` keeps every array present,
    ``summary`` only the 33 scalars); lineage is always kept.  Without
    ``force`` an existing target is an error and is left untouched.  Rows are
    spread evenly over the output files: by ``num_files`` round-robin
    partitions when given, else by Spark's rebalance of the final stage.
    """
    keep = [n for n in schema.profile_fields(profile) if n in songs.columns] + list(schema.LINEAGE)
    rows = song_positions(songs.select(*keep))
    rows = rows.repartition(num_files) if num_files else rows.hint("rebalance")
    rows.write.mode("overwrite" if force else "errorifexists").parquet(path)


class VersionedTable:
    """A Parquet table whose every state is kept and switched atomically.

    Layout under ``root``: each state is written to its own new folder
    ``v-<n>-<id>/``; once that folder is complete, the small file
    ``_commits/<n>``, which holds the folder name, is filled under another
    name and renamed (never overwriting), which publishes state n.  A writer that dies before its commit leaves an
    unpublished folder behind and readers keep the previous state; a retry
    writes a fresh folder, so it never trips over a half-written one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[int]:
        return sorted(int(n) for n in files.list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def current_version(self) -> int | None:
        versions = self._commits()
        return versions[-1] if versions else None

    def _committed(self) -> str:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed state in {self.root}")
        return files.read_text_file(self.spark, f"{self.root}/_commits/{v:08d}").strip()

    def _publish(self, v: int, text: str) -> int:
        files.make_dirs(self.spark, f"{self.root}/_commits")
        files.publish_text_file(self.spark, f"{self.root}/_commits/{v:08d}", text)
        return v

    def _next(self) -> tuple[int, str]:
        v = (self.current_version() or 0) + 1
        return v, f"v-{v:08d}-{uuid.uuid4().hex[:12]}"

    def current_path(self) -> str:
        return f"{self.root}/{self._committed()}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next state and publish it."""
        v, folder = self._next()
        df.write.parquet(f"{self.root}/{folder}")
        return self._publish(v, folder)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Publish ``combine(stored rows, batch)`` as the next state."""
        return self.commit(combine(self.read(), batch))


class BucketedTable(VersionedTable):
    """A versioned table cut into buckets by the hash of a key column.

    Each bucket lies in a folder of its own, and a commit names the current
    folder of every bucket.  A merge reads and rewrites only the buckets that
    hold keys of its batch; the new state shares the folders of all others
    with the old one.  Choose ``buckets`` so that one bucket is a few files;
    the first commit fixes it.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "track_id", buckets: int = 64):
        super().__init__(spark, root)
        self.key, self.buckets = key, buckets
        if self.current_version() is not None:
            state = self._state()
            self.key, self.buckets = state["key"], state["buckets"]

    def _state(self) -> dict:
        return json.loads(self._committed())

    def bucket(self) -> Column:
        """The bucket of a row; a null key has one too."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold keys of ``rows``: at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def current_path(self) -> str:
        raise NotImplementedError("a bucketed table has one folder for each bucket")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of the given buckets only if there are any given."""
        state = self._state()
        wanted = state["folders"] if buckets is None else {b: f for b in map(str, buckets) if (f := state["folders"].get(b))}
        columns = T.StructType.fromJson(state["schema"])
        if not wanted:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*[f"{self.root}/{folder}" for folder in wanted.values()])

    def commit(self, df: DataFrame) -> int:
        return self._replace(df, {})

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Publish ``combine(stored rows, batch)`` for the batch's buckets.

        ``stored rows`` are all rows of those buckets, and the result must stay
        within them.  A batch without rows publishes nothing.
        """
        touched = self.buckets_of(batch)
        if not touched:
            return self.current_version()
        kept = {b: f for b, f in self._state()["folders"].items() if int(b) not in touched}
        return self._replace(combine(self.read(touched), batch), kept)

    def _replace(self, df: DataFrame, kept: dict[str, str]) -> int:
        v, folder = self._next()
        rows = df.withColumn("_bucket", self.bucket()).hint("rebalance", F.col("_bucket"))
        rows.write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        written = [n for n in files.list_names(self.spark, f"{self.root}/{folder}") if n.startswith("_bucket=")]
        folders = kept | {n.split("=")[1]: f"{folder}/{n}" for n in written}
        state = {"key": self.key, "buckets": self.buckets, "schema": df.schema.jsonValue(), "folders": folders}
        return self._publish(v, json.dumps(state))


def upsert_catalogue(table: VersionedTable, batch: DataFrame) -> int:
    """Merge ``batch`` into the stored catalogue by track id, the batch
    winning; publishes the merged state as a new version."""
    from songlake.operators.catalogue import upsert_songs

    def combine(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return upsert_songs(stored, rows.select(*stored.columns)).select(*stored.columns)

    return table.merge(batch, combine)


def write_catalogue(df: DataFrame, path: str) -> DataFrame:
    """Write a catalogue as Parquet (failing if the path exists) and return
    the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

