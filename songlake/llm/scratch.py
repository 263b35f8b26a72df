"""Intermediate tables of a job, kept in the cluster's shared folder.

A job that needs a table more than once writes it below the session's
``spark.checkpoint.dir`` and reads it back, so a lost executor costs a few
tasks and never the whole lineage.  Tables are removed by the job that wrote
them as soon as nothing reads them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.session import scratch_path
from songlake.sinks.files import remove_own_folder


class Scratch:
    """Tables of one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_path(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run stored."""
        for name in names:
            remove_own_folder(self.spark, f"{self.root}/{name}")


def packed(docs: DataFrame, *beside: str) -> DataFrame:
    """``docs`` as text, ``row`` (all other columns) and copies of ``beside``.

    A job can add columns of its own to this form without meeting one of the
    same name; ``unpacked`` gives the documents' own columns back.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("text", F.struct(*rest).alias("row"), *beside)


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])
