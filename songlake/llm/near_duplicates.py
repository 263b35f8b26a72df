"""Near-duplicate documents by DartMinHash signatures and a banded join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.llm.dart_minhash import dart_signature
from songlake.llm.scratch import Scratch, packed, unpacked
from songlake.llm.shingles import as_elements, band_keys, shingle_set
from songlake.llm.similar_sets import similar_classes
from songlake.llm.words import forget_encoders
from songlake.session import read_table, spread

# Two texts of similarity 0.8 share one of 20 bands of 5 values with a
# probability of 99.96 %.
BANDS, ROWS = 20, 5


# Texts that are signed at a time, so that a task holds few of them as Python objects.
AT_ONCE = 256


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The band keys of (node, text) rows."""
    forget_encoders()
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(start, AT_ONCE)
            sets = (shingle_set(text or "") for text in part.column("text").to_pylist())
            buckets = [band_keys(dart_signature(runs, None, BANDS * ROWS), ROWS) if len(runs) else np.zeros(0, np.int64) for runs in sets]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(buckets, pa.list_(pa.int64()))], ["node", "buckets"])


def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of (node, text) rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(start, AT_ONCE)
            elements = [as_elements(shingle_set(text or "")) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(elements, pa.list_(pa.int32()))], ["node", "elements"])


def text_key() -> Column:
    """64-bit key of a text; null and empty texts share one."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def duplicate_classes(docs: DataFrame, scratch: Scratch, threshold: float = 0.8) -> DataFrame:
    """(node, class) of the text keys that are linked to another text.

    Equal texts need no comparison, so one of each stands for all.  Texts are
    signed where they lie, and only those that meet another get a set, which
    takes more room than the text itself.
    """
    texts = docs.select(text_key().alias("node"), "text")
    signed = scratch.store(spread(texts).mapInArrow(sign, "node long, buckets array<long>"), "signed")

    def sets_of(nodes: DataFrame) -> DataFrame:
        return texts.join(nodes, "node", "left_semi").dropDuplicates(["node"]).mapInArrow(shingle, "node long, elements array<int>")

    classes = scratch.store(similar_classes(signed, scratch, threshold, sets_of), "classes")
    scratch.drop("signed")
    return classes


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, class_size, n_texts) of every row.

    Documents belong to one class if a chain of texts, each at least
    ``threshold`` alike to the next in its runs of five words, connects them.
    ``class_id`` is the class's least doc_id (null if none has one),
    ``class_size`` its rows and ``n_texts`` its different texts; a document
    like no other is a class of its own.  Null and empty texts equal each
    other.  A text under five words is a single run.  Repeated rows are
    members like any other.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    classes = duplicate_classes(docs, scratch, threshold)
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("node")).join(classes, "node", "left")
    rows = scratch.store(rows.select("doc_id", "node", F.coalesce("class", "node").alias("class")), "members")
    # Kept as a table, so that the join can split a class with many rows.
    by_text = rows.groupBy("class", "node").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    sizes = by_text.groupBy("class").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"), F.count("*").alias("n_texts"))
    return rows.join(scratch.store(sizes, "sizes"), "class").select("doc_id", "class_id", "class_size", "n_texts")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of near-duplicates, with all its columns.

    Of equal texts the row with the least doc_id stays."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    classes = duplicate_classes(docs, scratch, threshold)
    others = classes.where("node != class").select("node")
    often = docs.groupBy(text_key().alias("node")).agg(F.count("*").alias("n")).where("n > 1").select("node")
    copied = scratch.store(often.join(others, "node", "left_anti"), "copied")
    # Whole rows are costly to move, so those without a copy stay where they are.
    rows = packed(docs).withColumn("node", text_key())
    single = rows.join(scratch.store(others.unionByName(copied), "not-single"), "node", "left_anti").select("text", "row")
    order = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(2**63 - 1))
    first = rows.join(copied, "node", "left_semi").groupBy("node").agg(F.min_by(F.struct("text", "row"), order).alias("kept"))
    return unpacked(single.unionByName(first.select("kept.text", "kept.row")), docs.columns)


def run_near_duplicates(spark, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return find_near_duplicates(read_table(spark, root, "documents"))
