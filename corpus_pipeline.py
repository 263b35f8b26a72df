"""From raw documents to token files: the stages of the corpus build.

Each stage takes the documents that the one before it kept, as a stored table,
and returns those it passes on with all their columns; the last one writes the
token files and returns the place of each document in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlake.llm.decontamination import drop_leaked
from songlake.llm.mixing import mix_documents
from songlake.llm.near_duplicates import drop_near_duplicates
from songlake.llm.quality import keep_good_documents
from songlake.llm.scratch import Scratch
from songlake.llm.token_files import token_file_report
from songlake.session import read_table

SOURCE_WEIGHTS = [5, 2, 1]


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject short, repetitive and outlying documents."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that hold an item of the benchmark."""
    return drop_leaked(docs, read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents by its weight, some of them repeatedly."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token ids and report each document's place in the files."""
    return token_file_report(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, root), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
