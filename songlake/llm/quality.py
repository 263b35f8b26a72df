"""Quality rules with a robust outlier test per language and source.

Fixed rules reject short and repetitive documents.  What they keep is judged
against its own kind: in each language and source, a minimum-covariance-
determinant estimate describes the bulk of the documents by a vector of
transformed text statistics, and documents far away from it by Mahalanobis
distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.llm.scratch import Scratch, packed, unpacked
from songlake.llm.words import few_rows, forget_encoders
from songlake.session import read_table, spread

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = ".,;:!?"


def text_counts(text: str) -> tuple[int, ...]:
    """The figures named in ``COUNTS`` for one whole text.

    Words are runs of characters other than the six ASCII blanks, which is how
    ``bytes.split`` cuts.  ``n_repeat_words`` counts the words that lie in a
    window of three words found at least twice in the text.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    repeated = 0
    if n > 3:
        h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        inside = np.zeros(n, bool)
        for found in (order[1:][equal], order[:-1][equal]):
            for k in range(3):
                inside[found + k] = True
        repeated = int(inside.sum())
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return (
        n,
        len(text) - sum(map(text.count, _BLANKS)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(str.isupper, text)) if not text.islower() else 0,
        sum(map(text.count, _MARKS)),
    )


def _counter(keep_text: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in few_rows(batches):
            rows = [text_counts(t or "") for t in batch.column("text").to_pylist()]
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            kept = batch if keep_text else batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns)], [*kept.schema.names, *COUNTS])

    return count


# Transformed statistics: (name, SQL, least spread).  Square roots even out the
# variance of shares.  The least spreads keep a statistic that is constant in
# the bulk (most texts repeat no line) from making outliers of small departures.
FEATURES = (
    ("word_length", "ln(word_chars / n_words)", 0.05),
    ("symbols", "sqrt(n_symbols / n_words)", 0.05),
    ("upper", "sqrt(n_upper / word_chars)", 0.05),
    ("marks", "sqrt(n_marks / n_words)", 0.05),
    ("dup_lines", "sqrt(n_dup_lines / n_lines)", 0.15),
    ("repeats", "sqrt(n_repeat_words / n_words)", 0.15),
)
NAMES = [name for name, _, _ in FEATURES]
SHAPE = "cell string, center array<double>, whiten array<double>, log_det double"
# Short texts scatter more: a text of this many words has half the weight.
HALF_WEIGHT_WORDS = 200
MEDIAN_SQUARE = 5.348  # median of the chi-square distribution with 6 degrees of freedom


def _shape(frames):
    """Center and whitening matrix of each cell from its moments."""
    import pandas as pd

    p = len(FEATURES)
    least = np.diag([spread**2 for _, _, spread in FEATURES])
    for frame in frames:
        rows = []
        for cell, n, sums, products in zip(frame["cell"], frame["n"], frame["sums"], frame["products"]):
            center = np.asarray(sums, float) / n
            cov = np.zeros((p, p))
            cov[np.triu_indices(p)] = np.asarray(products, float) / n
            cov = cov + np.triu(cov, 1).T - np.outer(center, center) + least
            whiten = np.linalg.inv(np.linalg.cholesky(cov))
            rows.append((cell, center.tolist(), whiten.ravel().tolist(), -2 * float(np.log(np.diag(whiten)).sum())))
        yield pd.DataFrame(rows, columns=["cell", "center", "whiten", "log_det"])


def _distance():
    """Squared Mahalanobis distance to the joined cell's estimate, as a column."""
    p = len(NAMES)
    off = [F.col(name) - F.col("center")[i] for i, name in enumerate(NAMES)]
    turned = [sum((off[j] * F.col("whiten")[i * p + j] for j in range(1, i + 1)), off[0] * F.col("whiten")[i * p]) for i in range(p)]
    return sum((t * t for t in turned[1:]), turned[0] * turned[0]) * F.col("weight")


def _moments(rows: DataFrame) -> DataFrame:
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(NAMES) for b in NAMES[i:]]
    sums = rows.groupBy("cell").agg(F.count("*").alias("n"), F.array(*[F.sum(a) for a in NAMES]).alias("sums"), F.array(*products).alias("products"))
    return sums.mapInPandas(_shape, SHAPE)


def name_cells(rows: DataFrame, least_rows: int) -> DataFrame:
    """The cell of each language and source: these two, or the language, or all.

    Documents of a source too small for an estimate of its own are judged
    together with those of the language's other small sources.
    """
    by_source = rows.groupBy("lang", "source").agg(F.count("*").alias("in_source"))
    by_source = by_source.withColumn("small", F.when(F.col("in_source") < least_rows, F.col("in_source")))
    by_lang = by_source.groupBy(F.col("lang").alias("of")).agg(F.sum("small").alias("in_lang"))
    own, shared = (F.to_json(F.array(*names), {"ignoreNullFields": "false"}) for names in (("lang", "source"), ("lang",)))
    cell = F.when(F.col("small").isNull(), own).when(F.col("in_lang") >= least_rows, shared).otherwise(F.lit("[]"))
    joined = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of")))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), cell.alias("cell"))


def in_cells(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rows.join(kinds, same).drop("of_lang", "of_source")


def fit_cells(rows: DataFrame, scratch: Scratch, core: float = 0.75, steps: int = 10) -> DataFrame:
    """Minimum-covariance-determinant estimate of every cell.

    Starts from the half of the documents nearest the cell's medians.  Each
    step keeps the ``core`` share of documents nearest to the estimate and
    estimates again from these, which never raises the determinant, until it
    no longer falls.  All steps are aggregations over all rows.
    """
    median = rows.groupBy("cell").agg(*[F.percentile_approx(a, 0.5, 10_000).alias(f"m_{a}") for a in NAMES])
    off = sum((F.pow((F.col(a) - F.col(f"m_{a}")) / spread, 2) for a, _, spread in FEATURES[1:]), F.pow((F.col(NAMES[0]) - F.col(f"m_{NAMES[0]}")) / FEATURES[0][2], 2))
    away = rows.join(median, "cell").withColumn("away", off * F.col("weight"))
    share = 0.5
    shape, before = None, None
    for step in range(steps):
        limits = away.groupBy("cell").agg(F.percentile_approx("away", share, 10_000).alias("limit"))
        shape = scratch.store(_moments(away.join(limits, "cell").where("away <= limit")), f"shape-{step}")
        away = rows.join(shape, "cell").withColumn("away", _distance())
        share = core
        if before is not None:
            old = before.select("cell", F.col("log_det").alias("old"))
            if not shape.join(old, "cell").where("log_det < old - 0.01").take(1):
                break
        before = shape
    # The core's spread is less than the whole bulk's; its median tells by how much.
    scale = away.groupBy("cell").agg(F.greatest(F.percentile_approx("away", 0.5, 10_000) / MEDIAN_SQUARE, F.lit(1.0)).alias("scale"))
    return scratch.store(shape.join(scale, "cell").select("cell", "center", "whiten", "scale"), "cells")


def judge_quality(docs: DataFrame, keep_text: bool = False, cutoff: float = 8.0, least_rows: int = 200) -> DataFrame:
    """The figures in ``COUNTS``, ``base_failed`` and ``kept`` of every row.

    ``base_failed``: under 50 words, or more than half of the words in repeated
    windows of three.  ``kept``: not failed and within ``cutoff`` of the
    document's own kind.  A null text has no words and fails; a null language
    or source is a kind of its own; repeated rows are judged alike; an empty
    table gives no rows.  ``row`` holds the columns of ``docs`` but its text,
    which comes beside it if ``keep_text`` is set.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    docs = spread(packed(docs, "lang", "source"))
    fields = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    figures = [T.StructField(name, T.LongType()) for name in COUNTS]
    failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    counted = docs.mapInArrow(_counter(keep_text), T.StructType([*fields, *figures]))
    rows = scratch.store(counted.withColumn("base_failed", F.expr(failed)), "counts")
    vector = [f"{sql} AS {name}" for name, sql, _ in FEATURES]
    vector.append(f"n_words / (n_words + {HALF_WEIGHT_WORDS}) AS weight")
    passed = rows.where("NOT base_failed")
    kinds = scratch.store(name_cells(passed, least_rows), "kinds")
    vectors = scratch.store(in_cells(passed.select("lang", "source", *COUNTS), kinds).selectExpr("cell", *vector), "vectors")
    cells = fit_cells(vectors, scratch)
    near = (_distance() / F.col("scale")) <= cutoff**2
    judged = in_cells(passed, kinds).selectExpr("*", *vector).join(cells, "cell").withColumn("kept", near)
    return judged.select(*rows.columns, "kept").unionByName(rows.where("base_failed").withColumn("kept", F.lit(False)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return unpacked(judge_quality(docs, keep_text=True).where("kept"), docs.columns)


def run_quality(spark, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "lang", "source", "text"))
    return judged.select("row.doc_id", *COUNTS[:5], "base_failed", "kept")
