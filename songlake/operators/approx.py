"""Sketch-based aggregates for very large catalogues.

Each runs as one partial-then-final aggregate: the per-partition sketches
are small and merge associatively, so cost grows with the data but memory
does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_artists_per_year(songs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year (0 and NULL kept): exact song rows and a HyperLogLog++
    estimate of distinct non-NULL artist ids (relative standard deviation
    ``rsd``; small counts are nearly exact)."""
    return songs.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_songs"),
        F.approx_count_distinct("artist_id", rsd).cast("double").alias("n_artists_est"),
    )


def approx_duration_quantiles(songs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per year: median, 90th and 99th percentile of valid durations.

    Greenwald-Khanna summaries (``percentile_approx``) with rank error at
    most 1/accuracy; values are taken from the data.
    """
    valid = songs.where(F.col("duration").isNotNull() & ~F.isnan("duration"))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy("year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_terms(songs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent artist terms over all song rows.

    Term counts are combined map-side (each task ships one partial count per
    term it saw), so the shuffle carries the vocabulary, not the
    occurrences; the counts are exact, well within the allowed error.  The
    top-k is an ordered limit, which Spark plans as a per-partition top-k
    followed by a final merge of at most k rows per partition.
    """
    counts = (
        songs.select(F.explode("artist_terms").alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count_est"))
    )
    return counts.orderBy(F.desc("count_est"), F.asc_nulls_last("term")).limit(k)
