"""Ragged arrays exchanged as an offsets table plus a flat values table,
and reassembly of per-group song tables.

Multi-song containers store each array field as one flat array per file and
an offset per song: song i owns positions [offset_i, offset_{i+1}).  These
operators convert between that layout and per-song array columns.  All
windows are partitioned by container file (and field), never global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.operators.catalogue import song_positions


def pack_ragged(songs: DataFrame, field: str, block_size: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Export one array field as ``(offsets, values)``.

    offsets: ``(source_file, song_idx, start_offset, length)``, one row per
    distinct container position; a song's offset is the total length of the
    earlier songs of its file (the first is 0) and a NULL array counts as 0.
    values: ``(source_file, pos, value)``; element i of a song sits at
    ``start_offset + i``.

    The running total is computed in blocks of ``block_size`` positions:
    block totals are summed per file (few rows), and songs are summed within
    their block, so a container with a huge number of songs is spread over
    many tasks instead of one.
    """
    positions = song_positions(songs.select("source_file", "song_idx", field))
    sized = positions.select(
        "source_file",
        "song_idx",
        field,
        F.coalesce(F.size(field), F.lit(0)).cast("int").alias("length"),
        F.floor(F.col("song_idx") / F.lit(block_size)).alias("_block"),
    )
    earlier_blocks = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_base = (
        sized.groupBy("source_file", "_block")
        .agg(F.sum("length").alias("_total"))
        .withColumn("_base", F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)))
        .drop("_total")
    )
    earlier_songs = (
        Window.partitionBy("source_file", "_block").orderBy("song_idx").rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = (
        sized.withColumn("_within", F.coalesce(F.sum("length").over(earlier_songs), F.lit(0)))
        .join(block_base, ["source_file", "_block"])
        .withColumn("start_offset", (F.col("_base") + F.col("_within")).cast("bigint"))
    )
    offsets = with_offsets.select("source_file", "song_idx", "start_offset", "length")
    values = with_offsets.select(
        "source_file", "start_offset", F.posexplode(field).alias("i", "value")
    ).select("source_file", (F.col("start_offset") + F.col("i")).cast("bigint").alias("pos"), "value")
    return offsets, values


def _next_start(offsets: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Offsets with ``_next``: the start offset of the same file and field's
    next song, computed per block of songs plus a small per-block table, so
    no single task sees a whole huge container."""
    blocked = offsets.select(
        *keys,
        "song_idx",
        F.col("start_offset").cast("bigint").alias("_start"),
        F.floor(F.col("song_idx") / F.lit(block_size)).alias("_block"),
    )
    in_block = Window.partitionBy(*keys, "_block").orderBy("song_idx")
    firsts = blocked.groupBy(*keys, "_block").agg(F.min_by("_start", "song_idx").alias("_first"))
    next_block = Window.partitionBy(*keys).orderBy("_block")
    following = firsts.withColumn("_next_block_first", F.lead("_first").over(next_block)).drop("_first")
    return (
        blocked.withColumn("_lead", F.lead("_start").over(in_block))
        .join(following, keys + ["_block"])
        .withColumn("_next", F.coalesce("_lead", "_next_block_first"))
        .drop("_lead", "_next_block_first", "_block")
    )


def unpack_ragged(
    offsets: DataFrame, values: DataFrame, bucket_size: int = 4096, block_size: int = 4096
) -> DataFrame:
    """Rebuild per-song arrays ``(source_file, song_idx, field, values)``.

    Song i of a (file, field) owns the value positions from its start offset
    up to the next song's start offset; the last song runs to the file's
    last value.  The range join is bucketed: positions are cut into buckets
    of ``bucket_size``, each song's range is expanded to the buckets it
    covers and values join on (file, field, bucket) before the range test.
    So one very large container never lands in a single task, and no value is
    compared with more than a bucket's worth of ranges.  Songs with no values
    get [].
    """
    keys = ["source_file", "field"]
    last_pos = values.groupBy(*keys).agg((F.max("pos") + 1).alias("_end_of_file"))
    ranges = (
        _next_start(offsets, keys, block_size)
        .join(last_pos, keys, "left")
        .withColumn("_end", F.coalesce("_next", "_end_of_file", "_start"))
    )
    size = F.lit(bucket_size)
    empty = ranges.where(F.col("_end") <= F.col("_start")).select(
        "source_file", "song_idx", "field", F.array().cast("array<double>").alias("values")
    )
    spans = ranges.where(F.col("_end") > F.col("_start")).select(
        *keys,
        "song_idx",
        "_start",
        "_end",
        F.explode(F.sequence(F.floor(F.col("_start") / size), F.floor((F.col("_end") - 1) / size))).alias("_bucket"),
    )
    vals = values.select(
        F.col("source_file").alias("_vf"),
        F.col("field").alias("_vfield"),
        F.col("pos").cast("bigint").alias("pos"),
        F.col("value").cast("double").alias("value"),
        F.floor(F.col("pos") / size).alias("_vbucket"),
    )
    cond = (
        (F.col("source_file") == F.col("_vf"))
        & (F.col("field") == F.col("_vfield"))
        & (F.col("_bucket") == F.col("_vbucket"))
        & (F.col("pos") >= F.col("_start"))
        & (F.col("pos") < F.col("_end"))
    )
    # A left join keeps songs whose range holds no value; collect_list
    # skips the NULL entries, leaving [].
    owned = spans.join(vals, cond, "left")
    arrays = owned.groupBy(*keys, "song_idx").agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "value"))))
        .getField("value")
        .alias("values")
    )
    return arrays.select("source_file", "song_idx", "field", "values").unionByName(empty)


def align_song_groups(metadata: DataFrame, analysis: DataFrame, musicbrainz: DataFrame) -> DataFrame:
    """Wide song rows from per-group tables keyed by ``(source_file, song_idx)``.

    One row per metadata position; analysis and musicbrainz fields are NULL
    where that group has no row for the position.
    """
    keys = ["source_file", "song_idx"]
    return metadata.join(analysis, keys, "left").join(musicbrainz, keys, "left")


# Reference SQL (DuckDB) over views named after the tables.
PACK_RAGGED_SQL = """
WITH pos AS (
  SELECT source_file, song_idx, any_value(sections_confidence) AS a FROM songs GROUP BY source_file, song_idx
)
SELECT source_file, song_idx,
       coalesce(sum(coalesce(len(a), 0)) OVER (
         PARTITION BY source_file ORDER BY song_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0
       )::BIGINT AS start_offset,
       coalesce(len(a), 0)::INTEGER AS length
FROM pos
"""

UNPACK_RAGGED_SQL = """
WITH o AS (
  SELECT *, lead(start_offset) OVER (PARTITION BY source_file, field ORDER BY song_idx) AS end_offset
  FROM array_offsets
)
SELECT o.source_file, o.song_idx, o.field,
       coalesce(list(v.value ORDER BY v.pos) FILTER (WHERE v.pos IS NOT NULL), []::DOUBLE[]) AS "values"
FROM o LEFT JOIN array_values v
  ON v.source_file = o.source_file AND v.field = o.field
 AND v.pos >= o.start_offset AND (o.end_offset IS NULL OR v.pos < o.end_offset)
GROUP BY o.source_file, o.song_idx, o.field
"""
