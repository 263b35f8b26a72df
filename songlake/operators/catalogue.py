"""Catalogue-level operators: projections, profiles, lookups by position,
long descriptions, type conformance, sampling, unions and deduplication.

All take and return DataFrames so they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake import schema
from songlake.functions.text import cut_utf8, cut_utf8_elements
from songlake.session import stored

# ---------------------------------------------------------------- projections


def select_fields(songs: DataFrame, names: Sequence[str], skip_missing: bool = False) -> DataFrame:
    """Project song fields named with or without the ``get_`` prefix.

    Output columns take the bare names in the order given.  An unknown name
    is an error; a known field absent from ``songs`` (a summary has no
    arrays) is an error unless ``skip_missing``, then it is left out.
    """
    present = set(songs.columns)
    cols = []
    for name in names:
        bare = name if name in schema.LINEAGE else schema.canonical_name(name)
        source = bare if bare in present else ("get_" + bare if "get_" + bare in present else None)
        if source is None:
            if skip_missing:
                continue
            raise ValueError(f"song field {bare!r} is not in this table")
        cols.append(F.col(source).alias(bare))
    return songs.select(*cols)


def _with_lineage(songs: DataFrame, names: Iterable[str]) -> list[str]:
    cols = [n for n in names if n in songs.columns]
    return cols + [c for c in schema.LINEAGE if c in songs.columns]


def analytics_profile(songs: DataFrame) -> DataFrame:
    """The 40 analytics fields (the 14 per-segment arrays dropped), plus lineage."""
    return songs.select(*_with_lineage(songs, schema.PROFILES["analytics"]))


def summary_profile(songs: DataFrame) -> DataFrame:
    """The 33 scalar fields, plus lineage; no arrays, nothing aggregated."""
    return songs.select(*_with_lineage(songs, schema.PROFILES["summary"]))


def with_legacy_names(songs: DataFrame) -> DataFrame:
    """Rename every song field to its ``get_`` name; lineage keeps its names."""
    return songs.select(
        *[
            F.col(c).alias(schema.BY_NAME[c].legacy_name) if c in schema.BY_NAME else F.col(c)
            for c in songs.columns
        ]
    )


def query_songs(
    songs: DataFrame, sql: str | None = None, view: str = "musicdb", legacy_names: bool = False
) -> DataFrame:
    """Register ``songs`` as a temporary view and run ``sql`` over it.

    With ``legacy_names`` the view exposes the ``get_`` names used by
    queries written against the JSON layout.  Without ``sql`` the view
    itself is returned.
    """
    frame = with_legacy_names(songs) if legacy_names else songs
    frame.createOrReplaceTempView(view)
    spark = songs.sparkSession
    return spark.sql(sql) if sql else spark.table(view)


def songs_at(songs: DataFrame, song_idx: int = 0, source_file: str | None = None) -> DataFrame:
    """Songs at a 0-based position, in one container or in every container.

    A position beyond a container's songs gives no row.  The predicate is a
    plain filter on the lineage columns, so it reaches the Parquet scan.
    """
    cond = F.col("song_idx") == F.lit(song_idx)
    if source_file is not None:
        cond = cond & (F.col("source_file") == F.lit(source_file))
    return songs.where(cond)


# --------------------------------------------------------------- description


def describe_songs(songs: DataFrame, profile: str = "analytics") -> DataFrame:
    """Long description: one row per song and field.

    Scalars give their value as text (NULL stays NULL, doubles in a form that
    parses back to the same double).  Arrays give their length as ``n_rows``
    and, for matrices, the width of the first row as ``n_cols``.
    """
    entries = []
    for name in schema.profile_fields(profile):
        if name not in songs.columns:
            continue
        f = schema.BY_NAME[name]
        c = F.col(name)
        if f.is_array:
            n_rows = F.when(c.isNotNull(), F.size(c))
            n_cols = F.when(F.size(c) > 0, F.size(F.element_at(c, 1))) if f.kind.count("array") == 2 else F.lit(None)
            value = F.lit(None).cast("string")
        else:
            value = c.cast("string")
            n_rows = F.lit(None)
            n_cols = F.lit(None)
        entries.append(
            F.struct(
                F.lit(name).alias("field"),
                value.alias("value"),
                n_rows.cast("int").alias("n_rows"),
                n_cols.cast("int").alias("n_cols"),
            )
        )
    return songs.select("source_file", "song_idx", "track_id", F.inline(F.array(*entries)))


# ---------------------------------------------------------------- conformance


def _default(f: schema.Field) -> Column:
    if f.is_array:
        return F.array().cast(f.spark_type)
    if f.kind == "string":
        return F.lit("")
    return F.lit(0).cast(f.spark_type)


def conform_songs(df: DataFrame, enforce_widths: bool = False, profile: str = "analytics") -> DataFrame:
    """Cast to the declared song schema and fill storage defaults.

    Absent or NULL strings become '', numbers 0 and arrays []; NaN stays NaN
    and NULL elements inside arrays stay NULL.  With ``enforce_widths`` each
    string (or string element) is cut to its stored byte width without
    splitting a character.  Lineage columns pass through unchanged.
    """
    cols = []
    for name in schema.profile_fields(profile):
        f = schema.BY_NAME[name]
        c = F.col(name).cast(f.spark_type) if name in df.columns else F.lit(None).cast(f.spark_type)
        if enforce_widths and f.width is not None:
            c = cut_utf8_elements(c, f.width) if f.is_array else cut_utf8(c, f.width)
        cols.append(F.coalesce(c, _default(f)).alias(name))
    cols += [F.col(c) for c in schema.LINEAGE if c in df.columns]
    return df.select(*cols)


# ------------------------------------------------------------------ sampling


def resample(df: DataFrame, fraction: float, seed: int, with_replacement: bool = True) -> DataFrame:
    """Seeded sample; with replacement each row is drawn a Poisson(fraction)
    number of times, so ``fraction`` may exceed 1."""
    if isinstance(fraction, bool) or fraction <= 0:
        raise ValueError("fraction must be a positive number")
    return df.sample(withReplacement=with_replacement, fraction=float(fraction), seed=seed)


def resample_counts(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """One row ``(n_input, n_sampled)`` computed in a single job."""
    tagged = df.select(F.lit(0).alias("_s")).unionAll(
        resample(df, fraction, seed).select(F.lit(1).alias("_s"))
    )
    return tagged.agg(
        F.count_if(F.col("_s") == 0).cast("bigint").alias("n_input"),
        F.count_if(F.col("_s") == 1).cast("bigint").alias("n_sampled"),
    )


# ------------------------------------------------------------ unions, counts


def union_songs(*catalogues: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    if not catalogues:
        raise ValueError("union_songs needs at least one catalogue")
    out = catalogues[0]
    for other in catalogues[1:]:
        out = out.unionByName(other)
    return out


def song_positions(songs: DataFrame) -> DataFrame:
    """Songs as distinct container positions.

    Rows repeated at one ``(source_file, song_idx)`` are copies of one song,
    so one of them stands for it.  The aggregate is partial, so a container
    with very many copies does not gather in one task.
    """
    others = [c for c in songs.columns if c not in schema.LINEAGE]
    return (
        songs.groupBy(*schema.LINEAGE)
        .agg(F.first(F.struct(*others)).alias("_s"))
        .select("_s.*", *schema.LINEAGE)
    )


def count_songs(songs: DataFrame, per_file: bool = True) -> DataFrame:
    """``num_songs`` per container (distinct positions), or overall."""
    if per_file:
        return songs.groupBy("source_file").agg(F.count_distinct("song_idx").cast("bigint").alias("num_songs"))
    return songs.select(*schema.LINEAGE).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("num_songs"))


# -------------------------------------------------------- dedupe and upsert


def _latest_per_track(songs: DataFrame, *rank: Column) -> DataFrame:
    """Only rows of tracks that come more than once are sorted out; all others
    stay where they are, as whole songs are costly to move."""
    cols = songs.columns
    order = F.struct(*rank, F.col("source_file"), F.col("song_idx"))
    repeated = stored(songs.groupBy("track_id").count().where("count > 1").select(F.col("track_id").alias("_repeated")), "repeated-tracks")
    same = F.col("track_id").eqNullSafe(F.col("_repeated"))
    latest = (
        songs.join(repeated, same, "left_semi")
        .groupBy("track_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_w"))
        .select(*[F.col("_w").getField(c).alias(c) for c in cols])
    )
    return songs.join(repeated, same, "left_anti").unionByName(latest)


def dedupe_songs(songs: DataFrame) -> DataFrame:
    """One row per ``track_id``: the row with the greatest source_file, then
    song_idx, wins.

    Repeated tracks go through a ``max_by`` aggregate rather than a window: it is
    combined map-side, so a track repeated across many containers never gathers
    in a single task.  ``songs`` is read twice and should be a stored table.
    """
    return _latest_per_track(songs)


def upsert_songs(catalogue: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the catalogue by ``track_id``, the batch winning.

    Within one side the greatest source_file, then song_idx, wins.  Applying
    the same batch again gives the same result.
    """
    tagged = catalogue.withColumn("_batch", F.lit(0)).unionByName(batch.withColumn("_batch", F.lit(1)))
    return _latest_per_track(tagged, F.col("_batch")).drop("_batch")


def split_reanalysis(songs: DataFrame, prefix: str = "reanalysis/") -> tuple[DataFrame, DataFrame]:
    """Split songs into (catalogue, batch): the batch is rows whose container
    lies under ``prefix``."""
    is_batch = F.col("source_file").startswith(prefix)
    return songs.where(~is_batch), songs.where(is_batch)


def empty_songs(spark, profile: str = "analytics") -> DataFrame:
    return spark.createDataFrame([], schema.song_schema(profile))



COUNT_SONGS_SQL = """
SELECT source_file, count(DISTINCT song_idx)::BIGINT AS num_songs FROM songs GROUP BY source_file
"""

_ANALYTICS_COLS = ", ".join(schema.PROFILES["analytics"])

SELECT_FIELDS_SQL = "SELECT track_id, title, year, artist_terms FROM songs"

SONGS_AT_SQL = f"SELECT {_ANALYTICS_COLS}, source_file, song_idx FROM songs WHERE song_idx = 0"

LEGACY_NAME_VIEW_SQL = (
    "SELECT "
    + ", ".join(f"{n} AS get_{n}" for n in schema.PROFILES["analytics"])
    + ", source_file, song_idx FROM songs"
)

DEDUPE_SONGS_SQL = f"""
SELECT {_ANALYTICS_COLS}, source_file, song_idx FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY source_file DESC, song_idx DESC) AS rk FROM songs
) WHERE rk = 1
"""

CATALOGUE_UPSERT_SQL = f"""
SELECT {_ANALYTICS_COLS}, source_file, song_idx FROM (
  SELECT *, row_number() OVER (
    PARTITION BY track_id
    ORDER BY starts_with(source_file, 'reanalysis/') DESC, source_file DESC, song_idx DESC
  ) AS rk FROM songs
) WHERE rk = 1
"""

AGGREGATE_FILE_SQL = f"SELECT DISTINCT ON (source_file, song_idx) {_ANALYTICS_COLS}, source_file, song_idx FROM songs"

SUMMARY_FILE_SQL = (
    f"SELECT DISTINCT ON (source_file, song_idx) {', '.join(schema.SCALARS)}, source_file, song_idx FROM songs"
)

ANALYTICS_PROFILE_SQL = f"SELECT {_ANALYTICS_COLS}, source_file, song_idx FROM songs"

SUMMARY_PROFILE_SQL = f"SELECT {', '.join(schema.SCALARS)}, source_file, song_idx FROM songs"
