"""Catalogue reports keyed by artist name, year and term.

The three classic reports identify an artist by *name*, so two artist ids
sharing a name merge into one row, and terms are exact strings (case and
white space matter).  Each report is one partial-then-final aggregate; the
report order (:func:`order_report`) is applied last, only when writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ------------------------------------------------------------------ reports


def songs_per_artist_year(songs: DataFrame, year: str = "year", name: str = "artist_name") -> DataFrame:
    """``(year, artist_name, total_music)``: songs per year and artist name.

    Year 0 (unknown) is kept.  ``total_music`` counts non-NULL names, so the
    NULL-name group has 0.
    """
    return songs.groupBy(year, name).agg(F.count(name).cast("bigint").alias("total_music"))


def _mean(col: Column, skip_nan: bool) -> Column:
    if skip_nan:
        col = F.when(~F.isnan(col), col)
    return F.avg(col)


def artist_hotness(
    songs: DataFrame,
    skip_nan: bool = False,
    name: str = "artist_name",
    hotness: str = "artist_hotttnesss",
    duration: str = "duration",
    duration_alias: str = "avg_music_duration",
) -> DataFrame:
    """``(artist_name, avg_hottness, avg_music_duration)`` per artist name.

    Means skip NULL.  A NaN makes the mean NaN unless ``skip_nan``.
    """
    return songs.groupBy(name).agg(
        _mean(F.col(hotness), skip_nan).alias("avg_hottness"),
        _mean(F.col(duration), skip_nan).alias(duration_alias),
    )


def artist_term_lists(songs: DataFrame, name: str = "artist_name", terms: str = "artist_terms") -> DataFrame:
    """Distinct ``(artist_name, artist_terms)``; lists compare whole and in order."""
    return songs.select(name, terms).distinct()


def term_presence_counts(songs: DataFrame, name: str = "artist_name", terms: str = "artist_terms") -> DataFrame:
    """``(artist_term, count)``: distinct (name, list) pairs whose list holds
    the term.  A repeat within one list counts once; one name with two
    different lists counts twice.  NULL lists add nothing."""
    return (
        artist_term_lists(songs, name, terms)
        .select(F.explode(F.array_distinct(terms)).alias("artist_term"))
        .groupBy("artist_term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def term_occurrence_counts(songs: DataFrame, name: str = "artist_name", terms: str = "artist_terms") -> DataFrame:
    """``(count, artist_term)``: occurrences over distinct (name, list) pairs,
    a term repeated within one list counting each time."""
    return (
        artist_term_lists(songs, name, terms)
        .select(F.explode(terms).alias("artist_term"))
        .groupBy("artist_term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .select("count", "artist_term")
    )


_ORDERS = {
    "artist_year": lambda c: [F.desc(c[0]), F.desc(c[2]), F.asc_nulls_last(c[1])],
    "artist_hotness": lambda c: [F.desc_nulls_last(c[1]), F.asc_nulls_last(c[0])],
    "term_presence": lambda c: [F.desc("count"), F.asc_nulls_last("artist_term")],
    "term_occurrence": lambda c: [F.desc("count"), F.asc_nulls_last("artist_term")],
}


def order_report(df: DataFrame, report: str) -> DataFrame:
    """Global report order.

    artist_year: year desc, total_music desc, name asc (NULLs last).
    artist_hotness: avg_hottness desc (NaN first, NULL last), name asc.
    term_presence / term_occurrence: count desc, term asc.
    """
    try:
        order = _ORDERS[report](df.columns)
    except KeyError:
        raise ValueError(f"unknown report {report!r}; use one of {sorted(_ORDERS)}") from None
    return df.orderBy(*order)


# ------------------------------------------------------ catalogue profiles


def songs_per_year(songs: DataFrame) -> DataFrame:
    """Rows and distinct tracks per year; year 0 and NULL kept."""
    return songs.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("track_id").cast("bigint").alias("n_tracks"),
    )


def artist_audio_profile(songs: DataFrame) -> DataFrame:
    """Per artist id over distinct container positions: distinct tracks and
    mean tempo, loudness and duration (NULL skipped, NaN propagates)."""
    positions = (
        songs.where(F.col("artist_id").isNotNull())
        .select("source_file", "song_idx", "artist_id", "track_id", "tempo", "loudness", "duration")
        .dropDuplicates(["source_file", "song_idx"])
    )
    return positions.groupBy("artist_id").agg(
        F.count_distinct("track_id").cast("bigint").alias("n_tracks"),
        F.avg("tempo").alias("mean_tempo"),
        F.avg("loudness").alias("mean_loudness"),
        F.avg("duration").alias("mean_duration"),
    )


def mbtag_presence_counts(songs: DataFrame) -> DataFrame:
    """Per MusicBrainz tag: distinct artist ids and song rows carrying it."""
    tagged = songs.select(
        "artist_id", F.explode(F.array_distinct(F.filter("artist_mbtags", lambda t: t.isNotNull()))).alias("tag")
    )
    return tagged.groupBy("tag").agg(
        F.count_distinct("artist_id").cast("bigint").alias("n_artists"),
        F.count(F.lit(1)).cast("bigint").alias("n_songs"),
    )


def artist_name_collisions(songs: DataFrame) -> DataFrame:
    """Names held by two or more distinct artist ids (they merge in the
    name-keyed reports).  Names compare as exact bytes."""
    named = songs.where(F.col("artist_name").isNotNull())
    return (
        named.groupBy("artist_name")
        .agg(
            F.array_sort(F.collect_set("artist_id")).alias("artist_ids"),
            F.count(F.lit(1)).cast("bigint").alias("n_songs"),
        )
        .where(F.size("artist_ids") >= 2)
        .select("artist_name", F.size("artist_ids").cast("bigint").alias("n_ids"), "artist_ids", "n_songs")
    )


def term_cooccurrence(songs: DataFrame) -> DataFrame:
    """For each pair of different terms, the distinct (name, list) pairs
    whose list holds both.

    Pairs are generated within one list only (a list of n distinct terms
    gives n(n-1)/2 pairs), after lists are deduplicated, so a list repeated
    on many songs is expanded once.
    """
    lists = (
        artist_term_lists(songs)
        .where(F.col("artist_terms").isNotNull())
        .select(F.array_sort(F.array_distinct(F.filter("artist_terms", lambda t: t.isNotNull()))).alias("t"))
    )
    # Count each distinct set of terms once with its multiplicity, then pair.
    sets = lists.groupBy("t").agg(F.count(F.lit(1)).alias("mult")).where(F.size("t") >= 2)
    pairs = sets.select(
        "mult",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("t") - 1),
                    lambda i: F.transform(
                        F.slice("t", i + 1, F.size("t")),
                        lambda b: F.struct(F.element_at("t", i).alias("term_a"), b.alias("term_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b")).agg(
        F.sum("mult").cast("bigint").alias("n_lists")
    )


# Oracle SQL (DuckDB) for the reports, over a ``songs`` view.  NaN tests go
# through a text round trip: DuckDB folds isnan() to false from Parquet
# column statistics, which leave NaN out of min/max.
SONGS_PER_YEAR_SQL = """
SELECT year, count(*)::BIGINT AS n_rows, count(DISTINCT track_id)::BIGINT AS n_tracks
FROM songs GROUP BY year
"""

ARTIST_HOTNESS_SKIP_NAN_SQL = """
SELECT artist_name,
       avg(CASE WHEN NOT isnan(artist_hotttnesss::VARCHAR::DOUBLE) THEN artist_hotttnesss END) AS avg_hottness,
       avg(CASE WHEN NOT isnan(duration::VARCHAR::DOUBLE) THEN duration END) AS avg_music_duration
FROM songs GROUP BY artist_name
"""

MBTAG_PRESENCE_SQL = """
WITH t AS (
  SELECT artist_id, unnest(list_distinct(artist_mbtags)) AS tag FROM songs
)
SELECT tag, count(DISTINCT artist_id)::BIGINT AS n_artists, count(*)::BIGINT AS n_songs
FROM t WHERE tag IS NOT NULL GROUP BY tag
"""

SONGS_PER_ARTIST_YEAR_SQL = """
SELECT year, artist_name, count(artist_name)::BIGINT AS total_music
FROM songs GROUP BY year, artist_name
"""

ARTIST_TERM_LISTS_SQL = """
SELECT DISTINCT artist_name, artist_terms FROM songs
"""

ARTIST_NAME_COLLISIONS_SQL = """
SELECT artist_name,
       count(DISTINCT artist_id)::BIGINT AS n_ids,
       list_sort(list_distinct(list(artist_id))) AS artist_ids,
       count(*)::BIGINT AS n_songs
FROM songs WHERE artist_name IS NOT NULL
GROUP BY artist_name HAVING count(DISTINCT artist_id) >= 2
"""

TERM_COOCCURRENCE_SQL = """
WITH lists AS (
  SELECT row_number() OVER () AS lid, artist_terms
  FROM (SELECT DISTINCT artist_name, artist_terms FROM songs WHERE artist_terms IS NOT NULL)
),
terms AS (SELECT lid, unnest(list_distinct(artist_terms)) AS term FROM lists)
SELECT a.term AS term_a, b.term AS term_b, count(*)::BIGINT AS n_lists
FROM terms a JOIN terms b ON a.lid = b.lid AND a.term < b.term
GROUP BY a.term, b.term
"""

ARTIST_AUDIO_PROFILE_SQL = """
WITH pos AS (
  SELECT source_file, song_idx, any_value(artist_id) AS artist_id, any_value(track_id) AS track_id,
         any_value(tempo) AS tempo, any_value(loudness) AS loudness, any_value(duration) AS duration
  FROM songs WHERE artist_id IS NOT NULL GROUP BY source_file, song_idx
)
SELECT artist_id, count(DISTINCT track_id)::BIGINT AS n_tracks,
       avg(tempo) AS mean_tempo, avg(loudness) AS mean_loudness, avg(duration) AS mean_duration
FROM pos GROUP BY artist_id
"""

ARTIST_HOTNESS_SQL = """
SELECT artist_name, avg(artist_hotttnesss) AS avg_hottness, avg(duration) AS avg_music_duration
FROM songs GROUP BY artist_name
"""

TERM_PRESENCE_COUNTS_SQL = """
WITH lists AS (
  SELECT row_number() OVER () AS lid, artist_terms
  FROM (SELECT DISTINCT artist_name, artist_terms FROM songs WHERE artist_terms IS NOT NULL)
),
terms AS (SELECT DISTINCT lid, unnest(artist_terms) AS artist_term FROM lists)
SELECT artist_term, count(*)::BIGINT AS count FROM terms GROUP BY artist_term
"""

TERM_OCCURRENCE_COUNTS_SQL = """
WITH lists AS (SELECT DISTINCT artist_name, artist_terms FROM songs WHERE artist_terms IS NOT NULL)
SELECT count(*)::BIGINT AS count, artist_term
FROM (SELECT unnest(artist_terms) AS artist_term FROM lists) GROUP BY artist_term
"""
