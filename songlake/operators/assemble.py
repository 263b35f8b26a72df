"""Building song rows from source entities.

Tracks point to songs and songs point to artists.  These operators flatten
the nested entity records into the song table's arrays, parse foreign ids,
follow the track -> song -> artist chain, and look up release years and
artist tags from side tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions.ids import foreign_id_int, foreign_id_text, foreign_id_token, in_space, parse_int32
from songlake.functions.keys import match_key, no_match_key, usable
from songlake.session import cut_lineage

# ------------------------------------------------------------- foreign ids


def _artist_ids() -> list[Column]:
    return [
        foreign_id_text("musicbrainz_id").alias("artist_mbid"),
        foreign_id_int("playme_id").alias("artist_playmeid"),
        foreign_id_int("sevendigital_id").alias("artist_7digitalid"),
    ]


def artist_id_crosswalk(artists: DataFrame) -> DataFrame:
    """``(artist_id, artist_mbid, artist_playmeid, artist_7digitalid)``.

    Each value is the third ``:`` token of the foreign id; the prefix is not
    checked.  Missing gives '' for the mbid and -1 for the numeric ids.
    """
    return artists.select("artist_id", *_artist_ids())


def _track_ids() -> list[Column]:
    return [
        foreign_id_int("foreign_id", space="7digital").alias("track_7digitalid"),
        foreign_id_int("foreign_release_id", space="7digital").alias("release_7digitalid"),
    ]


def track_id_crosswalk(tracks: DataFrame) -> DataFrame:
    """``(track_id, track_7digitalid, release_7digitalid)``: the third token
    when the first is exactly ``7digital``, else -1."""
    return tracks.select("track_id", *_track_ids())


def _id_state(col: Column, numeric: bool, space: str | None) -> Column:
    token = foreign_id_token(col, 3)
    usable = parse_int32(token).isNotNull() if numeric else (token.isNotNull() & (token != ""))
    if space is not None:
        usable = usable & in_space(col, space)
    return (
        F.when(col.isNull(), "null")
        .when(col == "", "empty")
        .when(F.coalesce(usable, F.lit(False)), "ok")
        .otherwise("malformed")
    )


_ID_COLUMNS = {
    "artists": (("musicbrainz_id", False, None), ("playme_id", True, None), ("sevendigital_id", True, None)),
    "tracks": (("foreign_id", True, "7digital"), ("foreign_release_id", True, "7digital")),
}


def foreign_id_quality(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per foreign-id column: missing, empty, malformed and usable counts.

    One scan per entity table: each row is turned into one (column, state)
    pair per id column and the pairs are counted together.
    """
    tables = {"artists": artists, "tracks": tracks}
    states = None
    for table, cols in _ID_COLUMNS.items():
        pairs = tables[table].select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(f"{table}.{c}").alias("source"), _id_state(F.col(c), num, sp).alias("state"))
                        for c, num, sp in cols
                    ]
                )
            )
        )
        states = pairs if states is None else states.unionByName(pairs)
    return states.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("state") == "null").cast("bigint").alias("n_null"),
        F.count_if(F.col("state") == "empty").cast("bigint").alias("n_empty"),
        F.count_if(F.col("state") == "malformed").cast("bigint").alias("n_malformed"),
        F.count_if(F.col("state") == "ok").cast("bigint").alias("n_ok"),
    )


# ------------------------------------------------------- entity flattening


def _term_arrays() -> list[Column]:
    t = F.col("terms")
    return [
        t.getField("name").alias("artist_terms"),
        t.getField("frequency").alias("artist_terms_freq"),
        t.getField("weight").alias("artist_terms_weight"),
    ]


def artist_term_arrays(artists: DataFrame) -> DataFrame:
    """Term records as three aligned arrays: names, frequencies, weights."""
    return artists.select("artist_id", *_term_arrays())


SEGMENT_FIELDS = (
    ("segments_start", "start"),
    ("segments_confidence", "confidence"),
    ("segments_pitches", "pitches"),
    ("segments_timbre", "timbre"),
    ("segments_loudness_max", "loudness_max"),
    ("segments_loudness_max_time", "loudness_max_time"),
    ("segments_loudness_start", "loudness_start"),
)
RHYTHM_GROUPS = ("sections", "beats", "bars", "tatums")


def _segment_arrays() -> list[Column]:
    return [F.col("segments").getField(src).alias(name) for name, src in SEGMENT_FIELDS]


def segment_arrays(tracks: DataFrame) -> DataFrame:
    """Segment records as seven aligned arrays (pitches and timbre are 12-wide
    matrices)."""
    return tracks.select("track_id", *_segment_arrays())


def _rhythm_arrays() -> list[Column]:
    return [F.col(g).getField(part).alias(f"{g}_{part}") for g in RHYTHM_GROUPS for part in ("start", "confidence")]


def rhythm_arrays(tracks: DataFrame) -> DataFrame:
    """Sections, beats, bars and tatums as start and confidence arrays."""
    return tracks.select("track_id", *_rhythm_arrays())


# ---------------------------------------------------------------- assembly


def _follow_songs(tracks: DataFrame, song_info: DataFrame) -> DataFrame:
    """Identity and summary fields of every track whose song is known."""
    info = song_info.select(
        "song_id",
        "artist_id",
        "artist_familiarity",
        "artist_hotttnesss",
        "song_hotttnesss",
        F.col("artist_location.latitude").alias("artist_latitude"),
        F.col("artist_location.longitude").alias("artist_longitude"),
        F.coalesce(F.col("artist_location.location"), F.lit("")).alias("artist_location"),
        F.coalesce(F.col("audio_summary.danceability"), F.lit(0.0)).alias("danceability"),
        F.coalesce(F.col("audio_summary.energy"), F.lit(0.0)).alias("energy"),
    )
    return tracks.join(info, "song_id").select(
        "track_id",
        "song_id",
        "artist_id",
        F.coalesce(F.col("artist"), F.lit("")).alias("artist_name"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("release"), F.lit("")).alias("release"),
        "artist_familiarity",
        "artist_hotttnesss",
        "song_hotttnesss",
        "artist_latitude",
        "artist_longitude",
        "artist_location",
        "danceability",
        "energy",
        "duration",
        "tempo",
        "loudness",
        "key",
        "mode",
        "time_signature",
    )


def assemble_song_identity(tracks: DataFrame, song_info: DataFrame, artists: DataFrame) -> DataFrame:
    """Follow track -> song -> artist and build identity and summary fields.

    A track whose song or artist is unknown yields no row; repeated artist
    rows do not repeat tracks (a semi join).  The track's artist name, title
    and release win, '' when NULL.
    """
    songs = _follow_songs(tracks, song_info)
    return songs.join(artists.select("artist_id"), "artist_id", "left_semi").select(*songs.columns)


def one_row_per_artist(artists: DataFrame) -> DataFrame:
    """Artists fetched more than once keep one row per id (the greatest
    record, so the choice is deterministic)."""
    cols = [c for c in artists.columns if c != "artist_id"]
    return (
        artists.groupBy("artist_id")
        .agg(F.max_by(F.struct(*cols), F.to_json(F.struct(*cols))).alias("_a"))
        .select("artist_id", "_a.*")
    )


def assemble_songs(
    tracks: DataFrame,
    song_info: DataFrame,
    artists: DataFrame,
    releases: DataFrame | None = None,
    tags: DataFrame | None = None,
) -> DataFrame:
    """Full song rows from the three entity tables: identity and summary
    fields, foreign ids, term, segment and rhythm arrays.

    ``releases`` adds the year and ``tags`` the artist's tags (see
    :func:`enrich_year` and :func:`enrich_artist_tags`).  Everything is looked
    up for rows without arrays; the wide analysis of a track moves only once,
    in the last join.
    """
    # Stored, so that the joins can split an artist with a large share of the tracks.
    artists = cut_lineage(one_row_per_artist(artists))
    songs = _follow_songs(tracks, song_info).join(artists.select("artist_id", *_artist_ids()), "artist_id")
    if releases is not None:
        songs = enrich_year(songs, releases)
    if tags is not None:
        songs = enrich_artist_tags(songs, tags)
    similar = F.col("similar").getField("id").alias("similar_artists")
    songs = songs.join(artists.select("artist_id", *_term_arrays(), similar), "artist_id")
    analysis = tracks.select(
        "track_id",
        "audio_md5",
        "analysis_sample_rate",
        "end_of_fade_in",
        "key_confidence",
        "mode_confidence",
        "start_of_fade_out",
        "time_signature_confidence",
        *_track_ids(),
        *_segment_arrays(),
        *_rhythm_arrays(),
    )
    return analysis.join(songs, "track_id")


# ----------------------------------------------------------------- lookups

YEAR_TIERS = (
    ("artist_mbid", "title"),
    ("artist_mbid", "release"),
    ("artist_name", "title"),
    ("artist_name", "release"),
)


def _row_identity(df: DataFrame) -> list[Column]:
    """Cheap columns that tell rows apart, to spread stand-in keys by."""
    ids = [c for c in ("source_file", "song_idx", "track_id") if c in df.columns]
    return [F.col(c) for c in ids] or [F.col(f.name) for f in df.schema.fields if f.dataType.simpleString() == "string"]


def enrich_year(songs: DataFrame, releases: DataFrame) -> DataFrame:
    """Release year from the release table, tier by tier.

    Tiers: (mbid, title), (mbid, release), (name, title), (name, release).
    A tier matches when some release row with equal keys has a year above 0;
    the year is the smallest such of the first matching tier, else 0.  NULL
    or '' keys never match, on either side: they are removed from the lookup
    side, and on the song side they get a spread-out stand-in key, so the
    many songs without an mbid do not pile into one join partition.
    """
    spread_by = _row_identity(songs)
    out = songs.withColumn("_year", F.lit(None).cast("int"))
    for i, (a, b) in enumerate(YEAR_TIERS):
        lookup = (
            releases.where(usable(F.col(a)) & usable(F.col(b)) & (F.col("year") > 0))
            .groupBy(F.col(a).alias(f"_k{i}a"), F.col(b).alias(f"_k{i}b"))
            .agg(F.min("year").alias(f"_y{i}"))
        )
        both = usable(F.col(a)) & usable(F.col(b))
        keyed = out.withColumn(f"_s{i}a", F.when(both, F.col(a)).otherwise(no_match_key(spread_by)))
        cond = (F.col(f"_s{i}a") == F.col(f"_k{i}a")) & (F.col(b) == F.col(f"_k{i}b"))
        out = (
            keyed.join(lookup, cond, "left")
            .withColumn("_year", F.coalesce("_year", f"_y{i}"))
            .drop(f"_k{i}a", f"_k{i}b", f"_y{i}", f"_s{i}a")
        )
    return out.withColumn("year", F.coalesce("_year", F.lit(0)).cast("int")).drop("_year")


def year_backfill(songs: DataFrame, releases: DataFrame) -> DataFrame:
    """``(source_file, song_idx, track_id, year)`` for every songs row."""
    keys = songs.select("source_file", "song_idx", "track_id", "artist_mbid", "artist_name", "title", "release")
    return enrich_year(keys, releases).select("source_file", "song_idx", "track_id", "year")


def top_artist_tags(tags: DataFrame, max_tags: int = 20) -> DataFrame:
    """Per artist mbid, at most ``max_tags`` tags by count desc, tag asc.

    A tag's count is its largest tag_count (NULL as 0).  The top-k filter is
    a row_number window, which Spark turns into a partial per-partition limit
    before the shuffle, so an mbid with very many tags never reaches one task
    whole.
    """
    counts = (
        tags.where(usable(F.col("artist_mbid")))
        .groupBy("artist_mbid", "tag")
        .agg(F.max(F.coalesce("tag_count", F.lit(0))).cast("int").alias("n"))
    )
    w = Window.partitionBy("artist_mbid").orderBy(F.desc("n"), F.asc("tag"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_tags)
    ranked = top.groupBy("artist_mbid").agg(F.array_sort(F.collect_list(F.struct("_r", "tag", "n"))).alias("_t"))
    return ranked.select(
        "artist_mbid",
        F.col("_t").getField("tag").alias("artist_mbtags"),
        F.col("_t").getField("n").alias("artist_mbtags_count"),
    )


def enrich_artist_tags(songs: DataFrame, tags: DataFrame, max_tags: int = 20) -> DataFrame:
    """Attach ``artist_mbtags`` and ``artist_mbtags_count`` by artist mbid;
    no match (or a NULL or '' mbid) gives [] for both.  Songs without an
    mbid get a spread-out stand-in key, so they never form a hot partition."""
    base = songs.drop("artist_mbtags", "artist_mbtags_count")
    base = base.withColumn("_key", match_key(F.col("artist_mbid"), _row_identity(base)))
    # Stored, so that the join can split an artist with a large share of the songs.
    top = cut_lineage(top_artist_tags(tags, max_tags).withColumnRenamed("artist_mbid", "_key"))
    joined = base.join(top, "_key", "left").drop("_key")
    return joined.withColumn(
        "artist_mbtags", F.coalesce("artist_mbtags", F.array().cast("array<string>"))
    ).withColumn("artist_mbtags_count", F.coalesce("artist_mbtags_count", F.array().cast("array<int>")))


def tag_backfill(songs: DataFrame, tags: DataFrame, max_tags: int = 20) -> DataFrame:
    keys = songs.select("source_file", "song_idx", "track_id", "artist_mbid")
    return enrich_artist_tags(keys, tags, max_tags).select(
        "source_file", "song_idx", "track_id", "artist_mbtags", "artist_mbtags_count"
    )


# ------------------------------------------------------------ track figures


def _mean_of(arr: Column) -> Column:
    acc = F.aggregate(
        arr,
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda a, x: F.when(x.isNull(), a).otherwise(F.struct((a["s"] + x).alias("s"), (a["n"] + 1).alias("n"))),
    )
    return F.when(acc["n"] > 0, acc["s"] / acc["n"])


def _elementwise_mean(rows: Column) -> Column:
    """Mean per position over an array of arrays; position i averages the
    rows with a non-NULL value at i; the length is the longest row."""
    width = F.array_max(F.transform(rows, lambda r: F.size(r)))
    return F.when(
        F.coalesce(width, F.lit(0)) <= 0, F.array().cast("array<double>")
    ).otherwise(F.transform(F.sequence(F.lit(0), width - 1), lambda i: _mean_of(F.transform(rows, lambda r: F.get(r, i)))))


def segment_summary(tracks: DataFrame) -> DataFrame:
    """Per track: segment count, loudness figures and mean timbre and pitch
    vectors, all as array expressions on the row (no explode, no shuffle)."""
    seg = F.col("segments")
    loud = F.filter(seg.getField("loudness_max"), lambda x: x.isNotNull())
    return tracks.select(
        "track_id",
        F.size(seg).cast("int").alias("n_segments"),
        _mean_of(loud).alias("mean_loudness_max"),
        F.array_max(loud).alias("max_loudness_max"),
        _elementwise_mean(seg.getField("timbre")).alias("timbre_mean"),
        _elementwise_mean(seg.getField("pitches")).alias("pitches_mean"),
    )


def duplicate_audio_groups(tracks: DataFrame) -> DataFrame:
    """Audio checksums shared by two or more tracks rows.

    Counts are aggregated first; only checksums that repeat are joined back
    and collected, so the lists hold only the duplicates.
    """
    counts = tracks.groupBy("audio_md5").agg(F.count(F.lit(1)).cast("bigint").alias("n_tracks")).where(
        F.col("n_tracks") >= 2
    )
    dup = tracks.join(counts.select("audio_md5"), "audio_md5", "left_semi")
    lists = dup.groupBy("audio_md5").agg(
        F.array_sort(F.collect_list("track_id")).alias("track_ids"),
        F.array_sort(F.collect_set("song_id")).alias("song_ids"),
    )
    return counts.join(lists, "audio_md5").select("audio_md5", "n_tracks", "track_ids", "song_ids")


def term_weight_stats(artists: DataFrame) -> DataFrame:
    """Per term over distinct artists rows: artists carrying it and mean
    frequency and weight (NULL skipped, NaN propagates)."""
    entries = artists.distinct().select("artist_id", F.explode("terms").alias("t"))
    return (
        entries.where(F.col("t.name").isNotNull())
        .groupBy(F.col("t.name").alias("term"))
        .agg(
            F.count_distinct("artist_id").cast("bigint").alias("n_artists"),
            F.avg("t.frequency").alias("mean_frequency"),
            F.avg("t.weight").alias("mean_weight"),
        )
    )


# Oracle SQL (DuckDB) over views named after the entity tables.
_TOKEN3 = "CASE WHEN len(string_split({c}, ':')) >= 3 THEN string_split({c}, ':')[3] END"
_INT3 = (
    "CASE WHEN regexp_full_match(" + _TOKEN3 + ", '[+-]?[0-9]+') "
    "THEN TRY_CAST(" + _TOKEN3 + " AS INTEGER) END"
)


def _sql_int(c: str, space: str | None = None) -> str:
    value = _INT3.format(c=c)
    if space:
        value = f"CASE WHEN string_split({c}, ':')[1] = '{space}' THEN {value} END"
    return f"coalesce({value}, -1)::INTEGER"


ARTIST_ID_CROSSWALK_SQL = f"""
SELECT artist_id,
       coalesce({_TOKEN3.format(c='musicbrainz_id')}, '') AS artist_mbid,
       {_sql_int('playme_id')} AS artist_playmeid,
       {_sql_int('sevendigital_id')} AS artist_7digitalid
FROM artists
"""

TRACK_ID_CROSSWALK_SQL = f"""
SELECT track_id,
       {_sql_int('foreign_id', '7digital')} AS track_7digitalid,
       {_sql_int('foreign_release_id', '7digital')} AS release_7digitalid
FROM tracks
"""


def _quality_select(table: str, c: str, numeric: bool, space: str | None) -> str:
    token = _TOKEN3.format(c=c)
    usable = f"({_INT3.format(c=c)}) IS NOT NULL" if numeric else f"coalesce({token}, '') <> ''"
    if space:
        usable = f"({usable} AND string_split({c}, ':')[1] = '{space}')"
    return (
        f"SELECT '{table}.{c}' AS source, count(*)::BIGINT AS n_rows, count_if({c} IS NULL)::BIGINT AS n_null, "
        f"count_if({c} = '')::BIGINT AS n_empty, "
        f"count_if({c} <> '' AND NOT coalesce({usable}, false))::BIGINT AS n_malformed, "
        f"count_if({c} <> '' AND coalesce({usable}, false))::BIGINT AS n_ok FROM {table}"
    )


FOREIGN_ID_QUALITY_SQL = "\nUNION ALL\n".join(
    _quality_select(table, c, numeric, space) for table, cols in _ID_COLUMNS.items() for c, numeric, space in cols
)

YEAR_BACKFILL_SQL = """
WITH r AS (SELECT * FROM releases WHERE year > 0),
t1 AS (SELECT artist_mbid AS a, title AS b, min(year) AS y FROM r WHERE artist_mbid <> '' AND title <> '' GROUP BY 1, 2),
t2 AS (SELECT artist_mbid AS a, release AS b, min(year) AS y FROM r WHERE artist_mbid <> '' AND release <> '' GROUP BY 1, 2),
t3 AS (SELECT artist_name AS a, title AS b, min(year) AS y FROM r WHERE artist_name <> '' AND title <> '' GROUP BY 1, 2),
t4 AS (SELECT artist_name AS a, release AS b, min(year) AS y FROM r WHERE artist_name <> '' AND release <> '' GROUP BY 1, 2)
SELECT s.source_file, s.song_idx, s.track_id, coalesce(t1.y, t2.y, t3.y, t4.y, 0)::INTEGER AS year
FROM songs s
LEFT JOIN t1 ON s.artist_mbid = t1.a AND s.title = t1.b
LEFT JOIN t2 ON s.artist_mbid = t2.a AND s.release = t2.b
LEFT JOIN t3 ON s.artist_name = t3.a AND s.title = t3.b
LEFT JOIN t4 ON s.artist_name = t4.a AND s.release = t4.b
"""

ASSEMBLE_SONG_IDENTITY_SQL = """
SELECT t.track_id, t.song_id, s.artist_id,
       coalesce(t.artist, '') AS artist_name, coalesce(t.title, '') AS title, coalesce(t.release, '') AS release,
       s.artist_familiarity, s.artist_hotttnesss, s.song_hotttnesss,
       s.artist_location.latitude AS artist_latitude, s.artist_location.longitude AS artist_longitude,
       coalesce(s.artist_location.location, '') AS artist_location,
       coalesce(s.audio_summary.danceability, 0.0) AS danceability, coalesce(s.audio_summary.energy, 0.0) AS energy,
       t.duration, t.tempo, t.loudness, t.key, t.mode, t.time_signature
FROM tracks t JOIN song_info s ON s.song_id = t.song_id
WHERE s.artist_id IN (SELECT artist_id FROM artists)
"""

DUPLICATE_AUDIO_GROUPS_SQL = """
SELECT audio_md5, count(*)::BIGINT AS n_tracks, list_sort(list(track_id)) AS track_ids,
       list_sort(list_distinct(list(song_id))) AS song_ids
FROM tracks GROUP BY audio_md5 HAVING count(*) >= 2
"""

TERM_WEIGHT_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM artists),
e AS (SELECT artist_id, unnest(terms) AS t FROM a)
SELECT t.name AS term, count(DISTINCT artist_id)::BIGINT AS n_artists,
       avg(t.frequency) AS mean_frequency, avg(t.weight) AS mean_weight
FROM e WHERE t.name IS NOT NULL GROUP BY t.name
"""

ARTIST_TERM_ARRAYS_SQL = """
SELECT artist_id,
       list_transform(terms, lambda t: t.name) AS artist_terms,
       list_transform(terms, lambda t: t.frequency) AS artist_terms_freq,
       list_transform(terms, lambda t: t.weight) AS artist_terms_weight
FROM artists
"""

SEGMENT_ARRAYS_SQL = "SELECT track_id, " + ", ".join(
    f"list_transform(segments, lambda s: s.{src}) AS {name}" for name, src in SEGMENT_FIELDS
) + " FROM tracks"

RHYTHM_ARRAYS_SQL = "SELECT track_id, " + ", ".join(
    f"list_transform({g}, lambda s: s.start) AS {g}_start, list_transform({g}, lambda s: s.confidence) AS {g}_confidence"
    for g in RHYTHM_GROUPS
) + " FROM tracks"

TAG_BACKFILL_SQL = """
WITH c AS (
  SELECT artist_mbid, tag, max(coalesce(tag_count, 0))::INTEGER AS n
  FROM tags WHERE artist_mbid <> '' GROUP BY artist_mbid, tag
),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_mbid ORDER BY n DESC, tag ASC) AS rk FROM c),
top AS (
  SELECT artist_mbid, list(tag ORDER BY rk) AS tags, list(n ORDER BY rk) AS counts
  FROM r WHERE rk <= 20 GROUP BY artist_mbid
)
SELECT s.source_file, s.song_idx, s.track_id,
       coalesce(t.tags, []::VARCHAR[]) AS artist_mbtags, coalesce(t.counts, []::INTEGER[]) AS artist_mbtags_count
FROM songs s LEFT JOIN top t ON s.artist_mbid = t.artist_mbid
"""
