"""Jobs over the source entities (artists, songs, tracks) and the
similar-artist graph, plus the container conversion job.

As in :mod:`songlake.plans.catalogue_jobs`, every ``run_*`` function takes
the session and the folder of stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake import schema
from songlake.operators import assemble, catalogue, manifest, similarity
from songlake.session import read_table, scratch_path, spread
from songlake.sinks import files, json_out, store
from songlake.sources import containers


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


# ------------------------------------------------------------ flattening


def run_artist_id_crosswalk(spark: SparkSession, tables: str) -> DataFrame:
    """MusicBrainz, playme and 7digital ids parsed from each artist's foreign ids."""
    return assemble.artist_id_crosswalk(_t(spark, tables, "artists"))


def run_track_id_crosswalk(spark: SparkSession, tables: str) -> DataFrame:
    """7digital track and release ids parsed from each track's foreign ids."""
    return assemble.track_id_crosswalk(_t(spark, tables, "tracks"))


def run_artist_term_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Each artist's term records as aligned name, frequency and weight arrays."""
    return assemble.artist_term_arrays(_t(spark, tables, "artists"))


def run_segment_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Each track's segment records as seven aligned arrays."""
    return assemble.segment_arrays(_t(spark, tables, "tracks"))


def run_rhythm_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Each track's sections, beats, bars and tatums as start and confidence arrays."""
    return assemble.rhythm_arrays(_t(spark, tables, "tracks"))


def run_foreign_id_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, empty, malformed and usable counts of every foreign-id column."""
    return assemble.foreign_id_quality(_t(spark, tables, "artists"), _t(spark, tables, "tracks"))


def run_segment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Segment count, loudness figures and mean timbre and pitch vectors per track."""
    return assemble.segment_summary(_t(spark, tables, "tracks"))


def run_duplicate_audio_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Audio checksums shared by two or more tracks."""
    return assemble.duplicate_audio_groups(_t(spark, tables, "tracks"))


def run_term_weight_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Artists and mean frequency and weight per artist term."""
    return assemble.term_weight_stats(_t(spark, tables, "artists"))


# -------------------------------------------------------------- assembly


def run_assemble_song_identity(spark: SparkSession, tables: str) -> DataFrame:
    """Identity and summary fields of every track with a known song and artist."""
    return assemble.assemble_song_identity(
        _t(spark, tables, "tracks"), _t(spark, tables, "song_info"), _t(spark, tables, "artists")
    )


def run_year_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The release year of every song looked up in the release table."""
    return assemble.year_backfill(_t(spark, tables, "songs"), _t(spark, tables, "releases"))


def run_tag_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 20 MusicBrainz tags and counts for every song."""
    return assemble.tag_backfill(_t(spark, tables, "songs"), _t(spark, tables, "tags"))


def song_assembly_job(
    tracks: DataFrame,
    song_info: DataFrame,
    artists: DataFrame,
    releases: DataFrame,
    tags: DataFrame,
    target: str,
) -> DataFrame:
    """Build full song rows from the entities, look up year and tags, and
    append the rows of tracks not yet in ``target``.

    A rerun after a stop, or on grown inputs, only adds tracks that are
    missing, so the job can be repeated safely.  Returns the stored table.
    """
    spark = tracks.sparkSession
    if files.path_exists(spark, target):
        done = spark.read.parquet(target).select("track_id")
        tracks = tracks.join(done, "track_id", "left_anti")
    built = assemble.assemble_songs(tracks, song_info, artists, releases, tags)
    built = catalogue.conform_songs(built, profile="full")
    built.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def run_song_assembly(spark: SparkSession, tables: str) -> DataFrame:
    """Full song rows built from the entities and written, run twice to show the second run adds nothing."""
    target = scratch_path(spark, "assembled-songs")
    args = [_t(spark, tables, n) for n in ("tracks", "song_info", "artists", "releases", "tags")]
    song_assembly_job(*args, target=target)
    # Running again finds every track built and appends nothing.
    return song_assembly_job(*args, target=target)


# ------------------------------------------------------------------ graph


def run_similar_artist_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Named directed similar-artist edges, unknown artists kept with a NULL name."""
    return similarity.similar_artist_pairs(_t(spark, tables, "songs"))


def run_top_similar_artists(spark: SparkSession, tables: str) -> DataFrame:
    """Each artist's first 10 similar artist ids and its full list length."""
    return similarity.top_similar_artists(_t(spark, tables, "artists"), k=10)


def run_dangling_similar_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Listed similar ids that name no known artist."""
    return similarity.dangling_similar_ids(_t(spark, tables, "artists"))


def run_reciprocal_similar_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of artists that list each other."""
    return similarity.reciprocal_similar_pairs(_t(spark, tables, "artists"))


def run_similar_artist_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Out- and in-degree of every artist."""
    return similarity.similar_artist_degree(_t(spark, tables, "artists"))


def run_similar_artist_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected component of every artist, ignoring edge direction."""
    return similarity.similar_artist_components(_t(spark, tables, "artists"))


def run_similar_artist_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of every artist over the directed similar-artist graph."""
    return similarity.similar_artist_pagerank(_t(spark, tables, "artists"))


def run_similar_artist_hops(spark: SparkSession, tables: str) -> DataFrame:
    """Hop counts from the artist with the longest similar list."""
    return similarity.similar_artist_hops(_t(spark, tables, "artists"))


# ------------------------------------------------------ container export


def container_json_per_file_job(
    spark: SparkSession,
    tree: str,
    opener: containers.Opener | None = None,
    ext: str = ".json",
) -> DataFrame:
    """Convert every container under ``tree`` (names ending exactly in
    ``.h5``) into a JSON document beside it.

    Containers are decoded once, in tasks, and the decoded songs stored in
    the checkpoint directory; documents are then built per container from
    the analytics profile and written at ``<tree>/<output_path>``.
    Containers that cannot be opened or hold no song give no document and
    are recorded as failed in the job's report table; the run goes on.
    Returns ``(output_path, n_songs, document)``.
    """
    work = scratch_path(spark, "container-export")
    ingested = containers.ingest_song_files(spark, tree, opener, profile="analytics")
    ingested.write.parquet(f"{work}/ingested")
    ingested = spark.read.parquet(f"{work}/ingested")
    songs = containers.ingested_songs(ingested)
    docs = json_out.export_json_per_source(catalogue.analytics_profile(songs), ext)
    docs.write.parquet(f"{work}/documents")
    docs = spark.read.parquet(f"{work}/documents")
    json_out.write_documents_at(docs, tree).write.parquet(f"{work}/written")
    base = containers.qualified(spark, tree).rstrip("/") + "/"
    listing = manifest.discover_files(spark, tree, (".h5",)).withColumn(
        "path", F.expr(f"substring(path, {len(base) + 1})")
    )
    report = manifest.ingest_report(listing, songs).join(
        containers.ingest_errors(ingested).withColumnRenamed("source_file", "path"), "path", "left"
    )
    report.write.parquet(f"{work}/report")
    return docs


def container_json_resume_job(
    spark: SparkSession, tree: str, force: bool = False, opener: containers.Opener | None = None, ext: str = ".json"
) -> DataFrame:
    """Convert the containers under ``tree`` that have no JSON document yet.

    The plan comes from a listing of the tree: a container whose output file
    exists is skipped, whatever that file holds, unless ``force`` is set.  Only
    the others are opened.  A document is written under a temporary name and
    then moved, so after a stop each output is complete or absent, and the
    next run does just what is missing.  Returns one row per container:
    path, output_path, status (``skipped``, ``converted`` or ``failed``),
    n_songs, document and error; :func:`conversion_totals` sums them up.
    """
    work, root = scratch_path(spark, "container-resume"), files.qualified(spark, tree).rstrip("/")
    listing = manifest.discover_files(spark, tree, ("",)).withColumn("path", F.expr(f"substring(path, {len(root) + 2})"))
    listing.write.parquet(f"{work}/listing")
    listing = spark.read.parquet(f"{work}/listing")
    found = manifest.plan_outputs(manifest.container_inputs(listing), ext).select("path", "output_path")
    # Stored before anything is written: the outputs of this run must not count as found.
    manifest.pending_files(found, listing, force).write.parquet(f"{work}/pending")
    pending = spark.read.parquet(f"{work}/pending")
    contents = files.read_contents(spread(pending), root)
    containers.decode_containers(contents, schema.profile_fields("analytics"), opener).write.parquet(f"{work}/ingested")
    ingested = spark.read.parquet(f"{work}/ingested")
    json_out.export_json_per_source(containers.ingested_songs(ingested), ext).write.parquet(f"{work}/documents")
    docs = spark.read.parquet(f"{work}/documents")
    json_out.write_documents_at(docs, root).write.parquet(f"{work}/written")
    errors = containers.ingest_errors(ingested).withColumnRenamed("source_file", "path")
    planned = pending.select("path", F.lit(True).alias("planned"))
    rows = found.join(planned, "path", "left").join(docs, "output_path", "left").join(errors, "path", "left")
    status = F.when(F.col("planned").isNull(), "skipped").when(F.col("document").isNotNull(), "converted").otherwise("failed")
    return rows.select("path", "output_path", status.alias("status"), F.coalesce("n_songs", F.lit(0)).alias("n_songs"), "document", "error")


def conversion_totals(rows: DataFrame) -> DataFrame:
    """One row: containers found, skipped, converted and failed in a run."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("skipped", "converted", "failed")]
    return rows.agg(F.count(F.lit(1)).alias("found"), *counts)


def run_similar_artist_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (name, id, similar list) of the catalogue, the id dropped."""
    return similarity.similar_artist_lists(_t(spark, tables, "songs"))


def containers_to_catalogue_job(
    spark: SparkSession,
    tree: str,
    target: str,
    opener: containers.Opener | None = None,
    profile: str = "full",
) -> DataFrame:
    """Decode every container under ``tree`` into one Parquet catalogue.

    Writes ``<target>/songs`` (one row per song, lineage kept, fields of
    ``profile``), ``<target>/errors`` (files that could not be opened) and
    ``<target>/report`` (every container found, its song count, converted or
    failed).  Containers are decoded once; the decoded rows are stored
    before the three outputs are derived.  Returns the stored songs.
    """
    work = scratch_path(spark, "container-ingest")
    containers.ingest_song_files(spark, tree, opener, profile=profile).write.parquet(work)
    ingested = spark.read.parquet(work)
    songs = containers.ingested_songs(ingested)
    store.compact_songs(songs, f"{target}/songs", profile=profile)
    containers.ingest_errors(ingested).write.parquet(f"{target}/errors")
    base = containers.qualified(spark, tree).rstrip("/") + "/"
    listing = manifest.discover_files(spark, tree, (".h5",)).withColumn(
        "path", F.expr(f"substring(path, {len(base) + 1})")
    )
    manifest.ingest_report(listing, songs).write.parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/songs")
