"""Catalogue jobs over a folder of stored tables.

Every ``run_*`` function takes the session and the folder holding the
tables (``songs.parquet``, ``song_docs.parquet``, ...), runs one job over the
whole tables and returns its result as a DataFrame.  Jobs that write keep
their output below the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake import schema
from songlake.operators import approx, catalogue, manifest, quality, ragged, reports
from songlake.session import read_table, scratch_path, spread
from songlake.sinks import files, json_out, store
from songlake.sources import json_docs


def _songs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "songs")


# ---------------------------------------------------------- catalogue views


def run_legacy_name_view(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue exposed to SQL under the ``get_`` names."""
    return catalogue.query_songs(catalogue.analytics_profile(_songs(spark, tables)), view="musicdb", legacy_names=True)


def run_select_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Track id, title, year and terms of every song, named with and without the get_ prefix."""
    return catalogue.select_fields(_songs(spark, tables), ["get_track_id", "title", "get_year", "artist_terms"])


def run_songs_at(spark: SparkSession, tables: str) -> DataFrame:
    """The first song (position 0) of every container."""
    return catalogue.songs_at(_songs(spark, tables), song_idx=0)


def run_describe_songs(spark: SparkSession, tables: str) -> DataFrame:
    """One row per song and field: scalar values as text, array lengths."""
    return catalogue.describe_songs(_songs(spark, tables))


def run_conform_songs(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue cast to the song schema, defaults filled, strings cut to their byte widths."""
    return catalogue.conform_songs(_songs(spark, tables), enforce_widths=True)


def run_count_songs(spark: SparkSession, tables: str) -> DataFrame:
    """Songs held by each container file."""
    return catalogue.count_songs(_songs(spark, tables))


def run_union_songs(spark: SparkSession, tables: str) -> DataFrame:
    """The typed catalogue plus the songs of the raw JSON documents."""
    songs = _songs(spark, tables)
    from_docs = json_docs.songs_from_docs(spread(read_table(spark, tables, "song_docs")))
    return catalogue.union_songs(songs, from_docs.select(*songs.columns))


def run_dedupe_songs(spark: SparkSession, tables: str) -> DataFrame:
    """One row per track, written as a Parquet table and read back."""
    songs = _songs(spark, tables)
    return store.write_catalogue(catalogue.dedupe_songs(songs), scratch_path(spark, "deduped-songs"))


def run_catalogue_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Store the catalogue, merge the re-analysis batch into it, read the
    published state."""
    songs = _songs(spark, tables)
    base, batch = catalogue.split_reanalysis(songs)
    table = store.BucketedTable(spark, scratch_path(spark, "catalogue"), buckets=16)
    table.commit(catalogue.dedupe_songs(base))
    store.upsert_catalogue(table, batch)
    return table.read()


def run_resample_count(spark: SparkSession, tables: str) -> DataFrame:
    """Input rows and the size of a seeded sample with replacement at fraction 4."""
    return catalogue.resample_counts(_songs(spark, tables), fraction=4.0, seed=42)


def run_aggregate_file(spark: SparkSession, tables: str) -> DataFrame:
    """Compact every container's songs, arrays kept, into one dataset."""
    target = scratch_path(spark, "aggregate")
    store.compact_songs(_songs(spark, tables), target, profile="full")
    return spark.read.parquet(target)


def run_summary_file(spark: SparkSession, tables: str) -> DataFrame:
    """Compact every container's songs into a 33-scalar summary dataset."""
    target = scratch_path(spark, "summary")
    store.compact_songs(_songs(spark, tables), target, profile="summary")
    return spark.read.parquet(target)


# ------------------------------------------------------------ JSON sources


def json_to_catalogue_job(docs: DataFrame, target: str) -> DataFrame:
    """Load raw JSON documents into the typed catalogue at ``target``.

    Every readable document's songs are appended with lineage and storage
    defaults; unreadable documents are recorded in ``<target>/quarantine``
    with their path and reason.  Documents whose path is already in the
    catalogue or the quarantine are skipped, so a rerun on the same files
    adds no rows.
    Returns the stored catalogue.
    """
    spark = docs.sparkSession
    songs_path, quarantine_path = f"{target}/songs", f"{target}/quarantine"
    if files.path_exists(spark, songs_path):
        loaded = spark.read.parquet(songs_path).select(F.col("source_file").alias("doc_path"))
        if files.path_exists(spark, quarantine_path):
            loaded = loaded.unionByName(spark.read.parquet(quarantine_path).select("doc_path"))
        docs = docs.join(loaded.distinct(), "doc_path", "left_anti")
    # Parse once into a stored table; the quarantine and the songs are both
    # read from it.
    stored = scratch_path(spark, "parsed-docs")
    json_docs.parse_docs(docs).select("doc_path", "modified_at", "status", "elements").write.parquet(stored)
    parsed = spark.read.parquet(stored)
    json_docs.quarantined_docs(parsed).write.mode("append").parquet(quarantine_path)
    songs = catalogue.conform_songs(json_docs.songs_from_docs(parsed))
    cols = list(schema.LINEAGE) + list(schema.PROFILES["analytics"])
    songs.select(*cols).write.mode("append").parquet(songs_path)
    return spark.read.parquet(songs_path)


def run_json_to_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Load the documents into a new catalogue, then run the load again:
    the second run finds every document loaded and adds nothing."""
    docs = spread(read_table(spark, tables, "song_docs"))
    target = scratch_path(spark, "json-catalogue")
    json_to_catalogue_job(docs, target)
    return json_to_catalogue_job(docs, target)


def run_doc_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Parse status, song count, incomplete songs and re-upload origin of every JSON document."""
    return json_docs.doc_validation_report(spread(read_table(spark, tables, "song_docs")))


# ------------------------------------------------------------- profiles


def run_numeric_field_audit(spark: SparkSession, tables: str) -> DataFrame:
    """NULL, NaN, zero and -1 counts and value range of every numeric song field."""
    return quality.numeric_field_audit(_songs(spark, tables))


def run_songs_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct tracks per year, unknown year kept."""
    return reports.songs_per_year(_songs(spark, tables))


def run_artist_audio_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct tracks and mean tempo, loudness and duration per artist id."""
    return reports.artist_audio_profile(_songs(spark, tables))


def run_artist_hotness_skip_nan(spark: SparkSession, tables: str) -> DataFrame:
    """Mean hotness and duration per artist name with NaN values skipped."""
    return reports.artist_hotness(_songs(spark, tables), skip_nan=True)


def run_mbtag_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Artists and songs carrying each MusicBrainz tag."""
    return reports.mbtag_presence_counts(_songs(spark, tables))


def run_artist_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Artist names held by more than one artist id."""
    return reports.artist_name_collisions(_songs(spark, tables))


def run_term_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct term lists holding each pair of different terms."""
    return reports.term_cooccurrence(_songs(spark, tables))


def run_artist_term_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (artist name, term list) pairs."""
    return reports.artist_term_lists(_songs(spark, tables))


def run_approx_artists_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Songs and an estimate of distinct artists per year."""
    return approx.approx_artists_per_year(_songs(spark, tables))


def run_approx_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent artist terms over all song rows."""
    return approx.approx_top_terms(_songs(spark, tables), k=20)


def run_approx_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of song duration per year."""
    return approx.approx_duration_quantiles(_songs(spark, tables))


# ------------------------------------------------------------ ragged arrays


def run_pack_ragged(spark: SparkSession, tables: str) -> DataFrame:
    """Offsets of ``sections_confidence``; the values table is written next
    to them."""
    offsets, values = ragged.pack_ragged(_songs(spark, tables), "sections_confidence")
    out = scratch_path(spark, "packed-sections-confidence")
    values.write.parquet(f"{out}/values")
    offsets.write.parquet(f"{out}/offsets")
    return spark.read.parquet(f"{out}/offsets")


def run_unpack_ragged(spark: SparkSession, tables: str) -> DataFrame:
    """Per-song arrays rebuilt from the exported offsets and values tables."""
    return ragged.unpack_ragged(read_table(spark, tables, "array_offsets"), read_table(spark, tables, "array_values"))


# --------------------------------------------------------- file manifests


def run_ingest_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per container found: songs produced and converted/failed; the totals
    are written next to it."""
    report = manifest.ingest_report(read_table(spark, tables, "file_listing"), _songs(spark, tables))
    out = scratch_path(spark, "ingest-run")
    report.write.parquet(f"{out}/containers")
    stored = spark.read.parquet(f"{out}/containers")
    manifest.ingest_totals(stored).write.parquet(f"{out}/totals")
    return stored


def run_incremental_export(spark: SparkSession, tables: str) -> DataFrame:
    """Plan a resumable conversion to ``.mat``: pending containers, with the
    found / converted / pending tally written next to the plan."""
    listing = read_table(spark, tables, "file_listing")
    out = scratch_path(spark, "export-plan")
    manifest.conversion_tally(listing, ".mat").write.parquet(f"{out}/tally")
    plan = manifest.plan_conversion(listing, ".mat")
    plan.write.parquet(f"{out}/pending")
    return spark.read.parquet(f"{out}/pending")


# ---------------------------------------------------------- JSON exports


def run_json_bundles(spark: SparkSession, tables: str, bundles: int | None = None) -> DataFrame:
    """Pack all songs into JSON array files sized to stay within tens of MB."""
    songs = _songs(spark, tables)
    if bundles is None:
        n = songs.select(*schema.LINEAGE).distinct().count()
        bundles = json_out.bundle_count(n)
    docs = json_out.json_bundles(songs, bundles)
    out = scratch_path(spark, "json-bundles")
    stored = f"{out}/_documents"
    docs.write.parquet(stored)
    docs = spark.read.parquet(stored)
    named = docs.withColumn("path", F.format_string("bundle-%05d.json", "bundle"))
    json_out.write_documents_at(named, out, "path").write.parquet(f"{out}/_written")
    # The written files read back as exactly the same songs.
    return docs


# --------------------------------------------- reports over the catalogue


def run_artist_hotness(spark: SparkSession, tables: str) -> DataFrame:
    """Mean hotness and duration per artist name; a NaN makes the mean NaN."""
    return reports.artist_hotness(_songs(spark, tables))


def run_term_presence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per term, the distinct (name, term list) pairs that contain it."""
    return reports.term_presence_counts(_songs(spark, tables))


def run_term_occurrence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per term, its occurrences over the distinct (name, term list) pairs."""
    return reports.term_occurrence_counts(_songs(spark, tables))


def run_analytics_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The 40 analytics fields of every song, with lineage."""
    return catalogue.analytics_profile(_songs(spark, tables))


def run_summary_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The 33 scalar fields of every song, with lineage."""
    return catalogue.summary_profile(_songs(spark, tables))
