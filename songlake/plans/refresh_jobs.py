"""Keep a stored song catalogue up to date with arriving files.

One run merges the songs of new containers and JSON documents by track, fills
release years that are unknown, and publishes the result as the catalogue's
next state.  Only buckets in which a row changes are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake import schema
from songlake.operators import assemble, catalogue
from songlake.session import read_table, scratch_path, spread
from songlake.sinks import files, store
from songlake.sources import containers, json_docs

YEAR_KEYS = ("track_id", "artist_mbid", "artist_name", "title", "release")


def _year_known():
    return F.coalesce(F.col("year") > 0, F.lit(False))


def _found_years(songs: DataFrame, releases: DataFrame) -> DataFrame:
    """``(track_id, found_year)`` of the songs whose year is unknown; 0 if no release has it."""
    unknown = songs.where(~_year_known()).select(*YEAR_KEYS)
    return assemble.enrich_year(unknown, releases).select("track_id", F.col("year").alias("found_year"))


def _with_years(songs: DataFrame, years: DataFrame) -> DataFrame:
    """``years`` has unknown years only, so the songs of a known one need not meet it."""
    filled = songs.where(~_year_known()).join(years, "track_id", "left").withColumn("year", F.coalesce("found_year", "year"))
    return songs.where(_year_known()).unionByName(filled.select(*songs.columns))


def _quarantine(rows: DataFrame, target: str) -> None:
    """Append the rows (path, song_idx, reason) that ``target`` does not hold yet."""
    spark = rows.sparkSession
    if files.path_exists(spark, target):
        known = spark.read.schema(rows.schema).parquet(target).select(F.col("path").alias("_path"), F.col("song_idx").alias("_idx"))
        rows = rows.join(known, (F.col("path") == F.col("_path")) & F.col("song_idx").eqNullSafe(F.col("_idx")), "left_anti")
    rows.write.mode("append").parquet(target)


def refresh_catalogue(
    table: store.BucketedTable, arrived: DataFrame, docs: DataFrame, releases: DataFrame, quarantine: str
) -> int:
    """Merge arrived containers (path, content) and JSON documents into ``table``.

    The table holds one row per track.  An arriving song replaces the stored one
    of its track; among arriving songs the greatest source_file, then song_idx,
    wins.  Every year that is unknown (null or not above 0) is looked up in
    ``releases`` and becomes 0 if none has it, also in rows that stay.
    Unreadable files and songs without a track id go to the table at
    ``quarantine`` as (path, song_idx, reason).

    The same arrivals again change nothing, and then no state is published.  A
    run that stops half way leaves the old state.  Returns the current version.
    """
    spark = table.spark
    work = scratch_path(spark, "catalogue-refresh")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    fields = schema.PROFILES["analytics"]
    columns = [*schema.LINEAGE, *fields]
    decoded = containers.decode_containers(spread(arrived.where(F.col("path").endswith(".h5"))), fields)
    parsed = stored(json_docs.parse_docs(docs).select("doc_path", "modified_at", "status", "elements"), "documents")
    songs = json_docs.songs_from_docs(parsed).withColumn("error", F.lit(None).cast("string"))
    songs = stored(decoded.select(*columns, "error").unionByName(songs.select(*columns, "error")), "arrived")

    named = F.coalesce(F.col("track_id") != "", F.lit(False))
    rejected = songs.where(~named).select(F.col("source_file").alias("path"), "song_idx", F.coalesce("error", F.lit("song without track_id")).alias("reason"))
    unread = json_docs.quarantined_docs(parsed).select(F.col("doc_path").alias("path"), F.lit(None).cast("int").alias("song_idx"), "reason")
    _quarantine(rejected.unionByName(unread), quarantine)

    batch = stored(catalogue.dedupe_songs(songs.where(named).select(*columns)), "latest")
    batch = stored(_with_years(batch, _found_years(batch, releases)), "batch")
    # Rows that are stored already, whole and equal, need no merge.
    same = F.xxhash64(*columns).alias("same")
    present = table.read(table.buckets_of(batch)).select("track_id", same)
    fresh = batch.select("*", same).join(present, ["track_id", "same"], "left_anti").select(*columns)
    fresh = stored(fresh, "fresh")
    # Years that the releases now tell of rows that stay.
    staying = table.read().select("year", *YEAR_KEYS).join(batch.select("track_id"), "track_id", "left_anti")
    years = _found_years(staying, releases).join(staying.select("track_id", "year"), "track_id")
    years = stored(years.where(~F.col("year").eqNullSafe(F.col("found_year"))).select("track_id", "found_year"), "years")

    def combine(rows: DataFrame, _: DataFrame) -> DataFrame:
        return _with_years(catalogue.upsert_songs(rows, fresh.select(*rows.columns)), years)

    return table.merge(fresh.select("track_id").unionByName(years.select("track_id")), combine)


def run_catalogue_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue after one refresh with all containers and JSON documents, one row per track."""
    root = scratch_path(spark, "refreshed-catalogue")
    table = store.BucketedTable(spark, f"{root}/songs", buckets=16)
    columns = [*schema.LINEAGE, *schema.PROFILES["analytics"]]
    table.commit(catalogue.dedupe_songs(read_table(spark, tables, "songs").select(*columns)))
    arrived, docs = read_table(spark, tables, "song_containers"), spread(read_table(spark, tables, "song_docs"))
    refresh_catalogue(table, arrived, docs, read_table(spark, tables, "releases"), f"{root}/quarantine")
    return table.read()
