"""The catalogue refresh and the bucketed table against plain Python."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from songlake import schema
from songlake.session import scratch_path
from songlake.sinks import store

from conftest import assert_same_rows, spark_rows

FIELDS = schema.PROFILES["analytics"]


def year_of(song, releases):
    if (song["year"] or 0) > 0:
        return song["year"]
    for a, b in (("artist_mbid", "title"), ("artist_mbid", "release"), ("artist_name", "title"), ("artist_name", "release")):
        if song[a] and song[b]:
            years = [r["year"] for r in releases if r[a] == song[a] and r[b] == song[b] and (r["year"] or 0) > 0]
            if years:
                return min(years)
    return 0


def test_bucketed_table_rewrites_only_touched_buckets(spark):
    table = store.BucketedTable(spark, scratch_path(spark, "buckets"), buckets=8)
    rows = spark.range(200).select(F.concat(F.lit("TR"), "id").alias("track_id"), F.lit("old").alias("title"), F.lit("a").alias("source_file"), F.lit(0).alias("song_idx"))
    table.commit(rows)
    before = table._state()["folders"]
    batch = rows.where("track_id IN ('TR7', 'TR8')").withColumn("title", F.lit("new"))
    touched = {str(b) for b in table.buckets_of(batch)}
    store.upsert_catalogue(table, batch)
    after = table._state()["folders"]
    assert {b for b in before if before[b] != after[b]} == touched and len(touched) < 8
    titles = {r.track_id: r.title for r in table.read().collect()}
    assert len(titles) == 200 and [t for t in titles if titles[t] == "new"] == [t for t in titles if t in ("TR7", "TR8")]
    # Nothing to merge publishes nothing, and the layout is the stored one.
    version = table.current_version()
    assert store.upsert_catalogue(table, batch.limit(0)) == version
    assert store.BucketedTable(spark, table.root, buckets=3).buckets == 8


def test_upsert_of_a_bucketed_table_equals_a_whole_one(spark, sf001):
    songs = spark.read.parquet(os.path.join(sf001, "songs.parquet"))
    late = F.col("source_file").startswith("reanalysis/")
    results = []
    for kind in (store.VersionedTable, store.BucketedTable):
        table = kind(spark, scratch_path(spark, "upserted"))
        table.commit(songs.where(~late).dropDuplicates(["track_id"]).where("track_id > 'TR8'"))
        store.upsert_catalogue(table, songs.where(late))
        results.append(table.read().select("track_id", "source_file", "song_idx").where("source_file LIKE 'reanalysis/%'"))
    assert_same_rows(spark_rows(results[0]), spark_rows(results[1]))
