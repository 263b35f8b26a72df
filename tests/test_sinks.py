"""Report files, compaction and the versioned catalogue table."""

from __future__ import annotations

import csv
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from songlake.operators.catalogue import upsert_songs
from songlake.plans import report_jobs as rj
from songlake.sinks import files, reports, store
from songlake.session import scratch_path

from conftest import assert_same_rows, spark_rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture
def report(spark):
    # Made-up report rows: a comma, a quote, leading and trailing spaces, NULL.
    rows = [(2001, "Ada", 3), (2001, 'The "Band", Inc', 2), (1999, " spaced ", 1), (1999, None, 0), (0, "Cy", 2)]
    return spark.createDataFrame(rows, "year int, artist_name string, total_music bigint")


def test_csv_report_is_one_ordered_stamped_file(spark, report):
    out = scratch_path(spark, "csv-report")
    ordered = report.transform(lambda d: d.orderBy(F.desc("year"), F.desc("total_music"), F.asc_nulls_last("artist_name")))
    path = reports.write_report_csv(ordered.repartition(3).orderBy(
        F.desc("year"), F.desc("total_music"), F.asc_nulls_last("artist_name")), out, "artist_song", "202701010000",
        single_file=True)
    assert path.endswith("artist_song_output_202701010000.txt")
    with open(_local(path), newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["year", "artist_name", "total_music"]
    assert rows[1:] == [[str(r[0]), "" if r[1] is None else r[1], str(r[2])] for r in ordered.collect()]
    visible = [n for n in os.listdir(_local(out)) if not n.startswith(".")]
    assert visible == ["artist_song_output_202701010000.txt"]


def test_text_report_lines(spark, report):
    out = scratch_path(spark, "text-report")
    path = reports.write_report_text(report.orderBy(F.desc("year"), F.asc_nulls_last("artist_name")), out, "artist_song", single_file=True)
    with open(_local(path), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "[2001,Ada,3]"
    assert "[1999,null,0]" in lines and "[1999, spaced ,1]" in lines
    pairs = reports.report_lines(spark.createDataFrame([(3, "rock")], "count bigint, t string"), "pair")
    assert [r[0] for r in pairs.collect()] == ["(3,rock)"]


def test_empty_text_report_gives_empty_file(spark):
    out = scratch_path(spark, "empty-report")
    empty = spark.createDataFrame([], "count bigint, artist_term string")
    path = reports.write_report_text(empty, out, "terms_count", "pair", single_file=True)
    assert os.path.getsize(_local(path)) == 0


def test_all_reports_of_a_run_share_one_stamp(spark):
    # Made-up documents, one of them cut short.
    docs = spark.createDataFrame(
        [("a.json", None, '[{"get_artist_name": "Ada", "get_year": 2001, "get_artist_terms": ["rock"]}]'),
         ("b.json", None, '[{"get_artist_name": "Cy"')],
        "doc_path string, modified_at timestamp, content string",
    )
    out = scratch_path(spark, "run")
    paths = rj.run_csv_reports(docs, out)
    stamps = {os.path.basename(p).rsplit("_", 1)[1] for p in paths.values()}
    assert len(stamps) == 1
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r["doc_path"] for r in quarantine] == ["b.json"]


def test_compaction_refuses_to_overwrite(spark, sf001):
    songs = spark.read.parquet(os.path.join(sf001, "songs.parquet"))
    target = scratch_path(spark, "compact")
    store.compact_songs(songs, target, profile="summary")
    before = sorted(os.listdir(_local(target)))
    with pytest.raises(Exception):
        store.compact_songs(songs, target, profile="summary")
    assert sorted(os.listdir(_local(target))) == before
    store.compact_songs(songs, target, profile="summary", force=True)
    assert spark.read.parquet(target).count() == songs.select("source_file", "song_idx").distinct().count()


def test_versioned_upsert_is_idempotent_and_atomic(spark, sf001):
    songs = spark.read.parquet(os.path.join(sf001, "songs.parquet"))
    base = songs.where(~F.col("source_file").startswith("reanalysis/"))
    batch = songs.where(F.col("source_file").startswith("reanalysis/"))
    table = store.VersionedTable(spark, scratch_path(spark, "versioned"))
    table.commit(base)
    store.upsert_catalogue(table, batch)
    once = spark_rows(table.read())
    store.upsert_catalogue(table, batch)
    assert_same_rows(spark_rows(table.read()), once)
    # A merge that fails before its commit leaves the published state alone.
    current, path = table.current_version(), table.current_path()
    os.makedirs(_local(f"{table.root}/v-{current + 1:08d}-unfinished"))
    assert (table.current_version(), table.current_path()) == (current, path)
    assert upsert_songs(base, batch).count() == len(once)


def test_empty_csv_report_keeps_its_header(spark):
    out = scratch_path(spark, "empty-csv")
    empty = spark.createDataFrame([], "artist_term string, count bigint")
    path = reports.write_report_csv(empty, out, "terms_count", "202701010000", single_file=True)
    with open(_local(path), encoding="utf-8") as f:
        assert f.read().splitlines() == ["artist_term,count"]


def test_reports_from_a_folder_of_json_files(spark):
    from songlake.sources.json_docs import read_song_docs

    folder = scratch_path(spark, "json-folder")
    local = _local(folder)
    os.makedirs(os.path.join(local, "sub"))
    # Made-up song files, one nested in a sub-folder, one cut short, one stray.
    files = {
        "a.json": '[{"get_year": 2001, "get_artist_name": "Ada", "get_artist_terms": ["rock"],'
        ' "get_artist_hotttnesss": 0.5, "get_duration": 100.0}]',
        "sub/b.json": '[{"get_year": 2001, "get_artist_name": "Ada", "get_artist_terms": ["rock", "pop"],'
        ' "get_artist_hotttnesss": 0.25, "get_duration": 200.0}]',
        "sub/c.json": '[{"get_year": 1999',
        "notes.txt": "not a song file",
    }
    for rel, text in files.items():
        with open(os.path.join(local, rel), "w", encoding="utf-8") as f:
            f.write(text)
    docs = read_song_docs(spark, folder)
    assert sorted(r["doc_path"].rsplit("/", 1)[1] for r in docs.collect()) == ["a.json", "b.json", "c.json"]
    out = scratch_path(spark, "folder-reports")
    paths = rj.run_csv_reports(docs, out, stamp="202701010000")
    with open(_local(paths["artist_song"]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["year,artist_name,total_music", "2001,Ada,2"]
    with open(_local(paths["terms_count"]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["artist_term,count", "rock,2", "pop,1"]
    with open(_local(paths["artist_hotness"]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["artist_name,avg_hottness,avg_music_duration", "Ada,0.375,150.0"]
    quarantined = [r["doc_path"].rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/quarantine").collect()]
    assert quarantined == ["c.json"]


def test_documents_are_written_without_copies(tmp_path):
    text = "静か" * 1_000_000
    batch = pa.RecordBatch.from_pydict({"output_path": ["deep/a.json"], "document": [text]})
    tracemalloc.start()
    written = [b.to_pylist() for b in files.write_documents([batch], f"file://{tmp_path}")]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert written == [[{"output_path": "deep/a.json", "bytes": 6_000_000}]] and peak < 1_000_000
    assert (tmp_path / "deep/a.json").read_text("utf-8") == text
