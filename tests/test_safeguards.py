"""Inputs and stops that must not lose data: files that are more than one JSON
array, a commit that stops half-way, days under other time zones, hot keys."""

from __future__ import annotations

import datetime as dt

from songlake.__main__ import main
from songlake.operators.learn import fit_year_model, predict_years
from songlake.operators.similarity import shortest_hops, similar_artist_pairs
from songlake.plans.report_jobs import similar_artist_lists_job
from songlake.sinks import files
from songlake.sinks.store import VersionedTable
from songlake.sources.json_docs import doc_validation_report, songs_from_docs

NOON = dt.datetime(2011, 5, 1, 12)
SONG = '{"get_artist_name": "A", "get_artist_id": "a", "get_similar_artists": ["b"], "get_year": 2001}'
# Made-up files; only the first three are one whole array.
CONTENTS = ["[]", f"[{SONG}]", f' [\n{SONG}, {{"get_artist_hotttnesss": NaN}} ]\n', f"[{SONG}] [{SONG}]", f"[{SONG}] junk]", "[{'get_year': 2001}]", f"[{SONG}", "", f"[{SONG}], [{SONG}]"]


def song_files(spark):
    return spark.createDataFrame([(f"{i}.json", NOON, c) for i, c in enumerate(CONTENTS)], "doc_path string, modified_at timestamp, content string")


def test_only_one_whole_array_gives_songs(spark):
    docs = song_files(spark)
    status = {r.doc_path: r.status for r in doc_validation_report(docs).collect()}
    assert status == {f"{i}.json": s for i, s in enumerate(["empty", "ok", "ok"] + ["corrupt"] * 6)}
    assert sorted(r.source_file for r in songs_from_docs(docs).collect()) == ["1.json", "2.json", "2.json"]


def test_similar_artist_job_quarantines(spark, tmp_path):
    lists = similar_artist_lists_job(song_files(spark), str(tmp_path))
    assert lists.where("artist_name = 'A'").count() == 1
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 6


def test_half_written_commit_leaves_the_old_state(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.range(3))
    # A writer that stops while it fills the next commit file leaves this.
    files.write_text_file(spark, f"{table.root}/_commits/.00000002-stopped", "")
    assert table.read().count() == 3
    assert table.commit(spark.range(5)) == 2
    assert table.read().count() == 5


def test_hops_end_when_nothing_new_is_reached(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "id string")
    assert {r.id: r.hops for r in shortest_hops(vertices, edges, "a").collect()} == {"a": 0, "b": 1, "c": 2}


def test_popular_similar_artist(spark):
    songs = spark.createDataFrame([(f"a{i}", f"n{i}", ["a0", "x"]) for i in range(200)], "artist_id string, artist_name string, similar_artists array<string>")
    pairs = similar_artist_pairs(songs).collect()
    assert len(pairs) == 400
    assert {r.similar_name for r in pairs if r.similar_id == "a0"} == {"n0"}


def test_year_model_is_used_only_if_it_beats_the_median_on_held_out_tracks(spark, sf001):
    songs = spark.read.parquet(f"{sf001}/songs.parquet")
    model = fit_year_model(songs)
    assert model.heldout_mae > 0 and model.baseline_mae > 0
    assert model.beats_baseline == (model.heldout_mae <= model.baseline_mae)
    years = {r.predicted_year for r in predict_years(songs, model).collect()}
    assert model.beats_baseline or years == {int(model.median_year)}


def test_launch_writes_three_reports(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "songs.json").write_text(f"[{SONG}]")
    main([str(tmp_path / "in"), str(tmp_path / "out")])
    assert len(capsys.readouterr().out.splitlines()) == 3
