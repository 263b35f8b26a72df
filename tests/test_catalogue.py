"""Catalogue operators against brute-force Python versions, plus the
statistical contracts of sampling, sketches and the year model."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from songlake import schema
from songlake.operators import catalogue, learn
from songlake.plans import catalogue_jobs as cj
from songlake.plans import entity_jobs as ej
from songlake.plans import model_jobs as mj

from conftest import assert_same_rows, folders, spark_rows

FOLDERS = folders()
IDS = [f.rstrip("/").rsplit("/", 1)[-1] for f in FOLDERS]
ANALYTICS = schema.PROFILES["analytics"]


def songs(folder):
    return pq.read_table(os.path.join(folder, "songs.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_describe_songs(spark, folder):
    got = []
    for r in spark_rows(cj.run_describe_songs(spark, folder)):
        src, idx, tid, field, value, n_rows, n_cols = r
        if value is not None and schema.BY_NAME[field].kind == "double":
            value = float(value)
            value = "NaN" if math.isnan(value) else value
        got.append((src, idx, tid, field, value, n_rows, n_cols))
    want = []
    for s in songs(folder):
        for n in ANALYTICS:
            f, v = schema.BY_NAME[n], s[n]
            if f.is_array:
                want.append((s["source_file"], s["song_idx"], s["track_id"], n, None, None if v is None else len(v), None))
            else:
                text = v if v is None or f.kind == "double" else str(v)
                want.append((s["source_file"], s["song_idx"], s["track_id"], n, text, None, None))
    assert_same_rows(got, want)


def _cut(text, width):
    return text.encode("utf-8")[:width].decode("utf-8", errors="ignore")


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_conform_songs(spark, folder):
    want = []
    for s in songs(folder):
        row = []
        for n in ANALYTICS:
            f, v = schema.BY_NAME[n], s[n]
            if v is None:
                v = [] if f.is_array else {"string": "", "int": 0, "double": 0.0}[f.kind]
            elif f.width and f.is_array:
                v = [None if x is None else _cut(x, f.width) for x in v]
            elif f.width:
                v = _cut(v, f.width)
            row.append(v)
        want.append(tuple(row + [s["source_file"], s["song_idx"]]))
    assert_same_rows(spark_rows(cj.run_conform_songs(spark, folder)), want)


def test_cut_never_splits_a_character(spark):
    from pyspark.sql import functions as F

    from songlake.functions.text import cut_utf8

    # Made-up strings: 2-, 3- and 4-byte characters straddling the cut.
    words = ["aé" * 20, "夜" * 20, "😀" * 20, "plain", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for width in (1, 2, 3, 5, 32):
        got = [r[0] for r in df.select(cut_utf8(F.col("w"), width)).collect()]
        assert got == [None if w is None else _cut(w, width) for w in words]


def _elementwise_mean(rows):
    width = max((len(r) for r in rows if r is not None), default=0)
    out = []
    for i in range(width):
        vals = [r[i] for r in rows if r is not None and i < len(r) and r[i] is not None]
        out.append(sum(vals) / len(vals) if vals else None)
    return out


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_segment_summary(spark, folder):
    want = []
    for t in pq.read_table(os.path.join(folder, "tracks.parquet")).to_pylist():
        seg = t["segments"]
        loud = [s["loudness_max"] for s in seg if s is not None and s["loudness_max"] is not None]
        want.append(
            (
                t["track_id"],
                len(seg),
                sum(loud) / len(loud) if loud else None,
                max(loud) if loud else None,
                _elementwise_mean([s["timbre"] for s in seg]),
                _elementwise_mean([s["pitches"] for s in seg]),
            )
        )
    assert_same_rows(spark_rows(ej.run_segment_summary(spark, folder)), want, rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_approx_artists_per_year(spark, folder):
    exact = defaultdict(lambda: [0, set()])
    for s in songs(folder):
        exact[s["year"]][0] += 1
        if s["artist_id"] is not None:
            exact[s["year"]][1].add(s["artist_id"])
    got = {r[0]: r for r in spark_rows(cj.run_approx_artists_per_year(spark, folder))}
    assert set(got) == set(exact)
    for year, (n, ids) in exact.items():
        _, n_songs, est = got[year]
        assert n_songs == n
        true = len(ids)
        if true == 0:
            assert est == 0
        elif true < 40:
            assert abs(est - true) <= 2
        else:
            assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_approx_top_terms(spark, folder):
    counts = defaultdict(int)
    total = 0
    for s in songs(folder):
        for t in s["artist_terms"] or []:
            counts[t] += 1
            total += 1
    got = spark_rows(cj.run_approx_top_terms(spark, folder))
    k = 20
    assert len(got) == min(k, len(counts))
    kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
    listed = {t for t, _ in got}
    for t, est in got:
        assert abs(est - counts[t]) <= 0.001 * total
        assert counts[t] >= kth - 0.002 * total
    for t, c in counts.items():
        if c > kth + 0.002 * total:
            assert t in listed


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_approx_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    for s in songs(folder):
        d = s["duration"]
        if d is not None and not math.isnan(d):
            groups[s["year"]].append(d)
    got = {r[0]: r for r in spark_rows(cj.run_approx_duration_quantiles(spark, folder))}
    assert set(got) == set(groups)
    for year, vals in groups.items():
        _, n, *qs = got[year]
        assert n == len(vals)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            assert v in vals
            # With tied durations, the rank of a value is a range.
            below = sum(x < v for x in vals)
            at_most = sum(x <= v for x in vals)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n + 1


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_resample_count(spark, folder):
    (n_input, n_sampled), = spark_rows(cj.run_resample_count(spark, folder))
    assert n_input == len(songs(folder))
    assert abs(n_sampled - 4 * n_input) <= 5 * math.sqrt(4 * n_input) + 1
    (again,) = spark_rows(cj.run_resample_count(spark, folder))
    assert again == (n_input, n_sampled)


def test_year_from_audio(spark):
    folder = FOLDERS[0]
    got = spark_rows(mj.run_year_from_audio(spark, folder))
    latest = {}
    for s in songs(folder):
        key = (s["source_file"], s["song_idx"])
        if s["track_id"] not in latest or key > latest[s["track_id"]][0]:
            latest[s["track_id"]] = (key, s["year"])
    assert len(got) == len(latest)
    assert all(1900 <= p <= 2030 for _, _, p in got)
    labelled = [(latest[t][1], p) for t, _, p in got if latest[t][1] and latest[t][1] > 0]
    years = sorted(y for y, _ in labelled)
    median = years[len(years) // 2]
    mae = sum(abs(y - p) for y, p in labelled) / len(labelled)
    base = sum(abs(y - median) for y, _ in labelled) / len(labelled)
    assert mae <= 1.02 * base
    for t, year, p in got:
        known = latest[t][1]
        assert year == (known if known and known > 0 else p)


def test_song_audio_clusters(spark):
    folder = FOLDERS[0]
    got = spark_rows(mj.run_song_audio_clusters(spark, folder))
    tracks = {s["track_id"] for s in songs(folder)}
    assert sorted(t for t, _, _ in got) == sorted(tracks)
    assert all(0 <= c < 8 and d >= 0 for _, c, d in got)
    assert len({c for _, c, _ in got}) > 1


def test_year_model_reads_only_its_own_columns(spark):
    songs = spark.read.parquet(f"{FOLDERS[0]}/songs.parquet").withColumn("title", F.raise_error(F.lit("titles are not needed")))
    fitted = learn.fit_year_model(songs, max_iter=1)
    assert learn.predict_years(songs, fitted).count() == songs.select("track_id").distinct().count()


def test_sound_clusters_read_only_their_own_columns(spark):
    songs = spark.read.parquet(f"{FOLDERS[0]}/songs.parquet").withColumn("title", F.raise_error(F.lit("titles are not needed")))
    assert learn.sound_clusters(songs)[0].count() == songs.select("track_id").distinct().count()


def test_songs_of_a_track_that_comes_once_are_not_moved(spark):
    songs = spark.createDataFrame([("a", 0, "t"), ("b", 0, "t"), ("a", 1, None), ("b", 1, None), ("a", 2, "u")], "source_file string, song_idx int, track_id string")
    latest = catalogue.dedupe_songs(songs)
    assert sorted(map(tuple, latest.collect())) == [("a", 2, "u"), ("b", 0, "t"), ("b", 1, None)]
    assert "BroadcastHashJoin" in (plan := latest._jdf.queryExecution().toString()) and "LeftAnti" in plan


@pytest.mark.parametrize(
    "run",
    [
        cj.run_artist_term_lists, cj.run_term_cooccurrence, cj.run_count_songs, cj.run_dedupe_songs,
        ej.run_similar_artist_pairs, ej.run_year_backfill, ej.run_tag_backfill, cj.run_unpack_ragged,
        cj.run_pack_ragged, cj.run_doc_validation,
    ],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, sf001, run):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(run(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = spark_rows(run(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, seven)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_presence_never_exceeds_occurrence(spark, folder):
    presence = dict(spark_rows(cj.run_term_presence_counts(spark, folder)))
    occurrence = {t: c for c, t in spark_rows(cj.run_term_occurrence_counts(spark, folder))}
    assert set(presence) == set(occurrence)
    assert all(presence[t] <= occurrence[t] for t in presence)


def test_describe_full_profile_matrices(spark):
    from songlake.operators.catalogue import describe_songs

    # Made-up song with two 12-wide pitch rows and no timbre rows.
    row = ("f.h5", 0, "T1", [[0.0] * 12, [1.0] * 12], [])
    df = spark.createDataFrame(
        [row], "source_file string, song_idx int, track_id string, segments_pitches array<array<double>>, "
        "segments_timbre array<array<double>>"
    )
    got = {r["field"]: (r["n_rows"], r["n_cols"]) for r in describe_songs(df, profile="full").collect()}
    assert got == {"track_id": (None, None), "segments_pitches": (2, 12), "segments_timbre": (0, None)}


def test_projection_and_position_lookups(spark, sf001):
    from songlake.operators import catalogue

    songs = spark.read.parquet(os.path.join(sf001, "songs.parquet"))
    summary = catalogue.summary_profile(songs)
    assert len(summary.columns) == 35 and len(catalogue.analytics_profile(songs).columns) == 42
    with pytest.raises(ValueError, match="unknown song field"):
        catalogue.select_fields(songs, ["get_no_such_field"])
    with pytest.raises(ValueError, match="not in this table"):
        catalogue.select_fields(summary, ["title", "artist_terms"])
    assert catalogue.select_fields(summary, ["get_title", "artist_terms"], skip_missing=True).columns == ["title"]
    first = songs.select("source_file").first()[0]
    one_file = catalogue.songs_at(songs, 0, first).collect()
    assert one_file and all(r["source_file"] == first and r["song_idx"] == 0 for r in one_file)
    assert catalogue.songs_at(songs, 10**6, first).count() == 0
    conformed = catalogue.conform_songs(summary).first()
    assert conformed["artist_terms"] == [] and conformed["sections_confidence"] == []
