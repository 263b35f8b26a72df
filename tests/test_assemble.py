"""Song assembly from entity tables built here (made-up records)."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from songlake.operators import assemble

TRACK = (
    "TR1", "SO1", "Ada", "First", None, "7digital:track:42", "playme:release:9", 22050, "md5", 200.0, 0.1, 5, 0.5,
    -7.5, 1, 0.6, 190.0, 120.0, 4, 0.9,
    [(0.0, 0.5, [0.1] * 12, [1.0] * 12, -3.0, 0.05, -20.0)], [(0.0, 0.7)], [(0.0, 0.8), (0.5, 0.9)], [(0.0, 1.0)], [],
)
TRACKS_SCHEMA = (
    "track_id string, song_id string, artist string, release string, title string, foreign_id string, "
    "foreign_release_id string, analysis_sample_rate int, audio_md5 string, duration double, end_of_fade_in double, "
    "key int, key_confidence double, loudness double, mode int, mode_confidence double, start_of_fade_out double, "
    "tempo double, time_signature int, time_signature_confidence double, "
    "segments array<struct<start:double,confidence:double,pitches:array<double>,timbre:array<double>,"
    "loudness_max:double,loudness_max_time:double,loudness_start:double>>, "
    "sections array<struct<start:double,confidence:double>>, beats array<struct<start:double,confidence:double>>, "
    "bars array<struct<start:double,confidence:double>>, tatums array<struct<start:double,confidence:double>>"
)
SONG_INFO_SCHEMA = (
    "song_id string, artist_id string, artist_name string, title string, artist_familiarity double, "
    "artist_hotttnesss double, song_hotttnesss double, "
    "artist_location struct<latitude:double,longitude:double,location:string>, "
    "audio_summary struct<danceability:double,energy:double>"
)
ARTISTS_SCHEMA = (
    "artist_id string, musicbrainz_id string, playme_id string, sevendigital_id string, "
    "similar array<struct<id:string>>, terms array<struct<name:string,frequency:double,weight:double>>"
)


def test_assemble_songs_full_rows(spark):
    tracks = spark.createDataFrame([TRACK, ("TR2", "SO9") + TRACK[2:]], TRACKS_SCHEMA)
    info = spark.createDataFrame(
        [("SO1", "AR1", "Other name", "Other title", 0.7, 0.4, 0.3, None, None)], SONG_INFO_SCHEMA
    )
    artist = ("AR1", "musicbrainz:artist:abc", "playme:artist:7", None, [("AR2",), ("AR1",)], [("rock", 0.9, 0.8)])
    artists = spark.createDataFrame([artist, artist], ARTISTS_SCHEMA)  # fetched twice
    rows = assemble.assemble_songs(tracks, info, artists).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["track_id"], r["artist_name"], r["title"], r["release"]) == ("TR1", "Ada", "", "First")
    assert (r["artist_mbid"], r["artist_playmeid"], r["artist_7digitalid"]) == ("abc", 7, -1)
    assert (r["track_7digitalid"], r["release_7digitalid"]) == (42, -1)
    assert r["similar_artists"] == ["AR2", "AR1"] and r["artist_terms"] == ["rock"]
    assert r["artist_location"] == "" and r["artist_latitude"] is None and r["danceability"] == 0.0
    assert r["segments_pitches"] == [[0.1] * 12] and r["beats_confidence"] == [0.8, 0.9] and r["tatums_start"] == []


def test_year_tiers_and_blank_keys(spark):
    # Made-up songs and release rows exercising the tier order.
    songs = spark.createDataFrame(
        [
            ("f", 0, "T1", "mb1", "Ada", "Song", "Album"),
            ("f", 1, "T2", "", "Ada", "Song", "Album"),
            ("f", 2, "T3", "", "", "Song", "Album"),
            ("f", 3, "T4", None, "Cy", "Other", "Nothing"),
        ],
        "source_file string, song_idx int, track_id string, artist_mbid string, artist_name string, "
        "title string, release string",
    )
    releases = spark.createDataFrame(
        [
            ("mb1", "Ada", "Song", "X", 2005),
            ("mb1", "Ada", "Song", "X", 2003),
            ("mb1", "Ada", "Y", "Album", 1990),
            ("", "Ada", "Song", "Z", 1999),
            ("", "", "Song", "Album", 1950),
            ("mb2", "Cy", "Other", "Q", 0),
            ("mb2", "Cy", "Other", "Q", None),
        ],
        "artist_mbid string, artist_name string, title string, release string, year int",
    )
    got = {r["track_id"]: r["year"] for r in assemble.year_backfill(songs, releases).collect()}
    assert got == {"T1": 2003, "T2": 1999, "T3": 0, "T4": 0}


def test_tags_top_twenty_by_count_then_tag(spark):
    songs = spark.createDataFrame(
        [("f", 0, "T1", "mb1"), ("f", 1, "T2", ""), ("f", 2, "T3", None)],
        "source_file string, song_idx int, track_id string, artist_mbid string",
    )
    rows = [("mb1", f"t{i:02d}", i % 5) for i in range(30)] + [("mb1", "t00", 9), ("mb1", "x", None), ("", "rock", 99)]
    tags = spark.createDataFrame(rows, "artist_mbid string, tag string, tag_count int")
    got = {r["track_id"]: (r["artist_mbtags"], r["artist_mbtags_count"]) for r in assemble.tag_backfill(songs, tags).collect()}
    names, counts = got["T1"]
    assert len(names) == 20 and names[0] == "t00" and counts[0] == 9
    assert counts == sorted(counts, reverse=True)
    assert names[1:7] == ["t04", "t09", "t14", "t19", "t24", "t29"]
    assert got["T2"] == ([], []) and got["T3"] == ([], [])


def test_every_field_equals_a_plain_build(spark, sf001):
    """Each assembled song against a plain-Python one from the same entities."""

    def plain(name):
        return pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()

    def token(text, space=None):
        parts = (text or "").split(":")
        return parts[2] if len(parts) > 2 and space in (None, parts[0]) else ""

    def number(text, space=None):
        found = re.fullmatch(r"[+-]?[0-9]+", token(text, space))
        return int(found[0]) if found and abs(int(found[0])) < 2**31 else -1

    info = {s["song_id"]: s for s in plain("song_info")}
    records = {}
    for artist in plain("artists"):
        records.setdefault(artist["artist_id"], []).append(artist)
    want = {}
    for t in plain("tracks"):
        song = info.get(t["song_id"])
        if song is None or song["artist_id"] not in records:
            continue
        place, summary = song["artist_location"] or {}, song["audio_summary"] or {}
        row = {c: t[c] for c in (
            "song_id", "audio_md5", "analysis_sample_rate", "duration", "end_of_fade_in", "key", "key_confidence", "loudness",
            "mode", "mode_confidence", "start_of_fade_out", "tempo", "time_signature", "time_signature_confidence",
        )}
        row |= {c: song[c] for c in ("artist_id", "artist_familiarity", "artist_hotttnesss", "song_hotttnesss")}
        row |= {"artist_latitude": place.get("latitude"), "artist_longitude": place.get("longitude"), "artist_location": place.get("location") or ""}
        row |= {c: summary.get(c) or 0.0 for c in ("danceability", "energy")}
        row |= {"artist_name": t["artist"] or "", "title": t["title"] or "", "release": t["release"] or ""}
        row |= {"track_7digitalid": number(t["foreign_id"], "7digital"), "release_7digitalid": number(t["foreign_release_id"], "7digital")}
        row |= {name: [s[part] for s in t["segments"]] for name, part in assemble.SEGMENT_FIELDS}
        row |= {f"{g}_{part}": [e[part] for e in t[g]] for g in assemble.RHYTHM_GROUPS for part in ("start", "confidence")}
        # An artist may have been fetched with different records; one of them counts, whole.
        want[t["track_id"]] = [
            row | {
                "artist_mbid": token(a["musicbrainz_id"]), "artist_playmeid": number(a["playme_id"]), "artist_7digitalid": number(a["sevendigital_id"]),
                "similar_artists": [s["id"] for s in a["similar"]], "artist_terms": [x["name"] for x in a["terms"]],
                "artist_terms_freq": [x["frequency"] for x in a["terms"]], "artist_terms_weight": [x["weight"] for x in a["terms"]],
            }
            for a in records[song["artist_id"]]
        ]
    tables = [spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("tracks", "song_info", "artists")]
    got = {r["track_id"]: r.asDict(recursive=True) for r in assemble.assemble_songs(*tables).collect()}
    assert set(got) == set(want)
    for track, row in got.items():
        del row["track_id"]
        assert repr(sorted(row.items())) in [repr(sorted(w.items())) for w in want[track]]
