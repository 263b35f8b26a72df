"""Container ingest and ragged arrays on small containers built here.

All containers are made up for the test: ``.npz`` archives in the
group/offset layout (one song, several songs with tags, a summary without
arrays, zero songs, corrupt bytes), plus stray files that must be skipped.
"""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songlake.operators import ragged
from songlake.session import scratch_path


def _songs_table(rows, fields):
    dtype = [(name, kind) for name, kind in fields]
    table = np.zeros(len(rows), dtype=dtype)
    for i, row in enumerate(rows):
        for name, _ in fields:
            table[name][i] = row[name]
    return table


def _offsets(lists):
    if not lists:
        return np.zeros(0, np.int64)
    return np.concatenate([[0], np.cumsum([len(x) for x in lists])[:-1]]).astype(np.int64)


def make_container(songs: list[dict], with_arrays: bool = True) -> bytes:
    n = len(songs)
    meta_fields = [("artist_id", "U32"), ("artist_name", "U64"), ("title", "U64"), ("artist_hotttnesss", "f8")]
    ana_fields = [("track_id", "U32"), ("duration", "f8"), ("key", "i4")]
    mb_fields = [("year", "i4")]
    out = {}
    if with_arrays:
        terms = [s["terms"] for s in songs]
        tags = [s["tags"] for s in songs]
        sec = [s["sections"] for s in songs]
        meta_fields.append(("idx_artist_terms", "i8"))
        mb_fields.append(("idx_artist_mbtags", "i8"))
        ana_fields.append(("idx_sections_confidence", "i8"))
        for s, a, b, c in zip(songs, _offsets(terms), _offsets(tags), _offsets(sec)):
            s["idx_artist_terms"], s["idx_artist_mbtags"], s["idx_sections_confidence"] = a, b, c
        out["metadata/artist_terms"] = np.array([t for x in terms for t in x], dtype="U16")
        out["metadata/artist_terms_freq"] = np.array([0.5 for x in terms for _ in x])
        out["metadata/artist_terms_weight"] = np.array([0.25 for x in terms for _ in x])
        out["musicbrainz/artist_mbtags"] = np.array([t for x in tags for t in x], dtype="U16")
        out["musicbrainz/artist_mbtags_count"] = np.array([1 for x in tags for _ in x], dtype=np.int32)
        out["analysis/sections_confidence"] = np.array([v for x in sec for v in x], dtype=np.float64)
    out["metadata/songs"] = _songs_table(songs, meta_fields)
    out["analysis/songs"] = _songs_table(songs, ana_fields)
    out["musicbrainz/songs"] = _songs_table(songs, mb_fields)
    buf = io.BytesIO()
    np.savez(buf, **out)
    return buf.getvalue()


def song(i, terms=(), tags=(), sections=()):
    return {
        "artist_id": f"AR{i}", "artist_name": f"Name {i}", "title": f"Title {i}", "artist_hotttnesss": i / 4,
        "track_id": f"TR{i}", "duration": 100.0 + i, "key": i % 12, "year": 1990 + i,
        "terms": list(terms), "tags": list(tags), "sections": list(sections),
    }


@pytest.fixture(scope="module")
def tree(spark):
    root = scratch_path(spark, "containers")
    base = root[len("file:"):] if root.startswith("file:") else root
    files = {
        "data/A/TR1.h5": make_container([song(1, ["rock", "pop"], ["80s"], [0.5, 1.0])]),
        "agg/AG1.h5": make_container(
            [song(2, ["jazz"], ["a", "b"], []), song(3, [], [], [0.25, 0.75, 1.25]), song(4, ["x"], [], [])]
        ),
        "agg/SUMMARY.h5": make_container([song(5), song(6)], with_arrays=False),
        "agg/EMPTY.h5": make_container([]),
        "data/B/BROKEN.h5": b"made-up corrupt bytes",
        "data/B/TR9.h5.bak": make_container([song(9)]),
        "data/B/TR8.H5": make_container([song(8)]),
    }
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(base, rel)), exist_ok=True)
        with open(os.path.join(base, rel), "wb") as f:
            f.write(data)
    return root


def test_fixture_ragged_case(spark):
    rows = [("f.h5", i, v) for i, v in enumerate([[0.5, 1.0], [], [0.25, 0.75, 1.25], []])]
    songs = spark.createDataFrame(rows, "source_file string, song_idx int, sections_confidence array<double>")
    offsets, values = ragged.pack_ragged(songs, "sections_confidence")
    assert [r["start_offset"] for r in offsets.orderBy("song_idx").collect()] == [0, 2, 2, 5]
    field = F.lit("sections_confidence")
    back = ragged.unpack_ragged(offsets.withColumn("field", field), values.withColumn("field", field))
    assert [r["values"] for r in back.orderBy("song_idx").collect()] == [[0.5, 1.0], [], [0.25, 0.75, 1.25], []]


arrays = st.lists(st.lists(st.floats(allow_nan=False, width=32), max_size=4), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None)
@given(files=st.lists(arrays, min_size=1, max_size=3))
def test_pack_then_unpack_round_trip(spark, files):
    rows = [(f"f{j}.h5", i, v) for j, lists in enumerate(files) for i, v in enumerate(lists)]
    songs = spark.createDataFrame(rows, "source_file string, song_idx int, sections_confidence array<double>")
    offsets, values = ragged.pack_ragged(songs, "sections_confidence")
    field = F.lit("sections_confidence")
    # Tiny buckets make songs span several buckets.
    back = ragged.unpack_ragged(offsets.withColumn("field", field), values.withColumn("field", field), bucket_size=2)
    got = {(r["source_file"], r["song_idx"]): r["values"] for r in back.collect()}
    assert got == {(f, i): list(v) for f, i, v in rows}


def test_unpack_range_without_values(spark):
    # Made-up exchange where the first song's range has lost its values.
    offsets = spark.createDataFrame(
        [("f", 0, "x", 0), ("f", 1, "x", 3), ("g", 0, "x", 0)],
        "source_file string, song_idx int, field string, start_offset long",
    )
    values = spark.createDataFrame([("f", "x", 4, 2.0), ("f", "x", 3, 1.0)], "source_file string, field string, pos long, value double")
    got = {(r[0], r[1]): r[3] for r in ragged.unpack_ragged(offsets, values).collect()}
    assert got == {("f", 0): [], ("f", 1): [1.0, 2.0], ("g", 0): []}


@settings(max_examples=10, deadline=None)
@given(files=st.lists(arrays, min_size=1, max_size=3))
def test_round_trip_with_small_blocks(spark, files):
    rows = [(f"f{j}.h5", i, v) for j, lists in enumerate(files) for i, v in enumerate(lists)]
    songs = spark.createDataFrame(rows, "source_file string, song_idx int, sections_confidence array<double>")
    # Blocks of two songs make every running total and next offset cross blocks.
    offsets, values = ragged.pack_ragged(songs, "sections_confidence", block_size=2)
    field = F.lit("sections_confidence")
    back = ragged.unpack_ragged(
        offsets.withColumn("field", field), values.withColumn("field", field), bucket_size=3, block_size=2
    )
    got = {(r["source_file"], r["song_idx"]): r["values"] for r in back.collect()}
    assert got == {(f, i): list(v) for f, i, v in rows}
