"""JSON document queries against a plain-Python reading of the same files.

The reference reading uses Python's json module, which, like the Spark
source with its options, accepts bare NaN and Infinity.  A field keeps its
value only when the JSON type is right; anything else is NULL.
"""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from songlake import schema
from songlake.plans import catalogue_jobs as cj
from songlake.plans import report_jobs as rj
from songlake.sources import json_docs

from conftest import assert_same_rows, folders, spark_rows

ANALYTICS = schema.PROFILES["analytics"]


def _typed(v, kind):
    if v is None:
        return None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "int":
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        return v if ok else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if not isinstance(v, list):
        return None
    inner = kind[len("array<") : -1]
    out = [_typed(x, inner) for x in v]
    if any(x is not None and y is None for x, y in zip(v, out)):
        return None
    return out


def parse(content: str):
    try:
        v = json.loads(content)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def song_of(element) -> dict:
    el = element if isinstance(element, dict) else {}
    return {n: _typed(el.get("get_" + n), schema.BY_NAME[n].kind) for n in ANALYTICS}


def load_docs(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "song_docs.parquet")).to_pylist()


def doc_songs(folder: str) -> list[dict]:
    rows = []
    for d in load_docs(folder):
        arr = parse(d["content"])
        for i, el in enumerate(arr or []):
            rows.append({**song_of(el), "source_file": d["doc_path"], "song_idx": i})
    return rows


FOLDERS = folders()
IDS = [f.rstrip("/").rsplit("/", 1)[-1] for f in FOLDERS]


def _default(n):
    f = schema.BY_NAME[n]
    if f.is_array:
        return []
    return {"string": "", "int": 0, "double": 0.0}[f.kind]


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_json_to_catalogue(spark, folder):
    got = spark_rows(cj.run_json_to_catalogue(spark, folder))
    want = [
        tuple([s["source_file"], s["song_idx"]] + [s[n] if s[n] is not None else _default(n) for n in ANALYTICS])
        for s in doc_songs(folder)
    ]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_union_songs(spark, folder):
    got = spark_rows(cj.run_union_songs(spark, folder))
    songs = pq.read_table(os.path.join(folder, "songs.parquet")).to_pylist()
    cols = list(ANALYTICS) + ["source_file", "song_idx"]
    want = [tuple(r[c] for c in cols) for r in songs] + [tuple(s[c] for c in cols) for s in doc_songs(folder)]
    assert_same_rows(got, want)


def _year_report(folder):
    groups = Counter()
    keys = set()
    for s in doc_songs(folder):
        k = (s["year"], s["artist_name"])
        keys.add(k)
        groups[k] += s["artist_name"] is not None
    return [(y, n, groups[(y, n)]) for (y, n) in keys]


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_artist_year_report_job(spark, folder):
    assert_same_rows(spark_rows(rj.run_artist_year_report(spark, folder)), _year_report(folder))


def _mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def _hotness(folder):
    groups = defaultdict(list)
    for s in doc_songs(folder):
        groups[s["artist_name"]].append(s)
    return [
        (k, _mean([s["artist_hotttnesss"] for s in v]), _mean([s["duration"] for s in v])) for k, v in groups.items()
    ]


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_artist_hotness_report_job(spark, folder):
    assert_same_rows(spark_rows(rj.run_artist_hotness_report(spark, folder)), _hotness(folder))


def _pairs(folder):
    seen = set()
    for s in doc_songs(folder):
        if s["artist_terms"] is not None:
            seen.add((s["artist_name"], tuple(s["artist_terms"])))
    return seen


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_term_reports(spark, folder):
    presence, occurrence = Counter(), Counter()
    for _, terms in _pairs(folder):
        for t in set(terms):
            presence[t] += 1
        for t in terms:
            occurrence[t] += 1
    assert_same_rows(spark_rows(rj.run_term_presence_report(spark, folder)), list(presence.items()))
    assert_same_rows(
        spark_rows(rj.run_term_occurrence_text(spark, folder)), [(c, t) for t, c in occurrence.items()]
    )


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_similar_artist_lists_job(spark, folder):
    triples = {
        (s["artist_name"], s["artist_id"], None if s["similar_artists"] is None else tuple(s["similar_artists"]))
        for s in doc_songs(folder)
    }
    want = [(n, lst) for n, _, lst in triples]
    assert_same_rows(spark_rows(rj.run_similar_artist_lists(spark, folder)), want)


def _incomplete(element) -> bool:
    if not isinstance(element, dict):
        return True
    for n in ANALYTICS:
        key = "get_" + n
        if key not in element:
            return True
        v = element[key]
        if v is not None and _typed(v, schema.BY_NAME[n].kind) is None:
            return True
    return False


def validation_rows(folder: str) -> list[tuple]:
    docs = load_docs(folder)
    first = {}
    for d in sorted(docs, key=lambda d: (d["modified_at"], d["doc_path"])):
        first.setdefault(d["content"], d["doc_path"])
    out = []
    for d in docs:
        arr = parse(d["content"])
        status = "corrupt" if arr is None else ("empty" if not arr else "ok")
        n = None if arr is None else len(arr)
        bad = None if arr is None else sum(_incomplete(e) for e in arr)
        dup = first[d["content"]]
        out.append((d["doc_path"], status, n, bad, None if dup == d["doc_path"] else dup))
    return out


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_doc_validation_report(spark, folder):
    assert_same_rows(spark_rows(cj.run_doc_validation(spark, folder)), validation_rows(folder))


def test_parse_edge_cases(spark):
    # Made-up documents covering the odd shapes a file can have.
    docs = [
        ("a.json", '[{"get_track_id": "T1", "get_year": "1999", "get_duration": NaN}]'),
        ("b.json", "[]"),
        ("c.json", '[{"get_track_id": "T2"}'),
        ("d.json", '{"get_track_id": "T3"}'),
        ("e.json", '[{}, {"get_title": "caf\\u00e9"}]'),
        ("f.json", '[{"get_track_id": "T4"}] trailing'),
        ("g.json", '\n  [ {"get_year": 2001} ]\n'),
    ]
    df = spark.createDataFrame(
        [(p, None, c) for p, c in docs], "doc_path string, modified_at timestamp, content string"
    )
    songs = {(r["source_file"], r["song_idx"]): r for r in json_docs.songs_from_docs(df).collect()}
    assert songs[("a.json", 0)]["year"] is None
    assert songs[("a.json", 0)]["duration"] != songs[("a.json", 0)]["duration"]  # NaN
    assert songs[("e.json", 1)]["title"] == "café"
    assert songs[("e.json", 0)]["track_id"] is None
    assert songs[("g.json", 0)]["year"] == 2001
    assert {k[0] for k in songs} == {"a.json", "e.json", "g.json"}
    status = {r["doc_path"]: r["status"] for r in json_docs.with_parsed_songs(df).collect()}
    assert status == {
        "a.json": "ok", "b.json": "empty", "c.json": "corrupt", "d.json": "corrupt",
        "e.json": "ok", "f.json": "corrupt", "g.json": "ok",
    }


def test_json_lines_and_inferred_reads(spark):
    from songlake.session import scratch_path

    folder = scratch_path(spark, "jsonl")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    # Made-up songs, one per line, the second with a quoted year.
    with open(os.path.join(local, "part.json"), "w", encoding="utf-8") as f:
        f.write('{"get_track_id": "T1", "get_year": 2001}\n{"get_track_id": "T2", "get_year": "1999"}\n')
    rows = sorted(
        (r["track_id"], r["year"]) for r in json_docs.read_song_json(spark, folder, lines=True).collect()
    )
    assert rows == [("T1", 2001), ("T2", None)]
    inferred = json_docs.read_song_json(spark, folder, infer=True, lines=True)
    assert set(inferred.columns) >= {"get_track_id", "get_year"}


def test_wrong_json_types_are_null(spark):
    # Made-up document: every value below has the wrong JSON type except
    # the year and the bare NaN; the second element is not an object.
    content = (
        '[{"get_title": 12, "get_artist_name": ["x"], "get_year": 2001, "get_duration": "NaN",'
        ' "get_tempo": NaN, "get_artist_terms": ["rock", 1], "get_similar_artists": "AR1",'
        ' "get_key": 5.5, "get_artist_mbtags_count": [1, 2]}, 7]'
    )
    df = spark.createDataFrame([("w.json", None, content)], "doc_path string, modified_at timestamp, content string")
    rows = {r["song_idx"]: r for r in json_docs.songs_from_docs(df).collect()}
    first = rows[0]
    assert first["title"] is None and first["artist_name"] is None and first["duration"] is None
    assert first["artist_terms"] is None and first["similar_artists"] is None and first["key"] is None
    assert first["year"] == 2001 and first["tempo"] != first["tempo"] and first["artist_mbtags_count"] == [1, 2]
    assert all(rows[1][n] is None for n in ANALYTICS)
    (report,) = json_docs.validate_docs(df).collect()
    assert (report["status"], report["n_songs"], report["n_incomplete"]) == ("ok", 2, 2)
