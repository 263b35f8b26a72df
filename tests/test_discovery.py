"""Real song containers, the resumable conversion, beat features and the two
neighbour searches, against plain-Python versions."""

from __future__ import annotations

import json
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from songlake import schema
from songlake.operators import  term_learning, term_search
from songlake.plans.report_jobs import song_reports_job
from songlake.session import read_table

UNREADABLE = "unreadable"


@pytest.fixture(scope="module")
def tree(sf001):
    table = pq.read_table(os.path.join(sf001, "song_containers.parquet")).to_pydict()
    return dict(zip(table["path"], table["content"]))


def land(tree, folder) -> None:
    for path, content in tree.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)


def parsed(text: str):
    return json.loads(text, parse_constant=lambda c: c)


def plain_means(beats, segments, duration, values):
    """The double loop over beats and segments."""
    ends = lambda starts: [*starts[1:], duration]
    for a, b in zip(beats, ends(beats)):
        shared = [(min(b, f) - max(a, s), v) for s, f, v in zip(segments, ends(segments), values) if a < b and s < f and min(b, f) > max(a, s)]
        total = sum(w for w, _ in shared)
        yield [sum(w * v[i] for w, v in shared) / total for i in range(12)] if shared else None


def close(a, b) -> bool:
    return (a is None) == (b is None) and (a is None or np.allclose(a, b, atol=1e-9, rtol=0, equal_nan=True))


def as_track(track_id, vector):
    return track_id, [{"timbre": [x + d for x in vector]} for d in (-1.0, 1.0)]


@pytest.mark.parametrize("part_artists", [100, 10_000])
def test_artists_by_terms_match_brute_force(spark, part_artists):
    rng = random.Random(6)
    names = [f"term {i}" for i in range(200)]
    rows = []
    for i in range(400):
        held = {"rock": rng.random(), "pop": rng.random() + 0.5} if i % 3 else {}
        held |= {names[min(199, int(rng.expovariate(0.03)))]: rng.random() for _ in range(rng.randint(0, 12))}
        rows.append((f"a{i}", [{"name": n, "weight": w} for n, w in held.items()]))
    rows += [rows[1], ("a2", [{"name": "rock", "weight": 3.0}, {"name": None, "weight": 1.0}]), ("a3", [{"name": "x", "weight": math.nan}, {"name": "y", "weight": -1.0}, {"name": "z", "weight": None}]), ("lone", [{"name": "only here", "weight": 1.0}]), ("b", None)]
    artists = spark.createDataFrame(rows, "artist_id string, terms array<struct<name:string,weight:double>>").repartition(3)

    vectors = defaultdict(dict)
    for artist, terms in rows:
        for t in terms or []:
            if t["name"] is not None and t["weight"] is not None and 0 < t["weight"] < math.inf:
                vectors[artist][t["name"]] = max(t["weight"], vectors[artist].get(t["name"], 0))
    length = {a: math.sqrt(sum(w * w for w in v.values())) for a, v in vectors.items()}
    alike = lambda a, b: sum(w * vectors[b].get(n, 0) for n, w in vectors[a].items()) / length[a] / length[b]
    got = defaultdict(list)
    for r in term_search.similar_artists_by_terms(artists, part_artists=part_artists).collect():
        got[r.artist_id].append((r.rank, r.similar_id, r.similarity))
    for a in vectors:
        want = sorted((s for b in vectors if b != a and (s := alike(a, b)) > 0), reverse=True)[:10]
        rows_a = sorted(got.pop(a, []))
        assert [r[0] for r in rows_a] == list(range(1, len(want) + 1)) and len({r[1] for r in rows_a} - {a}) == len(want)
        assert np.allclose([r[2] for r in rows_a], want) and np.allclose([r[2] for r in rows_a], [alike(a, r[1]) for r in rows_a])
    assert not got


def test_term_index_scores_searches_together():
    tiny, whole = {"tiny": 1e-60, "rock": 1.0}, {"tiny": 1.0}
    vectors = [whole, tiny, *({"rock": 0.6, f"style {i % 50}": 0.8} for i in range(400)), {"alone": 1.0}]
    rows = [{"artist_id": f"a{i}", "names": list(v), "values": list(v.values())} for i, v in enumerate(vectors)]
    index = term_search.TermIndex(pa.Table.from_pylist(rows))
    assert len(index.matrix) == 1  # only rock is common
    searches = [rows[0], rows[7], rows[-1], {"artist_id": "new", "names": ["unknown", "style 3"], "values": [0.6, 0.8]}]
    got = defaultdict(list)
    for artist, other, score in index.search(searches, 5):
        got[artist].append((other, score))
    assert got.keys() == {"a0", "a7", "new"} and got["a0"] == [("a1", 1e-60)]
    assert len(got["a7"]) == 5 and all(int(o[1:]) % 50 == 7 and o != "a7" and math.isclose(s, 1) for o, s in got["a7"])
    assert len(got["new"]) == 5 and all(int(o[1:]) % 50 == 5 and math.isclose(s, 0.64) for o, s in got["new"])
    assert not list(term_search.TermIndex(pa.Table.from_pylist(rows[:0], pa.schema({"artist_id": pa.string(), "names": pa.list_(pa.string()), "values": pa.list_(pa.float64())}))).search(searches, 5))


def test_clues_travel_as_one_row():
    # The clue b goes on over three batches.
    rows = [("a", [0, 2]), ("b", [1]), ("b", [1, 2]), ("b", [2]), ("b", [0, 2]), ("c", [5])]
    types = pa.schema({"clue": pa.string(), "codes": pa.list_(pa.int32())})
    batches = [pa.RecordBatch.from_pylist([dict(zip(types.names, r)) for r in part], types) for part in (rows[:3], rows[3:4], rows[4:])]
    got = pa.Table.from_batches(term_learning._count_terms(iter(batches))).to_pylist()
    want = [("a", 1, [0, 2], [1, 1]), ("b", 4, [0, 1, 2], [1, 2, 3]), ("c", 1, [5], [1])]
    assert [tuple(r.values()) for r in got] == want


def test_missing_terms_match_plain_sums(spark):
    rng = random.Random(9)
    styles = [[f"style {s} term {i}" for i in range(6)] for s in range(4)]
    rows, tags = [], []
    for i in range(600):
        style = i % 4
        held = rng.sample(styles[style], 4) + ["everywhere"] if i % 5 else rng.choice([None, []])
        near = [f"a{rng.randrange(150) * 4 + style}" for _ in range(rng.randint(0, 6))]
        rows.append((f"a{i}", f"musicbrainz:artist:m{i}" if i % 3 else None, [(n,) for n in near], held and [(t, 1.0, 1.0) for t in held]))
        tags.append((f"m{i}", rng.choice([f"Tag {style}", f"tag {style} ", "", None]), 1))
    rows += [rows[0], rows[1], ("alone", "", None, None), (None, None, None, [("nobody", 1.0, 1.0)]), ("odd", None, [(None,)], [(None, 1.0, 1.0)])]
    artists = spark.createDataFrame(rows, "artist_id string, musicbrainz_id string, similar array<struct<id:string>>, terms array<struct<name:string,frequency:double,weight:double>>")
    tagged = spark.createDataFrame(tags + tags[:9], "artist_mbid string, tag string, tag_count int")

    known, clues = defaultdict(set), defaultdict(set)
    tag_of = {m: t.strip().lower() for m, t, _ in tags if t}
    for artist, mbid, near, terms in rows:
        if artist:
            known[artist] |= {t[0] for t in terms or [] if t[0] is not None}
            clues[artist] |= {artist} | {n for (n,) in near or [] if n}
            if mbid and (tag := tag_of.get(mbid.split(":")[2])):
                clues[artist].add(("tag", tag))
    having = [a for a in known if known[a]]
    share = {t: sum(t in known[a] for a in having) / len(having) for t in set().union(*known.values())}
    got = defaultdict(dict)
    for r in term_learning.missing_terms(artists, tagged, k=5).collect():
        got[r.artist_id][r.rank] = (r.term, r.score)
    assert got.keys() == {a for a in known if not known[a]} >= {"alone", "odd"}
    members = {c: [a for a in having if c in clues[a]] for a in got for c in clues[a]}
    for artist, found in got.items():
        score = lambda t: np.mean([(sum(t in known[a] for a in members[c]) + 10 * share[t]) / (len(members[c]) + 10) for c in clues[artist]])
        want = sorted(map(score, share), reverse=True)[:5]
        assert sorted(found) == [1, 2, 3, 4, 5] and len({t for t, _ in found.values()}) == 5
        assert np.allclose([found[k][1] for k in range(1, 6)], want) and all(math.isclose(score(t), s) for t, s in found.values())
    (quality,) = term_learning.held_out_quality(artists, tagged, k=5).collect()
    assert quality.hidden > 50 and quality.share > 1.3 * quality.baseline
    assert term_learning.missing_terms(artists.where("false"), tagged).count() == 0


def test_all_reports_share_a_stamp_and_one_table(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    paths, lines = song_reports_job(read_table(spark, sf001, "song_docs"), out, "201101020304")
    rows = lines.collect()
    for name, path in paths.items():
        assert path.endswith(f"/{name}_output_201101020304.txt")
        stored = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        mine = [r for r in rows if r.report == name]
        assert stored.count() == len(mine) > 0
        foreign = set(lines.columns) - {"report", *stored.columns}
        assert foreign and all(r[c] is None for r in mine for c in foreign)
    with pytest.raises(FileExistsError):
        song_reports_job(read_table(spark, sf001, "song_docs"), out, "201101020304")
    assert not [p for p in os.listdir(out) if "writing" in p]
