"""Graph analyses against brute-force Python versions on the same edges."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from songlake.operators import similarity
from songlake.plans import entity_jobs as ej

from conftest import assert_same_rows, folders, spark_rows

FOLDERS = folders()
IDS = [f.rstrip("/").rsplit("/", 1)[-1] for f in FOLDERS]


def graph(folder: str):
    rows = pq.read_table(os.path.join(folder, "artists.parquet")).to_pylist()
    vertices, edges = set(), set()
    for r in rows:
        if r["artist_id"] is not None:
            vertices.add(r["artist_id"])
        for s in r["similar"] or []:
            if s is None or s["id"] is None:
                continue
            vertices.add(s["id"])
            if r["artist_id"] is not None and s["id"] != r["artist_id"]:
                edges.add((r["artist_id"], s["id"]))
    return rows, vertices, edges


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in vertices:
        members[find(v)].append(v)
    out = []
    for group in members.values():
        cid = min(group)
        out += [(v, cid, len(group)) for v in group]
    return out


def pagerank(vertices, edges, d=0.85, iters=300):
    vs = sorted(vertices)
    n = len(vs)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {v: 1.0 / n for v in vs}
    for _ in range(iters):
        dangling = sum(rank[v] for v in vs if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in vs}
        for a in vs:
            for b in out[a]:
                new[b] += d * rank[a] / len(out[a])
        rank = new
    return rank


def hops(edges, source):
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    dist = {source: 0}
    q = deque([source])
    while q:
        a = q.popleft()
        for b in out[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                q.append(b)
    return dist


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_components(spark, folder):
    _, vertices, edges = graph(folder)
    got = spark_rows(ej.run_similar_artist_components(spark, folder))
    assert_same_rows(got, components(vertices, edges))


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_pagerank(spark, folder):
    _, vertices, edges = graph(folder)
    want = pagerank(vertices, edges)
    got = dict(spark_rows(ej.run_similar_artist_pagerank(spark, folder)))
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-4 * r, (v, got[v], r)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_hops(spark, folder):
    rows, _, edges = graph(folder)
    best = min((r for r in rows if r["artist_id"] is not None), key=lambda r: (-len(r["similar"]), r["artist_id"]))
    want = hops(edges, best["artist_id"])
    assert_same_rows(spark_rows(ej.run_similar_artist_hops(spark, folder)), list(want.items()))


def test_components_on_long_chain_and_isolated(spark):
    # Made-up graph: a 300-vertex path in shuffled id order, a star, a loner.
    import random

    ids = [f"A{i:04d}" for i in range(300)]
    random.Random(7).shuffle(ids)
    lists = {a: [{"id": b}] for a, b in zip(ids, ids[1:])}
    lists["S0"] = [{"id": f"S{i}"} for i in range(1, 6)]
    lists["LONE"] = []
    rows = [(a, sim, []) for a, sim in lists.items()]
    artists = spark.createDataFrame(rows, "artist_id string, similar array<struct<id:string>>, terms array<struct<name:string,frequency:double,weight:double>>")
    vertices = set(lists) | {s["id"] for v in lists.values() for s in v}
    edges = {(a, s["id"]) for a, v in lists.items() for s in v}
    got = spark_rows(similarity.similar_artist_components(artists))
    assert_same_rows(got, components(vertices, edges))
