"""The similar-artist graph.

Each artist lists up to 100 similar artist ids, in source order.  These
operators resolve the lists into edges and run graph analyses over them:
degrees, reciprocal pairs, dangling ids, connected components, PageRank and
shortest hop counts.

Iterative algorithms run as a loop of DataFrame rounds.  Every round is
materialised with a reliable checkpoint (:func:`songlake.session.cut_lineage`),
so plans stay short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.session import cut_lineage

# ------------------------------------------------------------ list operators


def similar_artist_lists(
    songs: DataFrame, name: str = "artist_name", artist_id: str = "artist_id", similar: str = "similar_artists"
) -> DataFrame:
    """Distinct ``(name, id, list)`` triples, then the id dropped with no
    second distinct: a name shared by two ids gives repeated rows."""
    return songs.select(name, artist_id, similar).distinct().select(name, similar)


def _artist_names(songs: DataFrame) -> DataFrame:
    """Per artist id, the smallest non-NULL name (binary order)."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"))
    )


def similar_artist_pairs(songs: DataFrame, how: str = "left") -> DataFrame:
    """Named directed edges ``(artist_id, artist_name, pos, similar_id, similar_name)``.

    One row per distinct (artist_id, pos, similar_id); pos is 0-based.  Lists
    are deduplicated before they are exploded, so an artist repeated on many
    songs fans out once.  Unknown similar ids keep a NULL name (``how="left"``).
    """
    lists = (
        songs.where(F.col("artist_id").isNotNull() & F.col("similar_artists").isNotNull())
        .select("artist_id", "similar_artists")
        .distinct()
    )
    edges = lists.select("artist_id", F.posexplode("similar_artists").alias("pos", "similar_id")).distinct()
    # Stored, so that the joins can split an artist that most lists name.
    names = cut_lineage(_artist_names(songs))
    similar_names = names.select(F.col("artist_id").alias("similar_id"), F.col("artist_name").alias("similar_name"))
    return (
        edges.join(names, "artist_id", "left")
        .join(similar_names, "similar_id", how)
        .select("artist_id", "artist_name", F.col("pos").cast("int").alias("pos"), "similar_id", "similar_name")
    )


def top_similar_artists(artists: DataFrame, k: int = 100) -> DataFrame:
    """The ids of each artist's first ``k`` similar artists, in source order,
    with the full list length."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ids = F.col("similar").getField("id")
    return artists.select(
        "artist_id",
        F.coalesce(F.slice(ids, 1, k), F.array().cast("array<string>")).alias("similar_ids"),
        F.size("similar").cast("int").alias("n_similar"),
    )


# -------------------------------------------------------------------- graph


def similar_edges(artists: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` from the similar lists; self
    links and NULL ids dropped."""
    return (
        artists.select(F.col("artist_id").alias("src"), F.explode(F.col("similar").getField("id")).alias("dst"))
        .where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def graph_vertices(artists: DataFrame) -> DataFrame:
    """Every artist id and every id found in a similar list."""
    own = artists.select(F.col("artist_id").alias("id"))
    listed = artists.select(F.explode(F.col("similar").getField("id")).alias("id"))
    return own.unionByName(listed).where(F.col("id").isNotNull()).distinct()


def dangling_similar_ids(artists: DataFrame) -> DataFrame:
    """Listed ids that match no artist, with the distinct artists listing each."""
    listed = artists.select("artist_id", F.explode(F.col("similar").getField("id")).alias("similar_id")).where(
        F.col("similar_id").isNotNull()
    )
    known = artists.select(F.col("artist_id").alias("similar_id")).distinct()
    return (
        listed.join(known, "similar_id", "left_anti")
        .groupBy("similar_id")
        .agg(F.count_distinct("artist_id").cast("bigint").alias("n_referrers"))
    )


def reciprocal_similar_pairs(artists: DataFrame) -> DataFrame:
    """Unordered pairs ``artist_a < artist_b`` that list each other."""
    e = similar_edges(artists)
    back = e.select(F.col("src").alias("dst"), F.col("dst").alias("src"))
    return (
        e.where(F.col("src") < F.col("dst"))
        .join(back, ["src", "dst"], "left_semi")
        .select(F.col("src").alias("artist_a"), F.col("dst").alias("artist_b"))
    )


def similar_artist_degree(artists: DataFrame) -> DataFrame:
    """Out- and in-degree of every listed artist id over distinct edges."""
    e = similar_edges(artists)
    out_deg = e.groupBy(F.col("src").alias("artist_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("dst").alias("artist_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    ids = artists.select("artist_id").distinct()
    return ids.join(out_deg, "artist_id", "left").join(in_deg, "artist_id", "left").select(
        "artist_id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def _undirected(e: DataFrame) -> DataFrame:
    """Each undirected edge once, as (u, v) with u > v."""
    return e.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components, ignoring edge direction.

    Alternates the large-star and small-star rounds of Kiveris et al.
    (2014), which converge in O(log^2 n) rounds, far fewer than label
    propagation needs on long chains.  At the end every vertex points to the
    smallest vertex id of its component.

    Returns ``(id, component)``.
    """
    e = cut_lineage(_undirected(edges))  # (u, v), u > v
    while True:
        # Large star: connect every larger neighbour of u to u's smallest
        # neighbour (or u itself).
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Stored, so that the join can split the edges of a hub.
        m = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        # Small star: connect u and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(m2, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(m2.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct()
        )
        nxt = cut_lineage(small)
        # Converged when the edge set did not change: one full outer join of
        # the stored old and new edge sets, stopped at the first difference.
        diff = (
            nxt.withColumn("_n", F.lit(1))
            .join(e.withColumn("_o", F.lit(1)), ["u", "v"], "full_outer")
            .where(F.col("_n").isNull() | F.col("_o").isNull())
        )
        changed = diff.limit(1).count()
        e = nxt
        if changed == 0:
            break
    star = e.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
    return (
        vertices.select("id")
        .join(star, "id", "left")
        .select("id", F.coalesce(F.least("component", "id"), F.col("id")).alias("component"))
    )


def similar_artist_components(artists: DataFrame) -> DataFrame:
    """``(artist_id, component_id, component_size)`` for every vertex."""
    comp = connected_components(graph_vertices(artists), similar_edges(artists))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 5,
) -> DataFrame:
    """PageRank by power iteration; vertices without out-edges spread their
    rank evenly over all vertices.  Returns ``(id, rank)``; ranks sum to 1.

    Iteration stops once no rank changes by more than ``tol`` (relative) in
    a round; the distance to the fixed point is then below
    ``tol * damping / (1 - damping)``, about 6e-6 with the defaults.

    The edge table carries each edge's weight 1/outdeg(src) and is kept
    partitioned by source, so each round shuffles only the rank vector.
    """
    spark = vertices.sparkSession
    verts = cut_lineage(vertices.select("id"))
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    wedges = (
        edges.join(outdeg, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
        .repartition("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sinks = cut_lineage(verts.join(outdeg.withColumnRenamed("src", "id"), "id", "left_anti"))
    ranks = cut_lineage(verts.withColumn("rank", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    for i in count(1):
        # Rank held by vertices without out-edges: one number per round.
        dangling = ranks.join(sinks, "id", "left_semi").agg(F.sum("rank")).first()[0] or 0.0
        contrib = (
            wedges.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new = verts.join(contrib, "id", "left").select(
            "id",
            (F.lit(base + damping * dangling / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
        )
        new = cut_lineage(new)
        converged = False
        if i % check_every == 0:
            delta = (
                new.join(ranks.withColumnRenamed("rank", "old"), "id")
                .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")))
                .first()[0]
            )
            converged = delta is not None and delta < tol
        ranks = new
        if converged:
            break
    wedges.unpersist()
    return ranks


def similar_artist_pagerank(artists: DataFrame) -> DataFrame:
    """``(artist_id, rank)`` over the directed similar-artist graph."""
    ranks = pagerank(graph_vertices(artists), similar_edges(artists))
    return ranks.select(F.col("id").alias("artist_id"), "rank")


def shortest_hops(vertices: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Breadth-first search from ``source`` over directed edges.

    Returns ``(id, hops)`` for every reachable vertex, the source at 0.  Each
    round expands only the newest frontier and is checkpointed.
    """
    frontier = cut_lineage(vertices.where(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("hops")))
    visited = frontier
    adjacency = cut_lineage(edges.select(F.col("src").alias("id"), "dst"))
    for depth in count(1):
        reached = (
            frontier.join(adjacency, "id")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
            .select("id", F.lit(depth).alias("hops"))
        )
        frontier = cut_lineage(reached)
        if frontier.isEmpty():
            return visited
        # Every frontier is stored, so the union of them reads stored files.
        visited = visited.unionByName(frontier)


def hop_source(artists: DataFrame) -> str | None:
    """The artist with the longest similar list, ties by smallest id."""
    row = (
        artists.select("artist_id", F.size("similar").alias("n"))
        .where(F.col("artist_id").isNotNull())
        .orderBy(F.desc("n"), F.asc("artist_id"))
        .first()
    )
    return None if row is None else row["artist_id"]


def similar_artist_hops(artists: DataFrame, source: str | None = None) -> DataFrame:
    """``(artist_id, hops)``: shortest directed link count from ``source``
    (by default the artist with the longest similar list)."""
    if source is None:
        source = hop_source(artists)
    verts = graph_vertices(artists)
    if source is None:
        return verts.select(F.col("id").alias("artist_id"), F.lit(0).alias("hops")).limit(0)
    hops = shortest_hops(verts, similar_edges(artists), source)
    return hops.select(F.col("id").alias("artist_id"), F.col("hops").cast("int").alias("hops"))


SIMILAR_ARTIST_PAIRS_SQL = """
WITH lists AS (
  SELECT DISTINCT artist_id, similar_artists FROM songs
  WHERE artist_id IS NOT NULL AND similar_artists IS NOT NULL
),
pos AS (SELECT artist_id, similar_artists, unnest(range(len(similar_artists))) AS i FROM lists),
edges AS (SELECT DISTINCT artist_id, i::INT AS pos, similar_artists[i + 1] AS similar_id FROM pos),
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM songs WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT e.artist_id, n1.artist_name, e.pos, e.similar_id, n2.artist_name AS similar_name
FROM edges e LEFT JOIN names n1 ON n1.artist_id = e.artist_id LEFT JOIN names n2 ON n2.artist_id = e.similar_id
"""

_EDGES_SQL = """
edges AS (
  SELECT DISTINCT artist_id AS src, id AS dst
  FROM (SELECT artist_id, unnest(list_transform("similar", lambda x: x.id)) AS id FROM artists)
  WHERE id IS NOT NULL AND artist_id IS NOT NULL AND id <> artist_id
)"""

DANGLING_SIMILAR_IDS_SQL = """
WITH listed AS (SELECT artist_id, unnest(list_transform("similar", lambda x: x.id)) AS similar_id FROM artists)
SELECT similar_id, count(DISTINCT artist_id)::BIGINT AS n_referrers
FROM listed
WHERE similar_id IS NOT NULL
  AND similar_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
GROUP BY similar_id
"""

RECIPROCAL_SIMILAR_PAIRS_SQL = (
    "WITH"
    + _EDGES_SQL
    + """
SELECT a.src AS artist_a, a.dst AS artist_b
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""
)

SIMILAR_ARTIST_DEGREE_SQL = (
    "WITH"
    + _EDGES_SQL
    + """,
ids AS (SELECT DISTINCT artist_id FROM artists)
SELECT i.artist_id,
       (SELECT count(*) FROM edges e WHERE e.src = i.artist_id)::BIGINT AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dst = i.artist_id)::BIGINT AS in_degree
FROM ids i
"""
)

TOP_SIMILAR_ARTISTS_SQL = """
SELECT artist_id, list_transform(list_slice("similar", 1, 10), lambda x: x.id) AS similar_ids, len("similar")::INT AS n_similar
FROM artists
"""

SIMILAR_ARTIST_LISTS_SQL = """
SELECT artist_name, similar_artists FROM (SELECT DISTINCT artist_name, artist_id, similar_artists FROM songs)
"""
