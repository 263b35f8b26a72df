"""Artists that are described by alike terms.

Every artist is a vector of term weights, and likeness is the cosine of two
such vectors.  An inverted index over the artists answers the searches.  All
artists get a rough score in single precision, and only those that may be among
the first k an exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.session import cut_lineage, spread

FOUND = "artist_id string, similar_id string, similarity double"
COMMON = 1 / 16  # share of the artists from which on a term has a row in the matrix
ROUGH = 1e-5  # more than the rounding error of a cosine in single precision
AT_ONCE = 64  # searches that are scored together


def term_vectors(artists: DataFrame) -> DataFrame:
    """(artist_id, names, values): each artist's terms once, with length 1.

    A name's value is the greatest weight it has in any row of the artist.
    Missing names and weights that are not finite or not above 0 do not count;
    an artist without any other term is left out.
    """
    terms = artists.select("artist_id", F.explode("terms").alias("t")).select("artist_id", "t.name", "t.weight")
    usable = F.col("name").isNotNull() & (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    values = terms.where(usable).groupBy("artist_id", "name").agg(F.max("weight").alias("weight"))
    gathered = values.groupBy("artist_id").agg(F.sort_array(F.collect_list(F.struct("name", "weight"))).alias("terms"))
    weights = F.col("terms.weight")
    top = F.array_max(weights)  # keeps the squares of very small and very large weights in range
    length = F.sqrt(F.aggregate(weights, F.lit(0.0), lambda a, x: a + (x / top) * (x / top)))
    return gathered.select("artist_id", F.col("terms.name").alias("names"), F.transform(weights, lambda x: x / top / length).alias("values"))


def _flat(lists: pa.Table, column: str) -> pa.Array:
    return pa.concat_arrays([c.flatten() for c in lists.column(column).chunks]) if lists.num_rows else pa.array([])


class TermIndex:
    """The artists of each term with their values, for a bounded number of artists.

    ``rows`` is a table of artist_id, names and values.  Terms that many artists
    have are also kept as rows of one matrix, so that a product with it scores
    many searches at once; the lists of the others are short.
    """

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("artist_id").to_numpy()
        self.place = {artist_id: place for place, artist_id in enumerate(self.ids)}
        sizes = np.concatenate([[0], *[c.value_lengths().to_numpy() for c in rows.column("names").chunks]]).astype(np.int64)
        self.starts = np.cumsum(sizes)
        coded = _flat(rows, "names").cast(pa.string()).dictionary_encode()
        self.names = {name: code for code, name in enumerate(coded.dictionary.to_pylist())}
        self.codes = coded.indices.to_numpy()
        self.values = _flat(rows, "values").cast(pa.float64()).to_numpy()
        order = np.argsort(self.codes, kind="stable")
        counts = np.bincount(self.codes, minlength=len(self.names))
        ends = np.cumsum(counts)
        owners = np.repeat(np.arange(len(self.ids), dtype=np.int32), sizes[1:])[order]
        self.lists = [(owners[e - n : e], self.values[order[e - n : e]]) for e, n in zip(ends, counts)]
        common = np.flatnonzero(counts > len(self.ids) * COMMON)
        self.row = np.full(len(self.names), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(self.ids)), np.float32)
        for row, code in enumerate(common):
            places, values = self.lists[code]
            self.matrix[row, places] = values

    def search(self, searches: list[dict], k: int) -> Iterator[tuple[str, str, float]]:
        """The ``k`` artists most like each of a few others, itself left out."""
        queries = []
        often = np.zeros((len(searches), len(self.matrix)), np.float32)
        for number, s in enumerate(searches):
            known = [(self.names[n], v) for n, v in zip(s["names"], s["values"]) if n in self.names]
            codes, values = np.array([c for c, _ in known], np.int64), np.array([v for _, v in known], float)
            rows = self.row[codes]
            often[number, rows[rows >= 0]] = values[rows >= 0]
            queries.append((codes, values, rows < 0))
        for s, (codes, values, rare), rough in zip(searches, queries, often @ self.matrix):
            for code, value in zip(codes[rare], values[rare]):
                places, weights = self.lists[code]
                rough[places] += (value * weights).astype(np.float32)
            own = self.place.get(s["artist_id"])
            if own is not None:
                rough[own] = 0
            found = self._first(rough, k)
            if found is None:  # few artists share a term, or only terms of little weight
                scores = np.zeros(len(self.ids))
                for code, value in zip(codes, values):
                    places, weights = self.lists[code]
                    scores[places] += value * weights
                if own is not None:
                    scores[own] = 0
                found = np.flatnonzero(scores)
                scores = scores[found]
            else:
                scores = self._exact(found, codes, values)
            best = np.argsort(-scores, kind="stable")[:k]
            for place, score in zip(found[best].tolist(), np.minimum(scores[best], 1).tolist()):
                yield s["artist_id"], self.ids[place], score

    def _first(self, rough: np.ndarray, k: int) -> np.ndarray | None:
        """Places that may be among the ``k`` best; None if fewer have a clear score."""
        if len(rough) < k:
            return None
        # The k-th best of a part is no better than that of all.
        part = rough[: max(k, len(rough) // 16)]
        found = np.flatnonzero(rough >= max(np.partition(part, -k)[-k] - ROUGH, 2 * ROUGH))
        if len(found) < k:
            return None
        scores = rough[found]
        return found[scores >= np.partition(scores, -k)[-k] - ROUGH]

    def _exact(self, found: np.ndarray, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Cosines of the artists at ``found`` with the given terms."""
        asked = np.zeros(len(self.names))
        asked[codes] = values
        starts, sizes = self.starts[found], self.starts[found + 1] - self.starts[found]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        return np.add.reduceat(self.values[at] * asked[self.codes[at]], first)


def similar_artists_by_terms(artists: DataFrame, k: int = 10, part_artists: int = 50_000) -> DataFrame:
    """The ``k`` artists whose term weights are most like each artist's own.

    An index that is sent to all tasks holds about ``part_artists`` artists;
    more of them are searched in several turns.  Artists that share no term are
    never returned, so an artist may have fewer than ``k``.  Returns artist_id,
    rank, similar_id and similarity.
    """
    vectors = cut_lineage(term_vectors(artists))
    parts = -(-vectors.count() // part_artists)
    found = artists.sparkSession.createDataFrame([], FOUND)
    for part in range(parts):
        rows = vectors.where(F.pmod(F.xxhash64("artist_id"), F.lit(parts)) == part).toArrow()
        index = artists.sparkSession.sparkContext.broadcast(TermIndex(rows))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(start, AT_ONCE) for b in batches for start in range(0, b.num_rows, AT_ONCE)):
                hits = list(index.value.search(batch.to_pylist(), k))
                columns = zip(*hits) if hits else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.float64()])], ["artist_id", "similar_id", "similarity"])

        found = found.unionByName(spread(vectors).mapInArrow(search, FOUND))
    order = Window.partitionBy("artist_id").orderBy(F.col("similarity").desc(), "similar_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("artist_id", "rank", "similar_id", "similarity")
