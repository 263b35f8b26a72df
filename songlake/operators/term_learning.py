"""Terms for artists that have none, learnt from their relations and tags.

Everything known about an artist besides its terms is a clue: itself, the
artists it names as similar, and its tags.  Since an artist is a clue for
itself, both the terms of the artists that it names and those of the artists
that name it speak for it.  Each clue stands for the terms of the artists that
have it, drawn towards the overall shares of the terms where these are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.functions.ids import foreign_id_text
from songlake.functions.keys import usable
from songlake.session import cut_lineage, spread

PREDICTED = "artist_id string, rank int, term string, score double"


def artist_terms(artists: DataFrame) -> DataFrame:
    """Distinct (artist_id, term), over all rows of an artist."""
    terms = artists.where("artist_id IS NOT NULL").select("artist_id", F.explode("terms.name").alias("term"))
    return terms.where("term IS NOT NULL").distinct()


def artist_clues(artists: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (artist_id, clue); tags are compared without case and outer blanks."""
    named = spread(artists.where("artist_id IS NOT NULL").select("artist_id", "musicbrainz_id", "similar.id"))
    near = F.concat(F.array("artist_id"), F.coalesce("id", F.array().cast("array<string>")))
    relations = named.select("artist_id", F.explode(near).alias("id")).where("id IS NOT NULL")
    word = F.lower(F.trim("tag"))
    tagged = tags.where(usable(F.col("artist_mbid")) & usable(word)).select("artist_mbid", word.alias("tag")).distinct()
    ids = named.select("artist_id", foreign_id_text("musicbrainz_id").alias("artist_mbid")).where("artist_mbid != ''").distinct()
    by_tag = ids.join(tagged, "artist_mbid").select("artist_id", F.concat(F.lit("tag "), "tag").alias("clue"))
    return relations.select("artist_id", F.concat(F.lit("artist "), "id").alias("clue")).unionByName(by_tag).distinct()


def _sums(codes: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending different codes and the sum of each one's amounts."""
    found, at = np.unique(codes, return_inverse=True)
    return found, np.bincount(at, amounts, len(found))


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column as arrays, empty for NULL."""
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return np.split(column.flatten().to_numpy(), ends[:-1]) if len(ends) else []


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Artists and terms of each clue, from (clue, codes) rows in order of clue."""

    def rows(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["clue", "n", "codes", "often"])

    found: list = []  # only the last clue may go on in the next batch
    for batch in batches:
        clues = batch.column("clue").dictionary_encode()
        run = clues.indices.to_numpy().astype(np.int64)
        sizes = batch.column("codes").value_lengths().to_numpy()
        keys, often = np.unique(np.repeat(run, sizes) << 32 | batch.column("codes").flatten().to_numpy(), return_counts=True)
        edges = np.searchsorted(keys >> 32, np.arange(1, len(clues.dictionary)))
        parts = zip(clues.dictionary.to_pylist(), np.bincount(run).tolist(), np.split((keys & 0xFFFFFFFF).astype(np.int32), edges), np.split(often.astype(np.int32), edges))
        for clue, n, codes, times in parts:
            if found and found[-1][0] == clue:
                _, before, *held = found.pop()
                codes, times = _sums(np.concatenate([held[0], codes]), np.concatenate([held[1], times]))
                n, codes, times = n + before, codes.astype(np.int32), times.astype(np.int32)
            found.append((clue, n, codes, times))
        yield rows(found[:-1])
        found = found[-1:]
    yield rows(found)


def _best_terms(vocabulary: Broadcast, k: int, pull: float):
    """``mapInArrow`` body: the likeliest terms of each artist, from its clues in order of artist."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, share = vocabulary.value
        # Terms that no clue tells of rank by their overall share, so k of them are enough.
        common = np.argsort(-share, kind="stable")[:k]

        def best(artist: str, clues: list) -> list[tuple]:
            parts = [1 / (n + pull) / len(clues) for n, _, _ in clues]
            codes = np.concatenate([common, *[c for _, c, _ in clues]])
            said = np.concatenate([np.zeros(len(common)), *[part * often for part, (_, _, often) in zip(parts, clues)]])
            found, said = _sums(codes, said)
            scores = said + sum(parts) * pull * share[found]
            first = np.argsort(-scores, kind="stable")[:k]
            return [(artist, rank, terms[code], score) for rank, (code, score) in enumerate(zip(found[first].tolist(), scores[first].tolist()), 1)]

        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.string(), pa.int32(), pa.string(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, types)], ["artist_id", "rank", "term", "score"])

        artist, clues = None, []
        for batch in batches:
            found = []
            for other, *clue in zip(batch.column("artist_id").to_pylist(), batch.column("n").fill_null(0).to_pylist(), *map(_lists, (batch.column("codes"), batch.column("often")))):
                if clues and other != artist:
                    found += best(artist, clues)
                    clues = []
                artist = other
                clues.append(clue)
            # What goes on in the next batch must not keep this one in memory.
            clues = [(n, codes.copy(), often.copy()) for n, codes, often in clues]
            yield rows(found)
        yield rows(best(artist, clues) if clues else [])

    return choose


def predict_terms(known: DataFrame, clues: DataFrame, targets: DataFrame, k: int = 10, pull: float = 10.0) -> DataFrame:
    """The ``k`` likeliest terms of each artist in ``targets`` (artist_id).

    ``known`` has the distinct (artist_id, term) to learn from and ``clues`` the
    distinct (artist_id, clue).  A clue that n artists have gives each term the
    share (those with the term + ``pull`` * the term's overall share) /
    (n + ``pull``); the score is the mean over an artist's clues, and the overall
    share where it has none.  Returns artist_id, rank, term and score; ties go by
    term.  Without known terms there are no rows.

    The terms of an artist or clue travel as one list of numbers and are never
    rows of their own, of which there would be many times more than artists.
    The names of all terms are sent to every task.
    """
    spark = known.sparkSession
    asked = cut_lineage(targets.distinct().join(clues, "artist_id", "left"))
    total = known.select("artist_id").distinct().count()
    if not total:
        return spark.createDataFrame([], PREDICTED)
    names = known.groupBy("term").agg((F.count("*") / F.lit(total)).alias("share")).orderBy("term").toArrow()
    terms = names.column("term").to_pylist()
    vocabulary = spark.sparkContext.broadcast((terms, names.column("share").to_numpy()))
    numbers = spark.createDataFrame(pa.table({"term": pa.array(terms, pa.string()), "code": pa.array(range(len(terms)), pa.int32())}))
    held = known.join(F.broadcast(numbers), "term").groupBy("artist_id").agg(F.collect_list("code").alias("codes"))
    telling = clues.join(asked.select("clue").distinct(), "clue", "left_semi").join(held, "artist_id").select("clue", "codes")
    counts = telling.repartition("clue").sortWithinPartitions("clue").mapInArrow(_count_terms, "clue string, n long, codes array<int>, often array<int>")
    told = asked.join(counts, "clue", "left").repartition("artist_id").sortWithinPartitions("artist_id", "clue")
    return told.select("artist_id", "n", "codes", "often").mapInArrow(_best_terms(vocabulary, k, pull), PREDICTED)


def missing_terms(artists: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """``k`` likely terms for every artist without terms: artist_id, rank, term, score."""
    known = artist_terms(artists)
    without = artists.where("artist_id IS NOT NULL").select("artist_id").distinct().join(known, "artist_id", "left_anti")
    return predict_terms(known, artist_clues(artists, tags), without, k)


def held_out_quality(artists: DataFrame, tags: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """How well hidden terms are predicted: one row with the number of artists
    hidden (a fifth), the share of predicted terms that they have, and the share
    reached by always naming the ``k`` commonest terms."""
    terms = artist_terms(artists)
    away = F.pmod(F.xxhash64("artist_id", F.lit(seed)), F.lit(5)) == 0
    known, hidden = cut_lineage(terms.where(~away)), cut_lineage(terms.where(away))
    targets = hidden.select("artist_id").distinct()
    predicted = predict_terms(known, artist_clues(artists, tags), targets, k).select("artist_id", "term")
    common = known.groupBy("term").count().orderBy(F.desc("count"), "term").limit(k).select("term")
    usual = targets.join(F.broadcast(common), how="cross")
    truth = hidden.withColumn("right", F.lit(1))

    def right(offered: DataFrame, name: str) -> DataFrame:
        return offered.join(truth, ["artist_id", "term"], "left").agg(F.avg(F.coalesce("right", F.lit(0))).alias(name))

    return targets.agg(F.count("*").alias("hidden")).join(right(predicted, "share"), how="cross").join(right(usual, "baseline"), how="cross")
