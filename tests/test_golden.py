"""A nine-song catalogue with known answers for the name-keyed reports.

The rows are made up for the test; they pin the semantics that decide
results: names (not ids) key the reports, a term list is counted per
distinct (name, list) pair, terms are case-sensitive, and NaN poisons a
mean unless skipped.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from songlake import schema
from songlake.operators import reports, similarity
from songlake.plans.report_jobs import artist_hotness_report, artist_year_report, term_presence_report

ROWS = [
    ("T1", "AR1", "Ada", 2001, 0.5, 100.0, ["rock", "pop"], ["AR2", "AR9"]),
    ("T2", "AR1", "Ada", 2001, 0.75, 200.0, ["rock", "pop"], ["AR2", "AR9"]),
    ("T3", "AR1", "Ada", 1999, 0.25, 300.0, ["pop", "rock"], ["AR2", "AR9"]),
    ("T4", "AR2", "Béla, Jr.", 2001, 1.0, 240.0, ["jazz", "jazz", "rock"], ["AR1", "AR3"]),
    ("T5", "AR3", "Cy", 0, float("nan"), 60.0, [], []),
    ("T6", "AR3", "Cy", 0, 0.25, 120.0, [], []),
    ("T7", "AR4", "Ada", 2001, 0.5, 400.0, ["rock", "pop"], ["AR4"]),
    ("T8", "AR5", "", 1999, 0.0, 30.0, ["Rock"], ["AR1"]),
    ("T9", "AR6", None, 1999, None, 50.0, None, None),
]


@pytest.fixture(scope="module")
def songs(spark):
    cols = "track_id string, artist_id string, artist_name string, year int, artist_hotttnesss double, " \
        "duration double, artist_terms array<string>, similar_artists array<string>"
    df = spark.createDataFrame(ROWS, cols)
    return df.select(
        *[
            df[c] if c in df.columns else F.lit(None).cast(schema.BY_NAME[c].spark_type).alias(c)
            for c in schema.PROFILES["analytics"]
        ]
    )


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_songs_per_artist_year(songs):
    assert _rows(artist_year_report(songs)) == [
        (2001, "Ada", 3), (2001, "Béla, Jr.", 1), (1999, "", 1), (1999, "Ada", 1), (1999, None, 0), (0, "Cy", 2),
    ]


def test_artist_hotness_nan_first(songs):
    got = _rows(artist_hotness_report(songs))
    assert got[0][0] == "Cy" and math.isnan(got[0][1]) and got[0][2] == 90.0
    assert got[1:] == [("Béla, Jr.", 1.0, 240.0), ("Ada", 0.5, 250.0), ("", 0.0, 30.0), (None, None, 50.0)]


def test_artist_hotness_skip_nan(songs):
    got = dict((r[0], r[1]) for r in _rows(reports.artist_hotness(songs, skip_nan=True)))
    assert got["Cy"] == 0.25


def test_term_presence_counts_lists_not_names(songs):
    assert _rows(term_presence_report(songs)) == [("rock", 3), ("pop", 2), ("Rock", 1), ("jazz", 1)]


def test_term_occurrence_counts(songs):
    got = _rows(reports.order_report(reports.term_occurrence_counts(songs), "term_occurrence"))
    assert got == [(3, "rock"), (2, "jazz"), (2, "pop"), (1, "Rock")]


def test_similar_artist_lists(songs):
    assert similarity.similar_artist_lists(songs).count() == 6


def test_similar_artist_pairs(songs):
    got = sorted(
        (r["artist_id"], r["similar_id"], r["similar_name"]) for r in similarity.similar_artist_pairs(songs).collect()
    )
    assert got == [
        ("AR1", "AR2", "Béla, Jr."), ("AR1", "AR9", None), ("AR2", "AR1", "Ada"), ("AR2", "AR3", "Cy"),
        ("AR4", "AR4", "Ada"), ("AR5", "AR1", "Ada"),
    ]
