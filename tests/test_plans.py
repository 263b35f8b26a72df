"""Physical plans: pruned scans, pushed filters, no Python in the report
plans, no cartesian products anywhere."""

from __future__ import annotations

import pytest

from songlake.plans import catalogue_jobs as cj
from songlake.plans import entity_jobs as ej
from songlake.plans import report_jobs as rj

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LIBRARY_QUERIES = [
    rj.run_songs_per_artist_year, cj.run_songs_per_year, cj.run_artist_hotness_skip_nan, cj.run_term_cooccurrence,
    cj.run_artist_audio_profile, cj.run_numeric_field_audit, cj.run_count_songs, cj.run_describe_songs,
    cj.run_conform_songs, cj.run_union_songs, cj.run_unpack_ragged, cj.run_doc_validation,
    cj.run_approx_top_terms, cj.run_approx_duration_quantiles, cj.run_approx_artists_per_year,
    ej.run_similar_artist_pairs, ej.run_year_backfill, ej.run_tag_backfill, ej.run_assemble_song_identity,
    ej.run_dangling_similar_ids, ej.run_reciprocal_similar_pairs, ej.run_similar_artist_degree,
    ej.run_segment_summary, ej.run_foreign_id_quality, ej.run_duplicate_audio_groups, ej.run_term_weight_stats,
]


@pytest.mark.parametrize("run", LIBRARY_QUERIES, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, sf001, run):
    text = plan_text(run(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in CARTESIAN)


def test_report_scan_is_pruned(spark, sf001):
    df = rj.run_songs_per_artist_year(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<artist_name:string,year:int>" in text or "ReadSchema: struct<year:int,artist_name:string>" in text


def test_position_filter_is_pushed(spark, sf001):
    text = plan_text(cj.run_songs_at(spark, sf001))
    assert "PushedFilters: [IsNotNull(song_idx), EqualTo(song_idx,0)]" in text


def test_lookup_side_drops_empty_keys(spark, sf001):
    text = plan_text(ej.run_year_backfill(spark, sf001))
    assert "Not(EqualTo(artist_mbid,))" in text
