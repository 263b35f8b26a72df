"""The report jobs: JSON song files in, ordered report files out.

Each job reads raw song documents with the declared schema, sets aside
(quarantines) files that are not one whole JSON array, computes one report
and writes it in report order as a single file.  All reports of one run
share one time stamp.

Jobs take the documents as a DataFrame of ``(doc_path, modified_at,
content)`` - from :func:`songlake.sources.json_docs.read_song_docs` for a
folder of files, or from a stored table of documents - plus an output
folder.  They return the ordered report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.operators.reports import (
    artist_hotness,
    order_report,
    songs_per_artist_year,
    term_occurrence_counts,
    term_presence_counts,
)
from songlake.operators.similarity import similar_artist_lists
from songlake.session import read_table, scratch_path, spread
from songlake.sinks.reports import run_stamp, write_report_csv, write_report_text
from songlake.sources.json_docs import parse_docs, quarantined_docs, songs_from_docs

# ------------------------------------------------------------ the reports


def artist_year_report(songs: DataFrame) -> DataFrame:
    """``(year, artist_name, total_music)`` in report order."""
    return order_report(songs_per_artist_year(songs), "artist_year")


def artist_hotness_report(songs: DataFrame) -> DataFrame:
    """``(artist_name, avg_hottness, avg_music_duration)`` in report order."""
    return order_report(artist_hotness(songs), "artist_hotness")


def term_presence_report(songs: DataFrame) -> DataFrame:
    """``(artist_term, count)`` in report order."""
    return order_report(term_presence_counts(songs), "term_presence")


def term_occurrence_report(songs: DataFrame) -> DataFrame:
    """``(count, artist_term)`` in report order."""
    return order_report(term_occurrence_counts(songs), "term_occurrence")


# --------------------------------------------------------------- the jobs


def _parsed_once(docs: DataFrame, out_dir: str) -> DataFrame:
    """Parse every document once and store the result.

    The parsed documents (status and elements as VARIANT values, without the
    raw text) are written as a Parquet table below the checkpoint directory; the
    quarantine records (appended to ``<out_dir>/quarantine``) and the songs
    are both read from it.  The stored table is far smaller than the JSON it
    came from, survives the loss of an executor and keeps the report's plan
    short.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "parsed-docs")
    parse_docs(docs).select("doc_path", "modified_at", "status", "elements").write.parquet(stored)
    parsed = spark.read.parquet(stored)
    # The quarantine is a log: each run appends its records, stamped.
    quarantined_docs(parsed).withColumn("run", F.lit(run_stamp())).write.mode("append").parquet(
        f"{out_dir.rstrip('/')}/quarantine"
    )
    return parsed


def _written(report: DataFrame, write) -> DataFrame:
    """Keep the (small) report cached so writing it and returning it run the
    plan once."""
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    write(report)
    return report


CSV_REPORTS = {"artist_song": artist_year_report, "artist_hotness": artist_hotness_report, "terms_count": term_presence_report}


def song_reports_job(docs: DataFrame, out_dir: str, stamp: str | None = None) -> tuple[dict[str, str], DataFrame]:
    """The three CSV reports of one run, sharing one stamp.

    Files: ``artist_song_output_<stamp>.txt``,
    ``artist_hotness_output_<stamp>.txt`` and ``terms_count_output_<stamp>.txt``;
    unreadable documents go to ``<out_dir>/quarantine``.  Returns the files'
    paths by report, and all their lines in one table, where the column
    ``report`` names the report and columns of the others are NULL.
    """
    stamp = stamp or run_stamp()
    songs = songs_from_docs(_parsed_once(docs, out_dir))
    paths, lines = {}, None
    for name, report in CSV_REPORTS.items():
        rows = _written(report(songs), lambda r: paths.update({name: write_report_csv(r, out_dir, name, stamp, single_file=True)}))
        rows = rows.select(F.lit(name).alias("report"), "*")
        lines = rows if lines is None else lines.unionByName(rows, allowMissingColumns=True)
    return paths, lines


def run_csv_reports(docs: DataFrame, out_dir: str, stamp: str | None = None) -> dict[str, str]:
    """Write the three CSV reports and return their paths."""
    return song_reports_job(docs, out_dir, stamp)[0]


def artist_year_report_job(docs: DataFrame, out_dir: str, stamp: str | None = None) -> DataFrame:
    parsed = _parsed_once(docs, out_dir)
    stamp = stamp or run_stamp()
    report = artist_year_report(songs_from_docs(parsed))
    return _written(report, lambda r: write_report_csv(r, out_dir, "artist_song", stamp, single_file=True))


def artist_hotness_report_job(docs: DataFrame, out_dir: str, stamp: str | None = None) -> DataFrame:
    parsed = _parsed_once(docs, out_dir)
    stamp = stamp or run_stamp()
    report = artist_hotness_report(songs_from_docs(parsed))
    return _written(report, lambda r: write_report_csv(r, out_dir, "artist_hotness", stamp, single_file=True))


def term_presence_report_job(docs: DataFrame, out_dir: str, stamp: str | None = None) -> DataFrame:
    parsed = _parsed_once(docs, out_dir)
    stamp = stamp or run_stamp()
    report = term_presence_report(songs_from_docs(parsed))
    return _written(report, lambda r: write_report_csv(r, out_dir, "terms_count", stamp, single_file=True))




def artist_year_text_job(docs: DataFrame, out_dir: str) -> DataFrame:
    """Variant output: ``[year,name,count]`` lines in ``artist_song_output.txt``."""
    parsed = _parsed_once(docs, out_dir)
    songs = songs_from_docs(parsed, keep_legacy_names=True)
    report = order_report(songs_per_artist_year(songs, "get_year", "get_artist_name"), "artist_year")
    return _written(report, lambda r: write_report_text(r, out_dir, "artist_song", "row", single_file=True))


def artist_hotness_text_job(docs: DataFrame, out_dir: str) -> DataFrame:
    """Variant output: ``[name,avg_hottness,avg_duration]`` lines in
    ``artist_hotness_output.txt``."""
    parsed = _parsed_once(docs, out_dir)
    songs = songs_from_docs(parsed, keep_legacy_names=True)
    report = order_report(
        artist_hotness(
            songs, name="get_artist_name", hotness="get_artist_hotttnesss", duration="get_duration",
            duration_alias="avg_duration",
        ),
        "artist_hotness",
    )
    return _written(report, lambda r: write_report_text(r, out_dir, "artist_hotness", "row", single_file=True))


def term_occurrence_text_job(docs: DataFrame, out_dir: str) -> DataFrame:
    """Variant term job: ``(count,term)`` lines in ``terms_count_output.txt``."""
    parsed = _parsed_once(docs, out_dir)
    songs = songs_from_docs(parsed, keep_legacy_names=True)
    report = order_report(term_occurrence_counts(songs, "get_artist_name", "get_artist_terms"), "term_occurrence")
    return _written(report, lambda r: write_report_text(r, out_dir, "terms_count", "pair", single_file=True))


def similar_artist_lists_job(docs: DataFrame, out_dir: str) -> DataFrame:
    """``(artist_name, similar_artists)`` from distinct (name, id, list);
    unreadable files go to ``<out_dir>/quarantine``."""
    return similar_artist_lists(songs_from_docs(_parsed_once(docs, out_dir)))


# ------------------------------------------- runs over a folder of tables


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "song_docs"))


def run_artist_year_report(spark: SparkSession, tables: str) -> DataFrame:
    """Songs per year and artist name from the JSON documents, written as a stamped CSV file."""
    return artist_year_report_job(_docs(spark, tables), scratch_path(spark, "artist-year-report"))


def run_song_reports(spark: SparkSession, tables: str) -> DataFrame:
    """All three reports from the JSON documents, written under one stamp, as one table."""
    lines = song_reports_job(_docs(spark, tables), scratch_path(spark, "song-reports"))[1]
    columns = ("report", "year", "artist_name", "artist_term", "total_music", "avg_hottness", "avg_music_duration", "count")
    return lines.select(*columns)


def run_artist_hotness_report(spark: SparkSession, tables: str) -> DataFrame:
    """Mean hotness and duration per artist name from the JSON documents, written as CSV."""
    return artist_hotness_report_job(_docs(spark, tables), scratch_path(spark, "artist-hotness-report"))


def run_term_presence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Term presence counts from the JSON documents, written as a stamped CSV file."""
    return term_presence_report_job(_docs(spark, tables), scratch_path(spark, "term-presence-report"))


def run_artist_year_text(spark: SparkSession, tables: str) -> DataFrame:
    """Songs per year and artist name from the JSON documents, written as [a,b,c] lines."""
    return artist_year_text_job(_docs(spark, tables), scratch_path(spark, "artist-year-text"))


def run_artist_hotness_text(spark: SparkSession, tables: str) -> DataFrame:
    """Mean hotness and duration per artist name from the JSON documents, as [a,b,c] lines."""
    return artist_hotness_text_job(_docs(spark, tables), scratch_path(spark, "artist-hotness-text"))


def run_term_occurrence_text(spark: SparkSession, tables: str) -> DataFrame:
    """Term occurrence counts from the JSON documents, written as (count,term) lines."""
    return term_occurrence_text_job(_docs(spark, tables), scratch_path(spark, "term-occurrence-text"))


def run_similar_artist_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (name, id, similar list) of the JSON documents' songs, the id dropped."""
    return similar_artist_lists_job(_docs(spark, tables), scratch_path(spark, "similar-artist-lists"))


def run_songs_per_artist_year(spark: SparkSession, tables: str) -> DataFrame:
    """The classic first report over the typed catalogue."""
    return artist_year_report(read_table(spark, tables, "songs"))

