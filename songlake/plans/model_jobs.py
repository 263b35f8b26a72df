"""Model jobs: release-year prediction and sound clusters.

The fitted pipelines and their quality figures are saved below the
session's checkpoint directory next to the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlake.operators import learn
from songlake.session import read_table, scratch_path


def year_from_audio_job(songs: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Fit the year model, save it with its held-out error next to the
    median baseline, and return one prediction per track."""
    spark = songs.sparkSession
    fitted = learn.fit_year_model(songs, seed=seed)
    fitted.model.write().save(f"{out_dir}/model")
    spark.createDataFrame(
        [(fitted.heldout_mae, fitted.baseline_mae, fitted.median_year, fitted.beats_baseline)],
        "heldout_mae double, median_baseline_mae double, median_year double, model_used boolean",
    ).write.parquet(f"{out_dir}/quality")
    predictions = learn.predict_years(songs, fitted)
    predictions.write.parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def run_year_from_audio(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted release year of every track, with the model and its quality saved."""
    return year_from_audio_job(read_table(spark, tables, "songs"), scratch_path(spark, "year-model"))


def song_audio_clusters_job(songs: DataFrame, out_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster tracks by standardised sound figures; saves the pipeline and
    the assignments, returns ``(track_id, cluster, distance)``."""
    spark = songs.sparkSession
    assigned, model = learn.sound_clusters(songs, k=k, seed=seed)
    model.write().save(f"{out_dir}/model")
    assigned.write.parquet(f"{out_dir}/clusters")
    return spark.read.parquet(f"{out_dir}/clusters")


def run_song_audio_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sound cluster of every track, with the model saved."""
    return song_audio_clusters_job(read_table(spark, tables, "songs"), scratch_path(spark, "sound-clusters"))
