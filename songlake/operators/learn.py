"""Models over the catalogue: release-year prediction and sound clusters.

Both use Spark ML pipelines, so features are assembled, scaled and scored
inside executors; only model parameters reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake import schema
from songlake.operators.catalogue import dedupe_songs
from songlake.session import cut_lineage

YEAR_FEATURES = (
    "duration",
    "tempo",
    "loudness",
    "key",
    "mode",
    "time_signature",
    "key_confidence",
    "mode_confidence",
    "time_signature_confidence",
    "end_of_fade_in",
    "start_of_fade_out",
    "artist_familiarity",
    "artist_hotttnesss",
    "sections_confidence_mean",
)

SOUND_FEATURES = ("tempo", "loudness", "duration", "key", "mode", "time_signature", "danceability", "energy")

MIN_YEAR, MAX_YEAR = 1900, 2030


def _finite(c: Column) -> Column:
    """The value as a double, NULL when NULL, NaN or infinite."""
    d = c.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf")), d)


def year_features(songs: DataFrame, *kept: str) -> DataFrame:
    """Songs with the numeric model inputs as doubles (missing = NULL), and the
    columns ``kept`` as they are."""
    sec = F.aggregate(
        F.filter("sections_confidence", lambda x: x.isNotNull() & ~F.isnan(x)),
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda a, x: F.struct((a["s"] + x).alias("s"), (a["n"] + 1).alias("n")),
    )
    base = songs.withColumn("sections_confidence_mean", F.when(sec["n"] > 0, sec["s"] / sec["n"]))
    return base.select(
        "track_id",
        "year",
        *[_finite(F.col(c)).alias(c) for c in YEAR_FEATURES],
        *kept,
    )


def _latest_figures(figures: DataFrame) -> DataFrame:
    """Each track's figures once, stored, as training reads them many times.

    ``figures`` has the columns of a song that a model needs and its lineage, so
    that no other column of the catalogue moves."""
    return cut_lineage(dedupe_songs(figures).drop(*schema.LINEAGE))


@dataclass
class YearModel:
    model: PipelineModel
    median_year: float
    heldout_mae: float
    baseline_mae: float

    @property
    def beats_baseline(self) -> bool:
        return self.heldout_mae <= self.baseline_mae


def _mae(df: DataFrame, pred: str) -> float:
    v = df.agg(F.avg(F.abs(F.col("year") - F.col(pred)))).first()[0]
    return float("inf") if v is None else float(v)


def fit_year_model(songs: DataFrame, seed: int = 42, max_iter: int = 30) -> YearModel:
    """Fit a gradient-boosted regressor (absolute loss) on tracks with a known
    year, each once, holding out 20% to report its mean absolute error next to that of
    always predicting the training median year."""
    feats = _latest_figures(year_features(songs, *schema.LINEAGE))
    labelled = feats.where(F.col("year") > 0).withColumn("year", F.col("year").cast("double"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    median = train.agg(F.percentile_approx("year", 0.5, 10000)).first()[0]
    median = float(median) if median is not None else float(MIN_YEAR)
    imputed = [f"{c}_in" for c in YEAR_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(YEAR_FEATURES), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            GBTRegressor(
                featuresCol="features", labelCol="year", lossType="absolute", maxIter=max_iter, maxDepth=4, seed=seed
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return YearModel(
        model=model,
        median_year=median,
        heldout_mae=_mae(scored, "prediction"),
        baseline_mae=_mae(test.withColumn("m", F.lit(median)), "m"),
    )


def predict_years(songs: DataFrame, fitted: YearModel) -> DataFrame:
    """``(track_id, year, predicted_year)`` for one row per track.

    predicted_year is the model's estimate, rounded and kept within
    1900..2030; where the held-out check found the model no better than the
    median year, the median is used instead.  ``year`` keeps a known year
    and is filled with the prediction where it is unknown (0 or NULL).
    """
    scored = fitted.model.transform(_latest_figures(year_features(songs, *schema.LINEAGE)))
    raw = F.col("prediction") if fitted.beats_baseline else F.lit(fitted.median_year)
    predicted = F.least(F.greatest(F.round(raw), F.lit(float(MIN_YEAR))), F.lit(float(MAX_YEAR))).cast("int")
    return scored.select(
        "track_id",
        predicted.alias("predicted_year"),
        F.col("year").alias("known_year"),
    ).select(
        "track_id",
        F.when(F.col("known_year") > 0, F.col("known_year")).otherwise(F.col("predicted_year")).cast("int").alias("year"),
        "predicted_year",
    )


def sound_clusters(songs: DataFrame, k: int = 8, seed: int = 42) -> tuple[DataFrame, PipelineModel]:
    """K-means over standardised sound figures of one row per track.

    Returns ``(track_id, cluster, distance)`` - distance to the cluster
    centre in standard units - and the fitted pipeline.
    """
    feats = _latest_figures(songs.select("track_id", *[_finite(F.col(c)).alias(c) for c in SOUND_FEATURES], *schema.LINEAGE))
    imputed = [f"{c}_in" for c in SOUND_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(SOUND_FEATURES), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(feats)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    v = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(v, F.element_at(centre, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda s, x: s + x,
        )
    )
    return scored.select("track_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance")), model
