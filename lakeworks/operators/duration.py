"""Trip duration model: learn minutes per trip from earlier trips, score later ones.

Training and scoring are Spark ML stages (a feature assembler and a
gradient-boosted tree ensemble with absolute-error loss), so both run
distributed over the trip rows; the fitted pipeline is saved and reloaded
so later runs score without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, functions as F

from lakeworks.functions.time import duration_minutes
from lakeworks.sources.files import path_exists

# Columns known when a trip starts or is billed; the drop-off time is never used.
FEATURES = [
    "fare_amount", "trip_distance", "total_amount", "tip_amount", "tolls_amount", "extra",
    "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "pickup_hour", "pickup_weekday",
]

# Trips that one task trains on.
TASK_ROWS = 500_000


def with_features(trips: DataFrame) -> DataFrame:
    """Trips with the duration label (minutes) and feature columns; null and NaN features become -1."""
    ts = "tpep_pickup_datetime"
    df = trips.withColumns({
        "actual_minutes": duration_minutes(ts, "tpep_dropoff_datetime"),
        "pickup_hour": F.hour(ts), "pickup_weekday": F.weekday(ts),
    })
    return df.withColumns({f"_x_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(-1.0)) for c in FEATURES})


def in_small_tasks(rows: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """The same rows, dealt out evenly in tasks of about ``most`` if any task holds more than that."""
    found = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    return rows.repartition(found[1] // most + 1) if found[0] and found[0] > most else rows


def fit_duration_model(train: DataFrame, max_iter: int = 10, max_depth: int = 5, seed: int = 11) -> PipelineModel:
    """Fit the feature assembler and boosted trees on labelled trips.

    Every round reads all of a task's trips from memory, so tasks are kept small.
    """
    train = in_small_tasks(train.select("actual_minutes", *(f"_x_{c}" for c in FEATURES)))
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in FEATURES], outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol="actual_minutes", predictionCol="predicted_minutes",
                       maxIter=max_iter, maxDepth=max_depth, lossType="absolute", seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def load_or_fit(train: DataFrame, model_path: str | None) -> PipelineModel:
    """Reuse a saved model when ``model_path`` holds one; otherwise fit and save it there."""
    if model_path and path_exists(train.sparkSession, model_path):
        return PipelineModel.load(model_path)
    model = fit_duration_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_durations(trips: DataFrame, split: str = "2021-07-01 00:00:00", low: float = 1.0, high: float = 180.0,
                      model_path: str | None = None, train_since: str | None = None) -> DataFrame:
    """Train on trips before ``split`` with a label in ``[low, high]``; predict every trip from ``split`` on.

    ``train_since`` limits training to trips from that time on (a recent
    window keeps training cost flat as history grows); by default every
    earlier trip is used. Scoring always covers every trip from ``split``.
    """
    feats = with_features(trips)
    cut = F.lit(split).cast("timestamp_ntz")
    earlier = F.col("tpep_pickup_datetime") < cut
    if train_since is not None:
        earlier = earlier & (F.col("tpep_pickup_datetime") >= F.lit(train_since).cast("timestamp_ntz"))
    train = feats.where(earlier & F.col("actual_minutes").between(low, high))
    scored = feats.where(F.col("tpep_pickup_datetime") >= cut)
    model = load_or_fit(train, model_path)
    return model.transform(scored).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "actual_minutes",
        F.col("predicted_minutes").cast("double").alias("predicted_minutes"))
