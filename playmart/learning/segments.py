"""Segment listeners by time of day and by their share of paid plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_paid, is_play, filter_listener_events
from playmart.functions.numbers import int_div
from playmart.functions.times import DAY_MS
from playmart.operators.rows import count_duplicates
from playmart.scratch import ScratchSpace, materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")
FEATURE_COLUMNS = (*DAY_PARTS, "paid")


def build_listening_features(events: DataFrame) -> DataFrame:
    """Return each listener's share of plays in each quarter of the UTC day and at the paid level."""
    day_part = int_div(F.pmod(F.col("ts"), F.lit(DAY_MS)), DAY_MS // len(DAY_PARTS))
    conditions = [*(day_part == part for part in range(len(DAY_PARTS))), is_paid()]
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(FEATURE_COLUMNS, conditions)
    )
    return (
        filter_listener_events(events).filter(is_play()).groupBy("user_id").agg(*shares)
    )


def segment_listeners(
    events: DataFrame, n_segments: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return each listener's features and k-means ``segment``, numbered by increasing paid share.

    Identical feature vectors are deduplicated into one weighted point, which also prevents the many
    one-time visitors from being sampled as several initial centroids. K-means can converge to a
    poor local optimum, so one model is fitted per seed and the one with the lowest cost is kept.
    """
    user_features = materialize(build_listening_features(events))
    if user_features.isEmpty():
        return user_features.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(F.array(*FEATURE_COLUMNS))
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=n_segments, weightCol="weight", maxIter=100, tol=1e-3, solver="row"
    )
    with ScratchSpace(events.sparkSession) as scratch:
        points = scratch.store(
            count_duplicates(user_features.select(*FEATURE_COLUMNS), "weight")
        )
        models = [
            kmeans.setSeed(seed).fit(points.withColumn("features", feature_vector))
            for seed in seeds
        ]
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    centroids = [centroid[::-1].tolist() for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(user_features.withColumn("features", feature_vector))
    return predictions.select(
        *user_features.columns, segment_ids[F.col("prediction")].alias("segment")
    )
