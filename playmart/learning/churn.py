"""Predict which listeners are about to churn.

The model is trained on a snapshot taken one horizon before the cutoff: features up to that earlier
date, and labels from the days between it and the cutoff. It then scores the features at the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_paid, is_play, filter_listener_events
from playmart.functions.times import DAY_MS, midnight_ms
from playmart.learning.metrics import Evaluation
from playmart.scratch import materialize
from playmart.tables import TableSpec

CHURN_SCORES = TableSpec(
    "churn_scores",
    {"user_id": "string", "churn_probability": "double", "churned": "boolean"},
    key=("user_id",),
)

HORIZON_DAYS = 14
LOOKBACK_DAYS = (7, 14, 28, 56)
REGULARISATION = 0.01
# Floating-point sums depend on summation order; rounding makes reruns reproducible.
DECIMALS = 8


def build_feature_snapshots(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each listener's ``features`` and churn label at the cutoff and one horizon earlier.

    The earlier snapshot is the training set, and is flagged by ``is_rehearsal``.
    """
    days_to_cutoff = (F.lit(float(midnight_ms(cutoff))) - F.col("ts")) / DAY_MS
    daily_activity = (
        filter_listener_events(events)
        .filter(is_play())
        .groupBy("user_id", F.ceil(days_to_cutoff).alias("day"))
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(is_paid()).alias("n_paid"),
            F.min(days_to_cutoff).alias("latest"),
        )
        .withColumn("back", F.explode(F.lit([0, horizon_days])))
    )
    age_days = F.col("day") - F.col("back")

    def if_before_snapshot(value: Column) -> Column:
        return F.when(age_days > 0, value)

    idle_days = F.min(if_before_snapshot(F.col("latest") - F.col("back")))
    n_plays = F.sum(if_before_snapshot(F.col("n_plays")))
    tenure_days = F.least(F.max(age_days), F.lit(max(LOOKBACK_DAYS)))
    active_days = [
        F.count_if(age_days.between(1, lookback)) for lookback in LOOKBACK_DAYS
    ]
    features = [
        F.log1p(idle_days),
        F.log1p(n_plays),
        F.log1p(tenure_days),
        active_days[-1] / tenure_days,
        F.sum(if_before_snapshot(F.col("n_paid"))) / n_plays,
        *map(F.log1p, active_days),
    ]
    snapshots = daily_activity.groupBy(
        "user_id", (F.col("back") > 0).alias("is_rehearsal")
    ).agg(
        idle_days.alias("idle_days"),
        F.when(idle_days.isNotNull(), F.array(*features)).alias("features"),
        (F.count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )
    return snapshots.filter(F.col("idle_days").isNotNull())


def score_churn(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``churn_probability`` and the ``churned`` label for users with plays before ``cutoff``.

    If the training set does not contain both classes, no model is fitted and the probability falls
    back to a heuristic that increases with the days since the last play.
    """
    examples = materialize(
        build_feature_snapshots(events, cutoff, horizon_days)
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("churned").cast("double"),
        }
    )
    train_df = examples.filter("is_rehearsal")
    scoring_df = examples.filter("NOT is_rehearsal")
    if _has_both_classes(train_df):
        model = LogisticRegression(regParam=REGULARISATION, maxIter=30, tol=1e-5).fit(
            train_df
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.col("idle_days") / (F.col("idle_days") + horizon_days)
    score = F.round(probability, DECIMALS).alias("churn_probability")
    return materialize(scoring_df.select("user_id", score, "churned", "idle_days"))


def evaluate(scores: DataFrame) -> Evaluation:
    """Compute the ROC AUC of the model and of a baseline that ranks by days since the last play."""
    if not _has_both_classes(scores):
        return Evaluation("churn", "area_under_roc", None, None)
    labelled = scores.withColumn("label", F.col("churned").cast("double"))
    auc_scores = (
        BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(labelled)
        for column in ("churn_probability", "idle_days")
    )
    return Evaluation("churn", "area_under_roc", *auc_scores)


def _has_both_classes(examples: DataFrame) -> bool:
    min_label, max_label = examples.agg(F.min("churned"), F.max("churned")).first()
    return min_label != max_label
