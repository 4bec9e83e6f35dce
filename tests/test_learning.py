"""Model tests: held-out accuracy against baselines, and no leakage of future data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from playmart.learning import segments
from playmart.sources.dataset import Dataset
from tests.support import DAY, T0, to_multiset, data_dir, make_events_df, play

N_SCENARIOS = 4


@pytest.fixture(scope="module")
def events(spark):
    return Dataset(spark, data_dir("sf0.1")).events


@pytest.fixture(scope="module")
def scene_events(spark):
    """Return events where each user plays one of four artist clusters, plus a shared hit artist."""
    rng = random.Random(2)
    plays = [
        play(
            user_id=str(user),
            session_id=session,
            ts=T0 + session * 15 * DAY + step,
            artist="hit" if step == 5 else f"{user % N_SCENARIOS}-{rng.randrange(30)}",
            song=str(rng.randrange(2)),
        )
        for user in range(160)
        for session in range(4)
        for step in range(6)
    ]
    return make_events_df(
        spark,
        plays
        + [play(artist=None), play(user_id="", artist="x"), play(ts=None, page=None)],
    )


def area_under_roc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    differences = scores[is_positive][:, None] - scores[~is_positive]
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def test_segments_are_compact_and_non_empty(events):
    segments_pdf = segments.segment_listeners(events).toPandas()
    features = segments_pdf[list(segments.FEATURE_COLUMNS)]

    def inertia(labels) -> float:
        return float(
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(segments_pdf.segment).mean().to_numpy()
    nearest_centroid = np.linalg.norm(
        features.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert sorted(set(segments_pdf.segment)) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.95
    assert inertia(segments_pdf.segment) < inertia(
        features[list(segments.DAY_PARTS)].idxmax(axis=1)
    )


def test_features_are_utc_day_part_shares_and_identical_users_share_a_segment(spark):
    plays = [
        play(user_id=u, ts=ts, level=level)
        for u in "12"
        for ts, level in [(-1, "paid"), (T0, "Paid")]
    ]
    assert to_multiset(
        segments.segment_listeners(make_events_df(spark, plays)).drop("user_id")
    ) == {(0.5, 0.0, 0.0, 0.5, 0.5, 0): 2}
