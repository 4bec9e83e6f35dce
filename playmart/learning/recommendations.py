"""Recommend new artists to each listener, based on the community inferred from their play counts.

Listeners are grouped by community detection on the listener-artist graph. An artist's score is the
estimated probability that a member of the community plays it. Unlike scoring a matrix factorisation
model, this needs no listener-by-artist cross join, and it is deterministic.

All tables here grow with the number of listeners or artists. They compress so well that Spark would
underestimate their size and collect them on the driver for a broadcast join, hence the merge hints.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import has_listener, filter_plays
from playmart.functions.times import midnight_ms
from playmart.learning.metrics import Evaluation
from playmart.mining.networks import listening_graph
from playmart.operators.graphs import detect_bipartite_communities
from playmart.operators.joins import join_skewed
from playmart.operators.ordered import with_rank_by_count
from playmart.operators.rows import top_n_per_group, explode_by_count
from playmart.scratch import materialize
from playmart.tables import TableSpec

RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"user_id": "string", "rank": "int", "artist": "string", "score": "double"},
    key=("user_id", "rank"),
)

USER_ARTIST_KEY = ["user_id", "artist"]
# Prior weight, in listeners, that smooths a small community's scores towards the global average.
PRIOR_LISTENERS = 20


class ArtistRecommender:
    """Community-based artist recommender, trained only on the plays before ``cutoff``."""

    def __init__(self, events: DataFrame, cutoff: date, size: int = 10) -> None:
        self._size = size
        self._held_out = filter_plays(events).filter(
            has_listener() & (F.col("ts") >= midnight_ms(cutoff))
        )
        self._heard = listening_graph(events.filter(F.col("ts") < midnight_ms(cutoff)))
        communities = detect_bipartite_communities(
            self._heard, "user_id", "artist"
        ).left
        candidate_limits = self._heard.groupBy("user_id").agg(
            (F.count("*") + size).alias("depth")
        )
        community_sizes = communities.groupBy("community").agg(
            F.count("*").alias("n_members")
        )
        members = join_skewed(
            communities.drop("loyalty"), community_sizes.hint("merge"), "community"
        )
        self._listeners = materialize(
            members.join(candidate_limits.hint("merge"), "user_id")
        )
        self._places = materialize(
            explode_by_count(self._listeners, "depth", "place").drop("depth")
        )
        self._overall = materialize(self._chart(self._heard, [], "n_overall"))

    def recommend(self) -> DataFrame:
        """Return the top unplayed artists for each listener, with ``rank`` and ``score``."""
        member_artists = join_skewed(
            self._heard.hint("merge"), self._listeners, "user_id"
        )
        community_ranking = materialize(
            self._chart(member_artists, ["community"], "n_in_group")
        )
        candidates = (
            self._unplayed(community_ranking, ["community"])
            .unionByName(self._unplayed(self._overall, []), allowMissingColumns=True)
            .groupBy(*USER_ARTIST_KEY, "n_members")
            .agg(F.coalesce(F.max("n_in_group"), F.lit(0)).alias("n_in_group"))
        )
        candidates = join_skewed(
            candidates, self._overall.drop("place").hint("merge"), "artist"
        )
        prior = F.col("n_overall") * (PRIOR_LISTENERS / max(self._listeners.count(), 1))
        score = (F.col("n_in_group") + prior) / (F.col("n_members") + PRIOR_LISTENERS)
        scored = candidates.select(*USER_ARTIST_KEY, score.alias("score"))
        return top_n_per_group(
            scored, ["user_id"], [F.desc("score"), "artist"], self._size
        )

    def most_popular(self) -> DataFrame:
        """Return the baseline: each listener's unplayed artists with the most listeners overall."""
        candidates = self._unplayed(self._overall, []).select(*USER_ARTIST_KEY, "place")
        return top_n_per_group(candidates, ["user_id"], ["place"], self._size)

    def evaluate(self, recommended: DataFrame) -> Evaluation:
        """Count the recommendations played from the cutoff onwards, for the model and the baseline."""
        hits = (
            recommended.select(*USER_ARTIST_KEY, F.lit(True).alias("is_model"))
            .unionByName(
                self.most_popular().select(
                    *USER_ARTIST_KEY, F.lit(False).alias("is_model")
                )
            )
            .join(
                self._held_out.select(*USER_ARTIST_KEY).distinct().hint("merge"),
                USER_ARTIST_KEY,
                "left_semi",
            )
        )
        hit_counts = hits.agg(
            F.count_if("is_model"), F.count_if(~F.col("is_model"))
        ).first()
        return Evaluation("artist_recommender", "hits", *map(float, hit_counts))

    @staticmethod
    def _chart(user_artists: DataFrame, keys: list[str], count: str) -> DataFrame:
        listener_counts = user_artists.groupBy(*keys, "artist").agg(
            F.count("*").alias(count)
        )
        return with_rank_by_count(
            listener_counts.hint("merge"), keys, count, "artist", "place"
        )

    def _unplayed(self, ranking: DataFrame, keys: list[str]) -> DataFrame:
        """Return enough top-ranked candidates to give each listener ``size`` unplayed artists.

        A listener who has played p artists needs only the top p + size ranks, so this is exact and
        no larger than the listening graph plus the result.
        """
        candidates = join_skewed(self._places.hint("merge"), ranking, [*keys, "place"])
        return candidates.join(
            self._heard.select(*USER_ARTIST_KEY).hint("merge"),
            USER_ARTIST_KEY,
            "left_anti",
        )
