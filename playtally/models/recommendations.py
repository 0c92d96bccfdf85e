"""Recommend artists that a user has not played yet.

Artists are grouped by community detection on the graph of consecutively played artist pairs. An artist's
score for a user is the user's affinity for its group times the artist's share of that group's listeners.
Within a group, scores therefore follow popularity, so each user's exact top k can be computed from a few
candidates per group they have played, without scoring every user-artist pair.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
)

from playtally.analytics.listeners import count_user_artist_plays
from playtally.operators.charts import ARTIST_KEY
from playtally.operators.graphs import detect_communities
from playtally.operators.plays import filter_credited, filter_not_null
from playtally.operators.ranking import ranking_order, add_row_numbers, top_k
from playtally.operators.skew import join_lookup_table, with_group_totals
from playtally.operators.timelines import moves
from playtally.session import checkpoint_dataframe

_RANGE_CHUNK = 10_000
_FIXED_POINT_SCALE = 1_000_000
# Smoothing prior: this fraction of the total audience is added to each group's, down-weighting very small groups.
_GROUP_PRIOR = 0.01


@dataclass(frozen=True)
class Recommender:
    """A fitted recommendation model. The `artist` id is the artist's 1-based rank by listener count."""

    artists: DataFrame
    tastes: DataFrame
    groups: DataFrame

    @classmethod
    def fit(cls, plays: DataFrame) -> "Recommender":
        plays = filter_credited(filter_not_null(plays, "user_id", "played_at"))
        counts = checkpoint_dataframe(count_user_artist_plays(plays))
        listener_counts = counts.groupBy(*ARTIST_KEY).agg(count("*").alias("listeners"))
        artists = add_row_numbers(
            listener_counts, [], ranking_order("listeners", *ARTIST_KEY), "artist"
        )
        artist_ids = artists.select(*ARTIST_KEY, "artist")

        edges = checkpoint_dataframe(_build_artist_edges(plays, counts))
        edges = join_lookup_table(edges, artist_ids.toDF("one", "a"), ["one"], "other")
        edges = join_lookup_table(
            edges, artist_ids.toDF("other", "b"), ["other"], "one"
        )
        grouped = artists.join(
            detect_communities(edges).toDF("artist", "group"), "artist", "left"
        )
        grouped = grouped.select(
            "artist", "listeners", coalesce("group", "artist").alias("group")
        )
        with_totals = with_group_totals(
            grouped,
            ["group"],
            "artist",
            size=(F.sum, lit(1)),
            audience=(F.sum, "listeners"),
        )
        share = col("listeners") / (col("audience") + _GROUP_PRIOR * counts.count())
        shares = with_totals.select("artist", "group", "size", share.alias("share"))
        groups = add_row_numbers(shares, ["group"], ["artist"], "place")
        interactions = join_lookup_table(
            counts, artist_ids, ARTIST_KEY, "user_id"
        ).select("user_id", "artist", "plays")
        return cls(
            artist_ids, checkpoint_dataframe(interactions), checkpoint_dataframe(groups)
        )

    def suggest(self, k: int = 10) -> DataFrame:
        """Return the `k` highest-scoring unplayed artists for each user.

        Every unplayed artist is eligible: artists in groups the user has never played score 0 and
        rank last, ordered by listener count.
        """
        affinities = (
            join_lookup_table(self.tastes, self.groups, ["artist"], "user_id")
            .groupBy("user_id", "group")
            .agg(
                F.sum(_to_fixed_point(log1p("plays"))).alias("liking"),
                least(count("*") + k, F.max("size")).alias("last"),
            )
        )
        candidates = join_lookup_table(
            _explode_positions(affinities), self.groups, ["group", "place"], "user_id"
        )
        scored = candidates.select(
            "user_id",
            "artist",
            col("liking") * col("share") / _FIXED_POINT_SCALE,
            lit(False),
        )
        return self._best_unplayed(self._played_and_popular(k).union(scored), k)

    def suggest_popular(self, k: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's top `k` unplayed artists by listener count."""
        return self._best_unplayed(self._played_and_popular(k), k)

    def _played_and_popular(self, k: int) -> DataFrame:
        """Return each user's n played artists and the n + `k` most popular, enough to leave `k` unplayed ones."""
        candidate_limits = self.tastes.groupBy("user_id").agg(
            (count("*") + k).alias("last")
        )
        popular = _explode_positions(candidate_limits).select(
            "user_id", "place", lit(0.0), lit(False)
        )
        played = self.tastes.select(
            "user_id", "artist", lit(0.0).alias("score"), lit(True).alias("played")
        )
        return played.union(popular)

    def _best_unplayed(self, candidates: DataFrame, k: int) -> DataFrame:
        scores = candidates.groupBy("user_id", "artist").agg(
            F.max("score").alias("score"), F.max("played").alias("played")
        )
        top_unplayed = top_k(
            scores.filter(~col("played")),
            ["user_id"],
            ranking_order("score", "artist"),
            k,
        )
        return join_lookup_table(
            top_unplayed, self.artists, ["artist"], "user_id"
        ).select("user_id", "rank", *ARTIST_KEY, "score")


def _explode_positions(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `place` from 1 to `last`, in chunks to avoid building large arrays."""
    chunks = df.withColumn(
        "first", explode(sequence(lit(1), "last", lit(_RANGE_CHUNK)))
    )
    positions = sequence("first", least("last", col("first") + _RANGE_CHUNK - 1))
    return chunks.withColumn("place", explode(positions))


def _to_fixed_point(weight: Column) -> Column:
    """Convert a weight to a fixed-point integer, so that summation order cannot affect rankings."""
    return ceil(weight * _FIXED_POINT_SCALE)


def _build_artist_edges(plays: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the undirected edges (`one`, `other`, `weight`) between artists that users play consecutively."""
    endpoints = ("artist_name", "next_artist_name")
    edges = moves(plays, ARTIST_KEY).select(
        "user_id", least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
    )
    # Down-weight heavy listeners, who provide less signal about any single pair.
    user_weight = _to_fixed_point(1 / sqrt("all_plays"))
    with_totals = with_group_totals(
        counts.toDF("user_id", "one", "plays"),
        ["user_id"],
        "one",
        all_plays=(F.sum, "plays"),
    )
    return (
        edges.distinct()
        .join(with_totals, ["user_id", "one"])
        .groupBy("one", "other")
        .agg(F.sum(user_weight).alias("weight"))
    )


def count_hits(recommendations: DataFrame, holdout_plays: DataFrame) -> int:
    """Count the recommended user-artist pairs that appear in `holdout_plays`."""
    played = holdout_plays.select("user_id", *ARTIST_KEY).distinct()
    return recommendations.join(played, ["user_id", *ARTIST_KEY], "left_semi").count()
