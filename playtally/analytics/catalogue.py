"""How artists and songs relate to each other, as far as listening shows it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    size,
    when,
)

from playtally.analytics.listeners import count_user_artist_plays
from playtally.operators.charts import ARTIST_KEY, CHART_LENGTH, week_charts
from playtally.operators.graphs import connected_components, page_rank
from playtally.operators.pages import sound_items
from playtally.operators.plays import filter_credited, dedup_plays, filter_not_null
from playtally.operators.ranking import ranking_order, ranking_sort_key, top_k
from playtally.operators.similarity import compute_fan_overlap
from playtally.operators.skew import apply_per_user, with_group_totals
from playtally.operators.timelines import moves
from playtally.schemas import SONG_KEY
from playtally.session import checkpoint_dataframe

_ROLES = ("solo", "lead", "guest")
_NEXT_SONG_COLUMNS = tuple(f"next_{name}" for name in SONG_KEY)


def artist_role_counts(pages: DataFrame) -> DataFrame:
    """Each single artist's plays as soloist, lead and guest. Only the pages still list artists one by one."""
    plays = (
        sound_items(pages)
        .select("user_id", "name", "played_at", "album_name", "artists")
        .distinct()
    )
    parts = plays.select(
        "user_id",
        "artists",
        posexplode(array_distinct("artists")).alias("pos", "artist"),
    )
    role = (
        when(size("artists") == 1, "solo")
        .when(col("pos") == 0, "lead")
        .otherwise("guest")
    )
    return parts.groupBy("artist").agg(
        *(count_if(role == name).alias(f"{name}_plays") for name in _ROLES),
        count_distinct("user_id").alias("listeners"),
    )


def song_follow_ups(history: DataFrame) -> DataFrame:
    """For each song, the other song that listeners most often go on to."""
    counts = (
        moves(filter_not_null(history, "user_id", "played_at", "name"), SONG_KEY)
        .groupBy(*SONG_KEY, *_NEXT_SONG_COLUMNS)
        .count()
    )
    usual = F.min(ranking_sort_key("count", *_NEXT_SONG_COLUMNS))
    return counts.groupBy(*SONG_KEY).agg(
        *(usual[name].alias(name) for name in _NEXT_SONG_COLUMNS),
        usual["count"].alias("moves"),
        F.sum("count").alias("all_moves"),
    )


def similar_artists(
    history: DataFrame, k: int = CHART_LENGTH, min_shared: int = 2
) -> DataFrame:
    """For each artist, the `k` others that most often reach the charts of the same users.

    A fan is a user whose chart the artist reached in some week, so a user adds at most three a week.
    """

    def charted(plays: DataFrame) -> DataFrame:
        return week_charts(dedup_plays(plays)).select("user_id", *ARTIST_KEY).distinct()

    fans = checkpoint_dataframe(apply_per_user(filter_credited(history), charted))
    ranked = top_k(
        compute_fan_overlap(fans, min_shared),
        ARTIST_KEY,
        ranking_order("similarity", "other_artist"),
        k,
    )
    return ranked.select(
        *ARTIST_KEY,
        "rank",
        col("other_artist").alias("similar_artist"),
        "shared_fans",
        "similarity",
    )


def artist_scenes(history: DataFrame, one_play_in: int = 20) -> DataFrame:
    """Group artists into scenes by linking each to the one whose fans are most like its own.

    A fan gives an artist at least one play in `one_play_in`, so nobody is a fan of more artists than
    that, and only that many of a user's most played need to be looked at.
    """
    counts = count_user_artist_plays(history)
    totals = counts.groupBy("user_id").agg(F.sum("plays").alias("all_plays"))
    leading = top_k(
        counts, ["user_id"], ranking_order("plays", *ARTIST_KEY), one_play_in
    ).join(totals, "user_id")
    fans = checkpoint_dataframe(
        leading.filter(col("plays") * one_play_in >= col("all_plays")).select(
            "user_id", *ARTIST_KEY
        )
    )

    nearest = top_k(
        compute_fan_overlap(fans),
        ARTIST_KEY,
        ranking_order("similarity", "other_artist"),
        1,
    )
    artists = fans.groupBy(col("artist_name").alias("node")).agg(
        count("*").alias("fans")
    )
    scenes = connected_components(
        artists, nearest.select(*ARTIST_KEY, "other_artist").toDF("a", "b")
    )
    return scenes.select("node", "fans", "component", "component_size").toDF(
        *ARTIST_KEY, "fans", "scene", "scene_size"
    )


def artist_transition_pagerank(history: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score artists by the PageRank of the moves that listeners make from one to another."""
    plays = filter_credited(filter_not_null(history, "user_id", "played_at"))
    # An entry of no moves from each artist to itself keeps the artists that nobody moves to or from.
    standing = plays.select(*ARTIST_KEY, *ARTIST_KEY, lit(0)).toDF(
        "source", "target", "moves"
    )
    moved = moves(plays, ARTIST_KEY).select(*ARTIST_KEY, "next_artist_name", lit(1))
    flows = checkpoint_dataframe(
        standing.union(moved)
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"))
    )

    ends = flows.select(
        "moves", posexplode(array("source", "target")).alias("end", "node")
    )
    artists = ends.groupBy("node").agg(
        F.sum(when(col("end") == 1, col("moves"))).alias("moves_in"),
        F.sum(when(col("end") == 0, col("moves"))).alias("moves_out"),
    )
    edges = with_group_totals(
        flows.filter(col("moves") > 0), ["source"], "target", moves_out=(F.sum, "moves")
    )
    scores = page_rank(
        artists, edges.withColumn("share", col("moves") / col("moves_out")), damping
    )
    return scores.withColumnRenamed("node", "artist_name")
