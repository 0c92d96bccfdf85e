"""Play counts and the top-k charts built from them.

An artist credit is treated as a single name even if it lists several artists, and strings are matched exactly.
Plays with a null artist or song name form a group with a count of 0, which ranks last.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    row_number,
    when,
)

from playtally.functions.times import day_end, week_end
from playtally.operators.plays import (
    filter_credited,
    dedup_plays,
    filter_not_null,
    trailing_window,
)
from playtally.operators.ranking import ranking_order, add_row_numbers, top_k
from playtally.schemas import SONG_KEY

ARTIST_KEY = ("artist_name",)
CHART_LENGTH = 3


def artist_counts(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count plays per artist credit within each `by` group."""
    return plays.groupBy(*by, *ARTIST_KEY).agg(count("artist_name").alias("count"))


def song_counts(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count plays per song (title, artist credit and album) within each `by` group."""
    return plays.groupBy(*by, *SONG_KEY).agg(count("name").alias("count"))


def chart(
    counts: DataFrame, by: Sequence[str], what: Sequence[str], k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top `k` items, keyed by the `what` columns, in each `by` group, with `rank` and `count`."""
    return top_k(counts, by, ranking_order("count", *what), k).select(
        *by, "rank", *what, "count"
    )


def top_artists(
    history: DataFrame, as_of: date | None = None, days: int = 7, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the most played artists of the last `days` days across all users."""
    counts = artist_counts(trailing_window(history, as_of, days))
    return counts.orderBy(*ranking_order("count", *ARTIST_KEY)).limit(k)


def top_songs(
    history: DataFrame, as_of: date | None = None, days: int = 7, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the most played songs of the last `days` days across all users."""
    counts = song_counts(trailing_window(history, as_of, days))
    return counts.orderBy(*ranking_order("count", *SONG_KEY)).limit(k)


def top_artists_per_user(
    history: DataFrame, as_of: date | None = None, days: int = 7, k: int = CHART_LENGTH
) -> DataFrame:
    """Return each user's most played artists of the last `days` days."""
    plays = filter_not_null(trailing_window(history, as_of, days), "user_id")
    return chart(artist_counts(plays, ["user_id"]), ["user_id"], ARTIST_KEY, k)


def top_songs_per_user(
    history: DataFrame, as_of: date | None = None, days: int = 7, k: int = CHART_LENGTH
) -> DataFrame:
    """Return each user's most played songs of the last `days` days."""
    plays = filter_not_null(trailing_window(history, as_of, days), "user_id")
    return chart(song_counts(plays, ["user_id"]), ["user_id"], SONG_KEY, k)


def week_counts(plays: DataFrame) -> DataFrame:
    """Count plays per user, `week_end` and artist."""
    with_week = filter_not_null(plays, "user_id", "played_at").withColumn(
        "week_end", week_end("played_at")
    )
    return artist_counts(with_week, ["user_id", "week_end"])


def week_charts(plays: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return each user's artist chart for every week in which they have plays."""
    return chart(week_counts(plays), ["user_id", "week_end"], ARTIST_KEY, k)


def with_day_end(plays: DataFrame) -> DataFrame:
    """Drop plays with a null timestamp and add the `day_end` of the day each play is attributed to."""
    return filter_not_null(plays, "played_at").withColumn(
        "day_end", day_end("played_at")
    )


def sliding_window_counts(
    day_counts: DataFrame, what: Sequence[str], days: int = 7
) -> DataFrame:
    """Sum per-`day_end` counts over sliding windows of `days` days, one ending at each midnight `as_of`.

    The input is pre-aggregated by day, so only daily counts, not individual plays, are replicated into each window.
    """
    exploded = day_counts.withColumn("ahead", explode(lit(list(range(days)))))
    as_of = date_add("day_end", "ahead").alias("as_of")
    return exploded.groupBy(as_of, *what).agg(F.sum("count").alias("count"))


def rolling_top_artists(
    history: DataFrame, days: int = 7, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the artist chart across all users as of each midnight."""
    day_counts = artist_counts(with_day_end(history), ["day_end"])
    return chart(
        sliding_window_counts(day_counts, ARTIST_KEY, days), ["as_of"], ARTIST_KEY, k
    )


def chart_movement(history: DataFrame) -> DataFrame:
    """Rank all artists by distinct plays each week, with their previous rank, best rank and weeks charted."""
    plays = dedup_plays(filter_credited(filter_not_null(history, "played_at")))
    counts = plays.groupBy(week_end("played_at").alias("week_end"), *ARTIST_KEY).agg(
        count("*").alias("plays")
    )
    ranked = add_row_numbers(
        counts, ["week_end"], ranking_order("plays", *ARTIST_KEY), "rank"
    )
    artist_window = Window.partitionBy(*ARTIST_KEY).orderBy("week_end")
    charted_last_week = lag("week_end").over(artist_window) == date_sub("week_end", 7)
    return ranked.withColumns(
        {
            "previous_rank": when(charted_last_week, lag("rank").over(artist_window)),
            "best_rank": F.min("rank").over(artist_window),
            "weeks_charted": row_number().over(artist_window),
        }
    )
