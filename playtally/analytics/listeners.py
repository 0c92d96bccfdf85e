"""What each listener plays and when. Identical rows count as one play throughout."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    dayofweek,
    desc,
    explode,
    get,
    lit,
    max_by,
    unix_date,
    when,
    zeroifnull,
)

from playtally.functions.times import utc_date, utc_hour, week_end, window_start
from playtally.operators.charts import ARTIST_KEY, CHART_LENGTH
from playtally.operators.plays import (
    filter_credited,
    dedup_plays,
    filter_not_null,
    named_artist,
    filter_by_date_range,
)
from playtally.operators.ranking import ranking_order, ranking_sort_key, top_k
from playtally.operators.reports import validate_reports
from playtally.operators.similarity import find_similar_sets
from playtally.operators.skew import apply_per_user
from playtally.operators.timelines import SESSION_GAP, find_date_streaks, sessionise
from playtally.schemas import SONG_KEY

_SUNDAY = 1


def count_user_artist_plays(history: DataFrame) -> DataFrame:
    """The number of distinct `plays` of each user and named artist."""
    plays = dedup_plays(filter_credited(filter_not_null(history, "user_id")))
    return plays.groupBy("user_id", *ARTIST_KEY).agg(count("*").alias("plays"))


def week_summary(history: DataFrame) -> DataFrame:
    """Each user's plays, songs and artists in every week, and the change in plays from the week before."""
    return apply_per_user(filter_not_null(history, "played_at"), _summarize_weeks)


def _summarize_weeks(plays: DataFrame) -> DataFrame:
    songs = (
        dedup_plays(plays)
        .groupBy("user_id", week_end("played_at").alias("week_end"), *SONG_KEY)
        .count()
    )
    weeks = songs.groupBy("user_id", "week_end").agg(
        F.sum("count").alias("plays"),
        count("name").alias("songs"),
        count_distinct(named_artist()).alias("artists"),
    )
    week_before = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("week_end"))
        .rangeBetween(-7, -7)
    )
    return weeks.withColumn(
        "plays_change", col("plays") - zeroifnull(F.sum("plays").over(week_before))
    )


def listener_recap(history: DataFrame, users: DataFrame) -> DataFrame:
    """Every user's total plays, favourite artist and song, busiest date and usual hour."""
    recaps = apply_per_user(history, _build_user_recaps)
    return (
        users.select(col("id").alias("user_id"))
        .join(recaps, "user_id", "left")
        .fillna({"plays": 0})
    )


def _build_user_recaps(history: DataFrame) -> DataFrame:
    facets = [
        {"hour": utc_hour("played_at")},
        {"date": utc_date("played_at")},
        {"artist": named_artist()},
        {name: col(name) for name in SONG_KEY},
    ]
    # This is what grouping sets do, but unlike them it keeps the rows partitioned by user.
    copies = dedup_plays(history).withColumn(
        "facet", explode(lit(list(range(len(facets)))))
    )
    keys = (
        when(col("facet") == number, value).alias(name)
        for number, facet in enumerate(facets)
        for name, value in facet.items()
    )
    counts = copies.groupBy("user_id", "facet", *keys).agg(count("*").alias("plays"))

    def favourite(*facet: str) -> Column:
        return F.min(when(col(facet[0]).isNotNull(), ranking_sort_key("plays", *facet)))

    return counts.groupBy("user_id").agg(
        F.sum(when(col("facet") == 0, col("plays"))).alias("plays"),
        favourite("artist")["artist"].alias("top_artist"),
        favourite(*SONG_KEY)["name"].alias("top_song"),
        favourite(*SONG_KEY)["artist_name"].alias("top_song_artist"),
        favourite(*SONG_KEY)["album_name"].alias("top_song_album"),
        favourite("date")["date"].alias("busiest_date"),
        favourite("hour")["hour"].alias("usual_hour"),
    )


def artist_discoveries(
    history: DataFrame, as_of: date | None = None, days: int = 7, k: int = CHART_LENGTH
) -> DataFrame:
    """Each user's most played artists among those they had never played before the last `days` days."""
    start = window_start(as_of, days)
    plays = filter_credited(filter_not_null(history, "user_id"))
    lately = dedup_plays(filter_by_date_range(plays, start, None)).groupBy(
        "user_id", *ARTIST_KEY
    )
    heard = lately.agg(
        count("*").alias("plays"), F.min("played_at").alias("first_played_at")
    )
    known = (
        filter_by_date_range(plays, None, start)
        .select("user_id", *ARTIST_KEY)
        .distinct()
    )
    discoveries = heard.join(known, ["user_id", *ARTIST_KEY], "left_anti")
    ranked = top_k(discoveries, ["user_id"], ranking_order("plays", *ARTIST_KEY), k)
    return ranked.select("user_id", "rank", *ARTIST_KEY, "plays", "first_played_at")


def top_fan_standing(history: DataFrame) -> DataFrame:
    """Where each user ranks among all listeners of their favourite artist.

    An artist's listeners are never sorted: ranks are read off a table of how many have each play count.
    """
    counts = count_user_artist_plays(history)
    levels = counts.groupBy(*ARTIST_KEY, "plays").count()
    audience = Window.partitionBy(*ARTIST_KEY)
    ahead = F.sum("count").over(audience.orderBy(desc("plays"))) - col("count")
    standings = levels.select(
        *ARTIST_KEY,
        "plays",
        F.sum("count").over(audience).alias("listeners"),
        (ahead + 1).alias("fan_rank")
    )
    favourites = top_k(
        counts, ["user_id"], ranking_order("plays", *ARTIST_KEY), 1
    ).join(standings, [*ARTIST_KEY, "plays"])
    top_share = (col("fan_rank") / col("listeners")).alias("top_share")
    return favourites.select(
        "user_id", *ARTIST_KEY, "plays", "listeners", "fan_rank", top_share
    )


def listening_sessions(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each stretch of listening without a pause of more than `gap`, with its plays and artists."""
    totals = [
        F.max("played_at").alias("ended_at"),
        count("*").alias("plays"),
        count_distinct(named_artist()).alias("artists"),
    ]
    return sessionise(history, totals, gap)


def listening_streaks(history: DataFrame) -> DataFrame:
    """Each user's active days, and their longest and latest run of consecutive ones."""
    days = filter_not_null(history, "user_id", "played_at").select(
        "user_id", utc_date("played_at").alias("day")
    )
    longest = F.min(ranking_sort_key("length", "first"))
    streaks = find_date_streaks(days.distinct(), "day", 1)
    return streaks.groupBy("user_id").agg(
        F.sum("length").cast("int").alias("active_days"),
        longest["length"].alias("longest_days"),
        longest["first"].alias("longest_start"),
        max_by("length", "last").alias("latest_days"),
        F.max("last").alias("latest_end"),
    )


def favourite_artist_runs(reports: DataFrame) -> DataFrame:
    """The runs of two or more Sundays on which one artist headed a user's stored report."""
    on_sundays = filter_not_null(reports, "user_id").filter(
        dayofweek("time_added") == _SUNDAY
    )
    leaders = validate_reports(on_sundays).withColumn(
        "artist_name", get("entries", 0)["artist_name"]
    )
    runs = find_date_streaks(
        filter_not_null(leaders, *ARTIST_KEY), "time_added", 7, ARTIST_KEY
    ).filter(col("length") > 1)
    return runs.select("user_id", "first", "last", *ARTIST_KEY, "length").toDF(
        "user_id", "first_week", "last_week", *ARTIST_KEY, "weeks"
    )


def cohort_retention(history: DataFrame) -> DataFrame:
    """Of the users who first played in each week, the share that played in each later one."""
    weeks = filter_not_null(history, "user_id", "played_at").select(
        "user_id", week_end("played_at").alias("week")
    )
    placed = weeks.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = placed.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("active_users")
    )
    # Everyone is active in the cohort's own week, so that is its largest.
    sized = active.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return sized.withColumn("retention", col("active_users") / col("cohort_users"))


def find_similar_listeners(
    history: DataFrame,
    threshold: float = 0.5,
    min_songs: int = 10,
    bands: int = 64,
    band_size: int = 4,
) -> DataFrame:
    """Pairs of users with nearly the same songs, such as one person who connected twice.

    The figures of a reported pair are exact. With the default bands, a pair of similarity 0.5 is found
    98 times in 100, one of 0.6 is missed once in 7,000 times and one of 0.8 practically never.
    """
    pairs = find_similar_sets(
        filter_not_null(history, "name"),
        SONG_KEY,
        threshold,
        min_songs,
        bands,
        band_size,
    )
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")
