"""Play count and chart queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import charts, plays
from playtally.plans import reporting
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import RUN_DATE, RUN_TIME, open_workspace
from playtally.sources.export import Export

_RUN_CURSOR_MS = int(RUN_TIME.timestamp()) * 1000
_USER_PLAYS_IN_WINDOW = f"play_history WHERE user_id IS NOT NULL AND {sql.IN_WINDOW}"


def top_artists(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the three most played artists of the last seven days across all users."""
    return charts.top_artists(Export(spark, data_dir).history, as_of)


TOP_ARTISTS_SQL = f"""
SELECT artist_name, count(artist_name) AS count FROM play_history WHERE {sql.IN_WINDOW}
GROUP BY ALL ORDER BY count DESC, artist_name LIMIT 3"""


def top_songs(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the three most played songs of the last seven days across all users."""
    return charts.top_songs(Export(spark, data_dir).history, as_of)


TOP_SONGS_SQL = f"""
SELECT {sql.SONG_COLUMNS}, count(name) AS count FROM play_history WHERE {sql.IN_WINDOW}
GROUP BY ALL ORDER BY count DESC, {sql.SONG_ORDER} LIMIT 3"""


def top_artists_per_user(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each user's three most played artists of the last seven days."""
    return charts.top_artists_per_user(Export(spark, data_dir).history, as_of)


TOP_ARTISTS_PER_USER_SQL = sql.artist_chart(_USER_PLAYS_IN_WINDOW, "user_id")


def top_songs_per_user(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each user's three most played songs of the last seven days."""
    return charts.top_songs_per_user(Export(spark, data_dir).history, as_of)


TOP_SONGS_PER_USER_SQL = sql.song_chart(_USER_PLAYS_IN_WINDOW, "user_id")


def artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time play counts per user and artist."""
    return charts.artist_counts(Export(spark, data_dir).history, ["user_id"])


ARTIST_COUNTS_SQL = "SELECT user_id, artist_name, count(artist_name) AS count FROM play_history GROUP BY ALL"


def song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time play counts per song across all users."""
    return charts.song_counts(Export(spark, data_dir).history)


SONG_COUNTS_SQL = (
    f"SELECT {sql.SONG_COLUMNS}, count(name) AS count FROM play_history GROUP BY ALL"
)


def recent_plays(
    spark: SparkSession, data_dir: str, before_ms: int = _RUN_CURSOR_MS
) -> DataFrame:
    """Return each user's 50 most recent plays before the `before_ms` cursor."""
    return plays.recent_plays(Export(spark, data_dir).history, before_ms)


RECENT_PLAYS_SQL = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, {sql.SONG_ORDER})::INTEGER AS rank,
    name, played_at, album_name, artist_name
FROM play_history WHERE user_id IS NOT NULL AND epoch_us(played_at) < {_RUN_CURSOR_MS} * 1000
QUALIFY rank <= 50"""


def rolling_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day artist chart across all users, as of each midnight."""
    return charts.rolling_top_artists(Export(spark, data_dir).history)


ROLLING_TOP_ARTISTS_SQL = sql.artist_chart(
    f"(SELECT *, {sql.DAY_END} + unnest(range(7))::INTEGER AS as_of FROM play_history) WHERE as_of IS NOT NULL",
    "as_of",
)


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full artist chart for each week, with previous rank, best rank and weeks charted."""
    return charts.chart_movement(Export(spark, data_dir).history)


CHART_MOVEMENT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_end ORDER BY plays DESC, artist_name) AS rank
    FROM (SELECT {sql.WEEK_END} AS week_end, artist_name, count(*) AS plays FROM {sql.DISTINCT_PLAYS}
          WHERE played_at IS NOT NULL AND artist_name <> '' GROUP BY ALL)
)
SELECT this.*, min(past.rank) FILTER (past.week_end = this.week_end - 7) AS previous_rank,
    min(past.rank) AS best_rank, count(*)::INTEGER AS weeks_charted
FROM ranked this JOIN ranked past ON past.artist_name = this.artist_name AND past.week_end <= this.week_end
GROUP BY ALL"""


def backfill_weeks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill each user's top three artists for every week, and return the stored charts."""
    export, warehouse = open_workspace(spark, data_dir, root)
    reporting.backfill_weeks(export.history, warehouse)
    return warehouse.week_charts.read().select(
        "user_id", "week_end", "rank", "artist_name", "count"
    )


BACKFILL_WEEKS_SQL = sql.artist_chart(
    f"(SELECT *, {sql.WEEK_END} AS week_end FROM play_history) WHERE user_id IS NOT NULL AND week_end IS NOT NULL",
    "user_id, week_end",
)
