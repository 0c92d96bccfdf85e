"""Queries on listener behaviour and preferences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import listeners
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import RUN_DATE
from playtally.sources.export import Export


def week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals per user, with the week-over-week change in plays."""
    return listeners.week_summary(Export(spark, data_dir).history)


WEEK_SUMMARY_SQL = f"""
WITH weeks AS (
    SELECT user_id, {sql.WEEK_END} AS week_end, count(*) AS plays,
        count(DISTINCT ({sql.SONG_COLUMNS})) FILTER (name IS NOT NULL) AS songs,
        count(DISTINCT nullif(artist_name, '')) AS artists
    FROM {sql.TIMED_PLAYS} GROUP BY ALL
)
SELECT this.*, this.plays - coalesce(past.plays, 0) AS plays_change
FROM weeks this LEFT JOIN weeks past ON past.user_id = this.user_id AND past.week_end = this.week_end - 7"""


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top artist, top song, busiest date and most common listening hour."""
    export = Export(spark, data_dir)
    return listeners.listener_recap(export.history, export.users)


def _most_played_sql(columns: str) -> str:
    return f"""(
    SELECT user_id AS id, {columns} FROM heard WHERE {columns.split(",")[0]} IS NOT NULL GROUP BY user_id, {columns}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, {columns}) = 1)"""


LISTENER_RECAP_SQL = f"""
WITH heard AS (
    SELECT *, nullif(artist_name, '') AS top_artist, {sql.PLAY_DATE} AS busiest_date,
        hour(make_timestamp(epoch_us(played_at)))::INTEGER AS usual_hour
    FROM {sql.DISTINCT_PLAYS}
)
SELECT id AS user_id, (SELECT count(*) FROM heard WHERE heard.user_id = id) AS plays, top_artist,
    name AS top_song, artist_name AS top_song_artist, album_name AS top_song_album, busiest_date, usual_hour
FROM users
LEFT JOIN {_most_played_sql("top_artist")} USING (id)
LEFT JOIN {_most_played_sql(sql.SONG_COLUMNS)} USING (id)
LEFT JOIN {_most_played_sql("busiest_date")} USING (id)
LEFT JOIN {_most_played_sql("usual_hour")} USING (id)"""


def artist_discoveries(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each user's top three artists among those they first played in the last seven days."""
    return listeners.artist_discoveries(Export(spark, data_dir).history, as_of)


ARTIST_DISCOVERIES_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_name)::INTEGER AS rank,
    artist_name, count(*) AS plays, min(played_at) AS first_played_at
FROM {sql.TIMED_PLAYS} WHERE artist_name <> ''
GROUP BY user_id, artist_name HAVING bool_and({sql.IN_WINDOW}) QUALIFY rank <= 3"""


def top_fan_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user by play count among all listeners of their most played artist."""
    return listeners.top_fan_standing(Export(spark, data_dir).history)


TOP_FAN_STANDING_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY artist_name) AS listeners,
    rank() OVER (PARTITION BY artist_name ORDER BY plays DESC) AS fan_rank, fan_rank / listeners AS top_share
FROM (SELECT user_id, artist_name, count(*) AS plays FROM {sql.DISTINCT_PLAYS}
      WHERE user_id IS NOT NULL AND artist_name <> '' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_name) = 1"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's play history by inactivity gap, and return one row per session."""
    return listeners.listening_sessions(Export(spark, data_dir).history)


LISTENING_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(played_at) - lag(epoch_us(played_at)) OVER (PARTITION BY user_id ORDER BY played_at) AS pause
    FROM {sql.TIMED_PLAYS}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY played_at) AS session
    FROM paused
)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays,
    count(DISTINCT nullif(artist_name, '')) AS artists
FROM numbered GROUP BY user_id, session"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest and most recent streak of consecutive listening days."""
    return listeners.listening_streaks(Export(spark, data_dir).history)


LISTENING_STREAKS_SQL = f"""
WITH streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS anchor
          FROM (SELECT DISTINCT user_id, {sql.PLAY_DATE} AS day FROM {sql.TIMED_PLAYS}))
    GROUP BY user_id, anchor
)
SELECT user_id, sum(days)::INTEGER AS active_days, max(days) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    arg_max(days, last_day) AS latest_days, max(last_day) AS latest_end
FROM streaks GROUP BY ALL"""


def favourite_artist_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive weeks in which the same artist ranked first in a user's stored reports."""
    return listeners.favourite_artist_runs(Export(spark, data_dir).reports)


FAVOURITE_ARTIST_RUNS_SQL = f"""
WITH {sql.VALID_REPORTS_CTE},
leaders AS (
    SELECT user_id, time_added, arg_min(entries, wrapped)[1].artist_name AS artist_name FROM sound_reports
    WHERE user_id IS NOT NULL AND isodow(time_added) = 7 GROUP BY ALL
)
SELECT user_id, min(time_added) AS first_week, max(time_added) AS last_week, artist_name,
    count(*)::INTEGER AS weeks
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, artist_name ORDER BY time_added)::INTEGER AS place
      FROM leaders WHERE artist_name IS NOT NULL)
GROUP BY user_id, artist_name, time_added - 7 * place HAVING count(*) > 1"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each weekly cohort of new listeners that is active in later weeks."""
    return listeners.cohort_retention(Export(spark, data_dir).history)


COHORT_RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT user_id, {sql.WEEK_END} AS week FROM {sql.TIMED_PLAYS}),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_users, cohort_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, week, cohort_users"""


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who share at least half of their songs."""
    return listeners.find_similar_listeners(Export(spark, data_dir).history)
