"""Streaming queries, each run until it has processed all available data in the export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.sets import union_batches
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import (
    RUN_DATE,
    SENDER,
    SUBJECT,
    build_default_mailing,
    prepare_load,
    open_workspace,
)
from playtally.schemas import REPORT_KEY, SONG_KEY
from playtally.sources.landing import stream_pages
from playtally.streaming import charts, pipeline


def stream_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the pages that have landed since the last run and return the newly added plays."""
    export, warehouse = open_workspace(spark, data_dir, root)
    pages_stream = stream_pages(spark, prepare_load(export, warehouse))
    added_dfs = [warehouse.history.rows([])]
    pipeline.stream_ingest(
        pages_stream, lambda: export.users, warehouse, on_added=added_dfs.append
    ).awaitTermination()
    return union_batches(*added_dfs)


STREAM_INGEST_SQL = f"WITH {sql.ITEMS_CTES}, {sql.ADDED_PLAYS_CTE} SELECT * FROM added"


def stream_outbox(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Queue one message per user and date as reports arrive, and return the outbox."""
    export, warehouse = open_workspace(spark, data_dir, root)
    reports_stream = export.for_decoding("stored_reports", streaming=True)
    pipeline.stream_outbox(
        reports_stream, lambda: export.users, warehouse, build_default_mailing(export)
    ).awaitTermination()
    return warehouse.outbox.read().select(
        *REPORT_KEY, "from_email", "to_email", "subject", "wrapped"
    )


STREAM_OUTBOX_SQL = f"""
WITH {sql.VALID_REPORTS_CTE}
SELECT user_id, time_added, '{SENDER}' AS from_email, email AS to_email, '{SUBJECT}' AS subject,
    min(wrapped) AS wrapped
FROM sound_reports JOIN users ON id = user_id WHERE time_added IS NOT NULL AND email <> '' GROUP BY ALL"""


def stream_fetch_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each user's fetch progress and failed request count, and return the current state."""
    export, warehouse = open_workspace(spark, data_dir, root)
    pages_stream = export.for_decoding("api_pages", streaming=True)
    pipeline.stream_fetch_state(pages_stream, warehouse).awaitTermination()
    return warehouse.fetch_state.read().drop("last_slot", "last_request_id")


STREAM_FETCH_STATE_SQL = f"""
WITH {sql.ITEMS_CTES},
newest AS (SELECT user_id, max(played_at) AS newest_played_at FROM sound_items GROUP BY ALL)
SELECT user_id, count(*) AS requests, count(*) FILTER (status IS DISTINCT FROM 200) AS failed_requests,
    max(run_at) AS last_run_at, last(status ORDER BY run_at, slot, request_id) AS last_status, newest_played_at
FROM requests LEFT JOIN newest USING (user_id) GROUP BY ALL"""


def stream_week_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain distinct play counts per user, week and artist, and return the stored counts."""
    export, warehouse = open_workspace(spark, data_dir, root)
    charts.stream_week_counts(
        export.stream("play_history"), warehouse
    ).awaitTermination()
    return warehouse.week_counts.read()


STREAM_WEEK_COUNTS_SQL = f"""
SELECT user_id, {sql.WEEK_END} AS week_end, artist_name, count(artist_name) AS count
FROM {sql.TIMED_PLAYS} GROUP BY ALL"""


def stream_closed_weeks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish and return each user's chart for every closed week (all but the latest two weeks)."""
    export, warehouse = open_workspace(spark, data_dir, root)
    charts.stream_closed_weeks(
        export.stream("play_history"), warehouse
    ).awaitTermination()
    return warehouse.closed_charts.read().select(
        "user_id", "week_end", "rank", "artist_name", "count"
    )


STREAM_CLOSED_WEEKS_SQL = f"""
WITH dated AS (SELECT *, {sql.WEEK_END} AS week_end FROM play_history WHERE user_id IS NOT NULL),
closed AS (FROM dated WHERE week_end + 7 < (SELECT max(week_end) FROM dated) AND week_end + 7 <= current_date)
{sql.artist_chart("closed", "user_id, week_end")}"""


def stream_top_artists(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Maintain each user's current top three artists and return the stored charts."""
    export, warehouse = open_workspace(spark, data_dir, root)
    charts.stream_top_artists(
        export.stream("play_history"), warehouse, as_of
    ).awaitTermination()
    return warehouse.current_charts.read([as_of]).drop("as_of")


STREAM_TOP_ARTISTS_SQL = sql.artist_chart(
    f"play_history WHERE user_id IS NOT NULL AND {sql.IN_WINDOW}", "user_id"
)


def stream_trailing_songs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a trailing seven-day song chart for each day and return the stored charts."""
    export, warehouse = open_workspace(spark, data_dir, root)
    charts.stream_trailing_songs(
        export.stream("play_history"), warehouse
    ).awaitTermination()
    return warehouse.song_charts.read().select("as_of", "rank", *SONG_KEY, "count")


STREAM_TRAILING_SONGS_SQL = sql.song_chart(
    f"""(SELECT *, {sql.DAY_END} + unnest(range(7))::INTEGER AS as_of FROM play_history)
    WHERE as_of IS NOT NULL AND name IS NOT NULL""",
    "as_of",
)
