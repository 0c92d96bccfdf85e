"""Individual steps of the daily and weekly jobs, for previewing a run without writing to any table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from playtally.functions import times
from playtally.functions.reports import report_to_json
from playtally.operators import charts, pages, plays, reports, sets
from playtally.operators.records import sound_records
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import RUN_DATE, build_default_mailing
from playtally.schemas import PLAY_FIELDS, REPORT_KEY
from playtally.session import checkpoint_dataframe
from playtally.sources.export import Export
from playtally.sources.music_service import Paging


def cursor_slots(
    spark: SparkSession, data_dir: str, paging: Paging = Paging()
) -> DataFrame:
    """Return the pagination cursors each landed run would have used if every page had contained plays."""
    runs_df = (
        Export(spark, data_dir).read("api_pages").select("user_id", "run_at").distinct()
    )
    cursors = times.cursor_slots(col("run_at"), paging.slots, paging.step_ms)
    return runs_df.select("*", posexplode(cursors).alias("slot", "before_ms"))


CURSOR_SLOTS_SQL = """
SELECT *, epoch_us(run_at) // 1000 - slot * 7200000 AS before_ms
FROM (SELECT *, unnest(range(12))::INTEGER AS slot FROM (SELECT DISTINCT user_id, run_at FROM api_pages))"""


def valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose response contains at least one item, with their item counts."""
    valid_df = pages.valid_pages(Export(spark, data_dir).pages)
    return valid_df.select(
        "request_id", "user_id", "run_at", "slot", size("items").alias("n_items")
    ).distinct()


VALID_PAGES_SQL = f"""
WITH {sql.ITEMS_CTES}
SELECT request_id, user_id, run_at, slot, len(elements)::INTEGER AS n_items FROM requests WHERE n_items > 0"""


def flatten_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid item into a play, with its request ID and position in the page."""
    return (
        pages.sound_items(Export(spark, data_dir).pages)
        .select("request_id", "pos", *PLAY_FIELDS)
        .distinct()
    )


FLATTEN_PLAYS_SQL = (
    f"WITH {sql.ITEMS_CTES} SELECT request_id, pos, {sql.PLAY_COLUMNS} FROM sound_items"
)


def _get_pending_plays(fetched_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    return sets.union_batches(
        fetched_df.select(*PLAY_FIELDS), sound_records(batches_df).select(*PLAY_FIELDS)
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the plays from all requests and staged batches, keeping duplicate plays."""
    return _get_pending_plays(
        flatten_plays(spark, data_dir),
        Export(spark, data_dir).read("staged_batches").distinct(),
    )


UNION_BATCHES_SQL = f"""
WITH {sql.ITEMS_CTES}, {sql.RECORDS_CTE}
SELECT {sql.PLAY_COLUMNS} FROM sound_items UNION ALL SELECT {sql.PLAY_COLUMNS} FROM sound_records"""


def dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the plays that are pending load."""
    export = Export(spark, data_dir)
    return plays.dedup_plays(
        _get_pending_plays(pages.sound_items(export.pages), export.batches)
    )


DEDUP_PLAYS_SQL = f"SELECT DISTINCT * FROM ({UNION_BATCHES_SQL})"


def new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending plays that are not yet in the history, including those of unknown users."""
    pending_df = checkpoint_dataframe(dedup_plays(spark, data_dir))
    dates = plays.get_distinct_dates(pending_df, times.utc_date("played_at"))
    return plays.find_new_plays(
        pending_df, plays.filter_by_dates(Export(spark, data_dir).history, dates)
    )


NEW_PLAYS_SQL = (
    f"FROM ({UNION_BATCHES_SQL}) EXCEPT SELECT {sql.PLAY_COLUMNS} FROM play_history"
)


def trailing_window(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the stored plays in the reporting window for `as_of`."""
    return plays.trailing_window(Export(spark, data_dir).history, as_of).select(
        *PLAY_FIELDS
    )


TRAILING_WINDOW_SQL = (
    f"SELECT {sql.PLAY_COLUMNS} FROM play_history WHERE {sql.IN_WINDOW}"
)


def collect_report(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the report JSON for each user with plays in the last seven days."""
    ranked_df = charts.top_artists_per_user(Export(spark, data_dir).history, as_of)
    reports_df = reports.collect_report(ranked_df, ["user_id"])
    return reports_df.select("user_id", report_to_json(col("entries")).alias("wrapped"))


COLLECT_REPORT_SQL = f"""
SELECT user_id, {sql.WRAPPED_EXPR} AS wrapped
FROM ({sql.chart_entries(f"play_history WHERE user_id IS NOT NULL AND {sql.IN_WINDOW}", "user_id")})"""


def attach_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user and date that has a stored report, with the recipient's email address."""
    export = Export(spark, data_dir)
    return reports.attach_email(
        export.read("stored_reports").select(*REPORT_KEY).distinct(), export.users
    )


ATTACH_EMAIL_SQL = """
SELECT DISTINCT user_id, time_added, nullif(email, '') AS to_email
FROM stored_reports LEFT JOIN users ON id = user_id"""


def render_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each valid stored report as HTML using the report template."""
    export = Export(spark, data_dir)
    valid_df = plays.filter_not_null(
        reports.with_parsed_entries(export.reports), "entries"
    )
    return reports.build_outbox(valid_df, build_default_mailing(export)).select(
        *REPORT_KEY, "html"
    )


RENDER_HTML_SQL = f"""
WITH {sql.VALID_REPORTS_CTE}, {sql.LAYOUT_CTE}
SELECT user_id, time_added, {sql.HTML_EXPR} AS html FROM sound_reports, layout"""
