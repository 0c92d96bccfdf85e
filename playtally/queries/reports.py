"""Queries that generate, store and parse reports and queue them for email delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from playtally.functions.times import WEEK
from playtally.operators import reports
from playtally.plans import reporting
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import (
    RUN_DATE,
    SENDER,
    SUBJECT,
    build_default_mailing,
    prepare_load,
    open_workspace,
)
from playtally.schemas import REPORT_KEY
from playtally.sources.export import Export
from playtally.sources.warehouse import Warehouse

_FIRST_DUE_DATE = RUN_DATE - 7 * WEEK


def _reports_with_messages(warehouse: Warehouse, as_of: date) -> DataFrame:
    per_user_outbox_df = warehouse.outbox.read([as_of]).filter(
        ~col("pooled").eqNullSafe(True)
    )
    messages_df = per_user_outbox_df.select(*REPORT_KEY, "to_email", "html")
    return warehouse.reports.read([as_of]).join(messages_df, list(REPORT_KEY), "left")


def week_report(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the weekly (Sunday) job and return each user's stored report with its queued message."""
    export, warehouse = open_workspace(spark, data_dir, root)
    reporting.week_report(
        export.history, export.users, warehouse, build_default_mailing(export), as_of
    )
    return _reports_with_messages(warehouse, as_of)


WEEK_REPORT_SQL = f"""
WITH {sql.LAYOUT_CTE}, charts AS ({sql.chart_entries(f"play_history WHERE {sql.IN_WINDOW}", "user_id")})
SELECT id AS user_id, DATE '{RUN_DATE}' AS time_added, {sql.WRAPPED_EXPR} AS wrapped,
    nullif(email, '') AS to_email, CASE WHEN email <> '' THEN {sql.HTML_EXPR} END AS html
FROM users LEFT JOIN charts ON charts.user_id = id, layout"""


def week_report_global(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Store a global chart under the default user and return it with its HTML and recipient address, if any."""
    export, warehouse = open_workspace(spark, data_dir, root)
    report_df = reporting.week_report_global(
        export.history, export.users, warehouse, build_default_mailing(export), as_of
    )
    return report_df.select(*REPORT_KEY, "wrapped", "to_email", "html")


WEEK_REPORT_GLOBAL_SQL = f"""
WITH {sql.LAYOUT_CTE},
pooled AS (SELECT 1 AS id, artist_name FROM play_history WHERE {sql.IN_WINDOW}),
charts AS ({sql.chart_entries("pooled", "id")})
SELECT id AS user_id, DATE '{RUN_DATE}' AS time_added, {sql.WRAPPED_EXPR} AS wrapped,
    nullif(email, '') AS to_email, {sql.HTML_EXPR} AS html
FROM (SELECT 1::BIGINT AS id) LEFT JOIN users USING (id) LEFT JOIN charts USING (id), layout"""


def ingest_then_report(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Ingest landed pages, generate reports, and return each user's new play count, report and queued flag."""
    export, warehouse = open_workspace(spark, data_dir, root)
    landing_dir = prepare_load(export, warehouse)
    new_plays_df = reporting.ingest_then_report(
        landing_dir, export.users, warehouse, build_default_mailing(export), as_of
    )
    summary_df = _reports_with_messages(warehouse, as_of).join(
        new_plays_df.groupBy("user_id").count(), "user_id", "left"
    )
    is_queued = col("to_email").isNotNull().alias("queued")
    return summary_df.select(
        *REPORT_KEY, zeroifnull("count").alias("plays_added"), "wrapped", is_queued
    )


INGEST_THEN_REPORT_SQL = f"""
WITH {sql.ITEMS_CTES}, {sql.ADDED_PLAYS_CTE},
enlarged AS (FROM play_history UNION ALL BY NAME FROM added),
charts AS ({sql.chart_entries(f"enlarged WHERE {sql.IN_WINDOW}", "user_id")})
SELECT id AS user_id, DATE '{RUN_DATE}' AS time_added,
    (SELECT count(*) FROM added WHERE added.user_id = id) AS plays_added,
    {sql.WRAPPED_EXPR} AS wrapped, coalesce(email <> '', false) AS queued
FROM users LEFT JOIN charts ON charts.user_id = id"""


def build_outbox(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Render the stored reports as email messages, queue them and return the outbox."""
    export, warehouse = open_workspace(spark, data_dir, root)
    reporting.queue_messages(
        export.reports, export.users, warehouse, build_default_mailing(export)
    )
    return warehouse.outbox.read().select(
        *REPORT_KEY, "from_email", "to_email", "subject", "html"
    )


BUILD_OUTBOX_SQL = f"""
WITH {sql.VALID_REPORTS_CTE}, {sql.LAYOUT_CTE}
SELECT user_id, time_added, '{SENDER}' AS from_email, email AS to_email, '{SUBJECT}' AS subject,
    {sql.HTML_EXPR} AS html
FROM sound_reports JOIN users ON id = user_id, layout
WHERE time_added IS NOT NULL AND email <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, time_added ORDER BY wrapped) = 1"""


def catch_up_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start_date: date = _FIRST_DUE_DATE,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill and return the missing weekly reports from `start_date` to `end_date`, inclusive."""
    export, warehouse = open_workspace(spark, data_dir, root)
    warehouse.reports.fill(export.read("stored_reports"))
    backfilled_df = reporting.catch_up_reports(
        export.history, export.users, warehouse, start_date, end_date
    )
    return backfilled_df.select(*REPORT_KEY, "wrapped")


CATCH_UP_REPORTS_SQL = f"""
WITH due AS (
    SELECT id AS user_id,
        unnest(generate_series(DATE '{_FIRST_DUE_DATE}', DATE '{RUN_DATE}', INTERVAL 7 DAY))::DATE AS time_added
    FROM users
),
dated AS (SELECT *, {sql.WEEK_END} AS time_added FROM play_history),
charts AS ({sql.chart_entries("dated", "user_id, time_added")})
SELECT user_id, time_added, {sql.WRAPPED_EXPR} AS wrapped
FROM due ANTI JOIN stored_reports USING (user_id, time_added) LEFT JOIN charts USING (user_id, time_added)"""


def restate_late_weeks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recompute, upsert and return the reports for weeks affected by late-arriving staged plays."""
    export, warehouse = open_workspace(spark, data_dir, root)
    warehouse.reports.fill(export.read("stored_reports"))
    return reporting.restate_late_weeks(export.batches, export.history, warehouse)


RESTATE_LATE_WEEKS_SQL = f"""
WITH {sql.RECORDS_CTE},
late AS (
    SELECT {sql.PLAY_COLUMNS} FROM sound_records WHERE played_at IS NOT NULL
    EXCEPT SELECT {sql.PLAY_COLUMNS} FROM play_history
),
touched AS (SELECT user_id, {sql.WEEK_END} AS time_added, count(*) AS late_plays FROM late GROUP BY ALL),
dated AS (SELECT *, {sql.WEEK_END} AS time_added FROM (FROM play_history UNION ALL BY NAME FROM late)),
charts AS ({sql.chart_entries("dated", "user_id, time_added")}),
earlier AS (SELECT user_id, time_added, count(*) AS n_rows FROM stored_reports GROUP BY ALL)
SELECT user_id, time_added, late_plays, {sql.WRAPPED_EXPR} AS wrapped, coalesce(n_rows, 0) AS replaced_rows
FROM touched JOIN charts USING (user_id, time_added) LEFT JOIN earlier USING (user_id, time_added)"""


def store_checked_reports(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Validate and store the exported reports; return each with its outcome ("stored" or the rejection reason)."""
    export, warehouse = open_workspace(spark, data_dir, root)
    reports_table = warehouse.reports
    quarantine_table = warehouse.refused_reports
    reporting.store_checked_reports(
        export.reports, export.users, reports_table, quarantine_table, as_of
    )
    rejected_df = quarantine_table.read().withColumnRenamed("reason", "outcome")
    return rejected_df.unionByName(
        reports_table.read().withColumn("outcome", lit("stored"))
    )


STORE_CHECKED_REPORTS_SQL = f"""
SELECT user_id, wrapped, coalesce(time_added, CASE outcome WHEN 'stored' THEN DATE '{RUN_DATE}' END) AS time_added,
    outcome
FROM (SELECT *, CASE WHEN NOT json_valid(wrapped) THEN 'bad_json'
                     WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                     ELSE 'stored' END AS outcome
      FROM stored_reports)"""


def report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored reports into one row per ranked artist."""
    return reports.report_entries(Export(spark, data_dir).reports)


REPORT_ENTRIES_SQL = f"""
WITH {sql.VALID_REPORTS_CTE}
SELECT user_id, time_added, generate_subscripts(entries, 1)::INTEGER AS rank, unnest(entries, recursive := true)
FROM sound_reports"""
