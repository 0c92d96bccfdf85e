"""The weekly (Sunday) report job, and the jobs that backfill or restate reports for past weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from playtally.functions.reports import report_to_json
from playtally.functions.times import WEEK, sundays_between, utc_today, week_end
from playtally.operators.charts import (
    ARTIST_KEY,
    chart,
    top_artists,
    top_artists_per_user,
    week_charts,
    week_counts,
)
from playtally.operators.constraints import check_report_json, check_user_fk
from playtally.operators.plays import (
    dedup_plays,
    filter_not_null,
    filter_by_date_range,
    filter_by_weeks,
)
from playtally.operators.records import sound_records
from playtally.operators.reports import (
    Mailing,
    attach_email,
    build_outbox,
    collect_report,
    build_reports,
    validate_reports,
    get_user_email,
)
from playtally.operators.sets import find_missing_rows
from playtally.operators.skew import prefilter_by_keys
from playtally.plans.ingest import daily_ingest
from playtally.schemas import DEFAULT_USER_ID, MESSAGE_KEY, PLAY_FIELDS, REPORT_KEY
from playtally.session import checkpoint_dataframe, run_concurrently
from playtally.sources.table import Table
from playtally.sources.warehouse import Warehouse


def week_report(
    history: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    mailing: Mailing,
    as_of: date | None = None,
) -> None:
    """Store every user's chart for the last seven days, dated `as_of` (today by default), and queue its message.

    A user without plays gets an empty report. Messages are built from the stored reports and both writes are
    idempotent, so a rerun completes an interrupted run without creating duplicates.
    """
    as_of = as_of or utc_today()
    ranked = top_artists_per_user(history, as_of).withColumn("time_added", lit(as_of))
    warehouse.reports.append_new(
        build_reports(_build_due_report_keys(users, [as_of]), ranked), REPORT_KEY
    )
    queue_messages(warehouse.reports.read([as_of]), users, warehouse, mailing)


def week_report_global(
    history: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    mailing: Mailing,
    as_of: date | None = None,
    owner: int = DEFAULT_USER_ID,
) -> DataFrame:
    """Append one chart over all users' plays as a report for `owner`, and return the addressed, rendered message.

    The report is added alongside any that the owner already has for that date. Its message is queued, in addition
    to the owner's personal one, if the owner has an email address and no earlier run for that date queued it.
    """
    as_of = as_of or utc_today()
    report = collect_report(top_artists(history, as_of)).withColumns(
        {
            "user_id": lit(owner).cast("long"),
            "time_added": lit(as_of),
            "wrapped": report_to_json(col("entries")),
        }
    )
    message = checkpoint_dataframe(
        build_outbox(
            attach_email(report, get_user_email(users, owner)), mailing, pooled=True
        )
    )
    append_reports(message, warehouse.reports)
    warehouse.outbox.append_new(filter_not_null(message, "to_email"), MESSAGE_KEY)
    return message


def ingest_then_report(
    landing: str,
    users: DataFrame,
    warehouse: Warehouse,
    mailing: Mailing,
    as_of: date | None = None,
) -> DataFrame:
    """Run the full Sunday job: ingest first so that reports include the latest plays. Return the added plays."""
    added_plays = daily_ingest(landing, users, warehouse)
    week_report(warehouse.history.read(), users, warehouse, mailing, as_of)
    return added_plays


def append_reports(reports: DataFrame, table: Table, as_of: date | None = None) -> None:
    """Append `reports` to a report table without deduplicating. A missing date becomes `as_of`, today by default."""
    report_date = col("time_added") if "time_added" in reports.columns else lit(None)
    table.append(
        reports.withColumn(
            "time_added", coalesce(report_date, lit(as_of or utc_today()))
        )
    )


def store_checked_reports(
    reports: DataFrame,
    users: DataFrame,
    table: Table,
    quarantine: Table,
    as_of: date | None = None,
) -> None:
    """Like `append_reports`, but write reports with malformed JSON or an unknown user to `quarantine` unchanged."""
    reason = when(col("malformed"), "bad_json").when(col("orphan"), "unknown_user")
    validated = checkpoint_dataframe(
        check_report_json(check_user_fk(reports, users)).withColumn("reason", reason)
    )
    run_concurrently(
        table.spark,
        lambda: quarantine.append(filter_not_null(validated, "reason")),
        lambda: append_reports(validated.filter(col("reason").isNull()), table, as_of),
    )


def queue_messages(
    reports: DataFrame, users: DataFrame, warehouse: Warehouse, mailing: Mailing
) -> None:
    """Queue one message for each user and date that has none yet; a queued message is never updated.

    Invalid or undated reports, and those of users without an email address, are quarantined.
    """
    reason = coalesce("reason", when(col("to_email").isNull(), "no_address"))
    validated = checkpoint_dataframe(
        attach_email(validate_reports(reports), users).withColumn("reason", reason)
    )
    messages = build_outbox(validated.filter(col("reason").isNull()), mailing)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.outbox.append_new(messages, REPORT_KEY),
        lambda: warehouse.rejected_reports.append_distinct(
            filter_not_null(validated, "reason")
        ),
    )


def backfill_weeks(
    history: DataFrame, warehouse: Warehouse, weeks: tuple[date, date] | None = None
) -> None:
    """Rebuild every user's weekly charts, for all weeks or only for the inclusive range of Sundays in `weeks`."""
    if weeks is None:
        warehouse.week_charts.replace(week_charts(history))
        return
    first, last = weeks
    warehouse.week_charts.replace(
        week_charts(filter_by_date_range(history, first - WEEK, last)),
        sundays_between(first, last),
    )


def catch_up_reports(
    history: DataFrame, users: DataFrame, warehouse: Warehouse, first: date, last: date
) -> DataFrame:
    """Backfill and return the missing reports for the Sundays `first` through `last`, each covering its own week."""
    weeks = sundays_between(first, last)
    stored_reports = warehouse.reports.prepare().read(weeks)
    missing_keys = checkpoint_dataframe(
        _build_due_report_keys(users, weeks).join(
            stored_reports.select(*REPORT_KEY).distinct(), list(REPORT_KEY), "left_anti"
        )
    )
    plays = filter_by_weeks(history, warehouse.reports.dates_of(missing_keys))
    warehouse.reports.append(
        _build_weekly_reports(
            missing_keys, prefilter_by_keys(plays, missing_keys.select("user_id"))
        )
    )
    return warehouse.reports.read_added(stored_reports, weeks)


def restate_late_weeks(
    batches: DataFrame, history: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the reports for the users and weeks with late-arriving plays: staged, but missing from the history.

    Run this before loading those batches. Return the new reports, each with its `late_plays` and
    `replaced_rows` counts.
    """
    reports = warehouse.reports.prepare()
    report_date = week_end("played_at").alias("time_added")
    staged_plays = checkpoint_dataframe(
        dedup_plays(filter_not_null(sound_records(batches), "played_at"))
    )
    weeks = reports.dates_of(staged_plays.select(report_date))
    stored_plays = prefilter_by_keys(
        filter_by_weeks(history, weeks).select(*PLAY_FIELDS),
        staged_plays.select("user_id"),
    )
    late_plays = checkpoint_dataframe(
        find_missing_rows(stored_plays, staged_plays, PLAY_FIELDS)
    )

    affected_keys = late_plays.groupBy("user_id", report_date).agg(
        count("*").alias("late_plays")
    )
    rebuilt = _build_weekly_reports(affected_keys, stored_plays.unionByName(late_plays))
    replaced_counts = (
        reports.read(weeks).groupBy(*REPORT_KEY).agg(count("*").alias("replaced_rows"))
    )
    restated = checkpoint_dataframe(
        rebuilt.join(replaced_counts, list(REPORT_KEY), "left").fillna(
            {"replaced_rows": 0}
        )
    )
    reports.upsert(restated, REPORT_KEY)
    return restated


def _build_due_report_keys(users: DataFrame, dates: list[date]) -> DataFrame:
    return users.select(
        col("id").alias("user_id"), explode(lit(dates)).alias("time_added")
    )


def _build_weekly_reports(report_keys: DataFrame, plays: DataFrame) -> DataFrame:
    """Build a report for each user and Sunday in `report_keys`, covering the week that ends on that Sunday."""
    counts = week_counts(plays).withColumnRenamed("week_end", "time_added")
    return build_reports(
        report_keys,
        chart(
            counts.join(report_keys, list(REPORT_KEY), "left_semi"),
            REPORT_KEY,
            ARTIST_KEY,
        ),
    )
