"""Tests for charts, the weekly report job and backfill jobs. Tokens and malformed reports are synthetic."""

import json
from datetime import date

import pytest

from playtally.functions.html import TemplateError
from playtally.functions.times import utc_today
from playtally.operators import charts
from playtally.operators.plays import trailing_window
from playtally.operators.reports import Mailing, get_template_by_name, get_user_email
from playtally.plans import reporting
from playtally.schemas import BATCHES, PAGES, PLAYS, REPORTS, TEMPLATES, USERS
from playtally.sources.folders import Folder
from playtally.sources.landing import write_pages
from playtally.sources.table import Table
from tests.support import (
    MAILING,
    SUNDAY,
    multiset,
    make_df,
    item,
    page,
    play,
    report,
    rows,
    stopped_at,
    users,
)

EARLIER = date(2024, 1, 21)
LATER = date(2024, 2, 4)
HISTORY = [
    play(1, "s0", "2024-01-21", "X", "Edge"),
    play(1, "s1", "2024-01-21 00:00:00.001", "X", "Ana"),
    play(1, "s1", "2024-01-22 10:00", "X", "Ana"),
    play(1, "s1", "2024-01-23 10:00", "Y", "Ana"),
    play(1, "s2", "2024-01-24 10:00", "X", "Ana Bo"),
    play(1, None, "2024-01-25 10:00", "X", "Bo"),
    play(1, "s3", "2024-01-28", "Y", "Bo"),
    play(1, "s4", "2024-01-29 10:00", "Z", "Cy"),
    play(1, "s5", None, "Z", "Cy"),
    play(2, "s6", "2024-01-26 10:00", "Z", "D'Or & <Co>"),
    play(2, "s7", "2024-01-26 11:00", "Z", None),
]
REPORT_1 = report(Ana=3, Bo=2, **{"Ana Bo": 1})
EXPECTED_REPORT_JSON = (
    '[{"artist_name":"D\'Or & <Co>","count":1},{"artist_name":null,"count":0}]'
)


@pytest.fixture
def history(spark, warehouse):
    return warehouse.history.fill(make_df(spark, PLAYS, HISTORY)).read()


def test_trailing_window_has_exclusive_start_and_optional_upper_bound(history):
    counts = [("Ana", 3), ("Bo", 2), ("Ana Bo", 1), ("D'Or & <Co>", 1), (None, 0)]
    assert rows(charts.artist_counts(trailing_window(history, SUNDAY))) == multiset(
        *counts, ("Cy", 1)
    )
    assert rows(
        charts.artist_counts(trailing_window(history, SUNDAY, bounded=True))
    ) == multiset(*counts)


def test_global_charts_are_sorted_with_ties_broken_by_name(history):
    assert charts.top_artists(history, SUNDAY).collect() == [
        ("Ana", 3),
        ("Bo", 2),
        ("Ana Bo", 1),
    ]
    expected_songs = [
        ("s1", "Ana", "X", 2),
        ("s1", "Ana", "Y", 1),
        ("s2", "Ana Bo", "X", 1),
    ]
    assert charts.top_songs(history, SUNDAY).collect() == expected_songs


def test_week_report_covers_all_users_and_queues_messages_for_those_with_email(
    spark, warehouse, history
):
    users_df = users(spark, 2, 3).union(make_df(spark, USERS, [(1, "", "fake-1")]))
    for _ in range(2):
        reporting.week_report(history, users_df, warehouse, MAILING, SUNDAY)
    assert rows(warehouse.reports.read()) == multiset(
        (1, REPORT_1, SUNDAY), (2, EXPECTED_REPORT_JSON, SUNDAY), (3, "[]", SUNDAY)
    )
    assert rows(warehouse.rejected_reports.read(), "user_id", "reason") == multiset(
        (1, "no_address")
    )
    expected_html = (
        "<ul><li>{'artist_name': 'D&#39;Or &amp; &lt;Co&gt;', 'count': 1}</li>"
        "<li>{'artist_name': None, 'count': 0}</li></ul>"
    )
    assert rows(
        warehouse.outbox.read(), "from_email", "to_email", "subject", "html"
    ) == multiset(
        (MAILING.from_email, "user2@mail.example", MAILING.subject, expected_html),
        (MAILING.from_email, "user3@mail.example", MAILING.subject, "<ul></ul>"),
    )


def test_report_date_defaults_to_today(spark, warehouse, history):
    start_date = utc_today()
    reporting.week_report_global(history, users(spark, 1), warehouse, MAILING)
    reporting.append_reports(
        make_df(spark, REPORTS, [(2, "[]", None)]).drop("time_added"), warehouse.reports
    )
    stored_reports = rows(warehouse.reports.read(), "user_id", "time_added")
    assert sorted(
        user_id
        for user_id, report_date in stored_reports
        if start_date <= report_date <= utc_today()
    ) == [1, 2]


def test_template_lookup_matches_exact_name(spark):
    templates_df = make_df(
        spark,
        TEMPLATES,
        [("a", "two"), ("a", "one"), ("a", None), ("A", "0"), ("b", None)],
    )
    assert get_template_by_name(templates_df, "a") == "one"
    for name in ("a", "b", "c"):
        with pytest.raises(TemplateError):
            Mailing.load(templates_df, MAILING.from_email, MAILING.subject, name)


def test_get_user_email_filters_by_user_id(spark):
    assert rows(get_user_email(users(spark, 1, 2), 2)) == multiset(
        (2, "user2@mail.example")
    )


def test_undeliverable_reports_are_quarantined(spark, warehouse):
    reports = [
        (1, "[x", SUNDAY),
        (1, "[]", None),
        (9, "[]", SUNDAY),
        (1, "[]", SUNDAY),
        (1, REPORT_1, SUNDAY),
    ]
    reporting.queue_messages(
        make_df(spark, REPORTS, reports * 2), users(spark, 1), warehouse, MAILING
    )
    assert rows(warehouse.outbox.read(), "user_id", "wrapped") == multiset((1, "[]"))
    assert rows(warehouse.rejected_reports.read()) == multiset(
        (*reports[0], "unsound_report"),
        (*reports[1], "no_date"),
        (*reports[2], "no_address"),
    )


@pytest.mark.parametrize("write", range(1, 5))
def test_weekly_job_recovers_from_crash_between_any_two_writes(
    spark, warehouse, history, tmp_path, write
):
    landing_dir = str(tmp_path / "landing")
    write_pages(make_df(spark, PAGES, [page(0, [item(), None], user=3)]), landing_dir)
    with stopped_at(Table, "append", write):
        reporting.ingest_then_report(
            landing_dir, users(spark, 1, 3), warehouse, MAILING, SUNDAY
        )
    reporting.ingest_then_report(
        landing_dir, users(spark, 1, 3), warehouse, MAILING, SUNDAY
    )
    assert (
        warehouse.history.read().count(),
        warehouse.rejected_items.read().count(),
    ) == (len(HISTORY) + 1, 1)
    for table in (warehouse.reports, warehouse.outbox):
        assert rows(table.read(), "user_id", "wrapped") == multiset(
            (1, REPORT_1), (3, report(Ana=1))
        )


def test_partial_backfill_overwrites_only_selected_weeks(spark, warehouse, history):
    reporting.backfill_weeks(history, warehouse)
    corrected_plays = [
        play(7, time=time) for time in ("2024-01-21", "2024-01-28", "2024-02-05")
    ]
    reporting.backfill_weeks(
        make_df(spark, PLAYS, corrected_plays), warehouse, (SUNDAY, LATER)
    )
    assert rows(warehouse.week_charts.read()) == multiset(
        (1, 1, "Edge", 1, EARLIER), (7, 1, "Ana", 1, SUNDAY)
    )


def test_catch_up_appends_only_missing_reports(spark, warehouse, history):
    existing_reports = [(2, "not even JSON", SUNDAY)] * 2
    warehouse.reports.fill(make_df(spark, REPORTS, existing_reports))
    for _ in range(2):
        reporting.catch_up_reports(
            history, users(spark, 1, 2), warehouse, EARLIER, SUNDAY
        )
    assert rows(warehouse.reports.read()) == multiset(
        *existing_reports,
        (1, report(Edge=1), EARLIER),
        (2, "[]", EARLIER),
        (1, REPORT_1, SUNDAY)
    )


def test_restatement_replaces_affected_reports_after_crash(spark, warehouse, history):
    unaffected_reports = [(1, "old", SUNDAY), (2, "old", EARLIER), (None, None, None)]
    warehouse.reports.fill(
        make_df(
            spark,
            REPORTS,
            [(1, "old", EARLIER), (1, "older", EARLIER), *unaffected_reports],
        )
    )
    records = [
        {
            "name": "s0",
            "played_at": "2024-01-21T00:00:00Z",
            "album_name": "X",
            "artist_name": "Edge",
        },
        *[{"played_at": "2024-01-15T00:00:00Z", "artist_name": "Late"}] * 2,
    ]
    batches_df = make_df(spark, BATCHES, [(1, None, json.dumps(records))])
    with stopped_at(Folder, "rename", 2):
        reporting.restate_late_weeks(batches_df, history, warehouse)
    reporting.restate_late_weeks(batches_df, history, warehouse)
    assert rows(warehouse.reports.read()) == multiset(
        (1, report(Edge=1, Late=1), EARLIER), *unaffected_reports
    )


def test_global_report_is_returned_and_stored_alongside_user_report(spark, warehouse):
    plays_df = make_df(
        spark, PLAYS, [play(1), play(2, artist="Bo"), play(2, artist="Bo")]
    )
    user_report = report(Ana=1)
    global_report = report(Bo=2, Ana=1)
    reporting.week_report(plays_df, users(spark, 1, 2), warehouse, MAILING, SUNDAY)
    for _ in range(2):
        result_df = reporting.week_report_global(
            plays_df, users(spark, 1, 2), warehouse, MAILING, SUNDAY
        )
        assert rows(result_df, "user_id", "wrapped", "to_email") == multiset(
            (1, global_report, "user1@mail.example")
        )
    assert rows(warehouse.reports.read().filter("user_id = 1"), "wrapped") == multiset(
        (user_report,), (global_report,), (global_report,)
    )
    assert rows(
        warehouse.outbox.read().filter("user_id = 1"), "wrapped", "pooled"
    ) == multiset((user_report, False), (global_report, True))
