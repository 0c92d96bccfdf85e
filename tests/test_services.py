"""Tests for page fetching and email delivery against mock services."""

import json
import os
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from playtally.operators.pages import collapse_repeated_pages
from playtally.plans.delivery import deliver_outbox, delivery_status
from playtally.plans.fetch import fetch_pages
from playtally.plans.ingest import daily_ingest
from playtally.plans.reporting import queue_messages, week_report_global
from playtally.schemas import PAGES, PLAY_FIELDS, PLAYS, RECEIPTS, REPORTS
from playtally.sources.journal import Journal
from playtally.sources.landing import write_pages
from playtally.sources.mail_service import RetryPolicy, send_messages
from playtally.sources.music_service import Paging, _paginate
from tests.support import (
    MAILING,
    SUNDAY,
    at,
    multiset,
    make_df,
    item,
    page,
    play,
    rows,
    users,
)

RUN_AT = at("1970-01-01 00:00:01")
PAGING_CONFIG = Paging(slots=4, step_ms=100, page_size=7)


def make_mock_music_service(log_path: Path):
    """Return a mock music service that logs each request.

    User 1 always gets plays. At slot 1, user 2 gets a 429, user 3 an empty page, user 4 a truncated body
    and user 5 a timeout.
    """
    valid_body = json.dumps({"items": [item()]})

    def service(request):
        user_id = request.account["id"]
        with log_path.open("a") as log_file:
            log_file.write(
                f"{request.account['refresh_token']}/{request.slot}/{request.limit}\n"
            )
        if request.slot == 1 and user_id == 5:
            raise TimeoutError(request.account["refresh_token"])
        responses = (
            {2: (429, valid_body), 3: (200, '{"items":[]}'), 4: (200, valid_body[:-1])}
            if request.slot == 1
            else {}
        )
        return responses.get(user_id, (200, valid_body))

    return service


def test_cursor_advances_only_after_page_with_plays(spark, tmp_path):
    service = make_mock_music_service(tmp_path / "log")
    pages_df = fetch_pages(
        users(spark, 1, 2, 3, 4, 5),
        service,
        str(tmp_path / "landing"),
        RUN_AT,
        PAGING_CONFIG,
    )
    cursors = {
        user_id: [1000, 900, 800, 700] if user_id == 1 else [1000, 900, 900, 800]
        for user_id in range(1, 6)
    }
    statuses = {(2, 1): 429, (5, 1): None}
    assert rows(
        pages_df, "user_id", "slot", "before_ms", "status", "run_at"
    ) == multiset(
        *(
            (user_id, slot, cursor, statuses.get((user_id, slot), 200), RUN_AT)
            for user_id in cursors
            for slot, cursor in enumerate(cursors[user_id])
        )
    )
    assert len(rows(pages_df, "request_id")) == 20
    assert not any("fake-5" in body for (body,) in rows(pages_df, "body"))


def test_restarted_fetch_requests_only_missing_pages(spark, warehouse, tmp_path):
    log_path = tmp_path / "log"
    landing_dir = str(tmp_path / "landing")
    existing_pages = [
        page(slot, [item()], 1, "1970-01-01 00:00:01", slot, 1000 - 100 * slot)
        for slot in (0, 1)
    ]
    write_pages(
        make_df(spark, PAGES, existing_pages), f"{landing_dir}/19700101T000001.000000"
    )
    for _ in range(2):
        pages_df = fetch_pages(
            users(spark, 1),
            make_mock_music_service(log_path),
            landing_dir,
            RUN_AT,
            PAGING_CONFIG,
        )
    assert log_path.read_text().split() == ["fake-1/2/7", "fake-1/3/7"]
    assert rows(pages_df, "slot", "before_ms") == multiset(
        (0, 1000), (1, 900), (2, 800), (3, 700)
    )

    daily_ingest(landing_dir, users(spark, 1), warehouse)
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(play())


def test_pagination_parses_repeated_page_once():
    bodies = [json.dumps({"items": [item()]})] * 3 + ['{"items":[]}'] * 2

    def service(request):
        return 200, bodies[request.slot]

    with mock.patch.object(json, "loads", wraps=json.loads) as loads_spy:
        pages = list(
            _paginate(service, {"id": 1}, 1000, {}, Paging(slots=5, step_ms=100))
        )
    assert [response["before_ms"] for response in pages] == [1000, 900, 800, 700, 700]
    assert [
        response["body"] for response in pages
    ] == bodies and loads_spy.call_count == 2


def test_collapse_merges_only_consecutive_identical_pages_without_data_loss(spark):
    responses = [
        *[(200, [item()])] * 3,
        (429, [item()]),
        (None, None),
        (200, None),
        (200, []),
        (200, [item()]),
    ]
    pages = [
        page(n, items, slot=n, status=status)
        for n, (status, items) in enumerate(responses)
    ]
    for input_pages, expected_sizes in (
        (pages, [3, 1, 1, 1, 1, 1]),
        (pages[:1], [1]),
        ([], []),
    ):
        collapsed_df = collapse_repeated_pages(
            make_df(spark, PAGES, input_pages).coalesce(1)
        )
        assert [
            size for (size,) in collapsed_df.select(F.size("requests")).collect()
        ] == expected_sizes
        assert rows(
            collapsed_df.select("status", "body", inline("requests")),
            *PAGES.fieldNames(),
        ) == multiset(*input_pages)


def test_fetch_rejects_timezone_naive_run_time(spark, tmp_path):
    with pytest.raises(ValueError, match="time zone"):
        fetch_pages(
            users(spark, 1),
            make_mock_music_service(tmp_path),
            str(tmp_path),
            RUN_AT.replace(tzinfo=None),
        )


def test_delivery_retries_transient_failures_and_never_resends(
    spark, warehouse, tmp_path
):
    log_path = tmp_path / "log"

    def service(message):
        user_id = int(message.key.split("/")[0])
        with log_path.open("a") as log_file:
            log_file.write(f"{message.to_email}\n")
        if user_id == 2 and message.attempt == 1:
            raise ConnectionError
        return {3: 400, 4: 429 if message.attempt < 4 else 202}.get(
            user_id, 202
        ), "noted"

    def get_outcomes():
        return rows(
            delivery_status(warehouse), "user_id", "attempts", "status", "outcome"
        )

    reports_df = make_df(
        spark, REPORTS, [(user_id, "[]", SUNDAY) for user_id in (1, 2, 3, 4)]
    )
    queue_messages(reports_df, users(spark, 1, 2, 3, 4), warehouse, MAILING)
    assert get_outcomes() == multiset(
        *((user_id, 0, None, "queued") for user_id in (1, 2, 3, 4))
    )

    terminal_outcomes = [
        (1, 1, 202, "sent"),
        (2, 2, 202, "sent"),
        (3, 1, 400, "refused"),
    ]
    for throttled_outcome in [
        (4, 2, 429, "deferred"),
        (4, 4, 202, "sent"),
        (4, 4, 202, "sent"),
    ]:
        deliver_outbox(
            warehouse, service, [SUNDAY], RetryPolicy(attempts=2, pause_seconds=0.01)
        )
        assert get_outcomes() == multiset(*terminal_outcomes, throttled_outcome)

    expected_calls = {
        f"user{user_id}@mail.example": calls
        for user_id, calls in {1: 1, 2: 2, 3: 1, 4: 4}.items()
    }
    assert Counter(log_path.read_text().split()) == expected_calls
    assert rows(warehouse.receipts.read(), "answer") == Counter(
        {("noted",): 7, ("ConnectionError",): 1}
    )


def make_crashing_service(state_dir: Path):
    """Return a mock mail service that logs completed calls and kills its process once, mid-call, after at least 50."""
    log_path = state_dir / "log"
    crash_marker = state_dir / "died"
    log_path.touch()

    def service(message):
        if len(log_path.read_text().split()) >= 50 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        with log_path.open("a") as log_file:
            log_file.write(f"{message.key}#{message.attempt}\n")
        return (
            503 if message.key.startswith("1") and message.attempt == 1 else 202
        ), None

    return service


@pytest.fixture
def calls_due(spark, warehouse):
    """Queue 200 messages and return the calls expected to deliver them all through `make_crashing_service`."""
    user_ids = range(200)
    reports_df = make_df(
        spark, REPORTS, [(user_id, "[]", SUNDAY) for user_id in user_ids]
    )
    queue_messages(reports_df, users(spark, *user_ids), warehouse, MAILING)
    retried_ids = [user_id for user_id in user_ids if str(user_id).startswith("1")]
    return multiset(
        *(f"{user_id}/{SUNDAY}#1" for user_id in user_ids),
        *(f"{user_id}/{SUNDAY}#2" for user_id in retried_ids),
    )


def test_delivery_does_not_repeat_completed_calls_after_task_crash(
    warehouse, calls_due, tmp_path, monkeypatch
):
    monkeypatch.setattr("playtally.plans.delivery.task_count", lambda *_: 1)
    with pytest.raises(Py4JJavaError):
        deliver_outbox(
            warehouse,
            make_crashing_service(tmp_path),
            retries=RetryPolicy(pause_seconds=0),
        )
    deliver_outbox(
        warehouse, make_crashing_service(tmp_path), retries=RetryPolicy(pause_seconds=0)
    )
    assert Counter((tmp_path / "log").read_text().split()) == calls_due
    assert rows(delivery_status(warehouse), "outcome") == {("sent",): 200}


def test_retried_task_resumes_from_journal(spark, warehouse, calls_due, tmp_path):
    journal = Journal(f"file:{tmp_path}/journal")
    messages_df = warehouse.outbox.read().withColumn("attempts", lit(0)).coalesce(1)
    with pytest.raises(Py4JJavaError):
        send_messages(
            messages_df,
            make_crashing_service(tmp_path),
            RetryPolicy(pause_seconds=0),
            journal,
        )
    (journal_file,) = tmp_path.glob("journal/*/*.json")
    journal_file.write_text(journal_file.read_text() + '{"user_id": 7, "time_ad')
    send_messages(
        messages_df,
        make_crashing_service(tmp_path),
        RetryPolicy(pause_seconds=0),
        journal,
    )
    assert Counter((tmp_path / "log").read_text().split()) == calls_due
    assert len(rows(journal.read(spark, RECEIPTS))) == len(calls_due)


def test_global_report_is_sent_in_addition_to_user_report(spark, warehouse):
    queue_messages(
        make_df(spark, REPORTS, [(1, "[]", SUNDAY)]),
        users(spark, 1),
        warehouse,
        MAILING,
    )
    deliver_outbox(warehouse, lambda message: (202, message.key))
    week_report_global(
        make_df(spark, PLAYS, [play()]), users(spark, 1), warehouse, MAILING, SUNDAY
    )
    deliver_outbox(warehouse, lambda message: (202, message.key))
    assert rows(warehouse.receipts.read(), "answer") == multiset(
        (f"1/{SUNDAY}",), (f"1/{SUNDAY}/pooled",)
    )
