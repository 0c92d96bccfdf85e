"""Tests of analytics queries against hand-computed results, covering ties, nulls and period boundaries.

API pages, reports, email addresses and tokens are synthetic.
"""

from datetime import date

import pytest

from playtally.queries import all_queries
from tests.support import (
    SUNDAY,
    at,
    multiset,
    item,
    page,
    play,
    report,
    rows,
    write_export,
)

QUERIES = all_queries()
JUST_AFTER_MIDNIGHT = "2024-01-21 00:00:00.000001"


def january_date(day):
    return date(2024, 1, day)


def to_epoch_millis(time):
    return int(at(time).timestamp() * 1000)


def make_artist_plays(user, time="2024-01-23 10:00", **counts):
    """Build the given number of distinct plays for each artist in ``counts``."""
    return [
        play(user, f"Song {n}", time, artist=artist)
        for artist, count in counts.items()
        for n in range(count)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_export(tmp_path, **tables))
    )


def test_report_entries(answer):
    unsorted_report = '[{"count": 1, "artist_name": "Zo\\u00e9"}, {"count": 5}]'
    invalid_or_empty_reports = [
        "[]",
        "[1]",
        '[{"count":1.5}]',
        '[{"count":1,"artist_name":7}]',
        '[{"count":1},{}]',
        "[{",
        None,
    ]
    reports = [(None, unsorted_report, None)] * 2 + [
        (1, payload, SUNDAY) for payload in invalid_or_empty_reports
    ]
    expected = [(None, None, 1, "Zoé", 1), (None, None, 2, None, 5)] * 2
    assert answer("report_entries", stored_reports=reports) == multiset(*expected)


def test_recent_plays(answer):
    latest_time = "2024-01-27 23:59:59.999999"
    latest_plays = [
        play(1, "B", latest_time),
        play(1, "a", latest_time),
        play(1, None, latest_time),
    ]
    ranked_plays = latest_plays + [play()] * 47
    history = [
        *ranked_plays,
        play(),
        play(time="2024-01-28"),
        play(time=None),
        play(None),
    ]
    assert answer("recent_plays", play_history=history) == multiset(
        *((1, rank, *row[1:]) for rank, row in enumerate(ranked_plays, 1))
    )


def test_rolling_top_artists(answer):
    history = [play(None, time="2024-01-21")] * 2 + [
        play(time=JUST_AFTER_MIDNIGHT, artist=name) for name in ("", "Bo", None)
    ]
    expected = [
        (january_date(21), 1, "Ana", 2),
        (SUNDAY, 1, "", 1),
        (SUNDAY, 2, "Bo", 1),
        (SUNDAY, 3, None, 0),
    ]
    expected += [
        (january_date(day), *entry)
        for day in range(22, 28)
        for entry in [(1, "Ana", 2), (2, "", 1), (3, "Bo", 1)]
    ]
    assert answer(
        "rolling_top_artists", play_history=history + [play(time=None)]
    ) == multiset(*expected)


def test_chart_movement(answer):
    history = (
        make_artist_plays(1, "2024-01-07", A=1, B=1) * 2
        + make_artist_plays(None, "2024-01-08", B=1)
        + [play(artist="")]
    )
    assert answer(
        "chart_movement",
        play_history=history + make_artist_plays(1, "2024-01-21", A=1, B=2),
    ) == multiset(
        (january_date(7), "A", 1, 1, None, 1, 1),
        (january_date(7), "B", 1, 2, None, 2, 1),
        (january_date(14), "B", 1, 1, 2, 1, 2),
        (january_date(21), "B", 2, 1, 1, 1, 3),
        (january_date(21), "A", 1, 2, None, 1, 2),
    )


def test_check_columns(answer):
    signup_values = [
        (1, None, "e" * 256 + " ", None),
        (2, 7, None, ""),
        (3, 7, "🎸" * 256, "fake"),
        (4, 8, None, "fake"),
    ]
    signups = [(*row, at("2024-01-24")) for row in signup_values] * 2
    assert answer(
        "check_columns",
        signups=signups,
        templates=[("n" * 257, "a"), ("n" * 257, "b"), (None, "")],
    ) == multiset(
        *(
            ("signups", "1", rule)
            for rule in ("id_null", "token_null", "email_too_long")
        ),
        *(("signups", key, "id_repeated") for key in "23"),
        ("templates", "n" * 257, "name_too_long"),
    )


def test_reconcile_sources(answer):
    record = '{"name":"Song","played_at":"2024-01-23T11:00:00+01:00","album_name":"Album","artist_name":"Ana"}'
    assert answer(
        "reconcile_sources",
        api_pages=[
            page(1, [item(), item(), item("song")]),
            page(2, [item("Unseen")], status=500),
        ],
        staged_batches=[(1, None, f"[{record}, {{}}]")],
        play_history=[play(), (1, None, None, None, None), play(99)],
    ) == multiset(
        (january_date(23), True, True, True, 1),
        (january_date(23), True, False, False, 1),
        (january_date(23), False, False, True, 1),
        (None, False, True, True, 1),
    )


def test_duplicate_inflation(answer):
    history = (
        make_artist_plays(1, A=1)
        + make_artist_plays(1, B=1) * 3
        + make_artist_plays(2, A=2, B=1) * 2
    )
    history += [play(3, time="2024-01-21"), play(3, artist=None), play(None)]
    expected = multiset((1, 4, 2, "B", "A", True), (2, 6, 3, "A", "A", False))
    assert answer("duplicate_inflation", play_history=history) == expected


def test_ingest_funnel(answer):
    valid_page = page(
        1, [item(), item(time="2024-01-23T11:00:00+01:00"), None, item(time="soon")]
    )
    other_pages = [
        page(2, [item()], status=None),
        page(3, '{"items":7}'),
        page(4, [], user=2),
    ]
    pages = [
        valid_page,
        valid_page,
        *other_pages,
        page(5, None, run="2024-01-27 23:59:59"),
    ]
    expected = multiset(
        (SUNDAY, 2, 1, 1, 1, 1, 4, 2, 1), (january_date(27), 1, 0, 1, 0, 0, 0, 0, 0)
    )
    assert answer("ingest_funnel", api_pages=pages) == expected


def test_cursor_audit(answer):
    start_ms = to_epoch_millis("2024-01-28")
    step_ms = 7_200_000
    pages = [
        page(1, [], slot=0, before_ms=5),
        page(2, [item()], slot=0, before_ms=start_ms),
        page(3, [], slot=1, before_ms=start_ms - step_ms),
        page(4, [item()], slot=2, before_ms=start_ms - 2 * step_ms),
        page(5, [item()], slot=4, before_ms=start_ms - 1),
        page(6, [item()], slot=12, before_ms=0),
    ]
    assert answer("cursor_audit", api_pages=pages) == multiset(
        (1, at("2024-01-28"), 8, 1, 2 * step_ms)
    )


def test_page_coverage_gaps(answer):
    def make_page(start_hour, end_hour, **kwargs):
        incomplete_item = {"played_at": f"2024-01-23T{start_hour:02}:00:00Z"}
        return page(
            start_hour,
            [incomplete_item],
            before_ms=to_epoch_millis(f"2024-01-23 {end_hour:02}:00"),
            **kwargs,
        )

    pages = [
        make_page(1, 6),
        make_page(2, 3),
        make_page(6, 7),
        make_page(7, 9, status=500),
        make_page(9, 10),
    ]
    expected = (
        1,
        to_epoch_millis("2024-01-23 07:00"),
        to_epoch_millis("2024-01-23 09:00"),
    )
    assert answer(
        "page_coverage_gaps",
        api_pages=[*pages, make_page(12, 12), make_page(14, 15, user=2)],
    ) == multiset(expected)


def test_failing_accounts(answer):
    fetches = [
        (1, 26, 500),
        (1, 27, 200),
        (1, 27, 401),
        (1, 28, None),
        (1, 29, 401),
        (1, 29, 401),
        (2, 27, 500),
    ]
    fetches += [(2, 28, 200), (9, 28, 429)]
    pages = [
        page(n, "{", user, f"2024-01-{day}", status=status)
        for n, (user, day, status) in enumerate(fetches)
    ]
    assert answer(
        "failing_accounts", api_pages=pages, users=[(1, " One@mail.example", "fake-1")]
    ) == multiset(
        (1, " One@mail.example", 2, at("2024-01-28"), at("2024-01-27")),
        (9, None, 1, at("2024-01-28"), None),
    )


def test_late_plays(answer):
    late_item = item("Late", "2024-01-26T23:59:59.5Z")
    boundary_item = item("Edge", "2024-01-27T00:00:00Z")
    pages = [
        page(1, [item()], run="2024-01-27"),
        page(2, [], run="2024-01-28"),
        page(3, [late_item, boundary_item, item(time=None)], run="2024-01-29"),
        page(4, [late_item], run="2024-01-30"),
    ]
    expected = (
        *play(1, "Late", "2024-01-26 23:59:59.5"),
        at("2024-01-29"),
        1,
        2 * 86_400,
    )
    assert answer("late_plays", api_pages=pages) == multiset(expected)


def test_week_summary(answer):
    history = [
        play(time="2024-01-07"),
        play(time="2024-01-21"),
        play(time=JUST_AFTER_MIDNIGHT),
        play(time=None),
        play(None),
    ]
    history += [play(), play(), play(album=None), play(name=None, artist="")]
    expected = multiset(
        (1, january_date(7), 1, 1, 1, 1),
        (1, january_date(21), 1, 1, 1, 1),
        (1, SUNDAY, 4, 2, 1, 3),
    )
    assert answer("week_summary", play_history=history) == expected


def test_listener_recap(answer):
    history = [play(1, "S", "2024-01-22 23:00", None, "Bo")] * 3 + [
        play(1, "S", "2024-01-23 04:00", "X", "Bo")
    ]
    history += [
        play(1, None, None, album, artist) for album in "XYZ" for artist in ("", "ana")
    ]
    listeners = [(1, None, "fake-1"), (2, None, "fake-2")]
    assert answer(
        "listener_recap", play_history=[*history, play(9)], users=listeners
    ) == multiset(
        (1, 8, "ana", "S", "Bo", "X", january_date(22), 4), (2, 0, *[None] * 6)
    )


def test_artist_discoveries(answer):
    history = make_artist_plays(
        1, JUST_AFTER_MIDNIGHT, Known=5, D=2, C=1, B=1, A=1
    ) + make_artist_plays(1, "2024-01-21", Known=1)
    history += (
        make_artist_plays(1, JUST_AFTER_MIDNIGHT, C=1) * 3
        + make_artist_plays(1, None, C=4)
        + [play(2, artist="")]
    )
    expected = [(1, 1, "D", 2), (1, 2, "A", 1), (1, 3, "B", 1)]
    assert answer("artist_discoveries", play_history=history) == multiset(
        *((*row, at(JUST_AFTER_MIDNIGHT)) for row in expected)
    )


def test_top_fan_standing(answer):
    history = (
        make_artist_plays(1, A=2, B=2)
        + make_artist_plays(2, None, A=2) * 2
        + make_artist_plays(3, A=3, B=4)
        + make_artist_plays(4, A=1)
    )
    assert answer(
        "top_fan_standing",
        play_history=[*history, play(5, artist=""), *make_artist_plays(None, A=9)],
    ) == multiset(
        (1, "A", 2, 4, 2, 0.5),
        (2, "A", 2, 4, 2, 0.5),
        (3, "B", 4, 2, 1, 0.5),
        (4, "A", 1, 4, 4, 1.0),
    )


def test_listening_streaks(answer):
    times = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-01 12:00",
        "2024-01-03",
        "2024-01-04",
        "2024-01-09",
        None,
    ]
    history = [play(time=time) for time in times] + [play(2, time=None), play(None)]
    assert answer("listening_streaks", play_history=history) == multiset(
        (1, 5, 2, date(2023, 12, 31), 1, january_date(9))
    )


def test_favourite_artist_runs(answer):
    reports = [
        (1, report(é=1), january_date(7)),
        (1, '[{"artist_name":"é","count":1},{"count":9}]', january_date(14)),
    ]
    reports += [
        (1, report(A=1), january_date(21)),
        (1, report(é=1), january_date(21)),
        (1, report(é=1), SUNDAY),
    ]
    reports += [
        (2, "[]" if day == 14 else report(A=1), january_date(day))
        for day in (7, 14, 21)
    ]
    reports += [(3, report(A=1), january_date(day)) for day in (8, 15)]
    assert answer("favourite_artist_runs", stored_reports=reports) == multiset(
        (1, january_date(7), january_date(14), "é", 2)
    )


def test_cohort_retention(answer):
    user_play_times = [
        (1, "2024-01-07"),
        (1, "2024-01-21"),
        (1, "2024-01-20"),
        (2, "2024-01-01"),
        (3, JUST_AFTER_MIDNIGHT),
        (4, None),
    ]
    assert answer(
        "cohort_retention",
        play_history=[play(user, time=time) for user, time in user_play_times],
    ) == multiset(
        (january_date(7), 0, 2, 2, 1.0),
        (january_date(7), 2, 1, 2, 0.5),
        (SUNDAY, 0, 1, 1, 1.0),
    )


def test_artist_role_counts(answer):
    items = [
        item(artists=names)
        for names in (
            ["A"],
            ["A"],
            ["A", "B"],
            ["A B"],
            ["B", "A", "B"],
            ["C", "C"],
            [],
        )
    ]
    assert answer(
        "artist_role_counts", api_pages=[page(1, items), page(2, items[:1], user=2)]
    ) == multiset(
        ("A", 2, 1, 1, 2), ("B", 0, 1, 1, 1), ("A B", 1, 0, 0, 1), ("C", 0, 1, 0, 1)
    )


def test_similar_artists(answer):
    history = (
        make_artist_plays(1, A=1, B=1, C=1, D=1)
        + make_artist_plays(2, A=1, D=1)
        + make_artist_plays(2, "2024-01-21", B=1)
    )
    history += make_artist_plays(3, A=1)
    assert answer("similar_artists", play_history=history) == multiset(
        ("A", 1, "B", 2, 2 / 3), ("B", 1, "A", 2, 2 / 3)
    )


def test_artist_scenes(answer):
    history = make_artist_plays(1, A=19, B=1) + make_artist_plays(2, Alone=20, Rare=1)
    for user, artists in enumerate(["CD", "CD", "DE", "EF", "EF", "FG"], 3):
        history += make_artist_plays(user, None, **dict.fromkeys(artists, 1))
    assert answer("artist_scenes", play_history=history) == multiset(
        *[
            ("A", 1, "A", 2),
            ("B", 1, "A", 2),
            ("Alone", 1, "Alone", 1),
            ("C", 2, "C", 2),
            ("D", 3, "C", 2),
        ],
        *[("E", 3, "E", 3), ("F", 3, "E", 3), ("G", 1, "E", 3)],
    )


def test_store_checked_reports(answer):
    reports = [
        (1, " 7 ", january_date(21)),
        (1, " 7 ", january_date(21)),
        (None, None, None),
        (9, "", None),
        (9, "[]", None),
    ]
    assert answer(
        "store_checked_reports", stored_reports=reports, users=[(1, None, "fake-1")]
    ) == multiset(
        *[(1, " 7 ", january_date(21), "stored")] * 2,
        *[
            (None, None, SUNDAY, "stored"),
            (9, "", None, "bad_json"),
            (9, "[]", None, "unknown_user"),
        ],
    )


@pytest.mark.parametrize("accounts", [[(1, "", "fake-1")], [(1, None, "fake-1")], []])
def test_global_report_is_rendered_without_email_address(answer, accounts):
    html = "<ul><li>{'artist_name': 'Ana', 'count': 2}</li></ul>"
    actual = answer(
        "week_report_global", play_history=[play(2), play(None)], users=accounts
    )
    assert actual == multiset((1, SUNDAY, report(Ana=2), None, html))
