"""Tests for user registration and upserts. Email addresses and tokens are synthetic."""

import pytest

from playtally.plans.signups import register_users, upsert_users
from playtally.schemas import SIGNUPS
from playtally.sources.folders import Folder
from playtally.sources.table import Table
from tests.support import at, multiset, make_df, rows, stopped_at, users


def make_signup_row(
    signup_id, user=None, email="new@mail.example", token="fake-new", day=24
):
    return (signup_id, user, email, token, at(f"2024-01-{day}"))


@pytest.mark.parametrize("known, first_id", [((), 1), ((2, 7), 8)])
def test_new_users_get_sequential_ids_in_arrival_order(
    spark, warehouse, known, first_id
):
    warehouse.users.fill(users(spark, *known))
    accepted_signups = [
        make_signup_row(3),
        make_signup_row(4, email="🎸" * 256, token=""),
        make_signup_row(1, email=None, day=25),
    ]
    excluded_signups = [
        make_signup_row(5, token=None),
        make_signup_row(6, email="e" * 257),
        make_signup_row(7, user=2),
    ]
    registered_df = register_users(
        make_df(spark, SIGNUPS, (accepted_signups + excluded_signups) * 2), warehouse
    )
    assert rows(registered_df, "signup_id", "id") == multiset(
        (3, first_id), (4, first_id + 1), (1, first_id + 2)
    )
    assert warehouse.users.read().count() == len(known) + 3
    rejected_signups = rows(warehouse.rejected_signups.read(), "signup_id", "reason")
    assert rejected_signups == multiset((5, "token_null"), (6, "email_too_long"))


def test_user_ids_are_stable_after_crash_and_late_signup(spark, warehouse):
    warehouse.users.fill(users(spark, 7))
    with stopped_at(Table, "append_new", 0):
        register_users(make_df(spark, SIGNUPS, [make_signup_row(2, day=26)]), warehouse)
    for _ in range(2):
        registered_df = register_users(
            make_df(
                spark, SIGNUPS, [make_signup_row(1, day=25), make_signup_row(2, day=26)]
            ),
            warehouse,
        )
        assert rows(registered_df, "signup_id", "id") == multiset((2, 8), (1, 9))
        assert rows(warehouse.users.read(), "id") == multiset((7,), (8,), (9,))


def test_upsert_applies_latest_valid_change_after_crash(spark, warehouse):
    warehouse.users.fill(users(spark, 1, 2))
    changes = [
        make_signup_row(1, 1, token="fake-old", day=25),
        make_signup_row(2, 1, email=None, token="fake-latest", day=25),
        make_signup_row(3, 1, token=None, day=26),
        make_signup_row(4, 9),
    ]
    with stopped_at(Folder, "rename", 2):
        upsert_users(make_df(spark, SIGNUPS, changes), warehouse)
    upsert_users(make_df(spark, SIGNUPS, changes), warehouse)
    assert rows(warehouse.users.read()) == multiset(
        (1, "user1@mail.example", "fake-latest"),
        (2, "user2@mail.example", "fake-2"),
        (9, "new@mail.example", "fake-new"),
    )
    assert rows(warehouse.rejected_signups.read(), "signup_id", "reason") == multiset(
        (3, "token_null")
    )


def test_upsert_ignores_stale_change_in_later_run(spark, warehouse):
    warehouse.users.fill(users(spark, 1, 2))
    upsert_users(
        make_df(
            spark,
            SIGNUPS,
            [
                make_signup_row(5, 1, token="fake-29", day=29),
                make_signup_row(6, 2, day=26),
            ],
        ),
        warehouse,
    )
    late_changes = [
        make_signup_row(7, 1, "old@mail.example", "fake-25", day=25),
        make_signup_row(8, 2, token="fake-tie", day=26),
    ]
    assert rows(
        upsert_users(make_df(spark, SIGNUPS, late_changes), warehouse)
    ) == multiset(
        (1, "new@mail.example", "fake-29", "kept"),
        (2, "new@mail.example", "fake-tie", "updated"),
    )
