"""Tests for table setup, export and maintenance. Email addresses, tokens and malformed JSON are synthetic."""

from datetime import date

import pytest

from playtally.operators.plays import trailing_window
from playtally.plans import maintenance, setup
from playtally.schemas import PLAY_FIELDS, PLAYS, REPORTS, TEMPLATES, USERS
from playtally.sources.catalog import get_database_name, register_tables
from playtally.sources.folders import Folder
from tests.support import SUNDAY, multiset, make_df, play, rows, stopped_at, users

DISTINCT_PLAYS = [
    play(),
    play(artist="ana"),
    (None,) * 5,
    play(2**40, "x" * 40_000 + " ", "2024-01-25", ""),
]


def test_create_tables_is_idempotent(spark, warehouse):
    sources = {
        "play_history": make_df(spark, PLAYS, DISTINCT_PLAYS * 2),
        "users": make_df(
            spark, USERS, [(1, "e" * 256, "fake-1"), (2, "e" * 256 + " ", "fake-2")]
        ),
        "stored_reports": make_df(spark, REPORTS, [(9, "[x", None)]),
        "templates": make_df(spark, TEMPLATES, [("n" * 257, ""), (None, None)]),
    }
    database = get_database_name(warehouse)
    first_run, second_run = (
        rows(setup.create_tables(sources, warehouse, database)) for _ in range(2)
    )
    assert (
        first_run == second_run and ("play_history", "played_at", 3, 8, 2) in first_run
    )
    assert rows(spark.table(f"{database}.users"), "id") == multiset((1,))
    assert rows(warehouse.rejected_users.read(), "id", "reason") == multiset(
        (2, "email_too_long")
    )
    assert rows(warehouse.rejected_templates.read(), "reason") == multiset(
        ("name_too_long",)
    )

    warehouse.history.append(make_df(spark, PLAYS, [play(time="2024-02-01")]))
    register_tables(warehouse, database)
    assert spark.table(f"{database}.play_history").count() == 9


@pytest.mark.parametrize("rename", [0, 2, 3])
def test_interrupted_compaction_loses_no_plays(spark, warehouse, rename):
    warehouse.history.fill(make_df(spark, PLAYS, DISTINCT_PLAYS * 3))
    with stopped_at(Folder, "rename", rename):
        maintenance.compact_history(warehouse)
    maintenance.compact_history(warehouse)
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(*DISTINCT_PLAYS)


def test_compaction_rewrites_only_partitions_with_duplicates(spark, warehouse):
    def list_data_files():
        return set(warehouse.history.read().inputFiles())

    warehouse.history.fill(make_df(spark, PLAYS, [*DISTINCT_PLAYS, play()]))
    original_files = list_data_files()
    maintenance.compact_history(warehouse)
    compacted_files = list_data_files()
    summary_df = maintenance.compact_history(warehouse)
    assert (
        len(compacted_files - original_files) == 1
        and list_data_files() == compacted_files
    )
    assert rows(summary_df, "rows_before", "rows_after", "users_affected") == multiset(
        (2, 2, 0), (1, 1, 0), (1, 1, 0)
    )


def test_quarantine_splits_input_into_valid_and_orphan_rows(spark, tmp_path):
    valid = [play(1), play(None)]
    orphans = [play(99), play(99)]
    quarantined_df = maintenance.quarantine_orphans(
        make_df(spark, PLAYS, valid + orphans), users(spark, 1, 2), f"{tmp_path}/out"
    )
    assert rows(quarantined_df) == multiset(*orphans)
    assert rows(spark.read.parquet(f"{tmp_path}/out/verdict=valid")) == multiset(*valid)


def test_only_reports_with_malformed_json_are_quarantined(spark, tmp_path):
    valid = [(1, "[]", SUNDAY), (1, None, None), (1, "7", SUNDAY)]
    malformed = [(1, "[x", SUNDAY), (None, "", None)]
    quarantined_df = maintenance.quarantine_malformed_reports(
        make_df(spark, REPORTS, valid + malformed), f"{tmp_path}/out"
    )
    assert rows(quarantined_df) == multiset(*malformed)
    assert rows(spark.read.parquet(f"{tmp_path}/out/verdict=valid")) == multiset(*valid)
