"""Tests for table reads and writes and for the shared checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from playtally.schemas import PLAY_FIELDS, PLAYS, REPORT_KEY
from playtally.session import new_work_folder, get_checkpoint_dir
from playtally.sources.folders import Folder
from playtally.sources.table import IncompleteRewriteError
from tests.support import (
    SUNDAY,
    multiset,
    make_df,
    play,
    rows,
    stopped_at,
    users,
    write_parquet,
)

EARLIER_DATE = date(2024, 1, 21)


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.history.read().columns == [*PLAY_FIELDS, "play_date"]
    assert not rows(warehouse.history.read()) and not rows(
        warehouse.history.read([SUNDAY])
    )


def test_append_matches_columns_by_name_and_partitions_by_utc_date(spark, warehouse):
    plays = [play(time="2024-01-28 23:59"), play(time="2024-01-29"), play(time=None)]
    warehouse.history.append(
        make_df(spark, PLAYS, plays).select(*reversed(PLAY_FIELDS))
    )
    assert rows(warehouse.history.read([SUNDAY, None]), *PLAY_FIELDS) == multiset(
        plays[0], plays[2]
    )
    assert rows(spark.read.parquet(warehouse.history.path), *PLAY_FIELDS) == multiset(
        *plays
    )


def test_read_added_returns_only_later_appends(spark, warehouse):
    dates = [date(2024, 1, 23), None]
    snapshot_df = warehouse.history.fill(
        make_df(spark, PLAYS, [play(), play(time="2024-01-01")])
    ).read(dates)
    warehouse.history.append(make_df(spark, PLAYS, [play(), play(time=None)]))
    assert rows(
        warehouse.history.read_added(snapshot_df, dates), *PLAY_FIELDS
    ) == multiset(play(), play(time=None))


def test_append_does_not_commit_temporary_files_from_interrupted_append(
    spark, warehouse
):
    stale_task_dir = f"{warehouse.history.path}/_temporary/0/task_1_0001_m_000000"
    write_parquet(
        f"{stale_task_dir}/play_date=2024-01-23/part-0.parquet", PLAYS, [play()]
    )
    warehouse.history.append(make_df(spark, PLAYS, [play()]))
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(play())


def test_fill_skips_non_empty_table(spark, warehouse):
    warehouse.users.fill(users(spark, 1)).fill(users(spark, 2))
    assert rows(warehouse.users.read(), "id") == multiset((1,))


def test_append_new_keeps_existing_rows_and_upsert_replaces_them(warehouse):
    table = warehouse.reports
    unchanged_rows = [
        (2, "old", SUNDAY),
        (1, "old", EARLIER_DATE),
        (None, "old", SUNDAY),
        (1, "old", None),
    ]
    table.fill(table.rows([(1, "old", SUNDAY), (1, "old", SUNDAY), *unchanged_rows]))
    table.append_new(table.rows([(2, "new", SUNDAY), (3, "new", SUNDAY)]), REPORT_KEY)
    table.upsert(table.rows([(1, "new", SUNDAY)]), REPORT_KEY)
    assert rows(table.read()) == multiset(
        (1, "new", SUNDAY), (3, "new", SUNDAY), *unchanged_rows
    )


@pytest.mark.parametrize("rename", range(6))
def test_interrupted_partition_rewrite_is_atomic(warehouse, rename):
    table = warehouse.reports
    old_rows = [(1, "old", SUNDAY), (1, "old", None)]
    new_rows = [(1, "new", SUNDAY), (1, "new", None)]
    table.fill(table.rows([*old_rows, (1, "old", EARLIER_DATE)]))
    with stopped_at(Folder, "rename", rename):
        table.replace(table.rows(new_rows))
    if rename:
        with pytest.raises(IncompleteRewriteError):
            table.read()
    assert rows(warehouse.reports.prepare().read()) == multiset(
        *(new_rows if rename else old_rows), (1, "old", EARLIER_DATE)
    )


@pytest.mark.parametrize("rename", range(4))
def test_interrupted_full_table_rewrite_loses_no_data(spark, warehouse, rename):
    warehouse.users.fill(users(spark, 1))
    with stopped_at(Folder, "rename", rename):
        warehouse.users.replace(users(spark, 1, 2))
    assert rows(warehouse.users.prepare().read(), "id") == (
        multiset((1,), (2,)) if rename else multiset((1,))
    )


def test_rewrite_backs_up_previous_files(spark, warehouse):
    warehouse.users.fill(users(spark, 1)).replace(users(spark, 2))
    backup_df = spark.read.parquet(
        f"{warehouse.users.path}.rewrites", recursiveFileLookup=True
    )
    assert rows(backup_df, "id") == multiset((1,))


def make_mock_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folder_uses_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_folder(cluster_session).startswith("hdfs:///shared/playtally-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", {}))
