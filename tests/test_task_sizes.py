"""Tests that jobs shuffle full rows at most once and that no task buffers an entire file split."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from playtally.analytics.data_quality import reconcile_sources
from playtally.operators import skew
from playtally.plans import maintenance
from playtally.schemas import BATCHES, PAGES, PLAY_FIELDS, PLAYS
from playtally.sources.running_table import MicroBatch
from playtally.sources.table import Table
from playtally.streaming.micro_batches import deduplicate_across_batches
from tests.support import multiset, make_df, item, page, play, rows, users


@pytest.fixture
def steps(capsys):
    """Return a function that lists the physical plan operators that shuffle or buffer rows, from the scan upwards."""

    def get_plan_operators(df):
        df.explain()
        return re.findall(
            r"\b(Exchange|HashAggregate|Sort)\b", capsys.readouterr().out
        )[::-1]

    return get_plan_operators


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(skew, "PLANNING_SHARE", 0.5)


@pytest.mark.parametrize("along", [None, "played_at"])
@pytest.mark.parametrize("count", [4_000, 12_000])
def test_task_size_is_bounded_as_input_grows_except_for_hot_keys(
    spark, small_tasks, count, along
):
    distinct_plays = [
        play(n, time=None if n % 2 else "2024-01-23") for n in range(count)
    ]
    plays_df = make_df(
        spark, PLAYS, [*distinct_plays, *distinct_plays[:50], *[(None,) * 5] * count]
    )
    counts_df = skew.apply_per_duplicate_group(
        plays_df, PLAY_FIELDS, lambda df: df.groupBy(*PLAY_FIELDS).count(), along
    )
    assert rows(counts_df) == multiset(
        *((*row, n_copies) for row, n_copies in rows(plays_df).items())
    )
    partition_stats = (
        counts_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert all(
        n_rows < 750 or n_distinct == 1 for _, n_distinct, n_rows in partition_stats
    )


def test_compaction_shuffles_once_and_detects_single_duplicate(spark, warehouse, steps):
    duplicated_plays, nearly_unique_plays, unique_plays = (
        [play(n, time=f"2024-01-0{day}") for n in range(500)] for day in (1, 2, 3)
    )
    warehouse.history.fill(
        make_df(
            spark,
            PLAYS,
            [
                *duplicated_plays * 2,
                *nearly_unique_plays,
                nearly_unique_plays[0],
                *unique_plays,
            ],
        )
    )
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        summary_df = maintenance.compact_history(warehouse)
    assert steps(write_spy.call_args.args[1]) == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]
    assert rows(summary_df) == multiset(
        (date(2024, 1, 1), 1000, 500, 500),
        (date(2024, 1, 2), 501, 500, 1),
        (date(2024, 1, 3), 500, 500, 0),
    )


def test_large_micro_batch_is_deduplicated_and_written_in_small_tasks(
    spark, warehouse, small_tasks, steps
):
    plays = [play(n) for n in range(4_000)]
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        deduplicated_df = deduplicate_across_batches(
            make_df(spark, PLAYS, plays + plays[:50]),
            warehouse.seen_plays,
            MicroBatch("query", 0),
        )
    assert rows(deduplicated_df) == multiset(*plays)
    assert steps(write_spy.call_args.args[1]) == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]
    assert (
        max(rows(warehouse.seen_plays.read().select(input_file_name())).values()) < 750
    )


@pytest.mark.parametrize(
    "valid, orphans",
    [([play(1), play(None)], [play(9)] * 2), ([play(1)], []), ([], [play(9)])],
)
def test_orphans_are_quarantined_without_sorting(
    spark, tmp_path, steps, valid, orphans
):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        quarantined_df = maintenance.quarantine_orphans(
            make_df(spark, PLAYS, valid + orphans), users(spark, 1), f"{tmp_path}/out"
        )
    # Also rule out partitionBy, since a partitioned write sorts each task's rows by the partition column.
    assert not any(
        call.kwargs.get("partitionBy") or steps(call.args[0]._df)
        for call in write_spy.call_args_list
    )
    assert rows(quarantined_df) == multiset(*orphans)
    expected = [
        *((*row, "valid") for row in valid),
        *((*row, "orphan") for row in orphans),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == multiset(*expected)


def test_reconcile_sources_aggregates_after_shuffle_without_sampling_parsed_rows(
    spark, steps
):
    pages_df = make_df(spark, PAGES, [page(1, [item(), item(), item("Other")])])
    batches_df = make_df(spark, BATCHES, [(1, None, '[{"name": "Undated"}]')])
    with mock.patch.object(
        skew, "planning_sample", wraps=skew.planning_sample
    ) as sample_spy:
        reconciled_df = reconcile_sources(
            pages_df, batches_df, make_df(spark, PLAYS, [play(), play()])
        )
    assert (
        steps(reconciled_df)[:3] == ["Exchange", "HashAggregate", "HashAggregate"]
        and not sample_spy.called
    )
    day = date(2024, 1, 23)
    assert rows(reconciled_df) == multiset(
        (day, True, False, True, 1),
        (day, True, False, False, 1),
        (None, False, True, False, 1),
    )
