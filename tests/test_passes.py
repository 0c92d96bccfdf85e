"""Tests for the number of scans per job and for edge-case rows in optimized code paths. All plays are synthetic."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    lit,
    spark_partition_id,
    timestamp_seconds,
    udf,
)

from playtally.functions.times import DAY, utc_date
from playtally.operators import skew
from playtally.plans import maintenance
from playtally.schemas import PLAY_FIELDS, PLAYS
from playtally.sources.running_table import MicroBatch
from playtally.sources.table import Table
from playtally.streaming.charts import stream_week_counts
from playtally.streaming.micro_batches import deduplicate_across_batches
from tests.support import SUNDAY, multiset, make_df, play, rows, write_parquet

EDGE_CASE_PLAYS = [
    play(),
    play(None),
    play(time=None),
    (None,) * 5,
    play(name=None),
    play(name=""),
    play(time="1970-01-01"),
]


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def watched(reads):
    """Return a function that instruments a DataFrame to increment the `reads` accumulator for each row read."""

    @udf("boolean")
    def record_read():
        reads.add(1)
        return True

    return lambda df: df.filter(record_read.asNondeterministic()())


def count_duplicates(plays_df, tallied):
    def count_per_group(df):
        return df.groupBy(skew.TASK_COL, *PLAY_FIELDS).count()

    daily_counts = skew.count_rows_by_day(tallied, PLAY_FIELDS, utc_date("played_at"))
    return skew.apply_per_duplicate_group(
        plays_df, PLAY_FIELDS, count_per_group, "played_at", tally=daily_counts
    ).drop(skew.TASK_COL)


def test_compaction_scans_input_twice_and_output_once(spark, warehouse, watched, reads):
    plays = [play(n) for n in range(1_000)]
    original_read = Table.read
    warehouse.history.fill(make_df(spark, PLAYS, plays * 2))
    with mock.patch.object(Table, "read", lambda *args: watched(original_read(*args))):
        assert rows(maintenance.compact_history(warehouse)) == multiset(
            (date(2024, 1, 23), 2_000, 1_000, 1_000)
        )
    assert reads.value == 2 * 2_000 + 1_000


@pytest.mark.parametrize(
    "first_look, share",
    [(1, 1.0), (1, 0.5), (2**62, 1e-9)],
    ids=["all", "half", "none"],
)
def test_compaction_handles_nulls_at_any_sample_fraction(
    spark, warehouse, monkeypatch, first_look, share
):
    monkeypatch.setattr(maintenance, "_FIRST_LOOK", first_look)
    monkeypatch.setattr(skew, "PLANNING_SHARE", share)
    assert rows(maintenance.compact_history(warehouse)) == multiset()
    unique_plays = [play(2), play(2, time="2024-01-28"), play(2, "Other", "2024-01-28")]
    original_files = (
        warehouse.history.fill(
            make_df(spark, PLAYS, EDGE_CASE_PLAYS * 2 + unique_plays)
        )
        .read([SUNDAY])
        .inputFiles()
    )
    assert rows(maintenance.compact_history(warehouse)) == multiset(
        (date(2024, 1, 23), 9, 5, 1),
        (None, 4, 2, 1),
        (date(1970, 1, 1), 2, 1, 1),
        (SUNDAY, 2, 2, 0),
    )
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(
        *EDGE_CASE_PLAYS, *unique_plays
    )
    assert warehouse.history.read([SUNDAY]).inputFiles() == original_files


def test_compaction_deduplicates_partition_with_out_of_range_year(spark, warehouse):
    plays_df = make_df(spark, PLAYS, [play()] * 2)
    warehouse.history.fill(
        plays_df.union(plays_df.withColumn("played_at", timestamp_seconds(lit(10**12))))
    )
    assert rows(maintenance.compact_history(warehouse).drop("play_date")) == multiset(
        (2, 1, 1), (2, 1, 1)
    )


@pytest.mark.parametrize(
    "crowd",
    [
        lambda n: play(n),
        lambda n: play(n, time=None),
        lambda n: play(name=str(n)),
        lambda n: play(),
    ],
    ids=["one instant", "no time", "one user", "one row"],
)
def test_partitioning_by_daily_counts_bounds_task_size_and_colocates_days(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(skew, "PLANNING_SHARE", 0.5)
    uniform_plays = [play(n, time=str(SUNDAY + n % 40 * DAY)) for n in range(4_000)]
    sparse_plays = [play(time=str(SUNDAY + n * DAY)) for n in range(40, 140)]
    plays_df = make_df(
        spark,
        PLAYS,
        [*uniform_plays, *uniform_plays[:50], *sparse_plays, *map(crowd, range(4_000))],
    )
    counts_df = count_duplicates(plays_df, tallied=plays_df)
    assert rows(counts_df) == multiset(
        *((*row, count) for row, count in rows(plays_df).items())
    )
    size_aggs = F.count("*"), F.sum("count"), count_distinct("played_at").alias("days")
    task_stats = counts_df.groupBy(spark_partition_id()).agg(*size_aggs).collect()
    assert all(
        n_rows < 750 or n_distinct == 1 for _, n_distinct, n_rows, _ in task_stats
    )
    assert sum(task.days for task in task_stats) < len(
        rows(plays_df, "played_at")
    ) + len(task_stats)


@pytest.mark.parametrize("tallied", [[], [play(time="2020-01-01")]])
def test_keeps_plays_on_days_missing_from_daily_counts(spark, tallied):
    counts_df = count_duplicates(
        make_df(spark, PLAYS, EDGE_CASE_PLAYS * 2), make_df(spark, PLAYS, tallied)
    )
    assert rows(counts_df) == multiset(*((*row, 2) for row in EDGE_CASE_PLAYS))


def test_deduplication_scans_first_batch_twice(spark, warehouse, watched, reads):
    plays = [play(n) for n in range(1_000)]
    new_plays_df = deduplicate_across_batches(
        watched(make_df(spark, PLAYS, plays * 2)),
        warehouse.seen_plays,
        MicroBatch("query", 0),
    )
    assert rows(new_plays_df) == multiset(*plays) and reads.value == 2 * 2_000


def test_deduplication_scans_seen_plays_twice_in_later_batch(
    spark, warehouse, watched, reads
):
    plays = [play(n) for n in range(1_000)]
    original_read = Table.read
    deduplicate_across_batches(
        make_df(spark, PLAYS, plays), warehouse.seen_plays, MicroBatch("query", 0)
    )
    with mock.patch.object(Table, "read", lambda *args: watched(original_read(*args))):
        new_plays_df = deduplicate_across_batches(
            make_df(spark, PLAYS, plays + EDGE_CASE_PLAYS * 2),
            warehouse.seen_plays,
            MicroBatch("query", 1),
        )
    assert reads.value == 2 * 1_000
    assert rows(new_plays_df) == multiset(*set(EDGE_CASE_PLAYS) - set(plays))


def test_week_counts_handle_empty_batches_nulls_and_duplicates(
    spark, warehouse, tmp_path
):
    ignored_plays = [play(None), play(time=None), (None,) * 5]
    counts = multiset((1, SUNDAY, "Ana", 3), (1, date(1970, 1, 4), "Ana", 1))
    batches = [
        (ignored_plays, multiset()),
        (EDGE_CASE_PLAYS * 2, counts),
        (
            [*EDGE_CASE_PLAYS, play(artist=None)],
            counts + multiset((1, SUNDAY, None, 0)),
        ),
    ]
    for batch_id, (plays, expected) in enumerate(batches):
        write_parquet(tmp_path / f"in/{batch_id}.parquet", PLAYS, plays)
        stream_week_counts(
            spark.readStream.schema(PLAYS).parquet(str(tmp_path / "in")), warehouse
        ).awaitTermination()
        assert rows(warehouse.week_counts.read()) == expected


def test_finds_skewed_users_in_one_scan(spark, watched, reads):
    plays_df = make_df(spark, PLAYS, [play(1)] * 3_000 + [play(2)] * 1_000)
    assert skew.find_skewed_users(watched(plays_df)) == [1]
    assert reads.value == 4_000


@pytest.mark.parametrize(
    "owners, heavy",
    [
        ([], []),
        ([*range(100)], []),
        ([1] * 5, [1]),
        ([None] * 5, [None]),
        ([*[None] * 30, *[1] * 20, *[2] * 10], [None, 1]),
        ([*[1] * 11, *[2] * 10, *range(3, 142)], [1]),
    ],
    ids=[
        "empty",
        "all light",
        "one user",
        "no user",
        "too many",
        "light users count in the share",
    ],
)
def test_skew_threshold_is_relative_to_total_row_count(
    spark, monkeypatch, owners, heavy
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", (2, 1_000))
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    assert (
        skew.find_skewed_users(
            make_df(spark, PLAYS, [play(user_id) for user_id in owners])
        )
        == heavy
    )
