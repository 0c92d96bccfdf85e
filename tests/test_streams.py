"""Tests for streaming jobs with out-of-order input, crashes and restarts. Malformed reports are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtally.functions.times import DAY, WEEK, utc_today
from playtally.plans.reporting import backfill_weeks
from playtally.queries import streams as expected
from playtally.queries.defaults import RUN_DATE, build_default_mailing
from playtally.schemas import PAGES, PLAY_FIELDS, PLAYS, REPORTS
from playtally.sources import running_table
from playtally.sources.export import SCHEMAS, Export
from playtally.sources.folders import Folder
from playtally.sources.landing import stream_pages, write_pages
from playtally.sources.running_table import MicroBatch
from playtally.sources.table import Table
from playtally.streaming import charts, micro_batches, pipeline
from tests.awkward_export import write_edge_case_export
from tests.support import (
    MAILING,
    SUNDAY,
    Stopped,
    multiset,
    connect_duckdb,
    make_df,
    item,
    page,
    play,
    report,
    rows,
    stopped_at,
    users,
    write_parquet,
)


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return Export(
        spark, write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1)
    )


@pytest.fixture
def feed(spark, export, tmp_path, monkeypatch):
    """Return a function that streams a table through a job in three batches.

    The job crashes after fully processing the second batch but before committing it, which forces a replay.
    """
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def start_with_crash(stream_df, process_batch, *args):
        def process_then_crash(batch_df, batch):
            process_batch(batch_df, batch)
            raise Stopped

        return micro_batches.start(stream_df, process_then_crash, *args)

    def run(table_name, job):
        table = pq.read_table(f"{export.folder}/{table_name}.parquet")
        for batch_id in range(3):
            chunk = table.take(list(range(batch_id, table.num_rows, 3)))
            if table_name == "api_pages":
                write_pages(spark.createDataFrame(chunk), str(input_dir))
                stream_df = stream_pages(spark, str(input_dir))
            else:
                pq.write_table(chunk, input_dir / f"{batch_id}.parquet")
                stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                    str(input_dir)
                )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    patch.setattr(charts, "start", start_with_crash)
                    patch.setattr(pipeline, "start", start_with_crash)
                    job(stream_df).awaitTermination()
            job(stream_df).awaitTermination()

    return run


def assert_matches_query(actual_df, sql, export):
    expected_table = connect_duckdb(export.folder).sql(sql).to_arrow_table()
    assert expected_table.num_rows > 0
    assert rows(actual_df, *expected_table.column_names) == rows(expected_table)


def test_ingest(feed, export, warehouse):
    initial_df = warehouse.history.fill(export.history).read()
    feed(
        "api_pages",
        lambda pages_df: pipeline.stream_ingest(
            pages_df, lambda: export.users, warehouse
        ),
    )
    assert_matches_query(
        warehouse.history.read_added(initial_df, None),
        expected.STREAM_INGEST_SQL,
        export,
    )
    assert set(rows(warehouse.rejected_items.read(), "request_id", "pos").values()) == {
        1
    }


def test_outbox(feed, export, warehouse):
    feed(
        "stored_reports",
        lambda reports_df: pipeline.stream_outbox(
            reports_df, lambda: export.users, warehouse, build_default_mailing(export)
        ),
    )
    assert_matches_query(
        warehouse.outbox.read(),
        f"SELECT * EXCLUDE (wrapped) FROM ({expected.STREAM_OUTBOX_SQL})",
        export,
    )


def test_fetch_state(feed, export, warehouse):
    feed("api_pages", lambda pages_df: pipeline.stream_fetch_state(pages_df, warehouse))
    assert_matches_query(
        warehouse.fetch_state.read(), expected.STREAM_FETCH_STATE_SQL, export
    )


def test_week_counts(feed, export, warehouse):
    feed(
        "play_history", lambda plays_df: charts.stream_week_counts(plays_df, warehouse)
    )
    assert_matches_query(
        warehouse.week_counts.read(), expected.STREAM_WEEK_COUNTS_SQL, export
    )


def test_closed_weeks(feed, export, warehouse):
    feed(
        "play_history", lambda plays_df: charts.stream_closed_weeks(plays_df, warehouse)
    )
    assert_matches_query(
        warehouse.closed_charts.read(), expected.STREAM_CLOSED_WEEKS_SQL, export
    )


def test_top_artists(feed, export, warehouse):
    feed(
        "play_history",
        lambda plays_df: charts.stream_top_artists(plays_df, warehouse, RUN_DATE),
    )
    assert_matches_query(
        warehouse.current_charts.read(), expected.STREAM_TOP_ARTISTS_SQL, export
    )


def test_trailing_songs(feed, export, warehouse):
    feed(
        "play_history",
        lambda plays_df: charts.stream_trailing_songs(plays_df, warehouse),
    )
    assert_matches_query(
        warehouse.song_charts.read(), expected.STREAM_TRAILING_SONGS_SQL, export
    )


@pytest.mark.parametrize("append", [0, 1])
def test_seen_but_uncounted_play_is_counted_after_crash(
    spark, warehouse, tmp_path, append
):
    write_parquet(tmp_path / "in/0.parquet", PLAYS, [play()])
    stream_df = spark.readStream.schema(PLAYS).parquet(str(tmp_path / "in"))
    charts.stream_week_counts(stream_df, warehouse).awaitTermination()
    write_parquet(tmp_path / "in/1.parquet", PLAYS, [play(), play(name="Other")])
    with stopped_at(Table, "append", append):
        charts.stream_week_counts(stream_df, warehouse).awaitTermination()
    charts.stream_week_counts(stream_df, warehouse).awaitTermination()
    assert rows(warehouse.week_counts.read(), "week_end", "count") == multiset(
        (SUNDAY, 2)
    )


def test_week_counts_do_not_double_count_after_history_rewrite(spark, warehouse):
    warehouse.history.append(make_df(spark, PLAYS, [play(), play()]))
    charts.stream_week_counts(warehouse.history.stream(), warehouse).awaitTermination()
    warehouse.history.replace(make_df(spark, PLAYS, [play(), play(name="Other")]))
    charts.stream_week_counts(warehouse.history.stream(), warehouse).awaitTermination()
    assert rows(warehouse.week_counts.read(), "week_end", "count") == multiset(
        (SUNDAY, 2)
    )


def test_week_is_published_on_close_and_restated_by_late_plays(
    spark, warehouse, tmp_path
):
    (tmp_path / "in").mkdir()
    stream_df = spark.readStream.schema(PLAYS).parquet(str(tmp_path / "in"))
    batches = [
        (["2024-01-28", "2024-02-04"], multiset()),
        (["2024-01-21 00:01", "2024-02-04 00:01"], multiset((SUNDAY, 2))),
        (["2024-01-27"], multiset((SUNDAY, 3))),
        (
            [str(utc_today() - DAY), "2999-01-01"],
            multiset((SUNDAY, 3), (SUNDAY + WEEK, 1), (SUNDAY + 2 * WEEK, 1)),
        ),
    ]
    for batch_id, (event_times, expected_counts) in enumerate(batches):
        write_parquet(
            tmp_path / f"in/{batch_id}.parquet",
            PLAYS,
            [play(time=time) for time in event_times],
        )
        charts.stream_closed_weeks(stream_df, warehouse).awaitTermination()
        assert (
            rows(warehouse.closed_charts.read(), "week_end", "count") == expected_counts
        )
    assert (
        warehouse.week_rows.read().groupBy().sum("count").first()[0] == 7
        and warehouse.week_charts.is_blank()
    )


@pytest.mark.parametrize(
    "order, files_per_batch", [((0, 1, 2), 1), ((2, 1, 0), 1), ((1, 0, 2), 10)]
)
def test_closed_charts_match_backfill_for_any_arrival_order(
    spark, warehouse, tmp_path, order, files_per_batch
):
    plays_by_file = [
        [play(artist=name) for name in "AABBCCD"] + [play(time="2024-03-01")],
        [play(artist="D"), play(2), play(time="1970-01-01")],
        [play(artist="D"), play(2, artist=None)],
    ]
    for position, file_index in enumerate(order):
        write_parquet(
            tmp_path / f"in/{file_index}.parquet", PLAYS, plays_by_file[file_index]
        )
        os.utime(tmp_path / f"in/{file_index}.parquet", (position + 1, position + 1))
    stream_df = (
        spark.readStream.schema(PLAYS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(tmp_path / "in"))
    )
    charts.stream_closed_weeks(stream_df, warehouse).awaitTermination()
    backfill_weeks(make_df(spark, PLAYS, sum(plays_by_file, [])), warehouse)
    assert rows(warehouse.closed_charts.read()) == rows(
        warehouse.week_charts.read().filter(f"week_end <= '{SUNDAY}'")
    )


def count_parquet_rows(warehouse):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root).rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    "job, written",
    [
        (pipeline.stream_fetch_state, 2),
        (charts.stream_week_counts, 2),
        (
            lambda plays_df, warehouse: charts.stream_top_artists(
                plays_df, warehouse, SUNDAY
            ),
            1,
        ),
        (charts.stream_trailing_songs, 8),
        (charts.stream_closed_weeks, 1),
    ],
)
def test_single_row_batch_writes_only_affected_keys(
    spark, warehouse, tmp_path, job, written
):
    if job is pipeline.stream_fetch_state:
        schema = PAGES
        records = [page(n, [], user=n % 20_000) for n in range(20_001)]
    else:
        schema = PLAYS
        records = [play(n % 20_000, f"Song {n}") for n in range(20_001)]
    write_parquet(tmp_path / "in/0.parquet", schema, records[:-1])
    stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    job(stream_df, warehouse).awaitTermination()
    row_count_before = count_parquet_rows(warehouse)
    write_parquet(tmp_path / "in/1.parquet", schema, records[-1:])
    job(stream_df, warehouse).awaitTermination()
    assert count_parquet_rows(warehouse) - row_count_before == written


def test_deltas_are_compacted_when_larger_than_base_and_replays_are_idempotent(
    warehouse, monkeypatch
):
    monkeypatch.setattr(running_table, "COMPACT_EVERY", 3)
    table = warehouse.week_counts

    def add_batch(batch_id, *user_ids):
        table.add(
            table.log.rows([(user_id, SUNDAY, None, 1, None) for user_id in user_ids]),
            MicroBatch("query", batch_id),
        )

    add_batch(0, *range(10))
    add_batch(1, *range(10))
    with stopped_at(Folder, "rename", 2):
        add_batch(2, 0, 1)
    add_batch(2, 0)
    add_batch(2, 0, 1)
    assert table.log.read().count() == 12
    row_count_before = count_parquet_rows(warehouse)
    for batch_id in (3, 4, 5, 5):
        add_batch(batch_id, 0)
    assert count_parquet_rows(warehouse) == row_count_before + 3
    assert rows(table.read(), "user_id", "count") == multiset(
        (0, 6), (1, 3), *((user_id, 2) for user_id in range(2, 10))
    )


@pytest.mark.parametrize("time", ["0001-01-01 00:00:01", "9999-12-31 23:59:59"])
def test_streams_handle_extreme_timestamps(spark, warehouse, tmp_path, time):
    write_parquet(tmp_path / "in/0.parquet", PLAYS, [play(), play(time=time)])
    stream_df = spark.readStream.schema(PLAYS).parquet(str(tmp_path / "in"))
    charts.stream_week_counts(stream_df, warehouse).awaitTermination()
    charts.stream_trailing_songs(stream_df, warehouse).awaitTermination()
    charts.stream_closed_weeks(stream_df, warehouse).awaitTermination()
    tables = (warehouse.week_counts, warehouse.song_charts, warehouse.closed_charts)
    assert [table.read().count() for table in tables] == [2, 14, 1]


def test_first_valid_report_is_queued_and_never_overwritten(spark, warehouse):
    for payload in ("not JSON", report(Bo=1), report(Ana=1)):
        warehouse.reports.append(make_df(spark, REPORTS, [(1, payload, SUNDAY)]))
        stream_df = warehouse.reports.stream()
        pipeline.stream_outbox(
            stream_df, lambda: users(spark, 1), warehouse, MAILING
        ).awaitTermination()
    assert rows(warehouse.outbox.read(), "time_added", "wrapped") == multiset(
        (SUNDAY, report(Bo=1))
    )


def test_stream_started_on_empty_table_discovers_new_partitions(spark, warehouse):
    query = pipeline.stream_outbox(
        warehouse.reports.stream(),
        lambda: users(spark, 1),
        warehouse,
        MAILING,
        "0 seconds",
    )
    try:
        warehouse.reports.append(make_df(spark, REPORTS, [(1, "[]", SUNDAY)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.outbox.read(), "user_id", "time_added") == multiset(
        (1, SUNDAY)
    )


def test_running_stream_picks_up_users_added_after_start(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pages_df = stream_pages(spark, str(landing_dir), files_per_batch=10)
    query = pipeline.stream_ingest(
        pages_df, warehouse.users.read, warehouse, every="0 seconds"
    )
    try:
        for user_id in (1, 2):
            warehouse.users.replace(users(spark, *range(1, user_id + 1)))
            write_pages(
                make_df(spark, PAGES, [page(user_id, [item()], user=user_id)]),
                str(landing_dir),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(play(1), play(2))
