"""Tests for the transform and load steps. All API pages, including the malformed ones, are synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import udf

from playtally.operators.charts import artist_counts
from playtally.operators.pages import sound_items, explode_items, valid_pages
from playtally.operators.plays import dedup_plays, fill_missing_user_id
from playtally.operators.sets import union_batches
from playtally.plans import ingest
from playtally.schemas import BATCHES, PAGES, PLAY_FIELDS, PLAYS
from playtally.sources.folders import Folder
from playtally.sources.landing import read_pages, write_pages
from playtally.sources.table import Table
from tests.support import multiset, make_df, item, page, play, rows, stopped_at, users

FIRST_ITEM = item("s1", "2024-01-22T10:00:00.123Z")
PAGE_ROWS = [
    page(0, [FIRST_ITEM, item("s2", artists=["Ana", "Bo"])]),
    page(1, [item("s1", "2024-01-22T11:00:00.123+01:00"), item("s1")]),
    page(2, []),
    page(3, [item("unseen")], status=401),
    page(4, "{oops"),
    page(5, [item(None, album=None, artists=[]), item("s3", None)]),
    page(6, [{"track": None}, item("s4", "bad"), item("s5", artists=["Bo", None])]),
    page(7, [FIRST_ITEM], user=2),
    page(8, [FIRST_ITEM], user=99),
]
PLAY_ROWS = [
    play(1, "s1", "2024-01-22 10:00:00.123"),
    play(2, "s1", "2024-01-22 10:00:00.123"),
    play(1, "s2", artist="Ana Bo"),
    play(1, "s1"),
    play(1, None, album=None, artist=""),
    play(1, "s3", None),
]
EXPECTED_REJECTS = multiset(
    (3, None, 401, "failed_page"),
    (4, None, 200, "malformed_page"),
    (6, 0, 200, "no_track"),
    (6, 1, 200, "bad_time"),
    (6, 2, 200, "no_artist_name"),
    (8, 0, 200, "unknown_user"),
)


@pytest.fixture
def landing(spark, tmp_path):
    write_pages(make_df(spark, PAGES, PAGE_ROWS * 2), str(tmp_path / "landing"))
    return str(tmp_path / "landing")


def read_rejects(warehouse):
    return rows(
        warehouse.rejected_items.read(), "request_id", "pos", "status", "reason"
    )


def test_pages_round_trip_through_landing_zone(spark, tmp_path):
    pages = [
        page(2**62, "a\r\n 🎸\\", run="2024-01-28 00:00:00.000001"),
        page(1, None, status=None),
        page(2, ""),
    ]
    write_pages(make_df(spark, PAGES, pages), str(tmp_path))
    assert rows(read_pages(spark, str(tmp_path))) == multiset(*pages)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_daily_ingest_is_idempotent(
    spark, warehouse, landing, monkeypatch, max_broadcast
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_KEYS", max_broadcast)
    warehouse.history.fill(make_df(spark, PLAYS, [PLAY_ROWS[0]] * 2))
    for _ in range(2):
        ingest.daily_ingest(landing, users(spark, 1, 2), warehouse)
        assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(
            PLAY_ROWS[0], *PLAY_ROWS
        )
        assert read_rejects(warehouse) == EXPECTED_REJECTS


def test_daily_ingest_recovers_from_failure_between_writes(spark, warehouse, landing):
    with stopped_at(Table, "append", 1):
        ingest.daily_ingest(landing, users(spark, 1, 2), warehouse)
    ingest.daily_ingest(landing, users(spark, 1, 2), warehouse)
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(*PLAY_ROWS)
    assert read_rejects(warehouse) == EXPECTED_REJECTS


def test_daily_ingest_writes_to_custom_target_table(
    spark, warehouse, landing, tmp_path
):
    target = replace(warehouse.history, path=str(tmp_path / "elsewhere"))
    ingest.daily_ingest(landing, users(spark, 1, 2), warehouse, target)
    assert (
        rows(target.read(), *PLAY_FIELDS) == multiset(*PLAY_ROWS)
        and warehouse.history.is_blank()
    )


def test_empty_landing_directory_writes_no_files(spark, warehouse, tmp_path):
    (tmp_path / "nothing").mkdir()
    ingest.daily_ingest(str(tmp_path / "nothing"), users(spark, 1), warehouse)
    assert Path(warehouse.history.path).is_dir() and warehouse.history.is_blank()


def test_corrupt_line_is_quarantined_without_failing_load(spark, warehouse, landing):
    Path(landing, "damaged.json").write_text('{"request_id": 9, "status": 200, "bo')
    ingest.daily_ingest(landing, users(spark, 1, 2), warehouse)
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(*PLAY_ROWS)
    assert ('{"request_id": 9, "status": 200, "bo',) in rows(
        warehouse.rejected_items.read(), "content"
    )


def test_append_ingest_deduplicates_on_raw_timestamps_and_is_not_idempotent(
    spark, warehouse, landing
):
    for _ in range(2):
        ingest.daily_ingest_append(landing, users(spark, 1, 2), warehouse)
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(
        *[PLAY_ROWS[0], *PLAY_ROWS] * 2
    )


def test_dedup_counts_repeatedly_fetched_page_once(spark):
    artists = ["Ana"] * 47 + ["Bo"] * 2 + ["Cy"]
    items = [item(f"s{i}", artists=[artist]) for i, artist in enumerate(artists)]
    pages_df = make_df(
        spark,
        PAGES,
        [page(slot, items, slot=slot) for slot in range(12)] + [page(12, [])],
    )
    plays_df = sound_items(pages_df)
    assert explode_items(valid_pages(pages_df)).count() == 600
    assert rows(artist_counts(union_batches(plays_df, plays_df))) == multiset(
        ("Ana", 1128), ("Bo", 48), ("Cy", 24)
    )
    assert rows(artist_counts(dedup_plays(plays_df))) == multiset(
        ("Ana", 47), ("Bo", 2), ("Cy", 1)
    )


def test_transformed_records_keep_explicit_nulls_and_can_be_loaded(
    spark, warehouse, tmp_path
):
    records_dir = tmp_path / "records"
    ingest.transform_pages(
        make_df(spark, PAGES, PAGE_ROWS), str(records_dir), warehouse
    )
    assert '"name":null' in "".join(
        file.read_text() for file in records_dir.glob("*.json")
    )
    ingest.load_record_files(str(records_dir), users(spark, 1, 2), warehouse)
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(
        PLAY_ROWS[0], *PLAY_ROWS
    )
    assert rows(warehouse.rejected_records.read(), "user_id", "reason") == multiset(
        (1, "bad_time"), (99, "unknown_user")
    )


def test_multiline_json_records_without_user_id_get_default_user(
    spark, warehouse, tmp_path
):
    record = {
        "name": "Song",
        "played_at": "2024-01-23T10:00:00Z",
        "album_name": "Album",
        "artist_name": "Ana",
    }
    (tmp_path / "array.json").write_text(json.dumps([record, record], indent=2))
    ingest.load_record_files(
        str(tmp_path / "array.json"), users(spark, 1), warehouse, multiline=True
    )
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(play(), play())


def test_fill_missing_user_id_adds_absent_column(spark):
    assert rows(
        fill_missing_user_id(make_df(spark, PLAYS, [play(5)]).drop("user_id"), 7),
        *PLAY_FIELDS,
    ) == multiset(play(7))


def test_invalid_batches_and_records_are_quarantined_with_content(spark, warehouse):
    batches = [
        (1, None, '[{"name":"Song"}, 7, {"played_at":"soon"}]'),
        (2, 1, "[{"),
        (3, 99, '[{"name":"Song", "extra":1, "extra":2}]'),
        (4, 1, "[]"),
    ]
    ingest.load_records(
        make_df(spark, BATCHES, batches * 2), users(spark, 1), warehouse
    )
    assert rows(warehouse.history.read(), *PLAY_FIELDS) == multiset(
        (1, "Song", None, None, None)
    )
    assert rows(warehouse.rejected_records.read()) == multiset(
        (1, 1, 1, "not_an_object", "{}"),
        (1, 2, 1, "bad_time", '{"played_at":"soon"}'),
        (2, None, 1, "bad_batch", "[{"),
        (3, 0, 99, "unknown_user", '{"name":"Song"}'),
    )


def test_load_pages_scans_input_once_and_prunes_history_partitions(
    spark, warehouse, landing
):
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    pages_df = read_pages(spark, landing).filter(
        count_read.asNondeterministic()("user_id")
    )
    history = warehouse.history.fill(
        make_df(spark, PLAYS, [PLAY_ROWS[0], play(time="2023-01-01")])
    )
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as read_spy:
        inserted_df = ingest.load_pages(
            pages_df, users(spark, 1, 2), history, warehouse.rejected_items
        )
    assert rows(inserted_df) == multiset(
        *PLAY_ROWS[1:]
    ) and read_count.value == 2 * len(PAGE_ROWS)
    partitions_read = {
        frozenset(call.args[1])
        for call in read_spy.call_args_list
        if call.args[0] == history
    }
    assert partitions_read == {frozenset([date(2024, 1, 22), date(2024, 1, 23), None])}


def test_unknown_user_item_is_quarantined_with_full_payload(spark, warehouse, landing):
    ingest.daily_ingest(landing, users(spark, 1, 2), warehouse)
    ((content,),) = rows(
        warehouse.rejected_items.read().filter("reason = 'unknown_user'"), "content"
    )
    assert json.loads(content) == FIRST_ITEM


def test_batch_elements_are_validated_independently(spark, warehouse):
    payload = '[{"name":"A \\" {"},{"name":"B","x":1,"x":2},7,"{\\"name\\":\\"quoted\\"}",[{}],null]'
    ingest.load_records(
        make_df(spark, BATCHES, [(1, 1, payload)]), users(spark, 1), warehouse
    )
    assert rows(warehouse.history.read(), "name") == multiset(('A " {',), ("B",))
    assert rows(warehouse.rejected_records.read(), "pos", "reason") == multiset(
        *((n, "not_an_object") for n in range(2, 6))
    )


@pytest.mark.parametrize("rename", [0, 1, 2, 3])
def test_batch_loads_exactly_once_across_reruns_and_failures(spark, warehouse, rename):
    payload = (
        '[{"name":"A"},{"name":"A"},{"name":"B","played_at":"2024-01-23T10:00:00Z"}]'
    )
    with stopped_at(Folder, "rename", rename):
        ingest.load_records(
            make_df(spark, BATCHES, [(1, 1, payload)]), users(spark, 1), warehouse
        )
    for _ in range(2):
        ingest.load_records(
            make_df(spark, BATCHES, [(1, 1, payload), (2, 1, '[{"name":"A"}]')]),
            users(spark, 1),
            warehouse,
        )
    assert rows(warehouse.history.read(), "name") == multiset(
        ("A",), ("A",), ("A",), ("B",)
    )
