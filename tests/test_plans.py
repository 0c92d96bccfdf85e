"""Tests for physical plan properties that determine query performance at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, md5

from playtally.functions.times import WEEK
from playtally.operators import charts
from playtally.operators.constraints import check_user_fk
from playtally.operators.plays import (
    find_new_plays,
    filter_by_weeks,
    filter_by_dates,
    recent_plays,
    trailing_window,
)
from playtally.plans import reporting
from playtally.queries import all_queries
from playtally.schemas import PLAYS, REPORTS
from tests.support import (
    SUNDAY,
    at,
    multiset,
    make_df,
    play,
    rows,
    session_settings,
    users,
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_root, plan):
    return lambda name: plan(all_queries()[name](spark, f"{data_root}/sf0.001"))


def test_chart_scan_prunes_partitions_and_columns(spark, warehouse, plan):
    history_df = warehouse.history.fill(make_df(spark, PLAYS, [play()])).read()
    plan_text = plan(charts.top_artists(history_df, SUNDAY))
    assert re.search(r"PartitionFilters: .*play_date#\d+ >= 2024-01-21", plan_text)
    assert (
        "GreaterThan(played_at," in plan_text
        and "ReadSchema: struct<played_at:timestamp,artist_name:string>" in plan_text
    )
    assert "partial_count" in plan_text and "TakeOrderedAndProject" in plan_text
    assert re.search(
        r"PartitionFilters: .*play_date#\d+ IN",
        plan(filter_by_weeks(history_df, [SUNDAY])),
    )
    assert re.search(
        r"PartitionFilters: .*play_date#\d+ <=", plan(recent_plays(history_df, 0))
    )


@pytest.mark.parametrize(
    "name",
    ["top_songs_per_user", "recent_plays", "rolling_top_artists", "similar_artists"],
)
def test_top_n_applies_partial_limit_before_shuffle(query_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", query_plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "ingest_funnel",
        "cursor_audit",
        "artist_role_counts",
        "report_entries",
        "favourite_artist_runs",
    ],
)
def test_json_is_parsed_once(query_plan, name):
    assert query_plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        *(
            "week_summary",
            "listener_recap",
            "artist_discoveries",
            "top_fan_standing",
            "listening_sessions",
        ),
        *(
            "song_follow_ups",
            "similar_artists",
            "duplicate_inflation",
            "reconcile_sources",
            "failing_accounts",
        ),
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(query_plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow", query_plan(name)
    )


@pytest.mark.parametrize("name", ["week_summary", "listening_sessions"])
def test_non_skewed_users_are_shuffled_once(query_plan, name):
    assert len(re.findall(r"\) Exchange", query_plan(name))) == 1


def test_user_fk_check_does_not_shuffle_plays(spark, plan):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            check_user_fk(make_df(spark, PLAYS, [play(1), play(9)]), users(spark, 1))
        )
    assert "BroadcastHashJoin" in plan_text and not re.search(r"\) Exchange", plan_text)


def test_large_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    plays_df = spark.range(40_000, numPartitions=4).select(
        lit(1),
        md5(col("id").cast("string")),
        lit(at("2024-01-28")),
        lit("Album"),
        lit("Ana"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        warehouse.history.append(plays_df.toDF(*PLAYS.fieldNames()))
    assert len(warehouse.history.read([SUNDAY]).inputFiles()) == 4


def test_dry_run_prunes_history_to_dates_and_users_with_pending_plays(
    spark, warehouse, plan
):
    history_df = warehouse.history.fill(make_df(spark, PLAYS, [play()])).read()
    plan_text = plan(
        find_new_plays(
            make_df(spark, PLAYS, [play()]), filter_by_dates(history_df, [SUNDAY, None])
        )
    )
    assert re.search(
        r"PartitionFilters: .*2024-01-28.* OR isnull\(play_date", plan_text
    )
    assert "BroadcastHashJoin LeftSemi" in plan_text


def test_catch_up_ranks_only_user_weeks_with_missing_reports(spark, warehouse):
    history_df = make_df(
        spark,
        PLAYS,
        [
            play(user_id, time=time)
            for user_id in (1, 2)
            for time in ("2024-01-20", "2024-01-27")
        ],
    )
    warehouse.reports.append(
        make_df(spark, REPORTS, [(1, "[]", SUNDAY), (2, "[]", SUNDAY - WEEK)])
    )
    with mock.patch.object(reporting, "chart", wraps=charts.chart) as spy:
        reporting.catch_up_reports(
            history_df, users(spark, 1, 2), warehouse, SUNDAY - WEEK, SUNDAY
        )
    assert rows(spy.call_args.args[0], "user_id", "time_added") == multiset(
        (1, SUNDAY - WEEK), (2, SUNDAY)
    )
