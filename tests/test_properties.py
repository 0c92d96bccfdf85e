"""Property-based tests for invariants that hold for any play history."""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playtally.operators import charts
from playtally.operators.plays import find_new_plays, trailing_window
from playtally.schemas import PLAYS
from tests.support import SUNDAY, at, make_df, rows

TEXTS = st.sampled_from([None, "", "a", "A", "b"])
TIMES = st.sampled_from(
    [
        None,
        *(
            at(day) + timedelta(microseconds=n)
            for day in ("2024-01-21", "2024-01-28")
            for n in (-1, 0, 1)
        ),
    ]
)
HISTORIES = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), TEXTS, TIMES, TEXTS, TEXTS),
    min_size=10,
    max_size=60,
)

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


@fast_hypothesis_settings
@given(HISTORIES, HISTORIES)
def test_find_new_plays_returns_set_difference(spark, existing_plays, incoming_plays):
    batch = incoming_plays + existing_plays[::2]
    new_plays_df = find_new_plays(
        make_df(spark, PLAYS, batch), make_df(spark, PLAYS, existing_plays)
    )
    assert rows(new_plays_df) == Counter(set(batch) - set(existing_plays))


@fast_hypothesis_settings
@given(HISTORIES)
def test_user_chart_is_independent_of_other_users_and_row_order(spark, history):
    user_plays_df = make_df(
        spark, PLAYS, [play for play in reversed(history) if play[0] == 1]
    ).repartition(3)
    expected_df = charts.top_songs_per_user(
        make_df(spark, PLAYS, history), SUNDAY
    ).filter(col("user_id") == 1)
    assert rows(charts.top_songs_per_user(user_plays_df, SUNDAY)) == rows(expected_df)


@fast_hypothesis_settings
@given(HISTORIES)
def test_week_chart_matches_bounded_trailing_window(spark, history):
    plays_df = make_df(spark, PLAYS, history)
    week_chart_df = (
        charts.week_charts(plays_df).filter(col("week_end") == SUNDAY).drop("week_end")
    )
    assert rows(week_chart_df) == rows(
        charts.top_artists_per_user(
            trailing_window(plays_df, SUNDAY, bounded=True), SUNDAY
        )
    )
