"""Skew-tolerant, order-dependent operations on each user's timeline.

A window partitioned by user sorts all of a user's rows in one task, which does not scale for skewed users.
Their rows are instead sorted within short time slices, and only per-slice summaries are combined across the
user, so that step is bounded by the time range. When too many rows fall into one time slice, such as after
a clock reset, they are sliced by row count instead.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    greatest,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from playtally.functions.keys import row_hash
from playtally.functions.times import HOUR, floor_div, to_micros, time_bucket
from playtally.operators.plays import dedup_plays, filter_not_null
from playtally.operators.ranking import add_row_numbers
from playtally.operators.skew import HOT_KEYS, apply_per_user, split_join
from playtally.schemas import PLAY_FIELDS

# Maximum inactivity gap within a listening session.
SESSION_GAP = timedelta(minutes=30)

MAX_SLICE_ROWS = 20_000


def moves(
    plays: DataFrame,
    what: Sequence[str],
    gap: timedelta = SESSION_GAP,
    width: timedelta = HOUR,
) -> DataFrame:
    """Return one row for each transition by a user from one value of the `what` columns to another within `gap`.

    Plays are ordered by time, then by `what`. The later value is in columns prefixed with `next_`.
    """
    order = [asc_nulls_last(name) for name in ("played_at", *what)]
    next_play = lead(struct("played_at", *what))
    user_window = Window.partitionBy("user_id").orderBy(*order)
    slice_window = Window.partitionBy("user_id", "slice").orderBy(*order)

    def with_next_play(events: DataFrame) -> DataFrame:
        return events.withColumn("next", next_play.over(user_window))

    def with_next_play_by_slice(events: DataFrame) -> DataFrame:
        time_slice = time_bucket("played_at", width)
        within_slices = _with_slice_id(
            events.distinct(),
            time_slice,
            order,
            _find_users_with_hot_slices(events, time_slice),
        ).withColumns(
            {
                "next": next_play.over(slice_window),
                "opens": F.row_number().over(slice_window) == 1,
            }
        )
        is_last = col("next").isNull()
        across_slices = within_slices.filter(col("opens") | is_last).withColumn(
            "next", when(is_last, next_play.over(user_window))
        )
        return within_slices.unionByName(across_slices).drop("slice", "opens")

    is_within_gap = unix_micros("next.played_at") - unix_micros(
        "played_at"
    ) <= to_micros(gap)
    has_changed = struct(*what) != col("next").dropFields("played_at")
    transitions = apply_per_user(
        plays.select("user_id", "played_at", *what),
        with_next_play,
        with_next_play_by_slice,
    ).filter(is_within_gap & has_changed)
    return transitions.select(
        "user_id", *what, *(col("next")[name].alias(f"next_{name}") for name in what)
    )


def sessionise(
    plays: DataFrame, aggs: Sequence[Column], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute `aggs` over the distinct plays of each session, keyed by `user_id` and `started_at`.

    Inactivity longer than `gap` starts a new session. Plays in one time slice of that length always share a
    session, so skewed users are sessionised by slice, without sorting their individual plays.
    """

    def with_session_start(
        intervals: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(start_col)
        idle_micros = unix_micros(start_col) - unix_micros(
            lag(end_col).over(user_window)
        )
        session_start = when(
            coalesce(idle_micros > to_micros(gap), lit(True)), col(start_col)
        )
        return intervals.withColumn("opening", session_start).withColumn(
            "started_at", F.max("opening").over(user_window)
        )

    def sessionise_by_play(rows: DataFrame) -> DataFrame:
        return (
            with_session_start(dedup_plays(rows), "played_at", "played_at")
            .groupBy("user_id", "started_at")
            .agg(*aggs)
        )

    def sessionise_by_slice(rows: DataFrame) -> DataFrame:
        time_slice = time_bucket("played_at", gap).alias("slice")
        slices = rows.groupBy("user_id", time_slice).agg(
            F.min("played_at").alias("first"), F.max("played_at").alias("last")
        )
        # A clock reset can put any number of plays in one slice, so the join is salted on the play hash.
        plays = dedup_plays(rows).select(
            "*", time_slice, row_hash(*PLAY_FIELDS).alias("play")
        )
        session_starts = with_session_start(slices, "first", "last")
        session_plays = split_join(
            plays,
            session_starts,
            ["user_id", "slice"],
            "play",
            rows_per_salt=MAX_SLICE_ROWS,
        )
        return session_plays.groupBy("user_id", "started_at").agg(*aggs)

    return apply_per_user(
        filter_not_null(plays, "played_at"), sessionise_by_play, sessionise_by_slice
    )


def with_earlier_sum(
    rows: DataFrame, part: Column, order: Sequence[str], of: str, name: str
) -> DataFrame:
    """Add `name`, the sum of `of` over the user's preceding rows. Slice ID `part` must increase with `order`."""
    aggregated = _aggregate_preceding_rows(rows, part, order, F.sum, of)
    return aggregated.select(
        *rows.columns, (zeroifnull("inside") + zeroifnull("before")).alias(name)
    )


def with_earlier_max(
    rows: DataFrame, part: Column, order: Sequence[str], of: str, name: str
) -> DataFrame:
    """Add `name`, the maximum of `of` over the user's preceding rows. Slice ID `part` must increase with `order`."""
    aggregated = _aggregate_preceding_rows(rows, part, order, F.max, of)
    return aggregated.select(*rows.columns, greatest("inside", "before").alias(name))


def _aggregate_preceding_rows(
    rows: DataFrame, part: Column, order: Sequence[str], agg_fn, of: str
) -> DataFrame:
    """Aggregate `of` over the preceding rows in each row's slice (`inside`) and all preceding slices (`before`)."""
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy("user_id", "slice")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    user_window = (
        Window.partitionBy("user_id").orderBy("slice").rowsBetween(*preceding_frame)
    )
    sliced = _with_slice_id(rows, part, order, _find_users_with_hot_slices(rows, part))
    slice_totals = sliced.groupBy("user_id", "slice").agg(agg_fn(of).alias("total"))
    preceding_totals = slice_totals.select(
        "user_id", "slice", agg_fn("total").over(user_window).alias("before")
    )
    return sliced.withColumn("inside", agg_fn(of).over(slice_window)).join(
        preceding_totals, ["user_id", "slice"]
    )


def _find_users_with_hot_slices(rows: DataFrame, part: Column) -> list[int]:
    """Return the users with over `MAX_SLICE_ROWS` rows in any time slice, limited to the `HOT_KEYS` most skewed."""
    hot_slices = (
        rows.groupBy("user_id", part).count().filter(col("count") > MAX_SLICE_ROWS)
    )
    ranked_users = (
        hot_slices.groupBy("user_id")
        .agg(F.max("count").alias("size"))
        .orderBy(desc("size"))
    )
    return [row.user_id for row in ranked_users.take(HOT_KEYS)]


def _with_slice_id(
    rows: DataFrame, part: Column, order: Sequence[Column | str], hot_users: list[int]
) -> DataFrame:
    """Add `slice`: the time slice `part`, or for `hot_users` the index of a block of consecutive rows."""
    if not hot_users:
        return rows.withColumn("slice", part)
    is_hot_user = col("user_id").isin(hot_users)
    numbered = add_row_numbers(rows.filter(is_hot_user), ["user_id"], order, "slice")
    blocks = numbered.withColumn("slice", floor_div(col("slice"), MAX_SLICE_ROWS))
    return rows.filter(~is_hot_user).withColumn("slice", part).unionByName(blocks)


def find_date_streaks(
    rows: DataFrame, day: str, step_days: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first date, last date and length of each maximal streak of dates `step_days` apart.

    Streaks are found per user and `group_cols`. `rows` must be unique by user and date, which bounds each
    user's row count by the date range.
    """
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*group_cols, day)
    )
    anchored = rows.withColumn("anchor", date_sub(day, row_number * step_days))
    streaks = anchored.groupBy("user_id", *group_cols, "anchor").agg(
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        count("*").cast("int").alias("length"),
    )
    return streaks.drop("anchor")
