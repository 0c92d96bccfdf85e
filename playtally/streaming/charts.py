"""Counts and charts updated incrementally from a stream of plays.

Counts only increase, so every entry in a new chart comes from the previous chart or from the counts that a batch
changed. Each batch therefore stores only the top N of its updated totals, which are merged with earlier ones on read.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import WEEK, expand_dates, is_in_dates, utc_today
from playtally.operators.charts import (
    ARTIST_KEY,
    artist_counts,
    chart,
    sliding_window_counts,
    song_counts,
    week_counts,
    with_day_end,
)
from playtally.operators.plays import filter_not_null, trailing_window
from playtally.operators.skew import prefilter_by_keys
from playtally.schemas import PLAY_FIELDS, SONG_KEY
from playtally.sources.running_table import MicroBatch
from playtally.sources.warehouse import Warehouse
from playtally.streaming.micro_batches import deduplicate_across_batches, start

_USER_WEEK_KEY = ["user_id", "week_end"]


def stream_week_counts(
    plays: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct play counts per user, week and artist."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_plays = deduplicate_across_batches(
            batch_df.select(*PLAY_FIELDS), warehouse.seen_plays, batch
        )
        warehouse.week_counts.add(week_counts(new_plays), batch)

    return start(
        filter_not_null(plays, "user_id", "played_at"),
        process_batch,
        warehouse.checkpoint("week_counts"),
        every,
    )


def stream_closed_weeks(
    plays: DataFrame,
    warehouse: Warehouse,
    grace_weeks: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each user's weekly chart after the grace period, and update it when late plays arrive.

    Every row is counted regardless of arrival time or event time, so the chart of a closed week always
    matches a backfill over the same rows. Closing a week only determines when its chart is first published.
    """
    counts_table = warehouse.week_rows
    charts_table = warehouse.closed_charts

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        changes, affected_weeks = counts_table.add(week_counts(batch_df), batch)
        published_weeks = charts_table.log.prepare().stored_dates()
        if stale_weeks := [
            week
            for week in published_weeks
            if affected_weeks is None or week in affected_weeks
        ]:
            affected_users = changes.filter(
                is_in_dates(col("week_end"), stale_weeks)
            ).select("user_id")
            charts_table.add(
                chart(
                    counts_table.read(
                        stale_weeks,
                        lambda log_df: prefilter_by_keys(log_df, affected_users),
                    ),
                    _USER_WEEK_KEY,
                    ARTIST_KEY,
                ),
                batch,
            )
        if weeks_to_publish := set(
            _get_closed_weeks(counts_table.log.stored_dates(), grace_weeks)
        ) - set(published_weeks):
            charts_table.start_from(
                chart(counts_table.read(weeks_to_publish), _USER_WEEK_KEY, ARTIST_KEY)
            )

    return start(
        plays.select("user_id", "played_at", *ARTIST_KEY),
        process_batch,
        warehouse.checkpoint("closing_weeks"),
        every,
    )


def _get_closed_weeks(weeks: Sequence[date], grace_weeks: int) -> list[date]:
    """Return the weeks past their grace period in both event and wall-clock time, since plays may be future-dated."""
    grace_period = grace_weeks * WEEK
    return [
        week
        for week in weeks
        if weeks[-1] - week > grace_period and utc_today() - week >= grace_period
    ]


def stream_top_artists(
    plays: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the artist chart that each user's report for `as_of` would show.

    Spark's state store holds the counts for that single window, and each batch contains the updated totals.
    """
    as_of = as_of or utc_today()

    def process_batch(updated_counts: DataFrame, batch: MicroBatch) -> None:
        warehouse.current_charts.add(
            chart(updated_counts, ["user_id"], ARTIST_KEY).withColumn(
                "as_of", lit(as_of)
            ),
            batch,
        )

    counts = artist_counts(
        filter_not_null(trailing_window(plays, as_of), "user_id"), ["user_id"]
    )
    return start(
        counts,
        process_batch,
        warehouse.checkpoint(f"top_artists/{as_of}"),
        every,
        "update",
    )


def stream_trailing_songs(
    plays: DataFrame, warehouse: Warehouse, days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain the song chart across all users for a sliding window of `days` days ending at each midnight.

    Each batch is added to the stored daily counts. Only its song titles are re-aggregated, over the affected windows.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        changes, affected_dates = warehouse.song_days.add(
            song_counts(with_day_end(batch_df), ["day_end"]), batch
        )
        dates_to_read = affected_dates and expand_dates(
            affected_dates, 1 - days, days - 1
        )
        day_counts = prefilter_by_keys(
            warehouse.song_days.log.read(dates_to_read), changes.select("name")
        )
        totals = sliding_window_counts(day_counts, SONG_KEY, days)
        if affected_dates:
            totals = totals.filter(
                is_in_dates(col("as_of"), expand_dates(affected_dates, 0, days - 1))
            )
        warehouse.song_charts.add(chart(totals, ["as_of"], SONG_KEY), batch)

    song_plays = filter_not_null(plays, "played_at", "name").select(
        "played_at", *SONG_KEY
    )
    return start(
        song_plays, process_batch, warehouse.checkpoint("trailing_songs"), every
    )
