"""Filter, combine and deduplicate plays."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nullif,
    timestamp_millis,
    unix_date,
)

from playtally.functions.times import (
    DAY,
    EPOCH,
    expand_dates,
    utc_midnight,
    is_in_dates,
    utc_today,
    utc_date,
    week_end,
    window_start,
)
from playtally.operators.ranking import top_k
from playtally.operators.sets import find_missing_rows
from playtally.operators.skew import prefilter_by_keys
from playtally.schemas import DEFAULT_USER_ID, PLAY_FIELDS, SONG_KEY


def named_artist() -> Column:
    """Return `artist_name`, with empty strings converted to null."""
    return nullif("artist_name", lit(""))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null, using predicates that can be pushed down to the scan."""
    return reduce(lambda acc, column: acc.filter(col(column).isNotNull()), columns, df)


def filter_credited(plays: DataFrame) -> DataFrame:
    """Keep plays whose `artist_name` is neither null nor empty."""
    return plays.filter(col("artist_name") != "")


def fill_missing_user_id(plays: DataFrame, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """Fill null user IDs with `user_id`, adding the column if it is missing."""
    default_id = lit(user_id).cast("long")
    return plays.withColumn(
        "user_id",
        coalesce("user_id", default_id) if "user_id" in plays.columns else default_id,
    )


def dedup_plays(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate plays within each `by` group, comparing all five play columns with null-safe equality."""
    return plays.select(*by, *PLAY_FIELDS).distinct()


def find_new_plays(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct plays in `batch` that are not in `history`. `batch` is scanned more than once."""
    return find_missing_rows(
        prefilter_by_keys(history, batch.select("user_id")), batch, PLAY_FIELDS
    )


def get_distinct_dates(df: DataFrame, date_col: Column) -> list[date | None] | None:
    """Collect the distinct values of `date_col`, at most one per calendar day.

    Returns None, meaning all dates, if a bad timestamp has a year outside Python's date range.
    """
    return epoch_days_to_dates(
        epoch_day
        for (epoch_day,) in df.select(unix_date(date_col)).distinct().collect()
    )


def epoch_days_to_dates(epoch_days: Iterable[int | None]) -> list[date | None] | None:
    """Convert days since the epoch to dates, returning None on overflow as `get_distinct_dates` does."""
    try:
        return [
            None if epoch_day is None else EPOCH + epoch_day * DAY
            for epoch_day in epoch_days
        ]
    except OverflowError:
        return None


def filter_by_dates(
    plays: DataFrame, dates: Collection[date | None] | None
) -> DataFrame:
    """Keep plays on these UTC dates (a None entry matches null timestamps), pruning `play_date` partitions."""
    if dates is None:
        return plays
    play_date = (
        col("play_date") if "play_date" in plays.columns else utc_date("played_at")
    )
    return plays.filter(
        is_in_dates(play_date, filter(None, dates))
        | (play_date.isNull() & (None in dates))
    )


def filter_by_date_range(
    plays: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep plays between UTC midnight of `start_date` (exclusive) and `end_date` (inclusive); None is unbounded.

    If `play_date` is present, the bounds are applied to it as well, to enable partition pruning.
    """
    is_partitioned = "play_date" in plays.columns
    plays = filter_not_null(plays, "played_at")
    if start_date:
        plays = plays.filter(col("played_at") > utc_midnight(start_date))
        plays = (
            plays.filter(col("play_date") >= start_date) if is_partitioned else plays
        )
    if end_date:
        plays = plays.filter(col("played_at") <= utc_midnight(end_date))
        plays = plays.filter(col("play_date") <= end_date) if is_partitioned else plays
    return plays


def filter_by_weeks(plays: DataFrame, weeks: Sequence[date] | None) -> DataFrame:
    """Keep plays in the weeks ending on these Sundays (all plays if None), pruning `play_date` partitions."""
    if not weeks:
        return plays.filter(lit(weeks is None))
    dates = expand_dates(weeks, -7, 0)
    if "play_date" in plays.columns:
        plays = plays.filter(is_in_dates(col("play_date"), dates))
    in_range = col("played_at").between(utc_midnight(dates[0]), utc_midnight(dates[-1]))
    return plays.filter(in_range & is_in_dates(week_end("played_at"), weeks))


def trailing_window(
    plays: DataFrame, as_of: date | None = None, days: int = 7, bounded: bool = False
) -> DataFrame:
    """Keep plays after midnight `days` days before `as_of`; if `bounded`, only up to midnight of `as_of`."""
    as_of = as_of or utc_today()
    return filter_by_date_range(
        plays, window_start(as_of, days), as_of if bounded else None
    )


def recent_plays(history: DataFrame, before_ms: int, limit: int = 50) -> DataFrame:
    """Return each user's latest `limit` plays strictly before the `before_ms` cursor, ranked newest first."""
    cursor = timestamp_millis(lit(before_ms))
    earlier_plays = filter_not_null(history, "user_id").filter(
        col("played_at") < cursor
    )
    if "play_date" in history.columns:
        earlier_plays = earlier_plays.filter(col("play_date") <= utc_date(cursor))
    newest_first = [desc("played_at"), *(asc_nulls_last(name) for name in SONG_KEY)]
    ranked = top_k(earlier_plays.select(*PLAY_FIELDS), ["user_id"], newest_first, limit)
    return ranked.select(
        "user_id", "rank", "name", "played_at", "album_name", "artist_name"
    )
