"""Forecast each artist's plays for the next week as a scaled, exponentially weighted mean of all prior weeks."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bround,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    zeroifnull,
)

from playtally.functions.times import day_end, floor_div
from playtally.operators.charts import ARTIST_KEY
from playtally.operators.plays import (
    filter_credited,
    dedup_plays,
    filter_not_null,
    filter_by_date_range,
)
from playtally.session import checkpoint_dataframe

# Hyperparameter grid: a week's weight relative to the following week, and the multiplier applied to the mean.
_DECAYS = (0.1, 0.3, 0.5, 0.7, 0.85, 0.95)
_SCALES = (0.8, 0.85, 0.9, 0.95, 1.0, 1.05, 1.1)


def distinct_valid_plays(history: DataFrame) -> DataFrame:
    """Return the deduplicated plays that have a user, a timestamp and an artist name."""
    return dedup_plays(
        filter_credited(filter_not_null(history, "user_id", "played_at"))
    )


def forecast_plays(
    history: DataFrame, cutoff: date, backtest_weeks: int = 2
) -> DataFrame:
    """Return `last_week_plays` and next week's `forecast` for each artist played by midnight of `cutoff`.

    All weeks contribute, with weights that decay with age. A grid search picks the decay and scale with the lowest
    absolute error over the last `backtest_weeks` weeks before the cutoff, each forecast from all earlier weeks.
    """
    weeks_back = floor_div(datediff(lit(cutoff), day_end("played_at")), 7).alias(
        "weeks_back"
    )
    counts = (
        distinct_valid_plays(filter_by_date_range(history, None, cutoff))
        .groupBy(*ARTIST_KEY, weeks_back)
        .count()
    )
    # Each artist has at most one entry per calendar week. Sorting makes the summation order deterministic.
    weeks = sort_array(collect_list(struct("weeks_back", "count")))
    series = checkpoint_dataframe(counts.groupBy(*ARTIST_KEY).agg(weeks.alias("weeks")))
    # Weeks with no plays at all predate the service or were not loaded, so treat them as missing rather than zero.
    observed_weeks = sorted(
        week
        for (week,) in series.select(explode("weeks.weeks_back")).distinct().collect()
    )

    def plays_in_week(target_week: int) -> Column:
        return zeroifnull(map_from_entries("weeks")[target_week])

    def weighted_mean_before(target_week: int, decay: float) -> Column:
        prior_weeks = [week for week in observed_weeks if week > target_week]
        if not prior_weeks:
            return lit(0.0)
        weighted_sum = aggregate(
            F.filter("weeks", lambda week: week["weeks_back"] > target_week),
            lit(0.0),
            lambda acc, week: acc
            + week["count"] * F.pow(decay, week["weeks_back"] - prior_weeks[0]),
        )
        return weighted_sum / sum(
            decay ** (week - prior_weeks[0]) for week in prior_weeks
        )

    backtests = (
        struct(
            lit(decay).alias("decay"),
            weighted_mean_before(week, decay).alias("mean"),
            plays_in_week(week).alias("actual"),
        )
        for decay, week in product(_DECAYS, range(backtest_weeks))
    )
    grid = series.select(inline(array(*backtests))).withColumn(
        "scale", explode(lit(list(_SCALES)))
    )
    errors = grid.groupBy("decay", "scale").agg(
        expr("sum(abs(scale * mean - actual))").alias("error")
    )
    best = errors.orderBy(
        bround("error", 3), F.abs(col("scale") - 1), "scale", desc("decay")
    ).first()
    decay, scale = (best["decay"], best["scale"]) if best else (1.0, 1.0)
    forecast = scale * weighted_mean_before(-1, decay)
    return series.select(
        *ARTIST_KEY,
        plays_in_week(0).alias("last_week_plays"),
        forecast.alias("forecast")
    )


def absolute_errors(
    forecasts: DataFrame, next_week: DataFrame
) -> tuple[float | None, float | None]:
    """Return the total absolute error on `next_week` for the forecast and for the naive last-week baseline."""
    actual = distinct_valid_plays(next_week).groupBy(*ARTIST_KEY).count()
    errors = (
        F.sum(F.abs(col(pred_col) - zeroifnull("count")))
        for pred_col in ("forecast", "last_week_plays")
    )
    return tuple(forecasts.join(actual, "artist_name", "left").agg(*errors).first())
