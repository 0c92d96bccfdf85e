"""Sketch and ML queries. Results are approximate, so tests check error bounds instead of comparing with SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import sketches
from playtally.functions.times import WEEK
from playtally.plans import learning
from playtally.queries.defaults import RUN_DATE, open_workspace
from playtally.sources.export import Export

# Models train on data up to this date; the last week is held out for evaluation.
TRAINING_CUTOFF = RUN_DATE - WEEK


def approx_artist_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily listener sketches, and use them to estimate distinct listeners per artist and seven-day window."""
    export, warehouse = open_workspace(spark, data_dir, root)
    warehouse.listener_sketches.replace(sketches.listener_sketches(export.history))
    return sketches.artist_reach(warehouse.listener_sketches.read())


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter songs (at least 0.1% of all plays each) with estimated play counts."""
    return sketches.heavy_hitter_songs(Export(spark, data_dir).history)


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of plays per listener for each week."""
    return sketches.play_quantiles(Export(spark, data_dir).history)


def recommend_artists(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten artists to each user, excluding artists they have already played."""
    export, warehouse = open_workspace(spark, data_dir, root)
    return learning.recommend_artists(export.history, warehouse, cut)


def listener_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster listeners into four segments by time-of-day listening pattern."""
    export, warehouse = open_workspace(spark, data_dir, root)
    return learning.listener_segments(export.history, warehouse)


def predict_idle_listeners(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each listener's probability of having no plays, and thus an empty report, in the week after `cut`."""
    export, warehouse = open_workspace(spark, data_dir, root)
    return learning.predict_idle_listeners(export.history, warehouse, cut)


def forecast_artist_plays(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast each artist's play count for the week after `cut`."""
    export, warehouse = open_workspace(spark, data_dir, root)
    return learning.forecast_artist_plays(export.history, warehouse, cut)
