"""Jobs that train a model, return its output and record its evaluation metrics in the warehouse.

The forecasting jobs train on the plays up to midnight of `cutoff`. Later plays are held out and used only
for evaluation.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from playtally.functions.times import WEEK
from playtally.models.forecasts import absolute_errors, forecast_plays
from playtally.models.idleness import area_under_roc, predict_idle
from playtally.models.recommendations import Recommender, count_hits
from playtally.models.segments import daily_profiles, find_segments
from playtally.operators.plays import filter_by_date_range
from playtally.session import checkpoint_dataframe, run_concurrently
from playtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def recommend_artists(
    history: DataFrame, warehouse: Warehouse, cutoff: date, k: int = 10
) -> DataFrame:
    """Recommend `k` unplayed artists to each user; record hit counts for the model and a popularity baseline."""
    model = Recommender.fit(filter_by_date_range(history, None, cutoff))
    holdout = filter_by_date_range(history, cutoff, None)
    recommendations, baseline_hits = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_dataframe(model.suggest(k)),
        lambda: count_hits(model.suggest_popular(k), holdout),
    )
    hits = count_hits(recommendations, holdout)
    _save_model_scores(
        warehouse, "recommend_artists", cutoff, hits=hits, baseline_hits=baseline_hits
    )
    return recommendations


def predict_idle_listeners(
    history: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Predict which users will have no plays in the week after `cutoff`; record the area under the ROC curve."""
    predictions = predict_idle(history, cutoff)
    auc = area_under_roc(
        predictions, filter_by_date_range(history, cutoff, cutoff + WEEK)
    )
    _save_model_scores(warehouse, "predict_idle_listeners", cutoff, area_under_roc=auc)
    return predictions


def forecast_artist_plays(
    history: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Forecast each artist's plays in the week after `cutoff`; record the model and previous-week baseline errors."""
    forecasts = forecast_plays(history, cutoff)
    error, baseline_error = absolute_errors(
        forecasts, filter_by_date_range(history, cutoff, cutoff + WEEK)
    )
    _save_model_scores(
        warehouse,
        "forecast_artist_plays",
        cutoff,
        error=error,
        baseline_error=baseline_error,
    )
    return forecasts


def listener_segments(
    history: DataFrame, warehouse: Warehouse, num_segments: int = 4
) -> DataFrame:
    """Assign each user to a `segment` by their hourly listening profile, and store the cluster centres."""
    assignments, centres = find_segments(
        checkpoint_dataframe(daily_profiles(history)), num_segments
    )
    table = warehouse.segment_centres
    centre_rows = [
        (segment, hour, share)
        for segment, centre in enumerate(centres)
        for hour, share in enumerate(centre)
    ]
    table.replace(table.rows(centre_rows))
    return assignments.select("user_id", "plays", "segment")


def _save_model_scores(
    warehouse: Warehouse, model_name: str, cutoff: date, **scores: float | None
) -> None:
    log.info("%s at %s: %s", model_name, cutoff, scores)
    table = warehouse.model_scores
    table.upsert(
        table.rows(
            [(model_name, cutoff, metric, value) for metric, value in scores.items()]
        ),
        ["model", "cut"],
    )
