"""Predict the probability that a user has no plays in the next week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from playtally.functions.times import day_end
from playtally.operators.plays import dedup_plays, filter_by_date_range
from playtally.operators.skew import apply_per_user
from playtally.session import checkpoint_dataframe


def predict_idle(
    history: DataFrame, cutoff: date, training_weeks: int = 4
) -> DataFrame:
    """Return `past_plays` and next week's `p_idle` for each user with a play by midnight of `cutoff`.

    Trains a logistic regression on snapshots from the previous `training_weeks` weeks, whose labels are known
    by the cutoff. If the labels contain only one class, every user gets the smoothed base rate.
    """
    observed = filter_by_date_range(history, None, cutoff)
    examples = checkpoint_dataframe(
        apply_per_user(
            observed, lambda plays: _build_examples(plays, cutoff, training_weeks)
        )
    )
    training = examples.filter(col("weeks_back") > 0)
    current = examples.filter(col("weeks_back") == 0)
    num_total, num_idle = _count_outcomes(training)
    if not 0 < num_idle < num_total:
        return current.select(
            "user_id",
            "past_plays",
            lit((num_idle + 1) / (num_total + 2)).alias("p_idle"),
        )
    model = LogisticRegression(labelCol="idle", regParam=0.01, tol=1e-4).fit(training)
    # Round for reproducibility: the trailing digits depend on task completion order.
    p_idle = bround(vector_to_array("probability")[1], 6)
    return model.transform(current).select(
        "user_id", "past_plays", p_idle.alias("p_idle")
    )


def _build_examples(plays: DataFrame, cutoff: date, training_weeks: int) -> DataFrame:
    """Build each user's features as of `weeks_back` weeks before the cutoff, with the next week's `idle` label."""
    days_back = datediff(lit(cutoff), day_end("played_at")).alias("days_back")
    daily_counts = dedup_plays(plays).groupBy("user_id", days_back).count()
    snapshots = daily_counts.withColumn(
        "weeks_back", explode(lit(list(range(training_weeks + 1))))
    )
    age_days = col("days_back") - 7 * col("weeks_back")

    def count_plays_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    features = array(
        *(
            sqrt(count_if(age_days.between(0, lookback - 1)))
            for lookback in (3, 7, 14, 28)
        ),
        *(
            log1p(count_plays_if(age_days.between(0, lookback - 1)))
            for lookback in (7, 28)
        ),
        log1p(least(F.min(when(age_days >= 0, age_days)), lit(365))),
    )
    examples = snapshots.groupBy("user_id", "weeks_back").agg(
        count_plays_if(age_days >= 0).alias("past_plays"),
        (count_plays_if(age_days.between(-7, -1)) == 0).cast("double").alias("idle"),
        array_to_vector(features).alias("features"),
    )
    return examples.filter(col("past_plays") > 0)


def area_under_roc(predictions: DataFrame, next_week: DataFrame) -> float | None:
    """Return the ROC AUC of `p_idle` against inactivity in `next_week`, or None if only one class is present."""
    active_users = next_week.select("user_id", lit(0.0).alias("idle")).distinct()
    labeled = checkpoint_dataframe(
        predictions.join(active_users, "user_id", "left").fillna({"idle": 1.0})
    )
    num_total, num_idle = _count_outcomes(labeled)
    if not 0 < num_idle < num_total:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_idle", labelCol="idle", numBins=0
    ).evaluate(labeled)


def _count_outcomes(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(count("*"), count_if(col("idle") == 1)).first())
