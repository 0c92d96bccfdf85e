"""Data quality checks for the play history: missing rows, duplicates and inconsistent spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
    when,
)

from playtally.functions.keys import spelling_key
from playtally.functions.times import utc_date
from playtally.operators.charts import CHART_LENGTH
from playtally.operators.pages import sound_items
from playtally.operators.plays import filter_not_null
from playtally.operators.ranking import ranking_order, ranking_sort_key, top_k
from playtally.operators.records import sound_records
from playtally.operators.sets import locate, union_batches
from playtally.operators.skew import planning_sample, with_group_totals
from playtally.schemas import PLAY_FIELDS
from playtally.session import checkpoint_dataframe


def reconcile_sources(
    pages: DataFrame, batches: DataFrame, history: DataFrame
) -> DataFrame:
    """Count distinct plays per day, grouped by which sources (pages, staged batches, history) contain them."""
    sources = _plays_by_source(pages, batches, history)
    # Plan the partitioning from a small sample of raw payloads so that the rest are parsed only once.
    sample = union_batches(
        *_plays_by_source(*map(planning_sample, (pages, batches, history))).values()
    )
    grouped = locate(PLAY_FIELDS, sample=sample, **sources).groupBy(
        utc_date("played_at").alias("play_date"), *sources
    )
    return grouped.agg(count("*").alias("plays"))


def _plays_by_source(
    pages: DataFrame, batches: DataFrame, history: DataFrame
) -> dict[str, DataFrame]:
    sources = {
        "in_pages": sound_items(pages),
        "in_staged": sound_records(batches),
        "in_history": history,
    }
    return {flag_col: plays.select(*PLAY_FIELDS) for flag_col, plays in sources.items()}


def duplicate_inflation(plays: DataFrame) -> DataFrame:
    """Report whether deduplicating plays changes each user's artist chart."""
    row_counts = (
        filter_not_null(plays, "user_id", "artist_name").groupBy(*PLAY_FIELDS).count()
    )
    artist_counts = row_counts.groupBy("user_id", "artist_name").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_plays")
    )
    unpivoted = artist_counts.select(
        "user_id",
        "artist_name",
        posexplode(array("n_rows", "n_plays")).alias("measure", "count"),
    )
    ranked = top_k(
        unpivoted,
        ["user_id", "measure"],
        ranking_order("count", "artist_name"),
        CHART_LENGTH,
    )
    raw_chart, deduped_chart = (
        sort_array(
            collect_list(when(col("measure") == measure, struct("rank", "artist_name")))
        )
        for measure in (0, 1)
    )
    charts = ranked.groupBy("user_id").agg(
        raw_chart[0]["artist_name"].alias("top_by_rows"),
        deduped_chart[0]["artist_name"].alias("top_by_plays"),
        (raw_chart != deduped_chart).alias("chart_differs"),
    )
    totals = artist_counts.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_plays").alias("n_plays")
    )
    return totals.join(charts, "user_id")


def artist_name_variants(history: DataFrame) -> DataFrame:
    """Find artist names that differ only in case, whitespace or Unicode form, with their most common spelling."""
    name_counts = (
        filter_not_null(history, "artist_name")
        .groupBy("artist_name")
        .agg(count("*").alias("n_rows"))
    )
    normalised = checkpoint_dataframe(
        name_counts.withColumn("spelling", spelling_key(col("artist_name")))
    )
    with_totals = with_group_totals(
        normalised.filter(col("spelling") != ""),
        ["spelling"],
        "artist_name",
        group_rows=(F.sum, "n_rows"),
        usual=(F.min, ranking_sort_key("n_rows", "artist_name")),
    )
    variants = with_totals.filter(col("group_rows") > col("n_rows"))
    return variants.select(
        "artist_name",
        col("usual.artist_name").alias("usual_name"),
        "n_rows",
        "group_rows",
    )
