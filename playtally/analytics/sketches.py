"""Approximate aggregations using bounded-size sketches, for queries whose exact result needs a large shuffle."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    transform,
    unhex,
    unix_date,
    when,
)

from playtally.functions.times import utc_date, week_end
from playtally.operators.charts import ARTIST_KEY
from playtally.operators.plays import filter_credited, dedup_plays, filter_not_null
from playtally.schemas import SONG_KEY

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch tracking n items has a count error below _ERROR_PER_ITEM / n of the total row count.
_ERROR_PER_ITEM = 3.5
_MERGE_GROUPS = 256


def listener_sketches(history: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of `listeners` for each artist and date.

    At the default precision a sketch takes at most about 4 KB and has a standard error of 1.2%.
    """
    plays = filter_credited(filter_not_null(history, "user_id", "played_at"))
    return plays.groupBy(*ARTIST_KEY, utc_date("played_at").alias("play_date")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("user_id", precision).alias("listeners"),
    )


def artist_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each artist's distinct listeners over a trailing window of `days` days, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy(*ARTIST_KEY)
        .orderBy(unix_date("play_date"))
        .rangeBetween(1 - days, 0)
    )
    merged = sketches.withColumn(
        "listeners", hll_union_agg("listeners").over(trailing_window)
    )
    # The estimate depends on input order until the sketch is merged with a dense one, so union it with itself.
    reach = hll_sketch_estimate(hll_union("listeners", "listeners"))
    return merged.select(
        *ARTIST_KEY, "play_date", "n_rows", reach.alias(f"listeners_{days}d")
    )


def heavy_hitter_songs(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find songs that account for at least `min_share` of rows with a title, in one pass that shuffles only sketches.

    Each `est_count` is accurate to within `min_share` / 4 of the total row count. Every song at or above
    `min_share` is therefore returned, and none below half of it.
    """
    max_error = min_share / 4
    max_items_tracked = lit(math.ceil(_ERROR_PER_ITEM / max_error))
    # The sketch takes strings, so hex-encode and concatenate the three song key columns, using "-" for null.
    encoded_key = concat_ws(
        ",", *(coalesce(F.hex(name), lit("-")) for name in SONG_KEY)
    )
    merge_group = pmod(spark_partition_id(), _MERGE_GROUPS)
    songs = filter_not_null(history, "name").select(
        encoded_key.alias("song"), merge_group.alias("group")
    )
    # Merge in two stages so that no single task has to merge a sketch from every input split.
    partial_sketches = songs.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col("song"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n_rows"),
    )
    # Group by a constant to exclude empty partitions, which the sketch merge cannot handle.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("total_rows"),
    )
    estimates = merged_sketch.select(
        inline(
            call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
        ),
        "total_rows",
    )
    decoded_key = transform(
        split("item", ","), lambda part: when(part != "-", unhex(part).cast("string"))
    )
    return estimates.filter(
        col("count") >= (min_share - max_error) * col("total_rows")
    ).select(
        *(decoded_key[i].alias(name) for i, name in enumerate(SONG_KEY)),
        col("count").alias("est_count"),
        "total_rows",
    )


def play_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute weekly listener counts and quantiles of distinct plays per listener, with rank error up to 1/`accuracy`."""
    plays = dedup_plays(filter_not_null(history, "user_id", "played_at"))
    counts = plays.groupBy(week_end("played_at").alias("week_end"), "user_id").count()
    quantiles = percentile_approx("count", list(_QUANTILES.values()), accuracy)
    return counts.groupBy("week_end").agg(
        count("*").alias("listeners"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )
