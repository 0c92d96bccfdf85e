"""Null-safe set operations on whole rows. Each needs one shuffle, into tasks of bounded size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.functions.times import utc_date
from playtally.operators.skew import (
    TASK_COL,
    apply_per_duplicate_group,
    count_rows_by_day,
)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def locate(
    columns: Sequence[str],
    along: str | None = None,
    sample: DataFrame | None = None,
    **sources: DataFrame
) -> DataFrame:
    """Return the distinct rows over `columns`, with a membership flag column named after each source.

    See `apply_per_duplicate_group` for `along` and `sample`. Without a `sample`, the sources are scanned more
    than once. If `along` is a timestamp they are scanned twice, since one set of daily row counts determines
    both the tasks and their ranges.
    """
    tagged_sources = (
        source_df.select(
            *columns, *(lit(flag == source_name).alias(flag) for flag in sources)
        )
        for source_name, source_df in sources.items()
    )
    flag_aggs = [F.max(flag).alias(flag) for flag in sources]
    df, keys, daily_counts = union_batches(*tagged_sources), columns, None
    if sample is None and (along, "timestamp") in df.dtypes:
        keys, daily_counts = [TASK_COL, *columns], count_rows_by_day(
            df, columns, utc_date(along)
        )
    flagged = apply_per_duplicate_group(
        df,
        columns,
        lambda group: group.groupBy(*keys).agg(*flag_aggs),
        along,
        sample,
        daily_counts,
    )
    return flagged.select(*columns, *sources)


def find_missing_rows(
    existing: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    along: str | None = None,
) -> DataFrame:
    """Return the distinct rows of `incoming` that are not in `existing`, selecting and comparing only `columns`."""
    return (
        locate(columns, along, stored=existing, offered=incoming)
        .filter(~col("stored"))
        .select(*columns)
    )
