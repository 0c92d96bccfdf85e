"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from playtally.operators.skew import with_group_totals
from playtally.session import checkpoint_dataframe


def ranking_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Return the sort order of all charts: `metric` descending, then `tie_breakers` by code point, nulls last."""
    return [desc(metric), *(asc_nulls_last(name) for name in tie_breakers)]


def ranking_sort_key(metric: str, *tie_breakers: str) -> Column:
    """Return a struct of these columns whose `min` is the row that `ranking_order` sorts first."""
    fields = [(-col(metric)).alias("shortfall")]
    for name in tie_breakers:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields, metric)


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group,
    however large the group is.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number`, but using a distributed sort.

    Rows are range-partitioned, sorted and checkpointed, which fixes the partition boundaries. A row's
    number is its position in its partition plus the sizes of the preceding partitions. `by` may be
    empty, and its columns must not contain nulls.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_df = checkpoint_dataframe(sorted_df.withColumns(position_cols))
    numbered_df = indexed_df.withColumn(
        output_col, col("place") + _partition_offsets(indexed_df)[col("range")]
    )
    if by:
        with_group_start = with_group_totals(
            numbered_df, by, "range", group_start=(F.min, output_col)
        )
        numbered_df = with_group_start.withColumn(
            output_col, col(output_col) - col("group_start") + 1
        )
    return numbered_df.select(*df.columns, output_col)


def _partition_offsets(indexed_df: DataFrame) -> Column:
    """Return an array of per-partition offsets that convert `place` values to global row numbers."""
    partition_stats = sorted(
        indexed_df.groupBy("range").agg(count("*"), F.max("place")).collect()
    )
    offsets = [0] * (partition_stats[-1].range + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    return expr(f"array({', '.join(map(str, offsets))})")
